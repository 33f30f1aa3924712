"""File system operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, matching how Spark reports input file paths."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_into(spark: SparkSession, path: str, target_dir: str) -> None:
    """Move a file or directory into an existing directory, keeping its name."""
    fs, source = get_fs_and_path(spark, path)
    _, target = get_fs_and_path(spark, f"{target_dir}/{source.getName()}")
    if not fs.rename(source, target):
        raise OSError(f"Could not move {path} into {target_dir}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. This is atomic on every file system."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single file without running a Spark job."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a file written by `write_text`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def get_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's Parquet codec, defaulting to Zstandard."""
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return df.write.option("compression", codec)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the dataset at ``path`` and return a DataFrame that reads it back."""
    get_compressed_writer(df).parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet dataset, or return None if the path does not exist. Other errors propagate."""
    if not exists(spark, path):
        return None
    return spark.read.parquet(path)
