"""Tables partitioned by run, such as quarantined rows and validation results."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scorelake.operators.frames import create_empty_df
from scorelake.storage.files import is_write_complete, write_parquet


@dataclass(frozen=True)
class RunTable:
    """A Parquet dataset with one partition per run id."""

    spark: SparkSession
    path: str

    def replace(self, run_id: str, df: DataFrame) -> DataFrame:
        """Overwrite the run's partition with ``df`` and return the written rows.

        The partition is written even if ``df`` is empty, so a clean rerun clears the output of an
        earlier attempt. Other runs are unaffected.
        """
        return write_parquet(df.withColumn("run_id", lit(run_id)), self._folder(run_id))

    def clear(self, run_id: str) -> None:
        """Truncate the run's partition if an earlier attempt wrote it."""
        if is_write_complete(self.spark, self._folder(run_id)):
            self.replace(run_id, create_empty_df(self.spark, self.read(run_id).schema))

    def read(self, run_id: str) -> DataFrame:
        """Return the rows of one run."""
        return self.spark.read.parquet(self._folder(run_id))

    def read_all(self) -> DataFrame:
        """Return the rows of all runs, merging their schemas."""
        return self.spark.read.parquet(
            self.path, mergeSchema=True, recursiveFileLookup=True
        )

    def _folder(self, run_id: str) -> str:
        return f"{self.path}/run={quote(run_id, safe='')}"
