"""Tests for task memory use in writes partitioned by school year. All data is synthetic."""

import pytest
from pyspark.errors import PySparkException

from scorelake.storage.years import filter_by_years, write_partitioned_by_year
from tests.comparison import collect_sorted_rows

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_year_partition_writers_open_before_last_row_is_read(spark, tmp_path):
    def generate_rows(_):
        yield from ((str(2020 + i % 3), f"{i:0500}", None) for i in range(100_000))
        yield None, "last", len(list(tmp_path.rglob("part-*.parquet")))

    single_partition_rdd = spark.sparkContext.parallelize([0], 1).flatMap(generate_rows)
    df = spark.createDataFrame(
        single_partition_rdd, "school_year string, note string, open_files int"
    )
    stored_df = write_partitioned_by_year(df, str(tmp_path))
    assert collect_sorted_rows(stored_df.selectExpr("count(*)", "max(open_files)")) == [
        (100_001, 3)
    ]


@pytest.mark.parametrize(
    "years", [[], [None, "", "2023/24"], [None, "", *map(str, range(40))]]
)
def test_write_preserves_edge_case_years_and_duplicate_rows(spark, tmp_path, years):
    df = spark.createDataFrame(
        2 * list(enumerate(years)), "row_id bigint, school_year string"
    )
    stored_df = write_partitioned_by_year(df.coalesce(1), str(tmp_path))
    assert collect_sorted_rows(filter_by_years(stored_df)) == collect_sorted_rows(df)
    assert collect_sorted_rows(filter_by_years(stored_df, None)) == collect_sorted_rows(
        df.filter("school_year IS NULL")
    )


@pytest.mark.parametrize("limit", [None, "0"])
def test_failed_write_restores_session_config(spark, tmp_path, configure, limit):
    if limit is not None:
        configure(MAX_FILE_WRITERS_KEY, limit)
    failing_df = spark.range(1).selectExpr("string(raise_error('stop')) school_year")
    with pytest.raises(PySparkException):
        write_partitioned_by_year(failing_df, str(tmp_path))
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) == limit
