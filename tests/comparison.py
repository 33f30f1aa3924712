"""Helpers for comparing Spark results with DuckDB reference results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from scorelake.plain_sql import load_query_sql


def run_reference_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB with a view for each source table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)

    def sort_key(value: object) -> tuple:
        if isinstance(value, list):
            return True, [sort_key(item) for item in value]
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def get_expected_rows(data_dir: str, statement: str) -> list[tuple]:
    """Return the result of `run_reference_sql` as sorted rows."""
    return collect_sorted_rows(run_reference_sql(data_dir, statement))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that sorted rows are equal, with a tolerance for floating-point summation order."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for row, expected_row in zip(actual, expected, strict=False):
        assert row == expected_row or all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: pa.Table, query, data_dir: str) -> None:
    """Assert that a query's result matches the columns, types and rows of its reference SQL."""
    expected = run_reference_sql(data_dir, load_query_sql(query))
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is final once an action has run on this same DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()
