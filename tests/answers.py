"""Helpers for running the predefined queries in tests."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from inspect import signature

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from scorelake.storage.lake import Lake
from tests.comparison import get_physical_plan


@dataclass(frozen=True)
class Answer:
    """A query's output and physical plan for an input directory, and the lake used for any writes."""

    query: Callable
    data_dir: str
    lake: Lake
    table: pa.Table
    plan: str


def run_query(spark: SparkSession, query: Callable, data_dir: str) -> Answer:
    """Run a query in an isolated scratch lake."""
    lake = Lake.scratch(spark)
    kwargs = {"lake": lake} if "lake" in signature(query).parameters else {}
    result_df = query(spark, data_dir, **kwargs)
    return Answer(
        query, data_dir, lake, result_df.toArrow(), get_physical_plan(result_df)
    )


def parametrize_queries(*queries: Callable, on: Sequence[str]) -> pytest.MarkDecorator:
    """Parametrize the ``answer`` fixture with each query and each dataset fixture in ``on``."""
    cases = [(query, fixture_name) for query in queries for fixture_name in on]
    case_ids = [f"{query.__name__}-{fixture_name}" for query, fixture_name in cases]
    return pytest.mark.parametrize("answer", cases, ids=case_ids, indirect=True)
