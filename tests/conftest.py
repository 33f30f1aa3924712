"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scorelake.operators import ordering
from scorelake.session import build_local_session
from scorelake.storage.lake import Lake
from tests.answers import Answer, run_query
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session in a time zone with daylight saving, to expose any UTC assumptions."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which do not benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -XX:+UseParallelGC -XX:MetaspaceSize=512m"
        ),
    }
    session = build_local_session(4, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def fine_slices() -> Iterator[None]:
    """Split even small test tables into many slices to exercise large-table behaviour."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_ROWS_PER_SLICE", 1)
        patch.setattr(ordering, "RANGE_BITS", 2)
        yield


@pytest.fixture(scope="module")
def answered(
    request: pytest.FixtureRequest, spark: SparkSession
) -> dict[tuple, Future]:
    """Run the queries for a module's selected tests concurrently, since they are mostly idle."""
    cases = [
        item.callspec.params["answer"]
        for item in request.session.items
        if item.module is request.module and "answer" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (query, dataset): pool.submit(
                run_query, spark, query, request.getfixturevalue(dataset)
            )
            for query, dataset in cases
        }


@pytest.fixture
def answer(request: pytest.FixtureRequest, answered: dict[tuple, Future]) -> Answer:
    """The result of the query selected by `parametrize_queries`. Re-raises any query error."""
    return answered[request.param].result()


@pytest.fixture
def lake(spark: SparkSession) -> Lake:
    """An empty lake."""
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a sample dataset large enough to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
