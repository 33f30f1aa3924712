"""Directory layout of the data lake that the jobs write to."""

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from scorelake.storage.runs import RunTable
from scorelake.storage.scratch import generate_scratch_path


@dataclass(frozen=True)
class Lake:
    """An output root, and the catalog database in which its gold tables are published.

    Only one run may write to a lake at a time.

    Attributes:
        by_year: whether the stages partition results and facts by school year.
        key_buckets: number of hash partitions for tables upserted by student or by run. A small
            batch reads only the partitions it affects. Must not change after the lake is created.
    """

    spark: SparkSession
    root: str
    database: str = "gold"
    by_year: bool = False
    key_buckets: int = 32

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return an empty lake under the checkpoint directory, with a unique database name."""
        return cls(
            spark, generate_scratch_path(spark, "lake"), f"gold_{uuid.uuid4().hex[:12]}"
        )

    def bronze(self, dataset: str) -> str:
        """Return the path of a bronze (raw) dataset."""
        return f"{self.root}/bronze/{dataset}"

    def silver(self, dataset: str) -> str:
        """Return the path of a silver (cleaned) dataset."""
        return f"{self.root}/silver/{dataset}"

    def gold(self, table: str) -> str:
        """Return the path of a gold (reporting) table."""
        return f"{self.root}/gold/{table}"

    def audit(self, table: str) -> str:
        """Return the path of an audit table."""
        return f"{self.root}/audit/{table}"

    def model(self, name: str) -> str:
        """Return the path of a fitted model."""
        return f"{self.root}/models/{name}"

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/streams/{stream_name}"

    def quarantine(self, dataset: str) -> RunTable:
        """Return the quarantine table for a dataset."""
        return RunTable(self.spark, f"{self.root}/quarantine/{dataset}")

    def run_results(self, name: str) -> RunTable:
        """Return the named table of per-run audit results."""
        return RunTable(self.spark, self.audit(name))
