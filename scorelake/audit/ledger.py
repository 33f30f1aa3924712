"""Run ledger with one record per stage outcome."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros

from scorelake.audit.tables import RUNS
from scorelake.operators.frames import create_single_row_df
from scorelake.storage.lake import Lake

log = logging.getLogger(__name__)

BRONZE_STAGE = "bronze_ingestion"
SILVER_STAGE = "silver_transform"
QUALITY_STAGE = "data_quality"
GOLD_STAGE = "gold_materialization"
REPORTING_STAGE = "reporting_tables"

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

# Run id for ad hoc jobs, each of which uses its own lake.
FIRST_RUN_ID = "run-1"


@dataclass
class StageOutcome:
    """Final status and metrics of a stage. The meaning of ``row_count`` is stage-specific."""

    status: str = SUCCESS
    row_count: int = 0
    record_count: int | None = None
    valid_count: int | None = None
    invalid_count: int | None = None
    error_message: str | None = None

    def count_split(self, record_count: int, invalid_count: int) -> None:
        """Set the stage's total, valid and invalid record counts."""
        self.record_count = record_count
        self.valid_count = record_count - invalid_count
        self.invalid_count = invalid_count


@dataclass(frozen=True)
class AuditLedger:
    """Append-only ledger for a single run."""

    lake: Lake
    run_id: str

    def record(self, stage: str, outcome: StageOutcome) -> None:
        """Append a stage outcome to the ledger."""
        log.info("Run %s, stage %s: %s", self.run_id, stage, outcome)
        record_df = create_single_row_df(
            self.lake.spark, stage=stage, **asdict(outcome)
        )
        RUNS.append(self.lake, self.run_id, record_df)

    @contextmanager
    def stage(self, stage: str) -> Iterator[StageOutcome]:
        """Yield an outcome to populate and record it. On error, record a failure and re-raise."""
        outcome = StageOutcome()
        try:
            yield outcome
        except Exception as error:
            self.record(
                stage, StageOutcome(FAILED, error_message=str(error) or repr(error))
            )
            raise
        self.record(stage, outcome)

    def records(self) -> DataFrame:
        """Return the run's records."""
        return RUNS.read(self.lake, self.run_id)

    def unfinished(self, stages: Sequence[str]) -> list[str]:
        """Return the stages to run on restart, given all stages in execution order.

        A stage is complete if its latest record is not a failure and is not older than that of the
        upstream stage. An older record means it has not processed the latest upstream output.
        """
        latest = F.max(struct(unix_micros("created_at"), col("status") == FAILED))
        latest_by_stage = dict(self.records().groupBy("stage").agg(latest).collect())
        previous_end_time = 0
        for index, stage in enumerate(stages):
            end_time, failed = latest_by_stage.get(stage, (0, True))
            if failed or end_time < previous_end_time:
                return list(stages[index:])
            previous_end_time = end_time
        return []
