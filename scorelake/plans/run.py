"""Run the pipeline stages in order under one run id, each reading the output of upstream stages."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from scorelake.audit.ledger import (
    BRONZE_STAGE,
    GOLD_STAGE,
    QUALITY_STAGE,
    REPORTING_STAGE,
    SILVER_STAGE,
    AuditLedger,
)
from scorelake.audit.tables import create_audit_tables
from scorelake.plans.bronze import ingest_workbooks, read_bronze
from scorelake.plans.gold import build_gold, build_reporting_tables
from scorelake.plans.quality import SILVER_DATASETS, check_quality
from scorelake.plans.silver import transform_sheets
from scorelake.storage.lake import Lake

STAR_STAGES = (BRONZE_STAGE, SILVER_STAGE, QUALITY_STAGE, GOLD_STAGE)
ALL_STAGES = (*STAR_STAGES, REPORTING_STAGE)


def run(
    lake: Lake,
    source: str,
    run_id: str | None = None,
    as_of: date | None = None,
    *,
    stages: Sequence[str] = ALL_STAGES,
    resume: bool = False,
) -> str:
    """Load the workbooks under ``source`` into an audited star schema in ``lake``.

    Args:
        run_id: identifies the run in the audit ledger and quarantines. Defaults to a new UUID.
        as_of: the latest valid exam date. Defaults to today.
        stages: the stages to run. They always run in pipeline order.
        resume: skip the stages already completed for this run id.

    Returns:
        The run id.
    """
    if unknown := set(stages) - set(ALL_STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {list(ALL_STAGES)}"
        )
    run_id = run_id or str(uuid.uuid4())
    jobs = {
        BRONZE_STAGE: lambda: ingest_workbooks(lake, source, run_id),
        SILVER_STAGE: lambda: transform_sheets(lake, read_bronze(lake), run_id),
        QUALITY_STAGE: lambda: check_quality(lake, run_id, as_of, SILVER_DATASETS),
        GOLD_STAGE: lambda: build_gold(lake, run_id),
        REPORTING_STAGE: lambda: build_reporting_tables(lake, run_id),
    }
    create_audit_tables(lake)
    run_stages(
        lake,
        run_id,
        {name: jobs[name] for name in jobs if name in stages},
        resume=resume,
    )
    return run_id


def run_stages(
    lake: Lake,
    run_id: str,
    jobs: Mapping[str, Callable[[], object]],
    *,
    resume: bool = False,
) -> None:
    """Run stage jobs in the given order, stopping at the first failure and propagating it."""
    for stage in AuditLedger(lake, run_id).unfinished(list(jobs)) if resume else jobs:
        jobs[stage]()
