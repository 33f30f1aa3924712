"""Stage jobs that run on a directory of source tables. Each returns the data it wrote."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.audit.ledger import (
    BRONZE_STAGE,
    FIRST_RUN_ID,
    GOLD_STAGE,
    SILVER_STAGE,
    AuditLedger,
)
from scorelake.cleaning import clean_tables
from scorelake.model import ENTITIES, LEVEL_ID, REPORTING_DATE, Entity
from scorelake.operators.cleanse import SHEET_POSITION
from scorelake.operators.frames import union_all
from scorelake.plans import gold
from scorelake.plans.lineage import build_row_lineage
from scorelake.plans.run import STAR_STAGES, run
from scorelake.plans.validation import VALIDATION_RESULTS
from scorelake.reports.published import build_yearly_reports
from scorelake.reports.standard import build_school_summary
from scorelake.session import map_concurrently
from scorelake.sources.tables import (
    read_all_raw,
    read_sheet_rows,
    read_workbook_archive,
)
from scorelake.storage import catalog
from scorelake.storage.lake import Lake
from scorelake.storage.scratch import create_scratch_dir
from scorelake.warehouse import star
