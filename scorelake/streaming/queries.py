"""Queries that replay a stream over a directory of source tables and return its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.model import GRADING_GROUPS, REPORTING_DATE, SCHOOLS, TESTS
from scorelake.sheets.routing import SHEET_KEY, is_data_row
from scorelake.sources.tables import read_raw, read_run_ledger, read_workbook_archive
from scorelake.storage.lake import Lake
from scorelake.streaming import executions, workbooks
