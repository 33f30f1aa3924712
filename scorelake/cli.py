"""The command line: run the stages on a folder of workbooks, and query the resulting lake."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorelake.audit.tables import RUNS
from scorelake.incremental.gold import publish
from scorelake.incremental.refresh import refresh
from scorelake.incremental.versions import Version
from scorelake.plans.gold import check_constraints
from scorelake.plans.run import ALL_STAGES, run
from scorelake.plans.validation import VALIDATION_RESULTS
from scorelake.reports.published import REPORTS, run_report
from scorelake.session import build_session
from scorelake.storage.lake import Lake
from scorelake.warehouse.published import attach, restore


def _build_parser() -> argparse.ArgumentParser:
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "--root", required=True, help="the folder that holds all output"
    )
    lake_parser.add_argument(
        "--database", default="gold", help="the catalog database (default: gold)"
    )
    source_parser = argparse.ArgumentParser(add_help=False, parents=[lake_parser])
    source_parser.add_argument(
        "--source", required=True, help="the folder of .xlsx files"
    )
    source_parser.add_argument("--run-id", help="default: a fresh UUID")
    source_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="YYYY-MM-DD (default: today)"
    )
    output_parser = argparse.ArgumentParser(add_help=False, parents=[lake_parser])
    output_parser.add_argument(
        "--rows", type=int, default=50, help="the rows to print (default: 50)"
    )
    output_parser.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(prog="scorelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser(
        "refresh", parents=[source_parser], help="apply only what changed, keeping keys"
    )
    run_parser = subparsers.add_parser(
        "run", parents=[source_parser], help="take workbooks to a star schema"
    )
    run_parser.add_argument(
        "--stages", nargs="+", choices=ALL_STAGES, default=ALL_STAGES
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="skip what this run id has finished"
    )
    run_parser.add_argument(
        "--by-year", action="store_true", help="split facts by school year"
    )
    restore_parser = subparsers.add_parser(
        "restore", parents=[lake_parser], help="republish an earlier run's gold"
    )
    restore_parser.add_argument("--run-id", required=True)

    report_parser = subparsers.add_parser(
        "report", parents=[output_parser], help="run a standard report"
    )
    report_parser.add_argument("name", choices=REPORTS)
    report_parser.add_argument(
        "--years", nargs="+", default=[], help="such as 2024/25 (default: all)"
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="run SQL on the gold and audit tables"
    )
    sql_parser.add_argument("statement")
    subparsers.add_parser(
        "constraints", parents=[output_parser], help="check primary and foreign keys"
    )
    subparsers.add_parser(
        "validation", parents=[output_parser], help="show each run's expectations"
    )
    ledger_parser = subparsers.add_parser(
        "ledger", parents=[output_parser], help="show stage outcomes"
    )
    ledger_parser.add_argument("--run-id", help="default: all runs")
    return parser


def _run_query(lake: Lake, args: argparse.Namespace) -> DataFrame:
    if args.command == "report":
        return run_report(lake, args.name, *args.years)
    if args.command == "constraints":
        return check_constraints(lake)
    if args.command == "validation":
        return lake.run_results(VALIDATION_RESULTS).read_all()
    if args.command == "ledger":
        return RUNS.read(lake, args.run_id).orderBy("created_at", ascending=False)
    attach(lake)
    if version := Version.latest(lake):
        publish(version)
    lake.spark.catalog.setCurrentDatabase(lake.database)
    return lake.spark.sql(args.statement)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run" and args.resume and not args.run_id:
        parser.error("--resume needs the --run-id of the run to resume")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scorelake").setLevel(logging.INFO)

    lake = Lake(
        SparkSession.getActiveSession() or build_session(), args.root, args.database
    )
    if args.command == "run":
        run_options = {"stages": args.stages, "resume": args.resume}
        lake = replace(lake, by_year=args.by_year)
        print(run(lake, args.source, args.run_id, args.as_of, **run_options))
    elif args.command == "refresh":
        print(refresh(lake, args.source, args.run_id, args.as_of))
    elif args.command == "restore":
        restore(lake, args.run_id)
    elif args.output:
        _run_query(lake, args).write.parquet(args.output)
    else:
        _run_query(lake, args).show(args.rows, truncate=False)
