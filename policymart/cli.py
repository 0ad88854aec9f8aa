"""CLI entry point: ``python -m policymart <command>``, or ``__main__.py`` under spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from policymart import storage
from policymart.jobs import discover_jobs
from policymart.model import reports
from policymart.plans import audit, refresh
from policymart.plans.merge import merge_delivery
from policymart.plans.purge import purge_cancelled
from policymart.plans.replay import replay_quarantine
from policymart.quality.integrity import STRUCTURAL_CHECKS, check_warehouse
from policymart.schemas import EVENT_FIXES
from policymart.session import build_session
from policymart.sources.warehouse import Warehouse
from policymart.streaming.ingest import ingest_files

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the process exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    spark = spark or build_session(f"policymart {options.name}")
    try:
        if "input_dir" in options and not storage.is_folder(spark, options.input_dir):
            raise FileNotFoundError(f"There is no input folder at {options.input_dir}")
        return options.command(spark, options)
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the warehouse from a folder of JSON Lines files."""
    summary = refresh.full_refresh(
        spark, options.input_dir, options.output_dir, options.run_id
    )
    warehouse = Warehouse(spark, options.output_dir)
    audit.log_run(warehouse, summary.run_id, warehouse.snapshot(summary.run_id))
    for name, value in vars(summary).items():
        print(f"{name}: {value}")
    return _run_reports(spark, options) if options.reports else 0


def _run_reports(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the standard analyst reports against the warehouse."""
    _open_warehouse(spark, options).publish()
    for name, report_df in reports.query_reports(
        spark, options.year, options.product
    ).items():
        _print_table(name, report_df)
    return 0


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a Spark SQL query against the warehouse tables."""
    _open_warehouse(spark, options).publish()
    _print_table("result", spark.sql(options.query))
    return 0


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge a folder of new or redelivered files into the warehouse."""
    warehouse = _open_warehouse(spark, options)
    run_id = f"delivery-{options.delivery_id}"
    delivery = refresh.stage_folder(warehouse, options.input_dir, run_id)
    merge_result = merge_delivery(warehouse, delivery, options.delivery_id)
    audit.log_run(warehouse, run_id, delivery, merge_result.removed_count())
    _print_table("stored rows", warehouse.row_counts())
    return 0


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> int:
    """Apply corrections to quarantined rows and release those that pass validation."""
    fixes_df = spark.read.schema(EVENT_FIXES).parquet(options.fixes)
    result_df = replay_quarantine(
        _open_warehouse(spark, options), fixes_df, options.replay_id
    )
    _print_table("quarantined rows", result_df.groupBy("recovered").count())
    return 0


def _run_purge(spark: SparkSession, options: argparse.Namespace) -> int:
    """Delete policies cancelled before the cutoff, and orphaned customers, from all tables."""
    warehouse = _open_warehouse(spark, options)
    purge_cancelled(warehouse, options.before, options.purge_id)
    _print_table("stored rows", warehouse.row_counts())
    return 0


def _log(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show the read, removed and stored counts for the last refresh and each later merge."""
    runs_df = audit.read_log(_open_warehouse(spark, options))
    _print_table("runs", runs_df.orderBy("last_event_sk", "run_id"))
    return 0


def _run_check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the warehouse integrity checks. Exit with code 1 if a key or count check fails."""
    results = check_warehouse(_open_warehouse(spark, options)).collect()
    for result in results:
        print(
            f"{result.check_name}: {result.failed_count} of {result.checked_count} rows fail"
        )
    return int(any(r.check_name in STRUCTURAL_CHECKS and not r.passed for r in results))


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Watch a folder and route incoming records to the clean and quarantine tables."""
    job = ingest_files(spark, options.input_dir, options.output_dir)
    if options.once:
        job.catch_up()
    else:
        job.start(options.every).awaitTermination()
    return 0


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named job on a folder of staged tables and write its result to <job>.parquet."""
    result_df = discover_jobs()[options.job](spark, options.data_dir)
    path = storage.join_path(options.output_dir, f"{options.job}.parquet")
    storage.write_table(result_df, path, mode="errorifexists")
    print(path)
    return 0


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    """Open the warehouse in the output folder and verify that one run loaded all its tables."""
    warehouse = Warehouse(spark, options.output_dir)
    run_id = warehouse.current_run()
    log.info("Using the warehouse of run %s", run_id)
    return warehouse


def _print_table(title: str, df: DataFrame) -> None:
    print(f"\n{title}")
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="policymart")
    subparsers = parser.add_subparsers(dest="name", required=True)

    def add_command(
        name: str, func: Command, needs_input: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(command=func)
        if needs_input:
            subparser.add_argument(
                "--input-dir", required=True, help="folder of *.json files"
            )
        subparser.add_argument(
            "--output-dir", required=True, help="folder of the stored tables"
        )
        return subparser

    refresh_cmd = add_command("refresh", _run_refresh, needs_input=True)
    refresh_cmd.add_argument(
        "--run-id", help="give the id of a failed run to resume it"
    )
    refresh_cmd.add_argument(
        "--reports",
        "--run-queries",
        action="store_true",
        help="print the reports afterwards",
    )
    for report_cmd in (refresh_cmd, add_command("reports", _run_reports)):
        report_cmd.add_argument("--year", type=int, default=reports.REPORT_YEAR)
        report_cmd.add_argument("--product", default=reports.REPORT_PRODUCT_TYPE)

    merge_cmd = add_command("merge", _run_merge, needs_input=True)
    merge_cmd.add_argument(
        "--delivery-id", required=True, help="the same id is never merged twice"
    )

    replay_cmd = add_command("replay", _run_replay)
    replay_cmd.add_argument(
        "--fixes", required=True, help="Parquet table of corrections"
    )
    replay_cmd.add_argument(
        "--replay-id", required=True, help="give the same id to resume"
    )

    purge_cmd = add_command("purge", _run_purge)
    purge_cmd.add_argument(
        "--before", type=date.fromisoformat, required=True, help="a UTC day"
    )
    purge_cmd.add_argument(
        "--purge-id", required=True, help="give the same id to resume"
    )

    add_command("log", _log)
    add_command("sql", _run_sql).add_argument("query")
    add_command("check", _run_check)
    ingest_cmd = add_command("ingest", _run_ingest, needs_input=True)
    ingest_cmd.add_argument(
        "--every", default="5 minutes", help="how often to look for new files"
    )
    ingest_cmd.add_argument("--once", action="store_true", help="stop when caught up")

    job_cmd = add_command("job", _run_job)
    jobs = discover_jobs()
    job_cmd.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    job_cmd.add_argument(
        "--data-dir", required=True, help="folder with raw_events.parquet"
    )
    job_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    job_cmd.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in jobs.items()
    )
    return parser
