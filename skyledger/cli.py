"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.clock import month_range
from skyledger.operators.constraints import ConstraintError
from skyledger.plans import (
    backfill,
    bronze,
    extract,
    landing,
    loads,
    models,
    monthly,
    onboarding,
    raw_checks,
    routing,
)
from skyledger.reports.named import REPORTS, build_report
from skyledger.runtime import build_session, job_settings, scratch_scope
from skyledger.schema import FACT_SCHEMA
from skyledger.sources.datasets import DATASET_SCHEMAS, MAX_BATCH_BYTES, read_dataset
from skyledger.sources.feed import Feed, HttpFeed, RecordedFeed
from skyledger.sources.file_trees import MissingMonthError, read_files, read_text_files
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.folders import STREAMS, start_folder_stream

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

MAX_DISPLAY_ROWS = 60


def parse_months(text: str) -> list[date]:
    """Parse ``2023-01`` or ``2023-01..2023-03`` into a list of month start dates."""
    first, _, last = text.partition("..")
    months = month_range(
        *(datetime.strptime(bound, "%Y-%m") for bound in (first, last or first))
    )
    if not months:
        raise ValueError(f"{text} ends before it starts")
    return months


def run_extract(spark: SparkSession, options: Options) -> DataFrame:
    """Extract the given months to landing CSV and raw Parquet; list the stations that failed."""
    feed = _build_feed(spark, options)
    return extract.extract_stations(
        spark, feed, options.months, options.output, options.networks, options.retry
    )


def run_feed_to_bronze(spark: SparkSession, options: Options) -> DataFrame:
    """Fetch, merge and clean the given months and append them to the bronze table; list the stations that failed."""
    warehouse = _build_warehouse(spark, options)
    warehouse.bronze.register()
    feed = _build_feed(spark, options)
    table = warehouse.name("bronze")
    return monthly.feed_to_bronze_table(
        spark,
        feed,
        options.months,
        options.output,
        table,
        options.networks,
        options.as_of,
    )


def run_convert(spark: SparkSession, options: Options) -> DataFrame:
    """Convert CSV files to Parquet by year, month and station; list the files that were skipped."""
    return landing.convert_folder(spark, options.input, options.output, options.months)[
        1
    ]


def run_compact(spark: SparkSession, options: Options) -> None:
    """Compact each month's CSV files into a small number of Parquet files."""
    landing.compact_folder(spark, options.input, options.output, options.months)


def run_evolve(spark: SparkSession, options: Options) -> DataFrame:
    """Load each month's CSV files into a raw table with schema evolution; profile its columns."""
    files = read_text_files(spark, options.input, options.months)
    return landing.column_inventory(
        landing.load_with_schema_evolution(files, options.output, options.months)
    )


def run_route(spark: SparkSession, options: Options) -> DataFrame:
    """Copy Parquet files to destination folders based on their file names."""
    return routing.route_files(
        read_files(spark, options.input, options.months), options.output
    )


def run_validate(spark: SparkSession, options: Options) -> DataFrame:
    """Report the validation status of every raw Parquet file for the given months."""
    return raw_checks.validate_folder(spark, options.input, options.months)


def run_clean(spark: SparkSession, options: Options) -> DataFrame:
    """Clean each month's raw data, write it to bronze folders and report on data quality."""
    bronze.clean_months(
        spark,
        options.input,
        options.output,
        options.months,
        options.as_of,
        options.peak_times,
    )
    return bronze.stored_quality_report(
        spark, bronze.read_with_stored_schema(spark, options.output, options.months)
    )


def run_audit(spark: SparkSession, options: Options) -> DataFrame:
    """Audit the stored schema of bronze folders; list missing columns and type mismatches first."""
    return bronze.audit_stored_schema(spark, options.input, options.run_months).orderBy(
        "status", "run_month", "column_name"
    )


def run_peak_times(spark: SparkSession, options: Options) -> None:
    """Backfill peak wind timestamps from raw data into existing bronze folders."""
    bronze.add_peak_times(
        spark, options.input, options.output, options.months, options.as_of
    )


def run_load(spark: SparkSession, options: Options) -> None:
    """Load bronze folders into the bronze table, overwriting the partitions for the given months."""
    cleaned = bronze.read_cleaned_months(spark, options.input, options.months)
    _build_warehouse(spark, options).bronze.replace_partitions(cleaned, options.months)


def run_increment(spark: SparkSession, options: Options) -> None:
    """Incrementally load new bronze rows into the staging and fact tables."""
    warehouse = _build_warehouse(spark, options)
    row_cap = loads.TRIAL_ROW_LIMIT if options.trial else None
    loads.load_staging(warehouse, warehouse.bronze.read(), row_cap)
    loads.load_fact(warehouse, row_cap=row_cap)


def run_backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Backfill the given months from the bronze table in order; show the load log."""
    warehouse = _build_warehouse(spark, options)
    backfill.backfill(
        warehouse,
        warehouse.bronze.read(options.months),
        options.months[0],
        options.months[-1],
    )
    return backfill.load_log(warehouse).read().orderBy("run_month")


def run_lookback(spark: SparkSession, options: Options) -> None:
    """Merge the given months' reports into the fact table with a two-week lookback from its latest timestamp."""
    warehouse = _build_warehouse(spark, options)
    loads.merge_lookback(warehouse, warehouse.bronze.read(options.months))


def run_rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild the fact table from the full bronze table."""
    warehouse = _build_warehouse(spark, options)
    if not warehouse.bronze.exists():
        raise FileNotFoundError(
            f"{warehouse.location} has no bronze table to rebuild the fact from"
        )
    loads.rebuild_fact(warehouse, warehouse.bronze.read())


def run_revise(spark: SparkSession, options: Options) -> None:
    """Upsert a Parquet dataset of revised rows into the fact table."""
    revisions = spark.read.schema(DATASET_SCHEMAS["observation_revisions"]).parquet(
        options.input
    )
    loads.apply_revisions(_build_warehouse(spark, options).fact, revisions)


def run_recluster(spark: SparkSession, options: Options) -> None:
    """Recluster monthly fact partitions by station after merges have fragmented them across many files."""
    fact = _build_warehouse(spark, options).fact
    fact.replace_partitions(fact.read(options.months))


def run_publish(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild the derived tables and publish the report views."""
    return models.model_inventory(models.publish(_build_warehouse(spark, options)))


def run_check(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate the declared constraints; fail on any error-severity violation."""
    return monthly.check_warehouse(_build_warehouse(spark, options))


def run_monthly(spark: SparkSession, options: Options) -> DataFrame:
    """Run the monthly pipeline from raw data through the bronze, staging and fact layers to the published models."""
    published = monthly.raw_to_warehouse(
        _build_warehouse(spark, options),
        options.input,
        options.output,
        options.months,
        options.as_of,
        options.skip_bad_files,
    )
    return models.model_inventory(published)


def run_onboard(spark: SparkSession, options: Options) -> DataFrame:
    """Load the raw history of new networks into the bronze folders and the existing warehouse."""
    if not options.networks:
        raise SystemExit("Give the --networks to add")
    published = onboarding.onboard_networks(
        _build_warehouse(spark, options),
        options.input,
        options.output,
        options.networks,
        options.months,
        options.as_of,
    )
    return models.model_inventory(published)


def run_report(spark: SparkSession, options: Options) -> DataFrame:
    """Generate an audit or weather report from the bronze and fact tables."""
    warehouse = Warehouse(spark, options.warehouse)
    if not (warehouse.bronze.exists() or warehouse.fact.exists()):
        raise FileNotFoundError(f"{warehouse.location} has no tables to report on")
    return build_report(warehouse, options.subject, options.run_months)


def run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming query that updates a table as files arrive in a folder."""
    if STREAMS[options.stream].needs_fact and not options.fact:
        raise SystemExit(f"The stream {options.stream} needs --fact")
    fact = (
        spark.read.schema(FACT_SCHEMA).parquet(options.fact) if options.fact else None
    )
    stream_args = options.every, options.batch_bytes, options.partitions
    start_folder_stream(
        spark, options.stream, options.input, options.output, fact, *stream_args
    ).query.awaitTermination()


OPTIONS = {
    "subject": {"choices": REPORTS, "metavar": "subject", "help": "one of %(choices)s"},
    "stream": {
        "choices": STREAMS,
        "metavar": "stream",
        "help": "the table to keep: one of %(choices)s",
    },
    "--run-months": {
        "type": parse_months,
        "help": "the bronze months to read; by default all",
    },
    "--fact": {"help": "the folder of the stored fact that the stream starts from"},
    "--every": {
        "help": "keep running at an interval such as '5 minutes', instead of stopping when done"
    },
    "--batch-bytes": {
        "type": int,
        "default": MAX_BATCH_BYTES,
        "help": "the most bytes of files in one batch",
    },
    "--partitions": {
        "type": int,
        "help": "the tasks after a shuffle; a stream with state keeps its first number",
    },
    "--months": {
        "type": parse_months,
        "required": True,
        "help": "2023-01, or a range such as 2023-01..2023-03",
    },
    "--input": {"required": True, "help": "the folder to read"},
    "--output": {"required": True, "help": "the folder to write"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "later times count as future; UTC, by default now",
    },
    "--warehouse": {"required": True, "help": "the folder of the warehouse's tables"},
    "--database": {
        "default": "weather",
        "help": "the catalog database that names them",
    },
    "--trial": {
        "action": "store_true",
        "help": f"load {loads.TRIAL_ROW_LIMIT} rows into the trial tables instead",
    },
    "--skip-bad-files": {
        "action": "store_true",
        "help": "set unreadable raw files aside instead of failing",
    },
    "--peak-times": {
        "action": "store_true",
        "help": "keep the time of each peak wind as a timestamp",
    },
    "--retry": {
        "action": "store_true",
        "help": "run only the requests whose write failed before",
    },
    "--networks": {"nargs": "+", "help": "the networks to fetch or add"},
    "--catalog-url": {
        "help": "the address of a network's GeoJSON catalog, with the placeholder {network}"
    },
    "--report-url": {
        "help": "the address to which each request's query string is added"
    },
    "--recording": {
        "help": "a folder of recorded catalogs and answers to use instead of the live feed"
    },
}

PATH_OPTIONS = ("--months", "--input", "--output")
WAREHOUSE_OPTIONS = ("--warehouse", "--database")
FEED_OPTIONS = (
    "--months",
    "--output",
    "--networks",
    "--catalog-url",
    "--report-url",
    "--recording",
)

COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "extract": (run_extract, (*FEED_OPTIONS, "--retry")),
    "feed-to-bronze": (
        run_feed_to_bronze,
        (*FEED_OPTIONS, *WAREHOUSE_OPTIONS, "--as-of"),
    ),
    "convert": (run_convert, PATH_OPTIONS),
    "compact": (run_compact, PATH_OPTIONS),
    "evolve": (run_evolve, PATH_OPTIONS),
    "route": (run_route, PATH_OPTIONS),
    "validate": (run_validate, ("--months", "--input")),
    "clean": (run_clean, (*PATH_OPTIONS, "--as-of", "--peak-times")),
    "audit": (run_audit, ("--input", "--run-months")),
    "peak-times": (run_peak_times, (*PATH_OPTIONS, "--as-of")),
    "load": (run_load, ("--months", "--input", *WAREHOUSE_OPTIONS)),
    "increment": (run_increment, (*WAREHOUSE_OPTIONS, "--trial")),
    "backfill": (run_backfill, ("--months", *WAREHOUSE_OPTIONS)),
    "lookback": (run_lookback, ("--months", *WAREHOUSE_OPTIONS)),
    "rebuild": (run_rebuild, WAREHOUSE_OPTIONS),
    "revise": (run_revise, ("--input", *WAREHOUSE_OPTIONS)),
    "recluster": (run_recluster, ("--months", *WAREHOUSE_OPTIONS)),
    "publish": (run_publish, WAREHOUSE_OPTIONS),
    "check": (run_check, WAREHOUSE_OPTIONS),
    "monthly": (
        run_monthly,
        (*PATH_OPTIONS, *WAREHOUSE_OPTIONS, "--as-of", "--skip-bad-files"),
    ),
    "onboard": (
        run_onboard,
        (*PATH_OPTIONS, *WAREHOUSE_OPTIONS, "--networks", "--as-of"),
    ),
    "report": (run_report, ("subject", "--warehouse", "--run-months")),
    "stream": (
        run_stream,
        (
            "stream",
            "--input",
            "--output",
            "--fact",
            "--every",
            "--batch-bytes",
            "--partitions",
        ),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Jobs of the weather warehouse."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.add_argument(
            "--report",
            help="a new folder for the whole report, instead of printing its start",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and print or save its report, if it returns one."""
    options = build_parser().parse_args(argv)
    spark = spark or build_session(f"skyledger {options.name}")
    with job_settings(spark), scratch_scope(spark):
        report = options.command(spark, options)
        if report is not None and options.report:
            report.write.parquet(options.report)
        elif report is not None:
            report.show(MAX_DISPLAY_ROWS, truncate=False)


def console() -> None:
    """Run :func:`main` from a shell. Missing input or failed constraints exit with a one-line error and status 1."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        main()
    except (MissingMonthError, FileNotFoundError, ConstraintError) as exc:
        raise SystemExit(f"skyledger: {exc}") from exc


def _build_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _build_feed(spark: SparkSession, options: Options) -> Feed:
    if options.recording:
        datasets = (
            read_dataset(spark, options.recording, name)
            for name in ("station_catalogs", "feed_responses")
        )
        return RecordedFeed(*datasets)
    if not (options.catalog_url and options.report_url and options.networks):
        raise SystemExit(
            "Give --recording, or all of --catalog-url, --report-url and --networks"
        )
    return HttpFeed(spark, options.catalog_url, options.report_url)
