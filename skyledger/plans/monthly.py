"""End-to-end monthly pipelines: feed to bronze table, and raw files to published models."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.cleaning import clean_by_station
from skyledger.plans import bronze, extract, landing, models
from skyledger.plans.backfill import load_months, get_pending_months
from skyledger.plans.declared_constraints import check_models
from skyledger.plans.raw_checks import missing_cells_by_source, validate_folder
from skyledger.runtime import run_concurrently, use_small_shuffle_partitions
from skyledger.sources.datasets import run_months
from skyledger.sources.dated_table import DatedTable, Layout
from skyledger.sources.feed import Feed
from skyledger.sources.file_trees import MissingMonthError
from skyledger.sources.raw_files import is_partitioned_by_month, read_raw, scan_folder
from skyledger.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)


def compact_landed(
    spark: SparkSession, landing_dir: str, raw_dir: str, months: Sequence[date]
) -> list[date]:
    """Compact landed CSV files into one raw partition per month, and return the requested months that have one."""
    landing.compact_reports(
        extract.read_landed(spark, landing_dir, months), raw_dir, months
    )
    return [
        month
        for month in DatedTable(spark, raw_dir, landing.COMPACTED_LAYOUT).partitions()
        if month in months
    ]


def feed_to_bronze_table(
    spark: SparkSession,
    feed: Feed,
    months: Sequence[date],
    work_dir: str,
    table_name: str,
    networks: Sequence[str] | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Extract, compact and clean ``months``, append them to ``table_name``, and return the failed requests.

    Writes ``landing``, ``failures``, ``raw`` and ``bronze`` under ``work_dir``. Each step reads only the previous
    step's persisted output, so it can be rerun on its own after an interruption. Networks can be fetched in
    separate runs: the directories accumulate all of them, and only new rows are appended to the table.
    """
    landing_dir, raw_dir, bronze_dir = (
        f"{work_dir}/{layer}" for layer in ("landing", "raw", "bronze")
    )
    failures = extract.land_feed(
        spark, feed, months, landing_dir, f"{work_dir}/failures", networks
    )
    landed_months = compact_landed(spark, landing_dir, raw_dir, months)
    bronze.clean_months(spark, raw_dir, bronze_dir, landed_months, as_of)
    bronze.append_months(spark, bronze_dir, table_name, landed_months, only_new=True)
    return failures


def validated_raw(
    warehouse: Warehouse,
    raw_dir: str,
    months: Sequence[date],
    skip_bad_files: bool = False,
) -> DataFrame:
    """Read the raw reports for ``months`` and write each file's missing value counts to ``raw_findings``.

    If ``raw_dir`` is partitioned by month, each file is validated first so that ``raw_file_findings`` lists any
    corrupt ones. A corrupt file raises an error unless ``skip_bad_files`` is set, in which case it is recorded in
    ``raw_set_aside`` and skipped. A month with no rows always raises an error.
    """
    spark = warehouse.spark
    is_partitioned = is_partitioned_by_month(warehouse.spark, raw_dir)
    if is_partitioned:
        _store_findings(
            warehouse,
            "raw_file_findings",
            validate_folder(spark, raw_dir, months),
            months,
        )
    if is_partitioned and skip_bad_files:
        valid_df = scan_folder(spark, raw_dir, months, warehouse.path("raw_set_aside"))
        raw = valid_df.withColumnRenamed("path", "source_file")
    else:
        raw = read_raw(spark, raw_dir, months)
    findings = _store_findings(
        warehouse, "raw_findings", missing_cells_by_source(raw), months
    )
    if missing_months := set(months) - set(run_months(findings)):
        raise MissingMonthError(raw_dir, missing_months)
    return raw


def load_bronze(
    warehouse: Warehouse,
    raw: DataFrame,
    bronze_dir: str,
    months: Sequence[date],
    as_of: datetime | None = None,
) -> None:
    """Load cleaned ``months`` into the bronze table and per-station directories, and write ``bronze_quality``.

    The table is written first so that downstream steps read its few large files instead of many small ones.
    """
    spark = warehouse.spark
    with use_small_shuffle_partitions(spark):
        warehouse.bronze.replace_partitions(
            clean_by_station(raw, as_of), months, shuffle=False
        )

    def check_quality() -> DataFrame:
        report = bronze.quality_report(
            warehouse.bronze.read(months), months, keys_first=True
        )
        return _store_findings(warehouse, "bronze_quality", report, months)

    folders = bronze.bronze_folders(spark, bronze_dir)
    _, quality_df = run_concurrently(
        spark, [lambda: folders.replace_from(warehouse.bronze, months), check_quality]
    )
    for row in quality_df.filter("status != 'passed'").collect():
        LOG.warning("Bronze quality: %s", row.asDict())


def raw_to_warehouse(
    warehouse: Warehouse,
    raw_dir: str,
    bronze_dir: str,
    months: Sequence[date],
    as_of: datetime | None = None,
    skip_bad_files: bool = False,
) -> dict[str, DataFrame]:
    """Process ``months`` from raw files through to the published models, and return the models keyed by name.

    Months already in the load log are skipped, and each step overwrites the output of any earlier attempt, so the
    job is safe to rerun after an interruption. Findings are written to ``raw_findings`` and ``bronze_quality``.
    """
    if months := get_pending_months(warehouse, months):
        LOG.info(
            "Validating and cleaning the run months %s of %s",
            ", ".join(map(str, months)),
            raw_dir,
        )
        raw = validated_raw(warehouse, raw_dir, months, skip_bad_files)
        load_bronze(warehouse, raw, bronze_dir, months, as_of)
        load_months(warehouse, warehouse.bronze.read(months), months)
    return models.publish(warehouse)


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Check the declared constraints, write the results to ``constraint_report``, and raise on error-level violations.

    The checks run against the published tables, so they detect dimensions that are stale relative to the fact table.
    """
    tables = {"staging": warehouse.staging.read(), "fact": warehouse.fact.read()}
    return check_models(
        tables
        | models.published_models(
            warehouse, models.build_key_only_fact(tables["fact"])
        ),
        warehouse,
    )


def _store_findings(
    warehouse: Warehouse, table_name: str, findings: DataFrame, months: Sequence[date]
) -> DataFrame:
    table = warehouse.dated_table(table_name, Layout(findings.schema))
    table.replace_partitions(findings, months, shuffle=False)
    return table.read(months)
