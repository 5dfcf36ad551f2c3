"""Queries that validate and profile the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.audits import profiles, raw_values
from skyledger.plans import raw_checks
from skyledger.queries.settings import AS_OF
from skyledger.runtime import scratch_folder
from skyledger.sources.datasets import read_dataset, run_months
from skyledger.sources.raw_files import scan_files


def raw_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw Parquet file's size, readability, row count, missing values and schema consistency."""
    return raw_checks.validate_files(read_dataset(spark, data_dir, "raw_files"))


def raw_fixed_schema_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid raw files with the fixed string schema and quarantine the invalid files."""
    return scan_files(
        read_dataset(spark, data_dir, "raw_files"), scratch_folder(spark, "set_aside")
    )


def file_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in every readable raw file."""
    return raw_checks.missing_cells_by_file(read_dataset(spark, data_dir, "raw_files"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's schema drift from the first file of the same network and month."""
    return raw_checks.schema_differences(read_dataset(spark, data_dir, "raw_files"))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that silently become null when cast, per month and column."""
    return raw_values.count_cast_failures(
        read_dataset(spark, data_dir, "raw_observations")
    )


def coded_report_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings that match the METAR report, conflict with it, or could be recovered from it."""
    return raw_values.compare_with_metar(
        read_dataset(spark, data_dir, "raw_observations")
    )


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows without a valid station or timestamp."""
    raw = read_dataset(spark, data_dir, "raw_observations")
    quarantined = raw_checks.quarantine_reports(
        raw, scratch_folder(spark, "quarantine"), run_months(raw), AS_OF
    )
    return quarantined.select(
        "run_month", "source_file", "station", "valid", "metar", "reason"
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column, per month and overall."""
    return profiles.profile_cardinality(
        read_dataset(spark, data_dir, "raw_observations")
    )
