"""Audit queries for input data quality issues that the declared constraints do not cover."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.audits import deliveries, plausibility
from skyledger.sources.datasets import read_dataset


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are physically impossible or inconsistent with other readings in the same report."""
    return plausibility.impossible_readings(
        read_dataset(spark, data_dir, "bronze_observations")
    )


def stuck_thermometers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station's temperature stayed constant for at least six reported hours."""
    return plausibility.stuck_periods(
        read_dataset(spark, data_dir, "bronze_observations")
    )


def catalog_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between reported and catalog station positions for each month."""
    catalogs = read_dataset(spark, data_dir, "station_catalogs")
    return plausibility.find_position_mismatches(
        catalogs, read_dataset(spark, data_dir, "bronze_observations")
    )


def copied_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate landing files and count the duplicate rows each would add."""
    return deliveries.find_duplicate_files(
        read_dataset(spark, data_dir, "landing_files")
    )


def resent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates that monthly deduplication misses because they were redelivered in a later run month."""
    return deliveries.count_cross_month_duplicates(
        read_dataset(spark, data_dir, "raw_observations")
    )


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station's data freshness as ``fresh``, ``late`` or ``silent``."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    return deliveries.freshness(
        bronze, read_dataset(spark, data_dir, "silver_observations")
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact table values that each pending revision batch would change, set to null or populate."""
    revisions = read_dataset(spark, data_dir, "observation_revisions")
    return deliveries.preview_revision_changes(
        revisions, read_dataset(spark, data_dir, "silver_observations")
    )
