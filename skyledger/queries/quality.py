"""Queries that run data quality checks and audit the loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.audits import load_effects
from skyledger.operators import checks
from skyledger.plans.declared_constraints import (
    check_models,
    build_staging_for_checks,
    not_negative,
    within_circle,
)
from skyledger.plans.models import derived_models, build_key_only_fact
from skyledger.queries.settings import AS_OF
from skyledger.schema import (
    FEED_TO_FACT_COLUMNS,
    FEED_COLUMNS,
    FEED_COVERAGE_COLUMNS,
    FEED_DIRECTION_COLUMNS,
    SKY_COVERAGE_CODES,
)
from skyledger.sources.datasets import read_dataset, run_months
from skyledger.sources.warehouse import Warehouse


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all declared constraints on staging, the fact table and its derived models."""
    bronze, fact = _bronze_and_fact(spark, data_dir)
    models = {
        "staging": build_staging_for_checks(bronze),
        "fact": fact,
        **derived_models(build_key_only_fact(fact)),
    }
    return check_models(models, Warehouse.in_scratch(spark))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (station, timestamp) keys in bronze and flag those with conflicting rows."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    return checks.find_duplicate_keys(bronze, ("station", "valid"), FEED_COLUMNS)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per bronze column and month, and the stations for which the column is always null."""
    return checks.profile_nulls(
        read_dataset(spark, data_dir, "bronze_observations"), FEED_COLUMNS
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid sky coverage codes in bronze, which the fact load would set to null."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    return checks.find_unaccepted_values(
        bronze, FEED_COVERAGE_COLUMNS, SKY_COVERAGE_CODES
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations and weather codes in bronze that are not yet in the fact table's dimensions."""
    bronze, fact = _bronze_and_fact(spark, data_dir)
    return checks.find_unmatched_values(
        bronze,
        fact,
        {name: FEED_TO_FACT_COLUMNS[name] for name in ("station", "wxcodes")},
    )


def check_direction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze rows with a wind direction below 0 or above 360."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    bound_checks = {"lower_bound": not_negative, "upper_bound": within_circle}
    rules = [
        checks.CellRule(name, rule, bound_checks[rule](F.col(name)))
        for name in FEED_DIRECTION_COLUMNS
        for rule in bound_checks
    ]
    return checks.find_rule_violations(
        bronze, rules, keep=("run_month", "station", "valid")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts from the raw layer through to the fact table."""
    return load_effects.reconcile_layers(
        read_dataset(spark, data_dir, "raw_observations"), AS_OF
    )


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's late-arriving rows dropped by the watermark, and report how late they are."""
    return load_effects.late_reports(*_bronze_and_fact(spark, data_dir))


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the next load would impute with station means or leave null."""
    return load_effects.preview_fills(*_bronze_and_fact(spark, data_dir))


def fill_method_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the per-station temperature error of mean imputation, forward fill and interpolation."""
    return load_effects.compare_fill_methods(*_bronze_and_fact(spark, data_dir))


def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each new month's readings from the station means used for imputation."""
    return load_effects.drift_from_means(*_bronze_and_fact(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stations listed in each month's catalogs with those that reported observations."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    catalogs = read_dataset(spark, data_dir, "station_catalogs")
    return load_effects.check_catalog_coverage(catalogs, bronze, run_months(bronze))


def _bronze_and_fact(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    return bronze, read_dataset(spark, data_dir, "silver_observations")
