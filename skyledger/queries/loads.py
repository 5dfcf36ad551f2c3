"""Queries that load the staging and fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.imputation import impute_measure
from skyledger.operators.keys import with_observation_keys
from skyledger.plans import backfill, loads, monthly, onboarding
from skyledger.queries.settings import AS_OF
from skyledger.runtime import run_concurrently, materialize, scratch_folder
from skyledger.sources.datasets import dataset_path, read_dataset, run_months
from skyledger.sources.raw_files import extract_source_network
from skyledger.sources.warehouse import Warehouse


def warehouse_with_fact(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with a copy of the fact table in ``data_dir``."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.fact.replace_all(read_dataset(spark, data_dir, "silver_observations"))
    return warehouse


def observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a unique, deterministic surrogate key to every bronze row."""
    return with_observation_keys(read_dataset(spark, data_dir, "bronze_observations"))


def impute_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's temperature, imputing nulls with the station mean from the fact table."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    return impute_measure(
        bronze, read_dataset(spark, data_dir, "silver_observations"), "tmpf"
    )


def staging_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load bronze into an empty staging table, one run month at a time."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    warehouse = Warehouse.in_scratch(spark)
    for month in run_months(bronze):
        loads.load_staging(warehouse, bronze.filter(F.col("run_month") == month))
    return warehouse.staging.read()


def trial_staging_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging with the trial row limit, to test the models cheaply before a full run."""
    warehouse = Warehouse.in_scratch(spark)
    loads.load_staging(
        warehouse,
        read_dataset(spark, data_dir, "bronze_observations"),
        loads.TRIAL_ROW_LIMIT,
    )
    return warehouse.trial_staging.read()


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized and imputed rows that one incremental load appends to a copy of the fact table."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    return loads.load_fact(warehouse_with_fact(spark, data_dir), bronze)


def silver_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all bronze rows."""
    warehouse = Warehouse.in_scratch(spark)
    loads.rebuild_fact(warehouse, read_dataset(spark, data_dir, "bronze_observations"))
    return warehouse.fact.read()


def silver_lookback_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into a copy of the fact table with a 14-day lookback, and count the changed rows."""
    warehouse = warehouse_with_fact(spark, data_dir)
    incoming = loads.merge_lookback(
        warehouse, read_dataset(spark, data_dir, "bronze_observations")
    )
    fact_before = read_dataset(spark, data_dir, "silver_observations")
    return loads.lookback_report(fact_before, incoming, warehouse.fact.read())


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all revision batches into a copy of the fact table and return the result."""
    fact = warehouse_with_fact(spark, data_dir).fact
    loads.apply_revisions(fact, read_dataset(spark, data_dir, "observation_revisions"))
    return fact.read()


def clustered_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by month and clustered by station, and count files per station and month."""
    return loads.layout_report(warehouse_with_fact(spark, data_dir).fact)


def backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty fact table with all bronze months in order and return the result."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    warehouse = Warehouse.in_scratch(spark)
    backfill.backfill(warehouse, bronze)
    return warehouse.fact.read()


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the fact table, stop after staging the last month, then resume and return the load log."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    fact = read_dataset(spark, data_dir, "silver_observations")
    warehouse = Warehouse.in_scratch(spark)
    run_concurrently(
        spark,
        [lambda: warehouse.staging.append(fact), lambda: warehouse.fact.append(fact)],
    )
    months = run_months(bronze)
    for month in months:
        month_load = backfill.MonthLoad(warehouse, bronze, month)
        if month == months[-1]:
            month_load.stage()
        else:
            month_load.run()

    reopened_warehouse = Warehouse(spark, warehouse.location)
    backfill.backfill(reopened_warehouse, bronze)
    return backfill.load_log(reopened_warehouse).read()


def monthly_raw_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw months through bronze, staging and the fact table, and return the published station summary."""
    warehouse = Warehouse.in_scratch(spark, named=True)
    months = run_months(read_dataset(spark, data_dir, "raw_observations"))
    raw_dir = dataset_path(data_dir, "raw_observations")
    bronze_dir = scratch_folder(spark, "bronze")
    return monthly.raw_to_warehouse(warehouse, raw_dir, bronze_dir, months, AS_OF)[
        "station_summary"
    ]


def network_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all but the last network, then backfill that network and report row growth per station and month."""
    raw = read_dataset(spark, data_dir, "raw_observations")
    warehouse = Warehouse.in_scratch(spark, named=True)
    raw_dir = dataset_path(data_dir, "raw_observations")
    bronze_dir = scratch_folder(spark, "bronze")
    networks = sorted(
        name
        for (name,) in raw.select(extract_source_network(spark, raw_dir))
        .dropna()
        .distinct()
        .collect()
    )
    months = run_months(raw)
    onboarding.onboard_networks(
        warehouse, raw_dir, bronze_dir, networks[:-1], months, AS_OF
    )
    counts_before = materialize(
        warehouse.fact.read().groupBy("station", "partition_date").count()
    )
    onboarding.onboard_networks(
        warehouse, raw_dir, bronze_dir, networks[-1:], months, AS_OF
    )
    return onboarding.growth_report(counts_before, warehouse.fact.read())
