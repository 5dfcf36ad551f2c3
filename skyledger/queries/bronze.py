"""Queries that build, load and validate the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import bronze, monthly
from skyledger.queries.ingest import recorded_feed
from skyledger.queries.settings import AS_OF
from skyledger.runtime import scratch_folder
from skyledger.schema import BRONZE_SCHEMA
from skyledger.sources.datasets import dataset_path, read_dataset, run_months
from skyledger.sources.warehouse import Warehouse


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate every month of raw reports, and write them to per-station bronze directories."""
    months = run_months(read_dataset(spark, data_dir, "raw_observations"))
    bronze_dir = scratch_folder(spark, "bronze")
    bronze.clean_months(
        spark, dataset_path(data_dir, "raw_observations"), bronze_dir, months, AS_OF
    )
    return bronze.bronze_folders(spark, bronze_dir).read()


def peak_time_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw months, then backfill peak wind timestamps into the bronze directories."""
    months = run_months(read_dataset(spark, data_dir, "raw_observations"))
    raw_dir = dataset_path(data_dir, "raw_observations")
    bronze_dir = scratch_folder(spark, "bronze")
    bronze.clean_months(spark, raw_dir, bronze_dir, months, AS_OF)
    bronze.add_peak_times(spark, raw_dir, bronze_dir, months, AS_OF)
    return bronze.bronze_folders(spark, bronze_dir, peak_times=True).read()


def monthly_feed_to_bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recorded feed responses into a new bronze table via CSV, raw Parquet and the bronze directories."""
    feed, months = recorded_feed(spark, data_dir)
    table_name = Warehouse.in_scratch(spark, named=True).name("bronze")
    monthly.feed_to_bronze_table(
        spark, feed, months, scratch_folder(spark, "layers"), table_name, as_of=AS_OF
    )
    return spark.table(table_name).select(*BRONZE_SCHEMA.names)


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, duplicates, null keys and column type mismatches for each bronze month."""
    report = bronze.quality_report(
        spark.read.parquet(dataset_path(data_dir, "bronze_observations"))
    )
    return report.drop("schema_details", "status")


def bronze_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each month's per-station directories to a new table, repeating the latest month to simulate a rerun."""
    folders = bronze.bronze_folders(spark, scratch_folder(spark, "bronze"))
    folders.replace_all(read_dataset(spark, data_dir, "bronze_observations"))
    table_name = Warehouse.in_scratch(spark, named=True).name("bronze")
    months = folders.partitions()
    bronze.append_months(spark, folders.path, table_name, months)
    bronze.append_months(spark, folders.path, table_name, months[-1:])
    return bronze.station_inventory(spark.table(table_name))


def bronze_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the latest month partition in a copy of the bronze table."""
    table = Warehouse.in_scratch(spark).bronze
    table.append(read_dataset(spark, data_dir, "bronze_observations"), shuffle=False)
    for latest_month in table.partitions()[-1:]:
        bronze.reload_month(table, latest_month)
    return table.read()
