"""Queries for the dimensions and station reports derived from the fact table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import fill_values, models
from skyledger.schema import FACT_SCHEMA
from skyledger.sources.datasets import dataset_path, read_dataset
from skyledger.sources.warehouse import Warehouse


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-station mean of each measure, which the next load uses to impute nulls."""
    return _rebuild(spark, data_dir, fill_values.MEANS_TABLE, fill_values.station_means)


def dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the station dimension."""
    return _rebuild(spark, data_dir, "dim_station", models.station_dimension).orderBy(
        "station", "lat", "lon"
    )


def dim_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the weather-code dimension."""
    return _rebuild(
        spark, data_dir, "dim_weather_code", models.weather_code_dimension
    ).orderBy("weather_code")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the date dimension."""
    return _rebuild(spark, data_dir, "dim_date", models.date_dimension)


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind, dew point, temperature, visibility and gusts by station and coordinates."""
    return models.report(
        read_dataset(spark, data_dir, "silver_observations"), "station_summary"
    )


def sky_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by station and coverage of the lowest cloud layer, most frequent first."""
    return models.report(
        read_dataset(spark, data_dir, "silver_observations"), "sky_coverage_counts"
    )


def weather_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by station and present-weather code, most frequent first."""
    return models.report(
        read_dataset(spark, data_dir, "silver_observations"), "weather_code_counts"
    )


def wind_direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations by station and exact wind direction, most frequent first."""
    return models.report(
        read_dataset(spark, data_dir, "silver_observations"), "wind_direction_counts"
    )


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five tables and four views derived from the fact table to a new database, and count their rows."""
    warehouse = Warehouse.in_scratch(spark, named=True)
    warehouse.link_table(
        "fact", dataset_path(data_dir, "silver_observations"), FACT_SCHEMA.toDDL()
    )
    return models.model_inventory(models.publish(warehouse, warehouse.name("fact")))


def _rebuild(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    build_model: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    fact = read_dataset(spark, data_dir, "silver_observations")
    return Warehouse.in_scratch(spark).replace_table(table_name, build_model(fact))
