"""Queries that aggregate weather observations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.audits import profiles
from skyledger.queries.settings import AS_OF
from skyledger.reports import climate, wind
from skyledger.sources.datasets import read_dataset


def daily_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by station and calendar day, including days without reports."""
    return climate.daily_weather(read_dataset(spark, data_dir, "silver_observations"))


def weekly_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table by station and week, with station and week subtotals and a grand total."""
    return climate.weekly_rollup(read_dataset(spark, data_dir, "silver_observations"))


def weather_phenomena_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and distinct days by station and individual weather code."""
    return climate.phenomena_counts(
        read_dataset(spark, data_dir, "silver_observations")
    )


def daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precipitation per station, with counts of wet hours and trace hours."""
    return climate.precipitation_by_day(
        read_dataset(spark, data_dir, "raw_observations"), AS_OF
    )


def flight_category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours in each flight category per airport."""
    return climate.hours_by_flight_category(
        read_dataset(spark, data_dir, "bronze_observations")
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind frequency distribution by compass sector and speed band."""
    return wind.wind_roses(read_dataset(spark, data_dir, "bronze_observations"))


def vector_mean_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's vector mean wind direction and steadiness."""
    return wind.prevailing_winds(read_dataset(spark, data_dir, "bronze_observations"))


def peak_wind_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five strongest peak winds with their timestamps."""
    return wind.get_top_peak_winds(read_dataset(spark, data_dir, "raw_observations"))


def clipped_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped station means, which are robust to sensor spikes."""
    return profiles.clipped_means(read_dataset(spark, data_dir, "bronze_observations"))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and lower and upper quantiles of the main measures per station."""
    return profiles.station_quantiles(
        read_dataset(spark, data_dir, "bronze_observations")
    )


def approx_frequent_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent present-weather strings in each month, with approximate counts."""
    return profiles.find_frequent_values(
        read_dataset(spark, data_dir, "bronze_observations")
    )
