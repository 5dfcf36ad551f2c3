"""Station queries: change history, time series and spatial neighbours."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.reports import histories, nearby, timelines
from skyledger.sources.datasets import read_dataset


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each station's name and location in each network's catalog."""
    return histories.listing_history(read_dataset(spark, data_dir, "station_catalogs"))


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each station's reported locations."""
    return histories.position_history(
        read_dataset(spark, data_dir, "silver_observations")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours between a station's consecutive reports."""
    return timelines.outages(read_dataset(spark, data_dir, "bronze_observations"))


def temperature_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing temperatures from the same station's previous and next readings."""
    return timelines.interpolate(read_dataset(spark, data_dir, "bronze_observations"))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than 25 degrees from the station's centred rolling median."""
    return timelines.spikes(read_dataset(spark, data_dir, "bronze_observations"))


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within 100 km."""
    return nearby.backup_candidates(
        read_dataset(spark, data_dir, "silver_observations")
    )


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by linking stations at most 30 km apart."""
    return nearby.backup_groups(read_dataset(spark, data_dir, "silver_observations"))


def propagated_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute mean sea-level pressure for stations that never reported it by propagating their neighbours' means."""
    return nearby.propagate_means(read_dataset(spark, data_dir, "silver_observations"))


def neighbour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing hourly temperatures from stations within 50 km."""
    return nearby.fill_from_neighbours(
        read_dataset(spark, data_dir, "bronze_observations")
    )
