"""Queries that fit a model and return its predictions. Holdout error metrics are logged and stored."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning.climate_types import cluster_stations
from skyledger.learning.forecast import learn_forecast
from skyledger.learning.holdout import Holdout
from skyledger.learning.pressure import learn_pressure
from skyledger.learning.sensor_faults import score_reports
from skyledger.learning.visibility import learn_low_visibility
from skyledger.runtime import scratch_folder
from skyledger.sources.datasets import read_dataset


def learned_pressure_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sea-level pressure for the latest month's observations from their other readings."""
    return _predict(spark, data_dir, learn_pressure)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's temperature three hours ahead, for every hour of the latest month."""
    return _predict(spark, data_dir, learn_forecast)


def low_visibility_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of visibility under three miles for the latest month's observations."""
    return _predict(spark, data_dir, learn_low_visibility)


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into four climate types."""
    return cluster_stations(read_dataset(spark, data_dir, "silver_observations"))


def sensor_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bronze observation for stuck, drifting or inconsistent sensors."""
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    return score_reports(bronze, read_dataset(spark, data_dir, "silver_observations"))


def _predict(
    spark: SparkSession, data_dir: str, train_fn: Callable[[DataFrame], Holdout]
) -> DataFrame:
    holdout = train_fn(read_dataset(spark, data_dir, "bronze_observations"))
    holdout.report(scratch_folder(spark, train_fn.__name__))
    return holdout.predictions
