"""Queries that read a dataset as a stream, process all available data, and return the sink table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.settings import AS_OF
from skyledger.runtime import scratch_folder
from skyledger.sources.csv_files import EXTRA_COLUMNS_FIELD
from skyledger.sources.datasets import read_dataset, stream_dataset
from skyledger.streaming import layers, monitors


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files from the landing zone into the raw layer as they arrive."""
    files = stream_dataset(spark, data_dir, "landing_files")
    return (
        layers.ingest_files(files, scratch_folder(spark, "raw"))
        .drain()
        .drop(EXTRA_COLUMNS_FIELD)
    )


def stream_raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate raw reports as they arrive."""
    raw = stream_dataset(spark, data_dir, "raw_observations")
    return layers.clean_to_bronze(raw, scratch_folder(spark, "bronze"), AS_OF).drain()


def stream_silver_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform bronze reports into fact rows as they arrive, imputing missing measures."""
    bronze = stream_dataset(spark, data_dir, "bronze_observations")
    fact = read_dataset(spark, data_dir, "silver_observations")
    return layers.fill_to_fact(bronze, fact, scratch_folder(spark, "fact")).drain()


def stream_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions into a copy of the fact table as they arrive."""
    revisions = stream_dataset(spark, data_dir, "observation_revisions")
    fact = read_dataset(spark, data_dir, "silver_observations")
    return layers.merge_revisions(
        revisions, fact, scratch_folder(spark, "revised_fact")
    ).drain()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's failure rate over a one-hour sliding window."""
    responses = stream_dataset(spark, data_dir, "feed_responses")
    return (
        monitors.watch_feed(responses, scratch_folder(spark, "feed_health"))
        .drain()
        .drop("month")
    )


def stream_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running means per station over the fact table and all streamed reports."""
    bronze = stream_dataset(spark, data_dir, "bronze_observations")
    fact = read_dataset(spark, data_dir, "silver_observations")
    return monitors.track_means(
        bronze, fact, scratch_folder(spark, "station_means")
    ).drain()


def stream_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather by station and hour, including late-arriving reports."""
    bronze = stream_dataset(spark, data_dir, "bronze_observations")
    hourly_stats = monitors.track_hourly_weather(
        bronze, scratch_folder(spark, "hourly_weather")
    ).drain()
    return hourly_stats.select(
        "station",
        "hour_start",
        "reports",
        "avg_tmpf",
        "avg_sknt",
        *monitors.HOURLY_EXTREMES
    )


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest conditions for each station."""
    bronze = stream_dataset(spark, data_dir, "bronze_observations")
    return monitors.track_conditions(
        bronze, scratch_folder(spark, "conditions")
    ).drain()


def stream_low_visibility_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each airport's reports of visibility under three miles into episodes."""
    bronze = stream_dataset(spark, data_dir, "bronze_observations")
    return (
        monitors.track_low_visibility(bronze, scratch_folder(spark, "episodes"))
        .drain()
        .drop("end_month")
    )
