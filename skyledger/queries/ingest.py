"""Ingestion queries, from station catalogs and feed responses to the raw layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.file_names import FILE_NAME_COLUMNS
from skyledger.plans import extract, landing, routing
from skyledger.runtime import scratch_folder
from skyledger.schema import RAW_COLUMNS
from skyledger.sources.catalogs import get_listed_stations, plan_requests
from skyledger.sources.datasets import read_dataset, run_months
from skyledger.sources.feed import RecordedFeed


def recorded_feed(
    spark: SparkSession, data_dir: str
) -> tuple[RecordedFeed, list[date]]:
    """Return the recorded feed in ``data_dir`` and the run months that have responses."""
    responses = read_dataset(spark, data_dir, "feed_responses")
    return RecordedFeed(
        read_dataset(spark, data_dir, "station_catalogs"), responses
    ), run_months(responses)


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station IDs and their positions in each network's catalog."""
    return get_listed_stations(read_dataset(spark, data_dir, "station_catalogs"))


def fetch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request manifest, with one request per listed station and month."""
    return plan_requests(read_dataset(spark, data_dir, "station_catalogs"))


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store all responses, and return the outcome of each request's latest attempt."""
    feed, months = recorded_feed(spark, data_dir)
    responses = extract.fetch_responses(
        spark, feed, months, scratch_folder(spark, "answers")
    )
    return extract.latest_outcomes(responses)


def payload_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed response as valid CSV or report why it is invalid."""
    return extract.classify_responses(read_dataset(spark, data_dir, "feed_responses"))


def ingest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine requests that never received a valid response."""
    feed, months = recorded_feed(spark, data_dir)
    requests = extract.planned_requests(feed, months)
    validated_attempts = extract.validate_attempts(feed.attempts(requests))
    return extract.quarantine_failures(
        requests, validated_attempts, months, scratch_folder(spark, "failures")
    )


def monthly_extract_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full extract, from catalogs through landed CSV files, and return the resulting raw layer."""
    feed, months = recorded_feed(spark, data_dir)
    raw, _ = extract.extract_to_raw(
        spark, feed, months, scratch_folder(spark, "extract")
    )
    return raw.select("network", "run_month", "file_station", *RAW_COLUMNS)


def csv_to_raw_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert landed CSV files to Parquet, partitioned by the year, month and station in their file names."""
    files = read_dataset(spark, data_dir, "landing_files")
    raw, _ = landing.convert_files(
        files, scratch_folder(spark, "converted"), run_months(files)
    )
    return raw.select("path", *FILE_NAME_COLUMNS, *RAW_COLUMNS)


def csv_month_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each month's small CSV files into a few Parquet files."""
    files = read_dataset(spark, data_dir, "landing_files")
    return landing.compact_files(files, scratch_folder(spark, "compacted")).select(
        "run_month", *RAW_COLUMNS
    )


def raw_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files into a raw table, evolving its schema for new header names, and profile every column."""
    files = read_dataset(spark, data_dir, "landing_files")
    return landing.column_inventory(
        landing.load_with_schema_evolution(
            files, scratch_folder(spark, "evolving"), run_months(files)
        )
    )


def csv_chunk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw observations as chunked CSV per station and month, and summarize the exported files."""
    raw = read_dataset(spark, data_dir, "raw_observations")
    return landing.export_inventory(
        landing.export_csv(raw, scratch_folder(spark, "export"), run_months(raw))
    )


def filename_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each raw file to the directory derived from its name, and return the target paths."""
    return routing.route_files(
        read_dataset(spark, data_dir, "raw_files"), scratch_folder(spark, "routed")
    )
