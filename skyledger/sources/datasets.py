"""Input datasets for the built-in queries, each stored as ``<name>.parquet`` in one folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from skyledger.schema import (
    BRONZE_SCHEMA,
    FACT_SCHEMA,
    RAW_COLUMNS,
    RUN_MONTH_FIELD,
    string_fields,
)

# Approximate input size of each micro-batch when a stream processes a backlog. A batch has at least one file.
MAX_BATCH_BYTES = 16 * 1024**3

HTTP_RESPONSE_FIELDS = [StructField("status", IntegerType()), *string_fields("body")]
REVISION_ORDER_FIELDS = [
    StructField("batch_no", IntegerType()),
    StructField("revision_id", LongType()),
]

DATASET_SCHEMAS = {
    "station_catalogs": StructType(
        [*string_fields("network"), RUN_MONTH_FIELD, *HTTP_RESPONSE_FIELDS]
    ),
    "feed_responses": StructType(
        [
            StructField("response_id", LongType()),
            *string_fields("network", "station"),
            RUN_MONTH_FIELD,
            StructField("fetched_at", TimestampType()),
            *HTTP_RESPONSE_FIELDS,
        ]
    ),
    "landing_files": StructType(
        [*string_fields("path", "network"), RUN_MONTH_FIELD, *string_fields("content")]
    ),
    "raw_files": StructType(
        [
            *string_fields("path", "network"),
            RUN_MONTH_FIELD,
            StructField("content", BinaryType()),
        ]
    ),
    "raw_observations": StructType(
        [*string_fields(*RAW_COLUMNS, "source_file"), RUN_MONTH_FIELD]
    ),
    "bronze_observations": BRONZE_SCHEMA,
    "silver_observations": FACT_SCHEMA,
    "observation_revisions": StructType([*FACT_SCHEMA, *REVISION_ORDER_FIELDS]),
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return a dataset's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a streaming file source."""
    # The streaming file source rejects a single-file path, but accepts a glob that matches a file or a folder.
    pattern = dataset_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(DATASET_SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(pattern)
    )


def run_months(rows: DataFrame) -> list[date]:
    """Return the distinct run months in ``rows``, oldest first."""
    return sorted(
        row.run_month for row in rows.select("run_month").distinct().collect()
    )
