"""Registry of named streams, each of which watches a directory for new files.

Streams can be chained through their ``table`` output: ``raw`` feeds ``bronze``, which feeds ``fact``.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.runtime import SHUFFLE_PARTITIONS_SETTING, overridden
from skyledger.sources.datasets import DATASET_SCHEMAS, MAX_BATCH_BYTES
from skyledger.sources.file_trees import stream_text_files
from skyledger.streaming import layers, monitors
from skyledger.streaming.jobs import StreamJob


class StreamSpec(NamedTuple):
    """A stream's start function, the dataset that defines its input schema, and whether it needs the fact table."""

    start: Callable[..., StreamJob]
    dataset: str
    needs_fact: bool = False


STREAMS = {
    "raw": StreamSpec(layers.ingest_files, "landing_files"),
    "bronze": StreamSpec(layers.clean_to_bronze, "raw_observations"),
    "fact": StreamSpec(layers.fill_to_fact, "bronze_observations", needs_fact=True),
    "revisions": StreamSpec(
        layers.merge_revisions, "observation_revisions", needs_fact=True
    ),
    "feed-health": StreamSpec(monitors.watch_feed, "feed_responses"),
    "conditions": StreamSpec(monitors.track_conditions, "bronze_observations"),
    "means": StreamSpec(monitors.track_means, "bronze_observations", needs_fact=True),
    "hourly-weather": StreamSpec(monitors.track_hourly_weather, "bronze_observations"),
    "low-visibility": StreamSpec(monitors.track_low_visibility, "bronze_observations"),
}


def stream_folder(
    spark: SparkSession, folder: str, dataset: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read ``folder`` as a stream with the schema of ``dataset``: CSV for landing files, Parquet otherwise."""
    if dataset == "landing_files":
        return stream_text_files(spark, folder, batch_bytes)
    # Spark puts partition columns last. Declaring run_month last gives the same order before any file arrives.
    fields = sorted(
        DATASET_SCHEMAS[dataset], key=lambda field: field.name == "run_month"
    )
    return (
        spark.readStream.schema(StructType(fields))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def start_folder_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    fact: DataFrame | None = None,
    every: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
    partitions: int | None = None,
) -> StreamJob:
    """Start one of the :data:`STREAMS` on ``input_dir``, limiting each micro-batch to roughly ``batch_bytes``.

    ``partitions`` sets the number of shuffle partitions. A stateful stream keeps the value from its first run.
    """
    spec = STREAMS[name]
    if spec.needs_fact and fact is None:
        raise ValueError(f"The stream {name} starts from a stored fact")
    source_df = stream_folder(spark, input_dir, spec.dataset, batch_bytes)
    inputs = (source_df, fact) if spec.needs_fact else (source_df,)
    with overridden(
        spark, {SHUFFLE_PARTITIONS_SETTING: str(partitions)} if partitions else {}
    ):
        return spec.start(*inputs, output_dir, every=every)
