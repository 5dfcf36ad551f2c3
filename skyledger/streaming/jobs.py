"""Helpers for starting streaming queries that write to tables.

Every stream stores its ``table`` and ``checkpoint`` under ``output_dir``. Restarting on the same directory
neither loses nor duplicates input. Given a trigger interval in ``every``, such as ``"5 minutes"``, a stream
keeps running; otherwise it processes the available input and stops. No stream drops late data.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.runtime import (
    SHUFFLE_PARTITIONS_SETTING,
    job_settings,
    create_literal_df,
    write_and_reload,
)
from skyledger.sources.filesystem import RETIRED_DIR, FileSystem

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# State grows with the data, so keep it on disk instead of the heap and checkpoint only the changelog.
LARGE_STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drain(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def table_path(output_dir: str) -> str:
    """Return the path of a stream's output table."""
    return f"{output_dir}/table"


def start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start ``writer`` from its checkpoint. Explicit session settings take precedence over the job defaults."""
    # State partitions are never coalesced, so default to one per core.
    shuffle_settings = {
        SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)
    }
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with job_settings(spark, LARGE_STATE_SETTINGS | shuffle_settings):
        return writer.option("checkpointLocation", f"{output_dir}/checkpoint").start()


def append_to_table(
    df: DataFrame, partition_column: str, output_dir: str, every: str | None
) -> StreamJob:
    """Append a stream to a partitioned table. The file sink's metadata log gives readers exactly-once semantics."""
    spark = df.sparkSession
    path = table_path(output_dir)
    writer = (
        df.writeStream.format("parquet")
        .partitionBy(partition_column)
        .option("path", path)
    )
    query = start(spark, writer, output_dir, every)
    return StreamJob(
        query, lambda: spark.read.schema(df.schema).parquet(path).select(*df.columns)
    )


def snapshot_to_table(
    aggregated_df: DataFrame,
    output_dir: str,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Apply ``transform`` to a streaming aggregate and idempotently overwrite the table after each micro-batch.

    This suits aggregates with one row per station, most of which change in every batch anyway. Each snapshot is
    staged and then swapped in, so an interrupted write leaves the previous snapshot intact.
    """
    spark = aggregated_df.sparkSession
    path = table_path(output_dir)
    staging_path = f"{output_dir}/staged"
    filesystem = FileSystem(spark, path)

    def complete_pending_swap() -> None:
        if not filesystem.exists(path) and filesystem.exists(
            f"{staging_path}/_SUCCESS"
        ):
            filesystem.move(staging_path, path)

    def write_snapshot(batch_df: DataFrame, _batch_id: int) -> None:
        complete_pending_swap()
        write_and_reload(transform(batch_df), staging_path)
        filesystem.create_text(f"{staging_path}/_SUCCESS")
        filesystem.set_aside(path, f"{output_dir}/{RETIRED_DIR}/{uuid.uuid4().hex}")
        complete_pending_swap()

    def read_snapshot() -> DataFrame:
        complete_pending_swap()
        initial_df = transform(create_literal_df(spark, [], aggregated_df.schema))
        return (
            spark.read.schema(initial_df.schema).parquet(path)
            if filesystem.exists(path)
            else initial_df
        )

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        write_snapshot
    )
    return StreamJob(start(spark, writer, output_dir, every), read_snapshot)
