"""Skew-resistant joins, ranking and row numbering for data with hot keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyledger.runtime import materialize, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_CELL = 16

# A group is split across tasks if it exceeds both this row count and this fraction of the average rows per task.
MAX_GROUP_ROWS = 250_000
MAX_SHARE_OF_TASK = 0.5
SAMPLED_ROWS_PER_FULL_GROUP = 100


def save_and_check_size(
    rows: DataFrame, save: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, bool]:
    """Return the materialized ``rows`` and whether their size, measured in the same pass, allows a broadcast."""
    size_observation = Observation()
    materialized_df = save(
        rows.observe(
            size_observation, F.sum(F.expr(_row_bytes(rows.schema))).alias("bytes")
        )
    )
    return materialized_df, (size_observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES


def materialize_lookup(
    rows: DataFrame, save: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Materialize the smaller side of a join, measure it in the same pass, and add a broadcast hint if it fits.

    Broadcasting avoids shuffling the larger side. Above the threshold both sides are shuffled for a sort-merge
    join, and adaptive query execution (AQE) splits the skewed partitions.
    """
    materialized_df, can_broadcast = save_and_check_size(rows, save)
    return (
        F.broadcast(materialized_df) if can_broadcast else materialized_df.hint("merge")
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add the same join hint as :func:`materialize_lookup` to a DataFrame that is already materialized."""
    size_bytes = materialized_df.agg(
        F.sum(F.expr(_row_bytes(materialized_df.schema)))
    ).first()[0]
    return (
        F.broadcast(materialized_df)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else materialized_df.hint("merge")
    )


def allow_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Add a rebalance hint so that AQE can split skewed partitions in a join with ``aggregated_df``.

    AQE only does this if both sides read directly from a shuffle, not if one reuses its aggregation's partitioning.
    """
    return aggregated_df.hint("rebalance")


def spread(rows: DataFrame) -> DataFrame:
    """Repartition inputs with fewer partitions than cores so expensive work uses every core. Others are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if rows.rdd.getNumPartitions() < num_cores else rows
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in the column ``name``.

    Spark applies the window group limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1, "place_in_group").drop("place_in_group")


def count_row_occurrences(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct row with its ``count``. Intended for materialized input with few duplicate ``keys``.

    A row with a unique key cannot be a duplicate, so only the other rows are shuffled and compared on all columns.
    """
    key_hash = F.xxhash64(*keys)
    duplicate_hashes_df = materialize_lookup(
        rows.groupBy(key_hash.alias("shared_digest"))
        .count()
        .filter("count > 1")
        .drop("count")
    )
    join_condition = key_hash == F.col("shared_digest")
    candidate_counts_df = (
        rows.join(duplicate_hashes_df, join_condition, "left_semi")
        .groupBy(*rows.columns)
        .count()
    )
    return candidate_counts_df.union(
        rows.join(duplicate_hashes_df, join_condition, "left_anti").withColumn(
            "count", F.lit(1)
        )
    )


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into groups that fit in one task and skewed groups (``None`` if there are none).

    Sampling the keys only affects which output a group is routed to. Every row appears in exactly one output.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_FULL_GROUP / MAX_GROUP_ROWS)
    sample_counts_df = (
        rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    )
    sample_size, max_group_size = (
        size or 0
        for size in sample_counts_df.agg(F.sum("count"), F.max("count")).first()
    )
    skew_threshold = max(
        MAX_GROUP_ROWS * fraction,
        MAX_SHARE_OF_TASK * sample_size / get_shuffle_partitions(rows.sparkSession),
    )
    if max_group_size <= skew_threshold:
        return rows, None
    skewed_keys_df = sample_counts_df.filter(F.col("count") > skew_threshold)
    skewed_keys_df = materialize_lookup(
        skewed_keys_df.select(*(F.col(key).alias(f"crowded_{key}") for key in keys))
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"crowded_{key}")) for key in keys]
    return rows.join(skewed_keys_df, join_condition, "left_anti"), rows.join(
        skewed_keys_df, join_condition, "left_semi"
    )


def number_skewed_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Compute ``row_number`` within ``keys`` for groups of any size. If ``order`` is empty, the input is not shuffled.

    Each task numbers a group's rows within its partition, then adds the group's row count from earlier partitions.
    """
    columns = rows.columns
    if order:
        # Salt with the source partition ID, which splits even identical rows and is stable across task retries.
        # Pin the partition count: identical rows compress so well that AQE would coalesce the partitions again.
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        rows = rows.withColumn("origin", F.spark_partition_id()).repartitionByRange(
            num_partitions, *keys, *order, "origin"
        )
    # Row positions are nondeterministic, so materialize them before using them twice.
    position_cols = {
        "slice": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        rows.sortWithinPartitions(*keys, *order).withColumns(position_cols)
    )
    indexed_df = indexed_df.withColumn("group", F.struct(*keys))

    partition_stats_df = indexed_df.groupBy("group", "slice").agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy("group").orderBy("slice"))
    offsets_df = materialize_lookup(
        partition_stats_df.select(
            "group", "slice", (cumulative_count - F.col("last")).alias("shift")
        )
    )
    return indexed_df.join(offsets_df, ["group", "slice"]).select(
        *columns, (F.col("position") + F.col("shift")).alias(name)
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    clustered: bool = False,
) -> DataFrame:
    """Add a 1-based row number per group as the column ``name``, ascending by ``order`` with nulls first.

    If ``clustered`` is set, the shuffle uses range partitioning, so the result can be written without another one.
    """
    non_skewed_df, skewed_df = split_skewed_groups(rows, keys)
    if clustered:
        non_skewed_df = non_skewed_df.repartitionByRange(*keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    numbered_df = non_skewed_df.withColumn(
        name, F.row_number().over(window).cast("long")
    )
    return (
        numbered_df
        if skewed_df is None
        else numbered_df.union(number_skewed_rows(skewed_df, keys, order, name))
    )


def _row_bytes(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression for an upper bound on a row's size in bytes.

    Supports numeric, datetime, string and binary types, as well as structs and arrays of these.
    """
    return " + ".join(
        _value_bytes(field.dataType, f"{prefix}`{field.name}`") for field in schema
    )


def _value_bytes(kind: DataType, value: str) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"{BYTES_PER_CELL}L + ifnull(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return f"{BYTES_PER_CELL}L + {_row_bytes(kind, f'{value}.')}"
    if isinstance(kind, ArrayType):
        element_bytes_sql = f"aggregate({value}, 0L, (total, item) -> total + {_value_bytes(kind.elementType, 'item')})"
        return f"{BYTES_PER_CELL}L + ifnull({element_bytes_sql}, 0)"
    return f"{BYTES_PER_CELL}L"
