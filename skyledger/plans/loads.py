"""Staging and fact table loads: incremental, lookback, full refresh, and revision upserts.

An incremental load only reads reports after the table's watermark, its latest observation time across all
stations. This makes reruns idempotent but misses late-arriving reports; a lookback or full refresh recovers them.
A load with a ``row_cap`` is a trial run. It overwrites a trial table and leaves the production tables and their
watermarks unchanged.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    from_micros,
    timestamp_lit,
    truncate_to_month,
    utc_month,
)
from skyledger.operators.imputation import (
    impute_with_means,
    drop_null_keys,
    normalize_readings,
)
from skyledger.operators.keys import to_staging, with_fact_names
from skyledger.operators.skew import first_per_group, materialize_lookup
from skyledger.plans.fill_values import (
    current_means,
    refresh_means,
    station_means,
    store_means,
)
from skyledger.runtime import run_concurrently, use_small_input_splits, materialize
from skyledger.schema import FEED_READING_COLUMNS
from skyledger.sources.dated_table import DatedTable
from skyledger.sources.warehouse import Warehouse

# Default watermark for a table that exists but has no non-null timestamps.
MIN_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)
TRIAL_ROW_LIMIT = 100
LOOKBACK = timedelta(days=14)
REPORT_KEY_COLUMNS = ["station", "observation_time"]


def latest_time(df: DataFrame, time_col: str = "observation_time") -> datetime | None:
    """Return the latest timestamp in ``df``. Filtering on it as a literal prunes scans, unlike a subquery."""
    return from_micros(df.agg(F.unix_micros(F.max(time_col))).first()[0])


def high_water_mark(table: DatedTable) -> datetime | None:
    """Return the table's latest timestamp, scanning only its newest month, or None before the first load."""
    if not table.exists():
        return None
    max_times = (
        latest_time(table.read([month]))
        for month in reversed(table.partitions(since=date.min))
    )
    return next(filter(None, max_times), MIN_WATERMARK)


def filter_after_watermark(
    df: DataFrame, time_col: str, watermark: datetime | None, bulk: bool = False
) -> DataFrame:
    """Return rows strictly after ``watermark``. If it is None, return all rows, including those with null timestamps.

    Use ``bulk`` for a series of loads that each read much of ``df``. It gives up data skipping so that the scans can
    reuse generated code: Spark inlines a timestamp literal into that code, but passes an array by reference.
    """
    if watermark is None:
        return df
    return df.filter(
        F.array(time_col) > F.array(timestamp_lit(watermark))
        if bulk
        else F.col(time_col) > timestamp_lit(watermark)
    )


def read_after_watermark(
    table: DatedTable, watermark: datetime | None, bulk: bool = False
) -> DataFrame:
    """Read the table's rows after ``watermark`` without listing earlier month partitions."""
    return filter_after_watermark(
        table.read(table.partitions(since=watermark and truncate_to_month(watermark))),
        "observation_time",
        watermark,
        bulk,
    )


def stage_after_watermark(
    warehouse: Warehouse,
    bronze: DataFrame,
    watermark: datetime | None,
    label: str | None = None,
    id_salt: str = "",
    bulk: bool = False,
) -> None:
    """Merge bronze rows after ``watermark`` into staging, using ``label`` as an optional idempotency key.

    ``id_salt`` makes the observation IDs differ from those of the same reports in an unsalted load. For ``bulk``, see
    :func:`filter_after_watermark`.
    """
    with use_small_input_splits(warehouse.spark):
        staged = to_staging(
            filter_after_watermark(bronze, "valid", watermark, bulk), clustered=True
        )
        if id_salt:
            staged = staged.withColumn(
                "observation_id", F.md5(F.concat("observation_id", F.lit(id_salt)))
            )
        _merge_increment(warehouse.staging, staged, label)


def impute_and_merge_fact(
    warehouse: Warehouse, staged: DataFrame, means: DataFrame, label: str | None = None
) -> None:
    """Normalize staged rows, impute missing values from ``means``, and merge the result into the fact table.

    ``staged`` should only contain rows after the fact table's watermark. ``label`` is an optional idempotency key.
    """
    _merge_increment(
        warehouse.fact, impute_with_means(normalize_readings(staged), means), label
    )


def load_staging(
    warehouse: Warehouse, bronze: DataFrame, row_cap: int | None = None
) -> None:
    """Load bronze rows into staging: all rows on the first load, then only those after the watermark.

    With ``row_cap``, overwrite ``trial_staging`` with that many of the oldest new rows instead, to test models cheaply.
    """
    watermark = high_water_mark(warehouse.staging)
    if row_cap is None:
        stage_after_watermark(warehouse, bronze, watermark)
    else:
        sorted_df = filter_after_watermark(bronze, "valid", watermark).orderBy(
            F.asc_nulls_last("valid"), "station", *FEED_READING_COLUMNS
        )
        warehouse.trial_staging.replace_all(
            to_staging(sorted_df.limit(row_cap)), shuffle=False
        )


def load_fact(
    warehouse: Warehouse, bronze: DataFrame | None = None, row_cap: int | None = None
) -> DataFrame:
    """Append reports after the fact table's watermark, imputed with the pre-load means, and return the new rows.

    Reads from staging, or directly from ``bronze`` if provided. Existing rows are never modified.
    With ``row_cap``, overwrite ``trial_fact`` with that many of the oldest new rows instead, also reading from
    ``trial_staging``.
    """
    watermark, means = _get_watermark_and_means(
        warehouse, refresh_means if row_cap is None else current_means
    )
    if bronze is not None:
        staged = to_staging(
            filter_after_watermark(drop_null_keys(bronze), "valid", watermark),
            clustered=True,
        )
    elif row_cap is None:
        staged = read_after_watermark(warehouse.staging, watermark)
    else:
        trial_staged = read_after_watermark(
            warehouse.trial_staging, high_water_mark(warehouse.staging)
        )
        staged = read_after_watermark(warehouse.staging, watermark).union(
            filter_after_watermark(trial_staged, "observation_time", watermark)
        )

    if row_cap is None:
        impute_and_merge_fact(warehouse, staged, means)
        return read_after_watermark(warehouse.fact, watermark)
    oldest_df = (
        normalize_readings(staged)
        .orderBy("observation_time", "observation_id")
        .limit(row_cap)
    )
    warehouse.trial_fact.replace_all(impute_with_means(oldest_df, means), shuffle=False)
    return warehouse.trial_fact.read()


def rebuild_fact(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Recompute the means from all of ``bronze`` and rebuild the fact table with them, including late reports."""
    reports = drop_null_keys(bronze)
    means = store_means(
        warehouse, station_means(normalize_readings(with_fact_names(reports)))
    )
    imputed_df = impute_with_means(
        normalize_readings(to_staging(reports, clustered=True)), means
    )
    warehouse.fact.replace_all(imputed_df, shuffle=False)


def merge_lookback(
    warehouse: Warehouse, bronze: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Upsert reports after the fact table's watermark minus ``lookback``, and return the selected bronze rows.

    They replace all existing rows with the same station and time, so corrections take precedence and IDs stay unique.
    Reports whose station or time was changed by a revision keep their revised values.
    """
    watermark, means = _get_watermark_and_means(warehouse, refresh_means)
    start = (watermark or MIN_WATERMARK) - lookback
    incoming_df = filter_after_watermark(drop_null_keys(bronze), "valid", start)
    imputed_df = impute_with_means(
        normalize_readings(to_staging(incoming_df, clustered=True)), means
    )
    fact = warehouse.fact
    fact.merge(
        _exclude_moved_rows(fact, imputed_df),
        REPORT_KEY_COLUMNS,
        fact.partitions(since=truncate_to_month(start)),
        shuffle=False,
    )
    return incoming_df


def lookback_report(
    before: DataFrame, incoming: DataFrame, after: DataFrame
) -> DataFrame:
    """Count the rows a lookback kept, removed and inserted per station and month, using before and after snapshots."""

    def tag_rows(df: DataFrame, role: str) -> DataFrame:
        month = utc_month("observation_time").alias("month")
        return df.select("station", month, "air_temperature", F.lit(role).alias("role"))

    tagged_df = (
        tag_rows(before, "before")
        .union(tag_rows(with_fact_names(incoming), "new"))
        .union(tag_rows(after, "after"))
    )
    before_count, inserted_count, after_count = (
        F.count_if(F.col("role") == role) for role in ("before", "new", "after")
    )
    return tagged_df.groupBy("station", "month").agg(
        (after_count - inserted_count).alias("kept_rows"),
        (before_count - (after_count - inserted_count)).alias("removed_rows"),
        inserted_count.alias("inserted_rows"),
        F.avg(F.when(F.col("role") == "after", F.col("air_temperature"))).alias(
            "avg_air_temperature"
        ),
    )


def apply_revisions(fact: DatedTable, revisions: DataFrame) -> None:
    """Upsert revisions into the fact table in ``batch_no`` order, without transforming them.

    Each batch is deduplicated to the highest ``revision_id`` per observation.
    """
    for (batch_no,) in sorted(revisions.select("batch_no").distinct().collect()):
        batch = revisions.filter(F.col("batch_no") == batch_no)
        latest_revisions = first_per_group(
            batch, ["observation_id"], [F.desc("revision_id")]
        )
        fact.merge(latest_revisions, ["observation_id"])


def layout_report(fact: DatedTable) -> DataFrame:
    """Return the fact table's row count, time range and file count per month partition and station."""
    df = fact.read().withColumn("file", F.input_file_name())
    return df.groupBy("partition_date", "station").agg(
        F.count("*").alias("row_count"),
        F.min("observation_time").alias("first_time"),
        F.max("observation_time").alias("last_time"),
        F.count_distinct("file").alias("files"),
    )


def _get_watermark_and_means(
    warehouse: Warehouse, get_means: Callable[[Warehouse], DataFrame]
) -> list:
    # List partitions first to complete any interrupted write; that recovery is not thread-safe.
    warehouse.fact.partitions()
    return run_concurrently(
        warehouse.spark,
        [lambda: high_water_mark(warehouse.fact), lambda: get_means(warehouse)],
    )


def _merge_increment(
    table: DatedTable, clustered_df: DataFrame, label: str | None
) -> None:
    # IDs derive from station and time, so a row after the watermark can only collide with one moved by a revision.
    metrics = (
        [
            F.count("*").alias("rows"),
            F.avg("air_temperature").alias("avg_air_temperature"),
        ]
        if label
        else []
    )
    table.append(
        _exclude_moved_rows(table, clustered_df),
        shuffle=False,
        label=label,
        tally=metrics,
    )


def _exclude_moved_rows(table: DatedTable, df: DataFrame) -> DataFrame:
    """Drop rows whose ID a revision moved to another station or time. Only reads partitions with conflicting IDs."""
    revised_keys = table.merged_keys()
    if revised_keys is None:
        return df
    df = materialize(df)
    conflicting_keys = materialize(revised_keys.join(df, "observation_id", "left_semi"))
    months = [
        month
        for (month,) in conflicting_keys.select("partition_date").distinct().collect()
    ]
    existing_df = table.read(months).join(
        conflicting_keys, "observation_id", "left_semi"
    )
    moved_df = existing_df.join(
        df.select(REPORT_KEY_COLUMNS).distinct(), REPORT_KEY_COLUMNS, "left_anti"
    )
    return df.join(
        materialize_lookup(moved_df.select("observation_id")),
        "observation_id",
        "left_anti",
    )
