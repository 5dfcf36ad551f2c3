"""Per-station time series operations.

A window partitioned only by station would send all rows of the busiest station to a single task. To avoid
this skew, rows are partitioned by station and time bucket, and the buckets are then linked using at most
two summary rows each.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import to_micros, micros_between, period_index

BUCKET_DURATION = timedelta(days=7)


def find_gaps(df: DataFrame, time_col: str, threshold: timedelta) -> DataFrame:
    """Return ``station``, ``gap_start`` and ``gap_end`` for consecutive timestamps more than ``threshold`` apart."""
    # Such a gap cannot fit in a bucket of length `threshold`, so only each bucket's min and max timestamps matter.
    buckets_df = df.groupBy("station", period_index(time_col, threshold)).agg(
        F.min(time_col).alias("gap_end"), F.max(time_col).alias("last")
    )
    previous_time = F.lag("last").over(Window.partitionBy("station").orderBy("last"))
    gaps_df = buckets_df.select("station", previous_time.alias("gap_start"), "gap_end")
    return gaps_df.filter(micros_between("gap_start", "gap_end") > to_micros(threshold))


def find_bounding_points(
    points_df: DataFrame,
    time_col: str,
    value_col: str,
    bucket_duration: timedelta = BUCKET_DURATION,
) -> DataFrame:
    """Return the points with a null value, adding the previous and next non-null points as ``before`` and ``after``.

    ``points_df`` must have one row per station and timestamp. Both new columns are (timestamp, value) structs.
    """
    # Filter here so that both branches below reuse this shuffle. Otherwise the join would add the not-null
    # filter to only one of them, preventing exchange reuse.
    bucketed_df = points_df.withColumn(
        "span", period_index(time_col, bucket_duration)
    ).filter(F.col("span").isNotNull())
    bucketed_df = bucketed_df.repartition("station", "span")
    has_value = F.col(value_col).isNotNull()
    bucket_window_sql = (
        f"IGNORE NULLS OVER (PARTITION BY station, span ORDER BY {time_col})"
    )
    within_bucket_df = (
        bucketed_df.withColumn(
            "known", F.when(has_value, F.struct(time_col, value_col))
        )
        .selectExpr(
            "*",
            f"lag(known) {bucket_window_sql} AS before",
            f"lead(known) {bucket_window_sql} AS after",
        )
        .filter(~has_value)
    )

    observed_time = F.when(has_value, F.col(time_col))
    earliest, latest = (
        F.when(
            F.count(value_col) > 0,
            F.struct(
                time_agg(observed_time).alias(time_col),
                value_agg(value_col, observed_time).alias(value_col),
            ),
        )
        for time_agg, value_agg in ((F.min, F.min_by), (F.max, F.max_by))
    )
    bucket_bounds_df = bucketed_df.groupBy("station", "span").agg(
        earliest.alias("earliest"), latest.alias("latest")
    )
    station_window_sql = "IGNORE NULLS OVER (PARTITION BY station ORDER BY span)"
    cross_bucket_df = bucket_bounds_df.selectExpr(
        "*",
        f"lag(latest) {station_window_sql} AS far_before",
        f"lead(earliest) {station_window_sql} AS far_after",
    )
    return within_bucket_df.join(cross_bucket_df, ["station", "span"]).select(
        *points_df.columns,
        F.coalesce("before", "far_before").alias("before"),
        F.coalesce("after", "far_after").alias("after"),
    )


def find_constant_runs(
    points_df: DataFrame,
    time_col: str,
    value_cols: Sequence[str],
    bucket_duration: timedelta = BUCKET_DURATION,
) -> DataFrame:
    """Collapse each station's consecutive points with equal ``value_cols`` into maximal runs.

    ``points_df`` must have one row per station and timestamp. Each run extends from ``valid_from`` to
    ``valid_to``, the start of the next run. The ``points`` column holds its row count.
    """
    bucketed_df = points_df.select(
        "station",
        time_col,
        F.struct(*value_cols).alias("state"),
        period_index(time_col, bucket_duration).alias("span"),
    )
    bucket_window = Window.partitionBy("station", "span").orderBy(time_col)
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = bucketed_df.withColumns(
        {
            "starts": ~F.col("state").eqNullSafe(F.lag("state").over(bucket_window)),
            "place": F.row_number().over(bucket_window),
            "size": F.count("*").over(full_bucket_window),
        }
    )
    segments_df = flagged_df.filter("starts").select(
        "station",
        "span",
        "state",
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(bucket_window).alias("valid_to"),
        (
            F.coalesce(F.lead("place").over(bucket_window), F.col("size") + 1)
            - F.col("place")
        ).alias("points"),
        (F.col("place") == 1).alias("opens_span"),
    )

    # Only a bucket's first and last segments can continue in another bucket. The rest stay partitioned by bucket.
    interior_bucket = F.when(
        ~F.col("opens_span") & F.col("valid_to").isNotNull(), F.col("span")
    )
    segment_window = Window.partitionBy("station", "inner_span").orderBy("valid_from")
    continues_run = F.col("opens_span") & F.col("state").eqNullSafe(
        F.lag("state").over(segment_window)
    )
    linked_df = segments_df.withColumn("inner_span", interior_bucket).withColumns(
        {
            "starts": ~continues_run,
            "valid_to": F.coalesce(
                "valid_to", F.lead("valid_from").over(segment_window)
            ),
        }
    )
    return (
        linked_df.withColumn("run", F.count_if("starts").over(segment_window))
        .groupBy("station", "inner_span", "run", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("points").alias("points"),
        )
        .select("station", "valid_from", "valid_to", "state.*", "points")
    )


def merge_intervals(
    intervals_df: DataFrame,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Merge each station's intervals that overlap or are at most ``max_gap`` apart, applying ``aggregations``.

    Intervals that start in the same time bucket of length ``max_gap`` always merge. They are pre-aggregated, so
    the window's input is bounded by the number of buckets rather than the station's row count. As a result,
    ``aggregations`` are applied twice.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(expr.alias(name) for name, expr in aggregations.items()),
    ]
    station_window = Window.partitionBy("station").orderBy(start_col)
    previous_max_end = F.max(end_col).over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy("station", period_index(start_col, max_gap))
        .agg(*agg_exprs)
        .withColumn(
            "apart", micros_between(previous_max_end, start_col) > to_micros(max_gap)
        )
        .withColumn("interval", F.count_if("apart").over(station_window))
        .groupBy("station", "interval")
        .agg(*agg_exprs)
        .drop("interval")
    )


def trailing_mean(
    value: Column,
    window: WindowSpec,
    frame_start: int,
    frame_end: int,
    min_count: int = 1,
) -> Column:
    """Return the rolling mean of ``value`` over the range frame from ``frame_start`` to ``frame_end``.

    Values must be finite. The result is null if the frame has fewer than ``min_count`` non-null values.
    Spark recomputes a sliding frame for every row, whereas subtracting two running totals takes one pass.
    """

    def aggregate_over_frame(agg_expr: Column) -> Column:
        running_totals = (
            agg_expr.over(window.rangeBetween(Window.unboundedPreceding, bound))
            for bound in (frame_end, frame_start - 1)
        )
        total_at_end, total_before_start = (
            F.coalesce(total, F.lit(0)) for total in running_totals
        )
        return total_at_end - total_before_start

    count = aggregate_over_frame(F.count(value))
    return F.when(count >= min_count, aggregate_over_frame(F.sum(value)) / count)
