"""Data profiling of the reports using robust and approximate statistics."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import is_missing
from skyledger.operators.reshape import aggregate_per_column
from skyledger.operators.skew import save_and_check_size
from skyledger.runtime import materialize, materialize_and_count
from skyledger.schema import RAW_COLUMNS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The frequent-items sketch's count error is at most 3.5 / MAX_TRACKED_VALUES of the total.
MAX_TRACKED_VALUES = 8192

CLIP_TOLERANCE = 0.000001


def profile_cardinality(
    raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Return non-missing and approximate distinct counts for each raw column, per month and across ``all`` months.

    The overall estimate merges the monthly sketches, so the reports are scanned only once.
    """
    # Hash the values first because the sketch ignores empty strings.
    hashes = (
        F.when(~is_missing(F.col(name)), F.xxhash64(name)).alias(name)
        for name in columns
    )
    aggregations = {
        "present": F.count,
        "sketch": lambda value: F.hll_sketch_agg(value, DISTINCT_SKETCH_BITS),
    }
    monthly = aggregate_per_column(
        raw.select("run_month", *hashes),
        ["run_month"],
        columns,
        "column_name",
        aggregations,
    )
    periods = F.array(F.col("run_month").cast("string").substr(1, 7), F.lit("all"))
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("period", "column_name")
        .agg(
            F.sum("present").alias("present"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_frequent_values(
    bronze: DataFrame, column: str = "wxcodes", min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows per month, using fixed memory.

    The threshold is 75% of ``min_share``, so sketch error neither drops a frequent value nor includes
    one with less than half that share.
    """
    threshold = 0.75 * min_share
    num_candidates = math.ceil(1 / threshold)
    top_k = F.call_function(
        "approx_top_k",
        F.col(column),
        F.lit(num_candidates),
        F.lit(max(MAX_TRACKED_VALUES, 16 * num_candidates)),
    )
    return (
        bronze.filter(F.col(column).isNotNull())
        .groupBy("run_month")
        .agg(top_k.alias("top"), F.count("*").alias("total"))
        .select("run_month", F.inline("top").alias(column, "estimate"), "total")
        .filter(F.col("estimate") >= threshold * F.col("total"))
    )


def station_quantiles(
    bronze: DataFrame,
    measures: Sequence[str] = ("tmpf", "dwpf", "sknt", "mslp", "vsby"),
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of ``measures`` per station using mergeable sketches."""
    aggregations = {
        "n": F.count,
        "quantiles": lambda value: F.percentile_approx(
            value, list(QUANTILES.values()), QUANTILE_ACCURACY
        ),
    }
    station_stats = aggregate_per_column(
        bronze.filter(F.col("station").isNotNull()),
        ["station"],
        measures,
        "measure",
        aggregations,
    )
    return station_stats.filter(F.col("n") > 0).select(
        "station",
        "measure",
        "n",
        *(F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES))
    )


def clipped_means(
    bronze: DataFrame,
    measures: Sequence[str] = ("tmpf", "dwpf", "relh", "sknt"),
    deviations: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Compute sigma-clipped station means, iteratively dropping outliers beyond ``deviations`` standard deviations.

    The reports are scanned once and reduced to value counts. The retained values always form a contiguous range,
    so each iteration only tightens two bounds and processes just the series that still have outliers.
    """
    keys = ["station", "measure"]
    value, frequency = F.col("value"), F.col("count")
    readings = bronze.filter(F.col("station").isNotNull()).unpivot(
        "station", list(measures), "measure", "value"
    )
    value_counts = materialize(
        readings.filter(value.isNotNull()).groupBy(*keys, "value").count()
    )

    active_series = value_counts.groupBy(keys).agg(
        F.sum(frequency).alias("total"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.lit(math.inf).alias("reach"),
    )
    # The active series can only shrink, so one broadcast size check covers every iteration.
    active_series, can_broadcast = save_and_check_size(active_series)
    # Center on the previous mean before squaring to avoid catastrophic cancellation in the variance.
    residual = value - F.col("mean")
    in_range = value.between(F.col("low"), F.col("high")) & ~(
        F.nanvl(F.abs(residual), F.lit(0.0)) > F.col("reach")
    )
    inlier_count = F.sum(frequency)
    mean = F.sum(value * frequency) / F.sum(frequency)
    variance = F.sum(residual * residual * frequency) / inlier_count - F.pow(
        F.sum(residual * frequency) / inlier_count, 2
    )
    clip_threshold = (
        deviations * F.sqrt(F.greatest(variance, F.lit(0.0))) + CLIP_TOLERANCE
    )
    has_outliers = F.greatest(F.max(value) - mean, mean - F.min(value)) > clip_threshold

    results = []
    for iteration in range(max_passes + 1):
        inliers = value_counts.join(
            F.broadcast(active_series) if can_broadcast else active_series, keys
        ).filter(in_range)
        summary = inliers.groupBy(*keys, "total").agg(
            inlier_count.alias("kept"),
            mean.alias("mean"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            clip_threshold.alias("reach"),
            (has_outliers & F.lit(iteration < max_passes)).alias("open"),
            F.lit(iteration).alias("rounds"),
        )
        summary, active_count = materialize_and_count(summary, "open")
        results.append(summary.filter("NOT open"))
        active_series = summary.filter("open").select(*active_series.columns)
        if not active_count:
            break
    dropped_count = F.col("total") - F.col("kept")
    return reduce(DataFrame.union, results).select(
        *keys, "kept", dropped_count.alias("dropped"), "mean", "rounds"
    )
