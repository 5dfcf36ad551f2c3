"""Outage detection, gap interpolation and spike detection for station time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    to_micros,
    micros_between,
    minutes_between,
    period_index,
)
from skyledger.operators.imputation import drop_null_keys
from skyledger.operators.series import find_gaps, find_bounding_points
from skyledger.operators.skew import materialize_lookup


def outages(
    bronze: DataFrame, longer_than: timedelta = timedelta(hours=3)
) -> DataFrame:
    """Return the gaps between a station's consecutive reports that exceed ``longer_than``."""
    gaps = find_gaps(drop_null_keys(bronze), "valid", longer_than)
    return gaps.withColumn("gap_minutes", minutes_between("gap_start", "gap_end"))


def interpolate(
    bronze: DataFrame, measure: str = "tmpf", max_span: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Linearly interpolate each missing reading from the station's previous and next readings.

    The result is null unless both exist and are at most ``max_span`` apart. Only observed values are used as inputs.
    """
    points = (
        drop_null_keys(bronze)
        .groupBy("station", "valid")
        .agg(F.avg(measure).alias(measure))
    )
    before, after = F.col("before"), F.col("after")
    span = micros_between(before["valid"], after["valid"])
    interpolated = before[measure] + (after[measure] - before[measure]) * (
        micros_between(before["valid"], "valid") / span
    )
    return find_bounding_points(points, "valid", measure).select(
        "station",
        "valid",
        before["valid"].alias("before_time"),
        after["valid"].alias("after_time"),
        F.when(span <= to_micros(max_span), interpolated).alias(measure),
    )


def spikes(
    bronze: DataFrame,
    measure: str = "tmpf",
    max_jump: float = 25.0,
    hours: int = 3,
    min_context: int = 5,
) -> DataFrame:
    """Return the readings that deviate from their station's exact rolling median by more than ``max_jump``.

    The window covers the reading's clock hour and ``hours`` on either side. The median is bounded by the window's
    min and max, so a prefilter on hourly extremes rules out nearly all hours, and only the rest are sorted.
    """
    readings = drop_null_keys(bronze).filter(F.col(measure).isNotNull())
    readings = readings.select(
        "station", "valid", measure, period_index("valid", HOUR).alias("hour")
    )
    candidates = _find_spike_candidate_hours(
        readings, measure, max_jump, hours, min_context
    )
    window_hours = candidates.withColumn(
        "hour", F.explode(F.sequence(F.col("centre") - hours, F.col("centre") + hours))
    )

    window_readings = readings.join(
        materialize_lookup(window_hours), ["station", "hour"]
    )
    value_counts = window_readings.groupBy(
        "station", "centre", "context_size", measure
    ).count()
    ranked = value_counts.withColumn(
        "rank",
        F.sum("count").over(Window.partitionBy("station", "centre").orderBy(measure)),
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("rank") >= F.floor(rank), F.col(measure)))

    context_size = F.col("context_size")
    median = (
        get_value_at_rank((context_size + 1) / 2)
        + get_value_at_rank(context_size / 2 + 1)
    ) / 2
    medians = ranked.groupBy("station", "centre", "context_size").agg(
        median.alias("context_median")
    )
    return (
        readings.join(
            materialize_lookup(medians.withColumnRenamed("centre", "hour")),
            ["station", "hour"],
        )
        .filter(F.abs(F.col(measure) - F.col("context_median")) > max_jump)
        .select("station", "valid", measure, "context_median", "context_size")
    )


def _find_spike_candidate_hours(
    readings: DataFrame, measure: str, max_jump: float, hours: int, min_context: int
) -> DataFrame:
    hourly = readings.groupBy("station", "hour").agg(
        F.min(measure).alias("low"),
        F.max(measure).alias("high"),
        F.count("*").alias("size"),
    )
    window = Window.partitionBy("station").orderBy("hour").rangeBetween(-hours, hours)
    max_deviation = F.greatest(
        F.col("high") - F.min("low").over(window),
        F.max("high").over(window) - F.col("low"),
    )
    return (
        hourly.withColumns(
            {"context_size": F.sum("size").over(window), "reach": max_deviation}
        )
        .filter((F.col("context_size") >= min_context) & (F.col("reach") > max_jump))
        .select("station", F.col("hour").alias("centre"), "context_size")
    )
