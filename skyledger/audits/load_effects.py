"""Load audits for validating the fact table: dropped rows, imputed values, drift and coverage gaps."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    from_micros,
    timestamp_lit,
    minutes_between,
    period_index,
    utc_month,
)
from skyledger.operators.cleaning import nullify_invalid_keys, cast_reports
from skyledger.operators.imputation import drop_null_keys, normalize_readings
from skyledger.operators.keys import with_fact_names
from skyledger.operators.reshape import aggregate_per_column
from skyledger.plans.loads import MIN_WATERMARK, filter_after_watermark, latest_time
from skyledger.runtime import materialize
from skyledger.schema import FEED_TO_FACT_COLUMNS, MEASURE_COLUMNS
from skyledger.sources.catalogs import get_listed_stations

LOAD_OUTCOMES = ("no_time", "late", "no_station", "fact")

# Standard deviations below this are treated as floating-point noise in a constant series.
MIN_STDDEV = 0.001
DRIFT_THRESHOLD_STDDEVS = 2
DRIFT_TOLERANCE = 0.000001


def monthly_watermark(bronze: DataFrame, initial: datetime | None) -> Column:
    """Return the watermark for each row's run month: the maximum of ``initial`` and all earlier months' timestamps.

    One value per month is collected to the driver to avoid a join against the reports.
    """
    monthly_max_times = (
        bronze.groupBy("run_month").agg(F.unix_micros(F.max("valid"))).collect()
    )
    map_args, watermark = [], initial
    for month, max_micros in sorted(monthly_max_times):
        if watermark is not None:
            map_args += [F.lit(month), timestamp_lit(watermark)]
        watermark = max(
            filter(None, (watermark, from_micros(max_micros))), default=None
        )
    return (
        F.create_map(*map_args)[F.col("run_month")]
        if map_args
        else F.lit(None).cast("timestamp")
    )


def reconcile_layers(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Reconcile monthly raw row counts by outcome: duplicate, null timestamp, late, null station or loaded."""
    typed = cast_reports(raw)
    bronze = nullify_invalid_keys(typed.groupBy(*typed.columns).count(), as_of)
    # A row's outcome depends only on these columns, so one scan yields both the watermarks and the outcomes.
    grouped = bronze.groupBy(
        "run_month", "valid", F.isnull("station").alias("no_station")
    )
    row_counts = materialize(
        grouped.agg(F.sum("count").alias("raw_rows"), F.count("*").alias("bronze_rows"))
    )
    outcome = (
        F.when(F.col("valid").isNull(), "no_time")
        .when(F.col("valid") <= monthly_watermark(row_counts, initial=None), "late")
        .when(F.col("no_station"), "no_station")
        .otherwise("fact")
    )
    raw_rows = F.sum("raw_rows")
    bronze_rows = F.sum("bronze_rows")
    return row_counts.groupBy("run_month").agg(
        raw_rows.alias("raw_rows"),
        (raw_rows - bronze_rows).alias("duplicate_rows"),
        bronze_rows.alias("bronze_rows"),
        *(
            F.sum(F.when(outcome == name, F.col("bronze_rows")).otherwise(0)).alias(
                f"{name}_rows"
            )
            for name in LOAD_OUTCOMES
        ),
    )


def late_reports(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """Summarize each station's late-arriving reports that the watermark would drop in monthly loads into ``fact``."""
    watermark = F.coalesce(
        monthly_watermark(bronze, latest_time(fact)), timestamp_lit(MIN_WATERMARK)
    )
    late_rows = bronze.withColumn("mark", watermark).filter(
        F.col("valid") <= F.col("mark")
    )
    return late_rows.groupBy("run_month", "station", "mark").agg(
        F.count("*").alias("late_rows"),
        F.count_if(F.col("valid") == F.col("mark")).alias("tied_rows"),
        minutes_between(F.min("valid"), "mark").alias("max_minutes_late"),
    )


def preview_fills(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the next load's values that are observed, would be imputed or would stay null, per station and measure."""
    incoming = filter_after_watermark(
        drop_null_keys(bronze), "valid", latest_time(fact) or MIN_WATERMARK
    )
    counts = aggregate_per_column(
        normalize_readings(with_fact_names(incoming)),
        ["station"],
        MEASURE_COLUMNS,
        "measure",
        {"row_count": lambda _: F.count("*"), "observed": F.count},
    )
    means = aggregate_per_column(
        fact, ["station"], MEASURE_COLUMNS, "measure", {"fill_value": F.avg}
    )
    null_count = F.col("row_count") - F.col("observed")
    filled_count = F.when(F.col("fill_value").isNotNull(), null_count).otherwise(0)
    return counts.join(means, ["station", "measure"], "left").select(
        *counts.columns,
        filled_count.alias("filled"),
        (null_count - filled_count).alias("unfilled"),
        "fill_value",
    )


def compare_fill_methods(
    bronze: DataFrame, fact: DataFrame, reading: str = "tmpf"
) -> DataFrame:
    """Compare imputation methods by their leave-one-out mean absolute error on each station's hourly values.

    Mean imputation, forward fill and linear interpolation are evaluated on the same
    ``hours``: those with a value in both adjacent hours. The means come from ``fact``.
    """
    hourly = (
        drop_null_keys(bronze)
        .groupBy("station", period_index("valid", HOUR).alias("hour"))
        .agg(F.avg(reading).alias("value"))
    )
    station_window = Window.partitionBy("station").orderBy("hour")
    prev_value, next_value = (
        F.max("value").over(station_window.rangeBetween(offset, offset))
        for offset in (-1, 1)
    )
    samples = hourly.withColumns({"before": prev_value, "after": next_value}).dropna()
    means = fact.groupBy("station").agg(
        F.avg(FEED_TO_FACT_COLUMNS[reading]).alias("mean")
    )
    fill_methods = {
        "mean": F.col("mean"),
        "carried": F.col("before"),
        "interpolated": (F.col("before") + F.col("after")) / 2,
    }
    errors = (
        F.avg(F.abs(imputed - F.col("value"))).alias(f"{name}_error")
        for name, imputed in fill_methods.items()
    )
    return (
        samples.join(means, "station", "left")
        .groupBy("station")
        .agg(F.count("*").alias("hours"), *errors)
    )


def drift_from_means(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """Flag monthly means more than two standard deviations from the ``fact`` baseline, per station and measure."""
    readings = with_fact_names(
        bronze.filter(F.col("station").isNotNull()), keep=["run_month"]
    )
    monthly = aggregate_per_column(
        readings,
        ["station", "run_month"],
        MEASURE_COLUMNS,
        "measure",
        {"n": F.count, "mean": F.avg},
    )
    # Unpivot first: one stddev column per measure would make the aggregation too wide for Spark's codegen.
    values = fact.unpivot("station", list(MEASURE_COLUMNS), "measure", "value").filter(
        F.col("value").isNotNull()
    )
    baseline = values.groupBy("station", "measure").agg(
        F.avg("value").alias("base_mean"), F.stddev_pop("value").alias("base_sd")
    )
    stddev = F.when(F.col("base_sd") < MIN_STDDEV, 0.0).otherwise(F.col("base_sd"))
    has_drifted = (
        F.abs(F.col("mean") - F.col("base_mean"))
        > DRIFT_THRESHOLD_STDDEVS * stddev + DRIFT_TOLERANCE
    )
    joined = monthly.filter(F.col("n") > 0).join(
        baseline, ["station", "measure"], "left"
    )
    return joined.select(
        *monthly.columns,
        "base_mean",
        stddev.alias("base_sd"),
        has_drifted.alias("drifted"),
    )


def check_catalog_coverage(
    catalogs: DataFrame, bronze: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compare catalog stations with reporting stations per month, marking each ``ok``, ``silent`` or ``unlisted``."""
    keys = ["run_month", "station"]
    in_months = F.col("run_month").isin(list(months))
    listed = (
        get_listed_stations(catalogs.filter(in_months))
        .groupBy(keys)
        .agg(F.count_distinct("network").alias("networks"))
    )
    # Pack the hours into 64-bit masks so each station-month shuffles about a dozen rows instead of hundreds.
    hour = F.when(
        utc_month("valid") == F.trunc("run_month", "month"), period_index("valid", HOUR)
    )
    reported = (
        bronze.filter(in_months & F.col("station").isNotNull())
        .withColumn("hour", hour)
        .groupBy(*keys, F.floor(F.col("hour") / 64))
        .agg(
            F.count("*").alias("reports"),
            F.expr("bit_or(shiftleft(1L, int(pmod(hour, 64)))) AS mask"),
        )
        .groupBy(keys)
        .agg(
            F.sum("reports").alias("reports"),
            F.sum(F.bit_count("mask")).alias("hours_covered"),
        )
    )
    status = (
        F.when(F.col("reports") == 0, "silent")
        .when(F.col("networks") == 0, "unlisted")
        .otherwise("ok")
    )
    return listed.join(reported, keys, "full").fillna(0).withColumn("status", status)
