"""Score new reports to detect stuck, drifting or inconsistent sensors.

Readings are seasonal, but the relationships between a station's sensors and their repeat rates are not.
Per-station baselines for both are learned from the fact table, and new reports are scored against them.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, period_index
from skyledger.functions.weather import fahrenheit_to_celsius
from skyledger.learning.holdout import null_if_out_of_range
from skyledger.learning.pressure import MILLIBARS_PER_INCH, scale_temperature
from skyledger.learning.station_lines import fit_station_regressions, predict_linear
from skyledger.operators.imputation import drop_null_keys
from skyledger.operators.keys import with_fact_names
from skyledger.operators.series import trailing_mean
from skyledger.operators.skew import materialize_lookup, allow_skew_join
from skyledger.runtime import get_parallelism, materialize

READINGS = (
    "air_temperature",
    "dew_point_temperature",
    "relative_humidity",
    "pressure_altimeter",
    "sea_level_pressure",
    "wind_speed",
    "wind_gust",
)
# Directly measured readings, which can get stuck, mapped to the sensor name reported for a fault.
SENSORS = {
    "air_temperature": "temperature",
    "dew_point_temperature": "humidity",
    "pressure_altimeter": "pressure",
    "sea_level_pressure": "pressure",
    "wind_speed": "wind",
}

# The Magnus formula for saturation vapour pressure, in degrees Celsius (Alduchov and Eskridge, 1996).
MAGNUS_SLOPE, MAGNUS_OFFSET = 17.625, 243.04
MIN_HUMIDITY_PERCENT = 0.01

# The first fault whose score exceeds its threshold is reported. A stuck score of 6 means a healthy sensor has a
# one-in-a-million probability of repeating a value for that long; the other scores are in standard deviations.
FAULT_THRESHOLDS = {"stuck": 6.0, "drifting": 2.5, "inconsistent": 6.0}
# The fact table contains imputed values and past faults, so outliers from the first fit are excluded from the second.
OUTLIER_THRESHOLD_STDDEVS = 4.0

# Repeat probabilities are smoothed towards a typical prior to handle short histories, and capped because higher
# rates indicate imputed or stuck history. Calm wind gets its own probability, as it outlasts any other reading.
USUAL_REPEAT_CHANCE = 0.25
GREATEST_REPEAT_CHANCE = 0.7
CALM_REPEAT_CHANCE = 0.8
PRIOR_HOURS = 20

# Hours before and after a report in the drift window, and the minimum number of hours that must have a reading.
DRIFT_REACH_HOURS, MIN_DRIFT_HOURS = 24, 10

# Wind speed is validated against the gust or nearby hours. With neither, speeds up to storm force are accepted.
WIND_REACH_HOURS, STORM_KNOTS = 3, 50.0
WIND_SCATTER_KNOTS = 5.0

# Each task sorts its stations' hourly rows in memory, so the partition count scales with the report count.
REPORTS_PER_TASK = 500_000


class SensorRelation(NamedTuple):
    """An expected linear dependence of ``y`` on ``x``. Values with ``abs(y) > limit`` are excluded from training."""

    x: Column
    y: Column
    limit: float
    min_scatter: float

    def deviation(self, line: Column) -> Column:
        """Return a report's residual from the station's regression line, in standard deviations."""
        return (self.y - predict_linear(line, self.x)) / F.sqrt(
            F.greatest(line["variance"], F.lit(self.min_scatter**2))
        )


def build_sensor_relations() -> dict[str, SensorRelation]:
    """Build the monitored relations, keyed by the sensor name reported for a fault."""
    temperature = F.col("air_temperature")
    humidity = F.col("relative_humidity")
    saturation_term = MAGNUS_SLOPE * F.try_divide(
        fahrenheit_to_celsius(temperature),
        MAGNUS_OFFSET + fahrenheit_to_celsius(temperature),
    )
    vapour_term = saturation_term + F.log(
        F.when(humidity < MIN_HUMIDITY_PERCENT, MIN_HUMIDITY_PERCENT).otherwise(
            humidity
        )
        / 100
    )
    implied_dew_point = MAGNUS_OFFSET * F.try_divide(
        vapour_term, MAGNUS_SLOPE - vapour_term
    )
    dew_point_error = (
        fahrenheit_to_celsius(F.col("dew_point_temperature")) - implied_dew_point
    )
    pressure_offset = (
        F.col("sea_level_pressure") - F.col("pressure_altimeter") * MILLIBARS_PER_INCH
    )
    return {
        "humidity": SensorRelation(
            F.lit(0.0), dew_point_error, limit=5, min_scatter=0.5
        ),
        "pressure": SensorRelation(
            scale_temperature(temperature), pressure_offset, limit=30, min_scatter=0.5
        ),
        # Humidity is usually derived from temperature and inherits its errors, so compare with the dew point instead.
        "temperature": SensorRelation(
            F.lit(0.0),
            temperature - F.col("dew_point_temperature"),
            limit=80,
            min_scatter=8,
        ),
    }


def score_reports(bronze: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the readings, three fault scores and ``fault`` for each bronze report with a station and time.

    ``fault`` is ``stuck``, ``drifting``, ``inconsistent`` or null, and ``sensor`` identifies the suspect sensor:
    ``temperature``, ``humidity``, ``pressure`` or ``wind``.
    """
    relations = build_sensor_relations()
    readings = with_fact_names(drop_null_keys(bronze)).select(
        "station", "observation_time", *READINGS
    )
    # Without materialising, the hourly aggregation reuses the join's shuffle and a skewed station cannot be split.
    reports = materialize(_with_residuals(readings, fact, relations))
    hours = _with_drift_score(
        _with_stuck_score(
            _aggregate_hourly(reports, *_hourly_mean_residuals(relations)), fact
        ),
        list(relations),
    )
    hourly_scores = hours.select(
        "station",
        "hour",
        "stuck",
        "drifting",
        _max_sustained_wind().alias("wind_nearby"),
    )

    reference_wind = F.coalesce("wind_gust", "wind_nearby", F.lit(STORM_KNOTS))
    wind_score = (
        F.greatest(F.col("wind_speed") - reference_wind, F.lit(0.0))
        / WIND_SCATTER_KNOTS
    )
    scored = (
        reports.withColumn("hour", period_index("observation_time", HOUR))
        .join(allow_skew_join(hourly_scores), ["station", "hour"])
        .withColumn(
            "inconsistent",
            _max_abs_score(
                [*((name, F.col(name)) for name in relations), ("wind", wind_score)]
            ),
        )
    )
    has_fault = {
        fault: F.col(fault)["score"] > threshold
        for fault, threshold in FAULT_THRESHOLDS.items()
    }
    return scored.select(
        "station",
        "observation_time",
        *READINGS,
        *(F.col(fault)["score"].alias(f"{fault}_score") for fault in FAULT_THRESHOLDS),
        F.coalesce(
            *(F.when(has_fault[fault], fault) for fault in FAULT_THRESHOLDS)
        ).alias("fault"),
        F.coalesce(
            *(
                F.when(has_fault[fault], F.col(fault)["sensor"])
                for fault in FAULT_THRESHOLDS
            )
        ).alias("sensor"),
    )


def _with_residuals(
    reports: DataFrame, fact: DataFrame, relations: dict[str, SensorRelation]
) -> DataFrame:
    """Add a standardised residual column named after each relation, using robust fits on all of ``fact``."""
    variables = {
        name: (
            relation.x,
            null_if_out_of_range(relation.y, -relation.limit, relation.limit),
        )
        for name, relation in relations.items()
    }
    residuals = {
        name: relation.deviation(F.col(name)) for name, relation in relations.items()
    }
    inliers = {
        name: (x, F.when(F.abs(residuals[name]) <= OUTLIER_THRESHOLD_STDDEVS, y))
        for name, (x, y) in variables.items()
    }
    regressions = fit_station_regressions(
        fit_station_regressions(fact, variables).attach(fact), inliers
    )

    # Air temperature cannot be below the dew point, so each degree below counts as a full standard deviation.
    dew_point_spread = relations["temperature"].y
    temp_residual = residuals["temperature"]
    residuals["temperature"] = F.when(
        dew_point_spread < 0, F.least(dew_point_spread, temp_residual)
    ).otherwise(temp_residual)
    expected_offset = predict_linear(F.col("pressure"), relations["pressure"].x)
    return regressions.attach(reports).withColumns(
        {
            "offset": variables["pressure"][1],
            "expected_offset": expected_offset,
            **residuals,
        }
    )


def _hourly_mean_residuals(relations: dict[str, SensorRelation]) -> list[Column]:
    """Build hourly mean aggregates, clipping residuals at the inconsistency threshold to limit outlier influence."""
    threshold = FAULT_THRESHOLDS["inconsistent"]
    clipped_means = (
        F.avg(F.signum(name) * F.least(F.abs(name), F.lit(threshold))).alias(name)
        for name in relations
    )
    return [
        *clipped_means,
        *(F.avg(name).alias(name) for name in ("offset", "expected_offset")),
    ]


def _aggregate_hourly(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by station and hour, flagging sensors that repeat a constant value from their last reported hour."""
    value_ranges = (
        F.when(
            F.count(name) > 0,
            F.struct(F.min(name).alias("low"), F.max(name).alias("high")),
        )
        for name in SENSORS
    )
    hours = reports.groupBy(
        "station", period_index("observation_time", HOUR).alias("hour")
    )
    hours = hours.agg(
        *(value_range.alias(name) for name, value_range in zip(SENSORS, value_ranges)),
        *extra_aggs,
    )
    hours = hours.repartition(
        max(
            get_parallelism(reports.sparkSession),
            reports.count() // REPORTS_PER_TASK + 1,
        ),
        "station",
    )
    preceding_window = (
        Window.partitionBy("station")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def is_repeat(value_range: Column) -> Column:
        return (
            value_range == F.last(value_range, ignorenulls=True).over(preceding_window)
        ) & (value_range["low"] == value_range["high"])

    return hours.withColumns(
        {f"{name}_repeats": is_repeat(F.col(name)) for name in SENSORS}
    )


def _with_stuck_score(hours: DataFrame, fact: DataFrame) -> DataFrame:
    """Add ``stuck``, scoring how unlikely the constant-value run around each hour is given the station's history.

    Run length is the difference in the cumulative repeat count between the value changes that bound the run.
    This lets all sensors share one sort by hour; a window over each sensor's runs would need another sort.
    """
    station_window = Window.partitionBy("station").orderBy("hour")
    cumulative_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def estimate_repeat_probability(repeat_col: str) -> Column:
        return (F.count_if(repeat_col) + PRIOR_HOURS * USUAL_REPEAT_CHANCE) / (
            F.count(repeat_col) + PRIOR_HOURS
        )

    def count_repeats_at_change(repeat_col: str) -> Column:
        return F.when(
            ~F.col(repeat_col), F.count_if(repeat_col).over(cumulative_window)
        )

    def score_run(name: str) -> Column:
        probability = F.least(
            F.coalesce(f"{name}_chance", F.lit(USUAL_REPEAT_CHANCE)),
            F.lit(GREATEST_REPEAT_CHANCE),
        )
        if name == "wind_speed":
            probability = F.when(
                F.col(name)["high"] == 0, CALM_REPEAT_CHANCE
            ).otherwise(probability)
        start_count = F.coalesce(
            F.last(f"{name}_change", ignorenulls=True).over(cumulative_window), F.lit(0)
        )
        next_change_count = F.expr(
            f"lead({name}_change) IGNORE NULLS OVER (PARTITION BY station ORDER BY hour)"
        )
        end_count = F.coalesce(
            next_change_count, F.count_if(f"{name}_repeats").over(full_window)
        )
        return F.when(
            F.isnotnull(name), -F.log10(probability) * (end_count - start_count)
        )

    repeat_probabilities = (
        _aggregate_hourly(fact)
        .groupBy("station")
        .agg(
            *(
                estimate_repeat_probability(f"{name}_repeats").alias(f"{name}_chance")
                for name in SENSORS
            )
        )
    )
    change_columns = {
        f"{name}_change": count_repeats_at_change(f"{name}_repeats") for name in SENSORS
    }
    stuck_score = _max_abs_score(
        [(sensor, score_run(name)) for name, sensor in SENSORS.items()]
    )
    return (
        hours.withColumns(change_columns)
        .join(materialize_lookup(repeat_probabilities), "station", "left")
        .withColumn("stuck", stuck_score)
    )


def _with_drift_score(hours: DataFrame, relation_names: list[str]) -> DataFrame:
    """Add ``drifting``, the largest absolute rolling mean residual around each hour, excluding stuck hours."""
    station_window = Window.partitionBy("station").orderBy("hour")

    def rolling_mean(name: str) -> Column:
        value = F.when(
            (F.col("stuck.score") <= FAULT_THRESHOLDS["stuck"]) & ~F.isnan(name),
            F.col(name),
        )
        return trailing_mean(
            value,
            station_window,
            -DRIFT_REACH_HOURS,
            DRIFT_REACH_HOURS,
            MIN_DRIFT_HOURS,
        )

    def change_from_start(name: str) -> Column:
        return F.abs(F.col(name) - F.first(name, ignorenulls=True).over(station_window))

    hours = hours.withColumns(
        {
            name: rolling_mean(name)
            for name in (*relation_names, "offset", "expected_offset")
        }
    )
    max_drift = _max_abs_score([(name, F.col(name)) for name in relation_names])
    # Every relation depends on temperature. Attribute the drift to that sensor if it has diverged from the dew point,
    # or if the expected pressure offset, which is derived from it, has changed more than the measured offset.
    is_temperature_drift = (F.abs("temperature") > FAULT_THRESHOLDS["drifting"]) | (
        (max_drift["sensor"] == "pressure")
        & (change_from_start("expected_offset") > change_from_start("offset"))
    )
    sensor = F.when(is_temperature_drift, "temperature").otherwise(max_drift["sensor"])
    return hours.withColumn("drifting", max_drift.withField("sensor", sensor))


def _max_sustained_wind() -> Column:
    """Return the higher minimum wind speed of the previous and next reported hours within ``WIND_REACH_HOURS``."""
    station_window = Window.partitionBy("station").orderBy("hour")
    wind_speeds = []
    for offset_fn in (F.lag, F.lead):
        is_nearby = (
            F.abs(offset_fn("hour").over(station_window) - F.col("hour"))
            <= WIND_REACH_HOURS
        )
        wind_speeds.append(
            F.when(is_nearby, offset_fn(F.col("wind_speed.low")).over(station_window))
        )
    return F.greatest(*wind_speeds)


def _max_abs_score(scores: list[tuple[str, Column]]) -> Column:
    """Return a struct of the largest absolute ``score`` and its ``sensor``. Null scores count as 0."""
    score_structs = (
        F.struct(
            F.coalesce(F.abs(score), F.lit(0.0)).alias("score"),
            F.lit(sensor).alias("sensor"),
        )
        for sensor, score in scores
    )
    return F.array_max(F.array(*score_structs))
