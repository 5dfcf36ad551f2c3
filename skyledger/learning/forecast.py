"""Forecast short-range temperature from the time of day and each station's recent readings."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, utc_midnight_lit, period_index, period_start
from skyledger.learning.holdout import (
    Holdout,
    feature_vector,
    linear_score,
    get_latest_month,
    null_if_out_of_range,
)
from skyledger.operators.imputation import drop_null_keys
from skyledger.operators.series import trailing_mean
from skyledger.runtime import materialize_and_count

# In degrees Fahrenheit. A larger change within a few hours is treated as a sensor spike.
MAX_TEMPERATURE_CHANGE = 25.0


def plausible_temperature_change(start_col: str, end_col: str) -> Column:
    """Return the difference between two temperatures, or null if it is implausibly large."""
    return null_if_out_of_range(
        F.col(end_col) - F.col(start_col),
        -MAX_TEMPERATURE_CHANGE,
        MAX_TEMPERATURE_CHANGE,
    )


def build_hourly_history(bronze: DataFrame, lead_hours: int) -> DataFrame:
    """Compute each station's hourly median temperature, trailing features and ``actual`` value ``lead_hours`` later.

    The window runs over one row per hour, so its size is bounded by the time span regardless of report volume.
    """
    hourly = (
        drop_null_keys(bronze)
        .filter(F.col("tmpf").isNotNull())
        .groupBy("station", period_index("valid", HOUR).alias("hour"))
        .agg(
            F.median("tmpf").alias("tmpf"),
            F.min(null_if_out_of_range("lon", -180, 180)).alias("lon"),
        )
    )
    station_window = Window.partitionBy("station").orderBy("hour")
    valid_temp = F.col("plausible")
    recent_mean = F.col("recent")
    daily_mean = F.col("daily")
    history = hourly.withColumn(
        "plausible", null_if_out_of_range("tmpf", -70, 130)
    ).withColumns(
        {
            "actual": F.max("tmpf").over(
                station_window.rangeBetween(lead_hours, lead_hours)
            ),
            "lon": F.last("lon", ignorenulls=True).over(station_window),
            "recent": trailing_mean(valid_temp, station_window, -3, -1),
            "daily": trailing_mean(valid_temp, station_window, -24, -1),
        }
    )
    is_spike = (F.abs(valid_temp - recent_mean) > MAX_TEMPERATURE_CHANGE) & (
        F.abs(valid_temp - daily_mean) > MAX_TEMPERATURE_CHANGE
    )
    return history.withColumn(
        "level",
        F.coalesce(F.when(is_spike, recent_mean), valid_temp, recent_mean, daily_mean),
    ).drop("plausible")


def build_forecast_features() -> list[Column]:
    """Build cyclical features of solar time (UTC if the longitude is unknown) and recent trend features."""
    angle = (F.col("hour") % 24 + F.coalesce(F.col("lon") / 15, F.lit(0.0))) * (
        math.tau / 24
    )
    has_longitude = F.col("lon").isNotNull()
    features = [
        F.when(has_longitude, trig_fn(harmonic * angle))
        for harmonic in (1, 2)
        for trig_fn in (F.sin, F.cos)
    ]
    features += [F.when(~has_longitude, trig_fn(angle)) for trig_fn in (F.sin, F.cos)]
    features += [
        plausible_temperature_change(mean_col, "level")
        for mean_col in ("recent", "daily")
    ]
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]


def learn_forecast(bronze: DataFrame, lead_hours: int = 3) -> Holdout:
    """Forecast the temperature ``lead_hours`` ahead for every hour from the start of the latest month onwards.

    Training uses only hours whose target time falls before that cutoff. The metrics are the mean absolute errors
    of the model and of a persistence (no change) baseline.
    """
    cutoff_hour = period_index(utc_midnight_lit(get_latest_month(bronze)), HOUR)
    temp_change = plausible_temperature_change("level", "actual")
    labelled = build_hourly_history(bronze, lead_hours).withColumn(
        "label", F.when(F.col("hour") + lead_hours < cutoff_hour, temp_change)
    )
    history, training_count = materialize_and_count(labelled, "label IS NOT NULL")

    forecast = F.col("tmpf")
    if training_count:
        features = build_forecast_features()
        training_data = history.filter(F.col("label").isNotNull()).select(
            feature_vector(features), "label"
        )
        model = LinearRegression(solver="normal", regParam=0.01).fit(training_data)
        forecast = F.coalesce(F.col("level") + linear_score(features, model), forecast)
    predictions = history.filter(F.col("hour") >= cutoff_hour).select(
        "station",
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "tmpf",
        "actual",
        forecast.alias("forecast"),
    )
    metrics = predictions.agg(
        F.count("actual").alias("rows"),
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("tmpf"))).alias("baseline_mae"),
    )
    return Holdout(predictions, metrics.first().asDict())
