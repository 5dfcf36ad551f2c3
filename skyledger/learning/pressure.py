"""Predict sea-level pressure from the altimeter setting and the temperature.

The altimeter setting reduces pressure to sea level using a standard atmosphere, whereas sea-level pressure
uses the observed temperature. Their difference therefore varies with temperature, more strongly at higher
elevations. The model fits this linear relationship for each station.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.learning.holdout import Holdout, get_latest_month, null_if_out_of_range
from skyledger.learning.station_lines import fit_station_regressions, predict_linear
from skyledger.operators.imputation import drop_null_keys
from skyledger.operators.skew import materialize_lookup

MILLIBARS_PER_INCH = 33.8639
STANDARD_MILLIBARS = 1013.25
STANDARD_FAHRENHEIT = 59.0


def scale_temperature(fahrenheit: Column) -> Column:
    """Return the deviation from standard temperature in units of 20 degrees, or null for out-of-range input."""
    return (null_if_out_of_range(fahrenheit, -70, 130) - STANDARD_FAHRENHEIT) / 20


def altimeter_to_millibars(inches: Column) -> Column:
    """Convert an altimeter setting to millibars. Out-of-range values become null."""
    return null_if_out_of_range(inches, 25, 33) * MILLIBARS_PER_INCH


def learn_pressure(bronze: DataFrame) -> Holdout:
    """Train on earlier months and predict ``mslp`` for the latest month's reports that have ``alti``.

    The metrics are the root mean squared errors of the model and of a station-mean baseline.
    """
    reports = drop_null_keys(bronze).filter(F.col("alti").isNotNull())
    is_holdout = F.col("run_month") == get_latest_month(bronze)
    training_data = reports.filter(~is_holdout & F.col("mslp").isNotNull())

    altimeter_mb = altimeter_to_millibars(F.col("alti"))
    scaled_temp = F.coalesce(scale_temperature(F.col("tmpf")), F.lit(0.0))
    regressions = fit_station_regressions(
        training_data,
        {
            "line": (
                scaled_temp,
                null_if_out_of_range(F.col("mslp") - altimeter_mb, -60, 60),
            )
        },
    )
    station_means = materialize_lookup(
        training_data.groupBy("station").agg(
            F.avg("mslp").alias("mean"), F.count("*").alias("n")
        )
    )
    global_mean = station_means.agg(
        F.sum(F.col("mean") * F.col("n")) / F.sum("n")
    ).first()[0]

    fallback = F.coalesce(
        null_if_out_of_range(F.lit(global_mean), 800, 1200), F.lit(STANDARD_MILLIBARS)
    )
    predicted = F.when(
        F.lit(global_mean is not None),
        F.coalesce(altimeter_mb + predict_linear(F.col("line"), scaled_temp), fallback),
    )
    predictions = regressions.attach(reports.filter(is_holdout)).select(
        "station", "valid", "alti", "mslp", predicted.alias("predicted_mslp")
    )

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((F.col("mslp") - prediction) ** 2))

    metrics = predictions.join(station_means, "station", "left").agg(
        F.count("mslp").alias("rows"),
        rmse(F.col("predicted_mslp")).alias("model_rmse"),
        rmse(F.coalesce("mean", F.lit(global_mean))).alias("baseline_rmse"),
    )
    return Holdout(predictions, metrics.first().asDict())
