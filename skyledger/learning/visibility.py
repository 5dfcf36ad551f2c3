"""Predict the probability of low visibility from humidity, precipitation, cloud, temperature and wind."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.learning.holdout import (
    Holdout,
    feature_vector,
    linear_score,
    get_latest_month,
    null_if_out_of_range,
)
from skyledger.operators.imputation import drop_null_keys
from skyledger.runtime import materialize_and_count

LOW_VISIBILITY_MILES = 3.0

# Ordered from clear to fully obscured sky.
COVER_ORDER = ("CLR", "FEW", "SCT", "BKN", "OVC", "VV")

# Each feature is discretised into bins at these edges.
BIN_EDGES = {
    "humidity": (80, 85, 90, 95, 99),
    "precipitation": (0.005, 0.03, 0.1),
    "cloud_base": (400, 700, 1100, 2100),
    "cover": (2, 4, 5, 6),
    "temperature": (33,),
    "wind": (7,),
}
UNKNOWN_BIN = -1


def bin_features() -> dict[str, Column]:
    """Return the bin index for each feature of a bronze report. Visibility and weather codes are excluded."""
    humidity_from_spread = 100 - 2.8 * null_if_out_of_range(
        F.col("tmpf") - F.col("dwpf"), -2, 80
    )
    cover_rank = F.array_position(F.lit(list(COVER_ORDER)), F.upper(F.trim("skyc1")))
    features = {
        "humidity": F.coalesce(
            null_if_out_of_range("relh", 1, 100), humidity_from_spread
        ),
        "precipitation": null_if_out_of_range("p01i", 0, 20),
        "cloud_base": null_if_out_of_range("skyl1", 0, 50_000),
        "cover": null_if_out_of_range(cover_rank, 1, len(COVER_ORDER)),
        "temperature": null_if_out_of_range("tmpf", -70, 130),
        "wind": null_if_out_of_range("sknt", 0, 150),
    }
    return {
        name: F.coalesce(
            sum((value >= edge).cast("int") for edge in BIN_EDGES[name]),
            F.lit(UNKNOWN_BIN),
        )
        for name, value in features.items()
    }


def learn_low_visibility(bronze: DataFrame) -> Holdout:
    """Train on earlier months and predict the probability of visibility under three miles for the latest month.

    There are on the order of ten thousand bin combinations. One pass counts the reports in each, and the logistic
    regression then iterates over those weighted rows instead of individual reports. The metric is the area under
    the ROC curve, or None if the holdout month does not contain both classes.
    """
    reports = drop_null_keys(bronze).withColumns(
        {"is_low": F.col("vsby") < LOW_VISIBILITY_MILES, **bin_features()}
    )
    is_holdout = F.col("run_month") == get_latest_month(bronze)
    label = F.col("is_low").cast("double").alias("label")
    has_label = F.col("is_low").isNotNull()
    bin_counts, training_count = materialize_and_count(
        reports.filter(~is_holdout & has_label).groupBy(*BIN_EDGES, label).count()
    )

    probability = F.lit(0.5)
    if training_count:
        features = [
            (F.col(name) == bin_index).cast("double")
            for name, edges in BIN_EDGES.items()
            for bin_index in range(len(edges) + 1)
        ]
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
        )
        model = estimator.fit(
            bin_counts.select(feature_vector(features), "label", "count")
        )
        probability = 1 / (1 + F.exp(-linear_score(features, model)))
    predictions = reports.filter(is_holdout).select(
        "station", "valid", "is_low", probability.alias("probability")
    )
    return Holdout(predictions, {"area_under_roc": area_under_roc(predictions)})


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute ROC AUC, the probability that a positive (low-visibility) report ranks above a negative one.

    Collects at most one row per bin combination to the driver.
    """
    is_low = F.col("is_low")
    counts_by_score = (
        predictions.groupBy("probability")
        .agg(F.count_if(is_low), F.count_if(~is_low))
        .collect()
    )
    concordant_pairs = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(counts_by_score):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_positives = total_positives + positives
        total_negatives = total_negatives + negatives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )
