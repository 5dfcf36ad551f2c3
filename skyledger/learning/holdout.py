"""Shared model utilities for holdout selection, feature preparation and metrics reporting."""

import json
import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.sources.filesystem import FileSystem

LOG = logging.getLogger(__name__)


class Holdout(NamedTuple):
    """A model's predictions and evaluation metrics for the holdout month."""

    predictions: DataFrame
    metrics: dict[str, float | None]

    def report(self, folder: str) -> None:
        """Log the metrics and write them to ``metrics.json`` in the new ``folder``."""
        path = f"{folder}/metrics.json"
        metrics_json = json.dumps(self.metrics)
        FileSystem(self.predictions.sparkSession, folder).create_text(
            path, metrics_json
        )
        LOG.info("Held-out metrics in %s: %s", path, metrics_json)


def get_latest_month(bronze: DataFrame) -> date:
    """Return the latest run month for use as the holdout, or an arbitrary default if there are no reports."""
    return bronze.agg(F.max("run_month")).first()[0] or date(1970, 1, 1)


def null_if_out_of_range(
    value: Column | str, lower_bound: float, upper_bound: float
) -> Column:
    """Replace values outside the inclusive bounds with null, including NaN and infinities."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value.between(lower_bound, upper_bound), value)


def feature_vector(features: list[Column]) -> Column:
    """Assemble the features into a vector column for Spark ML estimators."""
    return array_to_vector(F.array(*features)).alias("features")


def linear_score(
    features: list[Column], model: LinearRegressionModel | LogisticRegressionModel
) -> Column:
    """Convert a fitted linear model to a native column expression, so scoring runs in Spark's generated code."""
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
