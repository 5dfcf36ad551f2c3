"""Imputation of missing values using per-station means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import accepted_coverage, compass_direction
from skyledger.operators.skew import materialize_lookup
from skyledger.schema import (
    COVERAGE_COLUMNS,
    DIRECTION_COLUMNS,
    FEED_TO_FACT_COLUMNS,
    MEASURE_COLUMNS,
    SKY_COVERAGE_CODES,
)


def mean_name(measure: str) -> str:
    """Return the name of the column that holds a measure's mean."""
    return f"avg_{measure}"


def measure_means(
    df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Return one row per station with the arithmetic mean of each measure, ignoring nulls."""
    return df.groupBy("station").agg(
        *(F.expr(f"avg({name}) AS {mean_name(name)}") for name in measures)
    )


def drop_null_keys(df: DataFrame, time_col: str = "valid") -> DataFrame:
    """Drop rows with a null station or timestamp."""
    return df.filter(F.col("station").isNotNull() & F.col(time_col).isNotNull())


def normalize_readings(
    staged: DataFrame, coverage_codes: Sequence[str] = SKY_COVERAGE_CODES
) -> DataFrame:
    """Clean rows for the fact table: drop null keys, encode north as 360, and null out invalid directions and sky cover."""
    normalized_cols = {
        name: compass_direction(F.col(name)) for name in DIRECTION_COLUMNS
    }
    normalized_cols |= {
        name: accepted_coverage(F.col(name), coverage_codes)
        for name in COVERAGE_COLUMNS
    }
    return drop_null_keys(staged, "observation_time").withColumns(normalized_cols)


def impute_with_means(
    df: DataFrame, means_df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Replace nulls in ``measures`` with the station's mean. Values stay null if no mean is available.

    Pass ``means_df`` through :func:`~skyledger.operators.skew.materialize_lookup` to avoid shuffling ``df``.
    """
    select_exprs = (
        f"coalesce({name}, {mean_name(name)}) AS {name}" if name in measures else name
        for name in df.columns
    )
    return df.join(means_df, "station", "left").selectExpr(*select_exprs)


def impute_measure(
    bronze_df: DataFrame, fact_df: DataFrame, reading_col: str
) -> DataFrame:
    """Impute ``reading_col`` in the bronze rows using the station means from ``fact_df``.

    The result includes the observed value, the value after imputation, and a ``filled`` flag.
    """
    measure = FEED_TO_FACT_COLUMNS[reading_col]
    means_df = materialize_lookup(measure_means(fact_df, [measure]))
    readings_df = bronze_df.select(
        "station",
        "valid",
        F.col(reading_col).alias("observed"),
        F.col(reading_col).alias(measure),
    )
    imputed_df = impute_with_means(readings_df, means_df, [measure]).withColumn(
        "filled", F.isnull("observed") & F.isnotnull(measure)
    )
    return imputed_df.withColumnRenamed(
        "observed", reading_col if reading_col != measure else f"observed_{reading_col}"
    )
