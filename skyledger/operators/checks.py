"""Data quality diagnostics that identify the rows and values violating a constraint."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CellRule(NamedTuple):
    """A named validation rule for a numeric ``column``. A condition that evaluates to null passes."""

    column: str
    name: str
    holds: Column


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return duplicate non-null keys. ``versions`` counts the distinct combinations of ``compare_cols`` per key."""
    non_key_cols = [name for name in compare_cols if name not in keys]
    non_null_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return (
        non_null_df.groupBy(*keys, *non_key_cols)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )


def profile_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column and run month, along with the stations where the column was null all month."""
    station_counts = df.groupBy("run_month", F.col("station").alias("reporter")).agg(
        F.count("*").alias("rows"), *(F.count(name).alias(name) for name in columns)
    )
    unpivoted = station_counts.unpivot(
        ["run_month", "reporter", "rows"], list(columns), "column_name", "filled"
    )
    row_count = F.sum("rows")
    null_count = row_count - F.sum("filled")
    return unpivoted.groupBy("run_month", "column_name").agg(
        row_count.alias("row_count"),
        null_count.alias("failures"),
        (null_count / row_count).alias("null_ratio"),
        F.count_if(F.col("reporter").isNotNull() & (F.col("filled") == 0)).alias(
            "empty_stations"
        ),
    )


def find_unaccepted_values(
    df: DataFrame, columns: Sequence[str], accepted_values: Sequence[str]
) -> DataFrame:
    """Return each column's non-null values not in ``accepted_values``, with row and distinct station counts."""
    return (
        df.unpivot("station", list(columns), "column_name", "value")
        .filter(~F.col("value").isin(*accepted_values))
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("station").alias("stations"),
        )
    )


def find_unmatched_values(
    df: DataFrame, reference_df: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Return non-null values missing from ``reference_df``. ``columns`` maps source columns to reference columns."""
    value_counts = (
        df.unpivot("run_month", list(columns), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("failures"), F.min("run_month").alias("first_run_month")
        )
    )
    reference_cols = [
        F.col(reference_col).alias(source_col)
        for source_col, reference_col in columns.items()
    ]
    reference_values = reference_df.unpivot(
        [], reference_cols, "column_name", "value"
    ).distinct()
    return value_counts.join(reference_values, ["column_name", "value"], "left_anti")


def find_rule_violations(
    df: DataFrame, rules: Sequence[CellRule], keep: Sequence[str]
) -> DataFrame:
    """Return one row per rule violation, with the ``keep`` columns, ``column_name``, ``rule`` and ``value``."""

    def build_violation(rule: CellRule) -> Column:
        labels = (
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
        )
        return F.when(~rule.holds, F.struct(*labels, F.col(rule.column).alias("value")))

    # This simple predicate is pushed down to the scan, which skips row groups that are within all bounds.
    invalid_df = df.filter(reduce(operator.or_, (~rule.holds for rule in rules)))
    return invalid_df.select(
        *keep, F.inline(F.array_compact(F.array(*map(build_violation, rules))))
    )
