"""Clean raw text reports and cast them to the bronze schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_lit
from skyledger.functions.parsing import (
    are_plain_numeric,
    marker_to_null,
    parse_minute,
    parse_number,
)
from skyledger.operators.skew import split_skewed_groups
from skyledger.schema import (
    BRONZE_SCHEMA,
    FEED_COLUMNS,
    FEED_NUMERIC_COLUMNS,
    FEED_STRING_COLUMNS,
    PEAK_WIND_AT_FIELD,
)

# Numeric columns whose format is checked once per row. Excludes peak_wind_time, where the feed writes a timestamp.
PRECHECKED_NUMERIC_COLUMNS = tuple(
    name for name in FEED_NUMERIC_COLUMNS if name != "peak_wind_time"
)


def cutoff_time(as_of: datetime | None) -> Column:
    """Return the cutoff for future-dated reports: ``as_of`` if given, otherwise the query start time."""
    return F.current_timestamp() if as_of is None else timestamp_lit(as_of)


def cast_feed_column(column: str, is_plain_numeric: Column | None = None) -> Column:
    """Cast a raw feed column to its bronze type. Missing or unparseable values become null.

    ``is_plain_numeric`` applies only to numeric columns.
    """
    if column in FEED_STRING_COLUMNS:
        return marker_to_null(F.col(column))
    return (
        parse_minute(F.col(column))
        if column == "valid"
        else parse_number(F.col(column), is_plain_numeric)
    )


def cast_reports(raw_df: DataFrame, peak_times: bool = False) -> DataFrame:
    """Select ``run_month`` and the feed columns cast to bronze types, plus ``peak_wind_at`` if ``peak_times``."""
    peak_cols = (
        [parse_minute(F.col("peak_wind_time")).alias(PEAK_WIND_AT_FIELD.name)]
        if peak_times
        else []
    )
    casts = {
        name: cast_feed_column(
            name, F.col("plain") if name in PRECHECKED_NUMERIC_COLUMNS else None
        )
        for name in FEED_COLUMNS
    }
    # Using an expression twice makes Spark codegen give it its own method. One method would be too large to compile.
    cols = (
        (F.least(expr, expr) if name in FEED_NUMERIC_COLUMNS else expr).alias(name)
        for name, expr in casts.items()
    )
    return raw_df.withColumn(
        "plain", are_plain_numeric(*PRECHECKED_NUMERIC_COLUMNS)
    ).select("run_month", *cols, *peak_cols)


def deduplicate_reports(typed_df: DataFrame) -> DataFrame:
    """Drop duplicate reports within each run month, keeping the latest peak wind time."""
    if PEAK_WIND_AT_FIELD.name not in typed_df.columns:
        return typed_df.distinct()
    return typed_df.groupBy(*BRONZE_SCHEMA.names).agg(
        F.max(PEAK_WIND_AT_FIELD.name).alias(PEAK_WIND_AT_FIELD.name)
    )


def nullify_invalid_keys(
    typed_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Replace empty station IDs and future timestamps with null, without dropping rows."""
    station, valid = F.col("station"), F.col("valid")
    return typed_df.withColumns(
        {
            "station": F.when(station != "", station),
            "valid": F.when(valid <= cutoff_time(as_of), valid),
        }
    )


def clean_reports(
    raw_df: DataFrame, as_of: datetime | None = None, peak_times: bool = False
) -> DataFrame:
    """Cast raw reports, deduplicate them within each run month, and set invalid keys to null.

    Order matters: ``10`` and ``10.00`` are duplicates, but reports with different future timestamps are both kept.
    """
    return nullify_invalid_keys(
        deduplicate_reports(cast_reports(raw_df, peak_times)), as_of
    )


def clean_by_station(
    raw_df: DataFrame, as_of: datetime | None = None, peak_times: bool = False
) -> DataFrame:
    """Return the same rows as :func:`clean_reports`, partitioned by run month and station.

    Skewed groups may span partitions. For all others, one shuffle handles both deduplication and partitioning.
    """
    keys = ("run_month", "station")
    regular_df, skewed_df = split_skewed_groups(
        raw_df.withColumn("station", cast_feed_column("station")), keys
    )
    reports = deduplicate_reports(
        cast_reports(regular_df, peak_times).repartition(*keys)
    )
    if skewed_df is not None:
        reports = reports.union(
            deduplicate_reports(cast_reports(skewed_df, peak_times)).hint(
                "rebalance", *keys
            )
        )
    return nullify_invalid_keys(reports, as_of)
