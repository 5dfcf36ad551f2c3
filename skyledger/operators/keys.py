"""Surrogate key generation and column renaming for the bronze-to-staging transformation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_month, utc_text
from skyledger.operators.skew import number_rows
from skyledger.schema import (
    FACT_COLUMNS,
    FEED_TO_FACT_COLUMNS,
    FEED_COLUMNS,
    FEED_READING_COLUMNS,
    READING_COLUMNS,
)

NULL_KEY_PART = "_null_"


def observation_id(
    time_col: str, station_col: str = "station", ordinal_col: str = "ordinal"
) -> Column:
    """Return the MD5 hash of a report's UTC timestamp, station and ordinal, concatenated with hyphens."""
    key_parts = (
        utc_text(time_col),
        F.col(station_col),
        F.col(ordinal_col).cast("string"),
    )
    return F.md5(
        F.concat_ws(
            "-", *(F.coalesce(part, F.lit(NULL_KEY_PART)) for part in key_parts)
        )
    )


def with_observation_keys(bronze_df: DataFrame) -> DataFrame:
    """Return a unique ``observation_id`` and the ``ordinal`` used to build it, followed by the feed columns.

    Station and timestamp are not a unique key, so reports that share them are numbered in order of their readings.
    This makes the ID independent of input order and of reports for other stations or timestamps.
    """
    numbered_df = number_rows(
        bronze_df.select(*FEED_COLUMNS),
        ("station", "valid"),
        FEED_READING_COLUMNS,
        "ordinal",
    )
    return numbered_df.select(
        observation_id("valid").alias("observation_id"), "ordinal", *FEED_COLUMNS
    )


def with_fact_names(bronze_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the feed columns under their fact table names, and add the month as ``partition_date``."""
    renamed_df = bronze_df.selectExpr(
        *keep,
        *(
            f"{feed_col} AS {fact_col}"
            for feed_col, fact_col in FEED_TO_FACT_COLUMNS.items()
        ),
    )
    return renamed_df.withColumn("partition_date", utc_month("observation_time"))


def to_staging(bronze_df: DataFrame, clustered: bool = False) -> DataFrame:
    """Convert bronze rows to the fact table schema, with the same IDs as :func:`with_observation_keys`.

    If ``clustered`` is set, the output is range-partitioned by month, station and timestamp, ready to be written.
    """
    keys = ("partition_date", "station", "observation_time")
    numbered_df = number_rows(
        with_fact_names(bronze_df), keys, READING_COLUMNS, "ordinal", clustered
    )
    return numbered_df.withColumn(
        "observation_id", observation_id("observation_time")
    ).selectExpr(*FACT_COLUMNS)
