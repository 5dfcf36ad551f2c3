"""Audits of raw data lost during cleaning: unparseable values and the METAR text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.coded_report import (
    ROUNDING_TOLERANCES,
    extract_metar_body,
    parse_metar_readings,
)
from skyledger.functions.parsing import parse_minute, parse_number
from skyledger.schema import FEED_NUMERIC_COLUMNS, MISSING_MARKER


def count_cast_failures(raw: DataFrame) -> DataFrame:
    """Count null, marked-missing, parsed and unparseable values per month for each column that is cast."""
    # The columns have low cardinality, so aggregate first and parse each distinct value only once.
    cells = raw.unpivot(
        "run_month", ["valid", *FEED_NUMERIC_COLUMNS], "column_name", "text"
    )
    text = F.col("text")
    is_timestamp = F.col("column_name") == "valid"
    is_parseable = F.when(is_timestamp, parse_minute(text).isNotNull()).otherwise(
        parse_number(text).isNotNull()
    )
    outcome = (
        F.when(text.isNull(), "null")
        .when(text == MISSING_MARKER, "marker")
        .when(is_parseable, "parsed")
    )
    value_counts = (
        cells.groupBy(*cells.columns)
        .count()
        .withColumn("fate", outcome.otherwise("lost"))
    )
    failure_sort_key = F.when(
        F.col("fate") == "lost", F.struct(-F.col("count"), "text")
    )
    return value_counts.groupBy("run_month", "column_name").agg(
        *(
            F.sum(F.when(F.col("fate") == name, F.col("count")).otherwise(0)).alias(
                f"{name}_cells"
            )
            for name in ("null", "marker", "parsed", "lost")
        ),
        F.min(failure_sort_key)["text"].alias("top_lost_value"),
    )


def compare_with_metar(raw: DataFrame) -> DataFrame:
    """Compare feed values with the METAR text, which cleaning drops, per month and reading.

    A ``recoverable`` value is missing from the feed and would be mean-imputed even though the METAR contains it.
    """
    reports = raw.withColumn("groups", extract_metar_body(F.col("metar")))
    value_pairs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ROUNDING_TOLERANCES[name]).alias("rounding"),
            F.col(name).alias("text"),
            metar_value.alias("coded"),
        )
        for name, metar_value in parse_metar_readings(F.col("groups")).items()
    )
    cells = reports.select("run_month", F.inline(F.array(*value_pairs)))
    compared = cells.withColumn(
        "agrees",
        F.abs(parse_number(F.col("text")) - F.col("coded")) <= F.col("rounding"),
    )
    return compared.groupBy("run_month", "column_name").agg(
        F.count("coded").alias("coded_cells"),
        F.count_if("agrees").alias("agreeing"),
        F.count_if(~F.col("agrees")).alias("conflicting"),
        (F.count("coded") - F.count("agrees")).alias("recoverable"),
    )
