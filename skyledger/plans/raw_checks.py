"""Data quality checks for the raw layer: file validation, and rows that cannot be loaded into the fact table.

Findings are returned as report rows and never fail a run. Only a month with no input raises an error.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.parsing import (
    is_missing,
    marker_to_null,
    parse_minute,
    parse_station,
)
from skyledger.operators.cleaning import cutoff_time
from skyledger.operators.skew import allow_skew_join
from skyledger.runtime import materialize
from skyledger.schema import FEED_COLUMNS, string_fields
from skyledger.sources.dated_table import DatedTable, Layout
from skyledger.sources.file_trees import read_files
from skyledger.sources.raw_files import RAW_SCHEMA, profile_files

QUARANTINE_LAYOUT = Layout(StructType([*RAW_SCHEMA, *string_fields("reason")]))


def validate_files(files: DataFrame) -> DataFrame:
    """Return each Parquet file's size, status, row and missing value counts, and whether its schema matches the baseline."""
    is_ok = F.col("status") == "ok"
    missing_count = F.aggregate(
        "fields.missing", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return _with_baselines(files).select(
        "path",
        "run_month",
        "size_bytes",
        "status",
        "row_count",
        F.when(is_ok, missing_count).alias("missing_cells"),
        F.when(is_ok, F.col("schema") == F.col("baseline.schema")).alias(
            "schema_matches"
        ),
    )


def validate_folder(
    spark: SparkSession, raw_dir: str, months: Sequence[date]
) -> DataFrame:
    """Run :func:`validate_files` on ``months`` in ``raw_dir``. Raises an error if a month has no files."""
    return validate_files(read_files(spark, raw_dir, months, must_exist=True))


def missing_cells_by_file(files: DataFrame) -> DataFrame:
    """Count missing values in each column of every readable, non-empty Parquet file."""
    column_stats = (
        profile_files(files)
        .filter(F.col("status") == "ok")
        .select("path", "row_count", F.inline("fields"))
    )
    missing_ratio = F.col("missing") / F.col("row_count")
    return column_stats.select(
        "path",
        F.col("name").alias("column_name"),
        "row_count",
        "missing",
        missing_ratio.alias("missing_ratio"),
    )


def missing_cells_by_source(raw: DataFrame) -> DataFrame:
    """Count missing values per feed column and ``source_file`` in an existing raw DataFrame."""
    missing_counts = (
        (F.count("*") - F.count(marker_to_null(F.col(name)))).alias(name)
        for name in FEED_COLUMNS
    )
    file_stats = raw.groupBy("run_month", "source_file").agg(
        F.count("*").alias("row_count"), *missing_counts
    )
    column_stats = file_stats.unpivot(
        ["run_month", "source_file", "row_count"],
        list(FEED_COLUMNS),
        "column_name",
        "missing",
    )
    return column_stats.withColumn(
        "missing_ratio", F.col("missing") / F.col("row_count")
    )


def schema_differences(files: DataFrame) -> DataFrame:
    """Report each file's schema drift from its baseline: one row per differing field, or one if only reordered."""
    file_schema = F.col("schema")
    baseline_schema = F.col("baseline.schema")

    def get_type(schema: Column, name: Column) -> Column:
        return F.get(
            schema["types"], (F.array_position(schema["names"], name) - 1).cast("int")
        )

    def compare_field(name: Column) -> Column:
        types = (
            get_type(baseline_schema, name).alias("baseline_type"),
            get_type(file_schema, name).alias("file_type"),
        )
        return F.struct(name.alias("field"), *types)

    fields = F.transform(
        F.array_union(baseline_schema["names"], file_schema["names"]), compare_field
    )
    changed_fields = F.filter(
        fields, lambda field: ~field["baseline_type"].eqNullSafe(field["file_type"])
    )
    finding = (
        F.when(F.col("field").isNull(), "reordered")
        .when(F.col("file_type").isNull(), "only_in_baseline")
        .when(F.col("baseline_type").isNull(), "only_in_file")
        .otherwise("type_mismatch")
    )
    return (
        _with_baselines(files)
        .filter((F.col("status") == "ok") & (file_schema != baseline_schema))
        .select(
            "path",
            F.col("baseline.path").alias("baseline_path"),
            F.inline_outer(changed_fields),
        )
        .select(
            "path",
            "baseline_path",
            finding.alias("finding"),
            "field",
            "baseline_type",
            "file_type",
        )
    )


def find_invalid_reports(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return raw rows that lack the valid station or timestamp the fact table requires, with a ``reason`` column."""
    observation_time = parse_minute(F.col("valid"))
    reason = (
        F.when(parse_station(F.col("station")).isNull(), "no_station")
        .when(is_missing(F.col("valid")), "no_time")
        .when(observation_time.isNull(), "bad_time")
        .when(observation_time > cutoff_time(as_of), "future_time")
    )
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def quarantine_reports(
    raw: DataFrame,
    quarantine_dir: str,
    months: Sequence[date],
    as_of: datetime | None = None,
) -> DataFrame:
    """Overwrite the quarantine partitions for ``months`` with the output of :func:`find_invalid_reports`."""
    table = DatedTable(raw.sparkSession, quarantine_dir, QUARANTINE_LAYOUT)
    table.replace_partitions(
        find_invalid_reports(raw.filter(F.col("run_month").isin(list(months))), as_of),
        months,
    )
    return table.read(months)


def _with_baselines(files: DataFrame) -> DataFrame:
    """Return file profiles with ``schema`` and ``baseline``, the first valid file by path per network and month."""
    schema = F.struct(
        F.col("fields.name").alias("names"), F.col("fields.type").alias("types")
    )
    profiles = materialize(profile_files(files)).withColumn("schema", schema)
    baselines = (
        profiles.filter(F.col("status") == "ok")
        .groupBy("network", "run_month")
        .agg(F.min(F.struct("path", "schema")).alias("baseline"))
    )
    return profiles.join(allow_skew_join(baselines), ["network", "run_month"], "left")
