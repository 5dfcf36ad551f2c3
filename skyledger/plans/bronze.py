"""Bronze layer: cleaned monthly partitions, their data quality report, and the consolidated bronze table."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.parsing import parse_minute
from skyledger.operators.cleaning import clean_by_station, clean_reports
from skyledger.operators.skew import (
    count_row_occurrences,
    materialize_lookup,
    number_rows,
)
from skyledger.runtime import (
    use_small_shuffle_partitions,
    job_settings,
    create_literal_df,
    materialize,
)
from skyledger.schema import (
    BRONZE_SCHEMA,
    FEED_COLUMNS,
    PEAK_WIND_AT_FIELD,
    get_bronze_type,
    string_fields,
)
from skyledger.sources.dated_table import SMALL_FILE_READ_OPTIONS, DatedTable, Layout
from skyledger.sources.file_trees import MissingMonthError
from skyledger.sources.filesystem import FileSystem
from skyledger.sources.raw_files import read_raw

LOG = logging.getLogger(__name__)

BRONZE_FOLDER_LAYOUT = Layout(BRONZE_SCHEMA, folders=("station",))
PEAK_TIMES_LAYOUT = Layout(
    StructType([*BRONZE_SCHEMA, PEAK_WIND_AT_FIELD]), folders=("station",)
)

KEY_COLUMNS = ("station", "valid")
MAX_KEY_NULL_RATIO = 0.2


class SchemaFinding(NamedTuple):
    """A feed column that does not match its bronze type. ``actual_type`` is None if the column is missing."""

    column_name: str
    expected_type: str
    actual_type: str | None

    def __str__(self) -> str:
        return f"{self.column_name}: expected {self.expected_type}, found {self.actual_type or 'no column'}"


def bronze_folders(
    spark: SparkSession, bronze_dir: str, peak_times: bool = False
) -> DatedTable:
    """Return the table of cleaned months under ``bronze_dir``.

    Station partition values such as ``0007`` are read as strings. ``peak_times`` adds ``peak_wind_at`` to the
    schema, which is null for months written without it.
    """
    return DatedTable(
        spark, bronze_dir, PEAK_TIMES_LAYOUT if peak_times else BRONZE_FOLDER_LAYOUT
    )


def clean_months(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    months: Sequence[date],
    as_of: datetime | None = None,
    peak_times: bool = False,
) -> None:
    """Clean the raw data for ``months`` and write it as Parquet, partitioned by month and station.

    Each month's partition is fully overwritten, and other months are unaffected. Timestamps after ``as_of``
    (default: now) are set to null. ``peak_times`` adds the peak wind timestamp as ``peak_wind_at``.
    """
    cleaned_df = clean_by_station(read_raw(spark, raw_dir, months), as_of, peak_times)
    with use_small_shuffle_partitions(spark):
        bronze_folders(spark, bronze_dir, peak_times).replace_partitions(
            cleaned_df, months, shuffle=False
        )


def add_peak_times(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    months: Sequence[date],
    as_of: datetime | None = None,
) -> None:
    """Backfill ``peak_wind_at`` in the bronze rows of ``months`` from their raw source rows.

    No rows are added, dropped or otherwise modified. Pass the ``as_of`` used for cleaning, so that reports whose
    timestamp was set to null still match. Such reports can be duplicates, which are matched to their source rows
    one-to-one.
    """

    def number_duplicates(rows: DataFrame) -> DataFrame:
        struct_df = rows.select(
            F.struct(*BRONZE_SCHEMA.names).alias("report"), PEAK_WIND_AT_FIELD.name
        )
        return number_rows(struct_df, ["report"], [PEAK_WIND_AT_FIELD.name], "copy")

    cleaned_df = read_cleaned_months(spark, bronze_dir, months)
    raw_peak_df = read_raw(spark, raw_dir, months).filter(
        parse_minute(F.col("peak_wind_time")).isNotNull()
    )
    source_df = materialize(clean_reports(raw_peak_df, as_of, peak_times=True))

    # Few reports have a peak wind. Flag candidates by hash in one scan of the small files, then compare only those.
    row_hash = F.xxhash64(*BRONZE_SCHEMA.names)
    source_hashes = materialize_lookup(
        source_df.select(row_hash.alias("digest")).distinct()
    )
    joined_df = cleaned_df.join(source_hashes, row_hash == F.col("digest"), "left")
    flagged_df = materialize(
        joined_df.select(*BRONZE_SCHEMA.names, F.isnotnull("digest").alias("may_match"))
    )
    flagged_df = flagged_df.withColumn(
        PEAK_WIND_AT_FIELD.name, F.lit(None).cast(PEAK_WIND_AT_FIELD.dataType)
    )

    candidates = number_duplicates(flagged_df.filter("may_match")).drop(
        PEAK_WIND_AT_FIELD.name
    )
    enriched_df = candidates.join(
        number_duplicates(source_df), ["report", "copy"], "left"
    )
    backfilled_df = enriched_df.select("report.*", PEAK_WIND_AT_FIELD.name).union(
        flagged_df.filter("NOT may_match").drop("may_match")
    )
    bronze_folders(spark, bronze_dir, peak_times=True).replace_partitions(
        backfilled_df, months
    )


def read_cleaned_months(
    spark: SparkSession, bronze_dir: str, months: Sequence[date]
) -> DataFrame:
    """Read the cleaned rows for ``months``, raising ``MissingMonthError`` if any month has not been cleaned."""
    table = bronze_folders(spark, bronze_dir)
    if missing_months := set(months) - set(table.partitions()):
        raise MissingMonthError(bronze_dir, missing_months)
    return table.read(months)


def append_months(
    spark: SparkSession,
    bronze_dir: str,
    table: str,
    months: Sequence[date],
    only_new: bool = False,
) -> None:
    """Append cleaned months to ``table`` one at a time, creating the table if it does not exist.

    This is not an upsert: appending a month twice duplicates its rows, which :func:`reload_month` can repair.
    ``only_new`` skips rows already in the table, such as those from a previously fetched network.
    """

    def append(rows: DataFrame) -> None:
        with job_settings(spark):
            rows.write.saveAsTable(
                table, format="parquet", mode="append", partitionBy="run_month"
            )

    if not months:
        append(create_literal_df(spark, [], BRONZE_SCHEMA))
    for month in months:
        rows = read_cleaned_months(spark, bronze_dir, [month])
        if only_new and spark.catalog.tableExists(table):
            existing_rows = (
                spark.table(table)
                .filter(F.col("run_month") == month)
                .select(*rows.columns)
            )
            rows = rows if existing_rows.isEmpty() else rows.exceptAll(existing_rows)
        append(rows)


def reload_month(table: DatedTable, month: date, rows: DataFrame | None = None) -> None:
    """Overwrite one month of the bronze table with that month of ``rows``, or deduplicate it if ``rows`` is None."""
    month_df = (
        table.read([month]).distinct()
        if rows is None
        else rows.filter(F.col("run_month") == month)
    )
    table.replace_partitions(month_df, [month], shuffle=False)


def schema_findings(schema: StructType) -> list[SchemaFinding]:
    """Return the feed columns that are missing from ``schema`` or have the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in schema}
    columns = (
        SchemaFinding(
            name, get_bronze_type(name).simpleString(), actual_types.get(name)
        )
        for name in FEED_COLUMNS
    )
    return [column for column in columns if column.actual_type != column.expected_type]


def quality_report(
    bronze: DataFrame,
    months: Sequence[date] | None = None,
    extra: Sequence[Column] = (),
    keys_first: bool = False,
) -> DataFrame:
    """Check each run month for missing data, duplicate rows, schema mismatches and excessive null keys.

    ``status`` is ``passed``, ``warning`` or ``failed``. A month in ``months`` fails if it has no rows, and its other
    checks are skipped. ``schema_details`` lists each missing or mistyped column. Findings never raise an exception.
    ``extra`` adds aggregates over a month's distinct rows, each of which has its number of occurrences in ``count``.
    ``keys_first`` produces the same report with three scans and a much smaller shuffle, which is faster on large files.
    """
    if months is not None:
        bronze = bronze.filter(F.col("run_month").isin(list(months)))
    findings = [str(finding) for finding in schema_findings(bronze.schema)]
    missing_columns = {
        name: F.lit(None).cast(get_bronze_type(name))
        for name in FEED_COLUMNS
        if name not in bronze.columns
    }
    rows = bronze.withColumns(missing_columns).select("run_month", *FEED_COLUMNS)
    occurrence_counts = (
        count_row_occurrences(rows, ["run_month", *KEY_COLUMNS])
        if keys_first
        else rows.groupBy(*rows.columns).count()
    )

    row_count = F.sum("count")
    distinct_count = F.count("*")
    checks = {
        "row_count": row_count,
        "distinct_rows": distinct_count,
        "has_duplicates": distinct_count < row_count,
    }
    has_warning = checks["has_duplicates"] | F.lit(bool(findings))
    for key in KEY_COLUMNS:
        null_count = F.sum(F.when(F.col(key).isNull(), F.col("count")).otherwise(0))
        exceeds_threshold = null_count / row_count > MAX_KEY_NULL_RATIO
        checks |= {
            f"{key}_nulls": null_count,
            f"{key}_null_ratio": null_count / row_count,
            f"{key}_warning": exceeds_threshold,
        }
        has_warning |= exceeds_threshold
    checks |= {
        "schema_findings": F.lit(len(findings)).cast("long"),
        "schema_details": F.lit(findings).cast("array<string>"),
        "status": F.when(has_warning, "warning").otherwise("passed"),
    }
    report = occurrence_counts.groupBy("run_month").agg(
        *(check.alias(name) for name, check in checks.items()), *extra
    )
    if months is None:
        return report
    months_df = create_literal_df(
        bronze.sparkSession, [(month,) for month in set(months)], "run_month date"
    )
    return months_df.join(report, "run_month", "left").fillna(
        {"row_count": 0, "status": "failed"}
    )


def read_with_stored_schema(
    spark: SparkSession, bronze_dir: str, months: Sequence[date] | None = None
) -> dict[date, DataFrame]:
    """Read each of ``months`` (default: all) with the schema stored in its files, without modifying the directory.

    Only ``station`` gets an explicit type (string), and only when it is a partition column. A month without files
    yields an empty DataFrame.
    """
    fs = FileSystem(spark, bronze_dir)
    prefix = "run_month="
    if months is None:
        months = [
            date.fromisoformat(name[len(prefix) :])
            for name in fs.names(bronze_dir)
            if name.startswith(prefix)
        ]

    def infer_schema(folder: str) -> StructType | None:
        """Return the first file's schema. Spark would infer the same one, but only after listing every file."""
        for name in sorted(fs.names(folder), key=lambda name: f"{name}/"):
            try:
                return spark.read.parquet(
                    f"{folder}/{_escape_glob(name)}", recursiveFileLookup=True
                ).schema
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
        return None

    def read_partition(folder: str) -> DataFrame:
        if (schema := infer_schema(folder)) is None:
            return create_literal_df(spark, [], BRONZE_SCHEMA)
        partitioned_by_station = "station" not in schema.names and fs.has_folders(
            folder
        )
        reader = spark.read.schema(
            StructType([*schema, *string_fields("station")])
            if partitioned_by_station
            else schema
        )
        with job_settings(spark):
            return reader.options(**SMALL_FILE_READ_OPTIONS).parquet(
                folder, recursiveFileLookup=not partitioned_by_station
            )

    return {
        month: read_partition(f"{bronze_dir}/{prefix}{month}").withColumn(
            "run_month", F.lit(month)
        )
        for month in months
    }


def stored_quality_report(
    spark: SparkSession,
    stored: Mapping[date, DataFrame],
    extra: Callable[[StructType], Sequence[Column]] = lambda schema: (),
) -> DataFrame:
    """Run :func:`quality_report` on each month from :func:`read_with_stored_schema`, using that month's schema.

    ``extra`` takes a month's schema and returns additional aggregates for the report.
    """
    reports = [
        quality_report(rows, [month], extra(rows.schema))
        for month, rows in stored.items()
    ]
    if not reports:
        return quality_report(
            create_literal_df(spark, [], BRONZE_SCHEMA), extra=extra(BRONZE_SCHEMA)
        )
    return reduce(DataFrame.union, reports)


def audit_stored_schema(
    spark: SparkSession, bronze_dir: str, months: Sequence[date] | None = None
) -> DataFrame:
    """Report the stored type, ``status``, row count and null count of each feed column per month.

    ``status`` is ``ok``, ``absent`` or ``mistyped``. Months that do not pass :func:`stored_quality_report` are
    logged. An empty month fails and is omitted from the result.
    """
    report = materialize(
        stored_quality_report(
            spark, read_with_stored_schema(spark, bronze_dir, months), _audit_columns
        )
    )
    for row in (
        report.drop("described")
        .filter("status != 'passed'")
        .orderBy("run_month")
        .collect()
    ):
        LOG.warning("Bronze quality: %s", row.asDict())
    return report.select("run_month", F.inline("described"))


def station_inventory(bronze: DataFrame) -> DataFrame:
    """Return the row count, time range and non-null reading count per run month and station."""
    non_null_count_sql = " + ".join(
        f"count({name})" for name in FEED_COLUMNS if name not in KEY_COLUMNS
    )
    return bronze.groupBy("run_month", "station").agg(
        F.count("*").alias("row_count"),
        F.min("valid").alias("first_valid"),
        F.max("valid").alias("last_valid"),
        F.expr(non_null_count_sql).alias("filled_cells"),
    )


def _escape_glob(name: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", name)


def _audit_columns(schema: StructType) -> list[Column]:
    actual_types = {field.name: field.dataType.simpleString() for field in schema}

    def profile_column(name: str) -> Column:
        expected = get_bronze_type(name).simpleString()
        actual = actual_types.get(name)
        null_count = F.sum(F.when(F.isnull(name), F.col("count")).otherwise(0))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(expected).alias("expected_type"),
            F.lit(actual).cast("string").alias("actual_type"),
            F.lit(
                "ok" if actual == expected else "mistyped" if actual else "absent"
            ).alias("status"),
            F.sum("count").alias("row_count"),
            (null_count if actual else F.lit(None).cast("long")).alias("null_cells"),
        )

    return [F.array(*map(profile_column, FEED_COLUMNS)).alias("described")]
