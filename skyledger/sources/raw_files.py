"""Raw layer readers: fail-fast with Spark's Parquet reader, or file by file to tolerate corrupt files."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.file_names import unescape_path
from skyledger.operators.skew import spread
from skyledger.runtime import job_settings, create_literal_df, materialize
from skyledger.schema import (
    FEED_COLUMNS,
    MISSING_MARKER,
    RAW_COLUMNS,
    RUN_MONTH_FIELD,
    string_fields,
)
from skyledger.sources.datasets import DATASET_SCHEMAS
from skyledger.sources.dated_table import DatedTable, Layout
from skyledger.sources.file_trees import (
    MissingMonthError,
    find_month_folders,
    extract_network_from_path,
    read_files,
)
from skyledger.sources.filesystem import FileSystem
from skyledger.tasks import parquet as parquet_tasks

RAW_SCHEMA = DATASET_SCHEMAS["raw_observations"]
FILE_FINDINGS_LAYOUT = Layout(
    StructType([*string_fields("path"), RUN_MONTH_FIELD, *string_fields("reason")])
)


def is_partitioned_by_month(spark: SparkSession, location: str) -> bool:
    """Return whether the raw data is stored in month directories rather than as one flat dataset."""
    return FileSystem(spark, location).has_folders(location)


def read_raw(spark: SparkSession, location: str, months: Sequence[date]) -> DataFrame:
    """Read the raw reports for ``months`` using the fixed string schema, plus ``source_file`` and ``run_month``.

    ``location`` is either a tree of month directories, where only the requested months are listed, or a flat
    Parquet dataset that already has those two columns. Missing columns are read as null and extra columns
    are ignored. An unreadable file or a missing month directory raises an error.
    """
    if not is_partitioned_by_month(spark, location):
        return (
            spark.read.schema(RAW_SCHEMA)
            .parquet(location)
            .filter(F.col("run_month").isin(list(months)))
        )
    monthly_dfs = [create_literal_df(spark, [], RAW_SCHEMA)]
    for month in months:
        folders = find_month_folders(spark, location, month)
        if not folders:
            raise MissingMonthError(location, [month])
        reader = spark.read.schema(StructType(string_fields(*RAW_COLUMNS))).option(
            "recursiveFileLookup", True
        )
        with job_settings(spark):
            month_df = reader.parquet(*folders, pathGlobFilter="*.parquet")
        monthly_dfs.append(
            month_df.select(*RAW_COLUMNS, "_metadata.file_path", F.lit(month))
        )
    return reduce(DataFrame.union, monthly_dfs)


def extract_source_network(spark: SparkSession, location: str) -> Column:
    """Extract a :func:`read_raw` row's network from its directory, or the ``source_file`` prefix for flat data."""
    if is_partitioned_by_month(spark, location):
        return extract_network_from_path(
            spark, location, unescape_path(F.col("source_file"))
        )
    return F.substring_index("source_file", "/", 1)


def filter_parquet_files(files_df: DataFrame) -> DataFrame:
    """Keep files with a ``.parquet`` extension, excluding markers, checksums and other files."""
    return files_df.filter(F.col("path").endswith(".parquet"))


def profile_files(files_df: DataFrame) -> DataFrame:
    """Profile each Parquet file on the executors.

    Adds ``size_bytes``, ``row_count``, ``fields`` (each column's name, type and missing value count) and
    ``status``: ``empty``, ``unreadable``, ``no_rows`` or ``ok``.
    """
    parquet_files_df = spread(filter_parquet_files(files_df)).withColumn(
        "size_bytes", F.length("content").cast("long")
    )
    schema = f"{parquet_files_df.drop('content').schema.toDDL()}, {parquet_tasks.PROFILE_SCHEMA}"
    profiles = parquet_files_df.mapInArrow(
        partial(parquet_tasks.profile_files, marker=MISSING_MARKER), schema
    )
    status = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(F.col("row_count").isNull(), "unreadable")
        .when(F.col("row_count") == 0, "no_rows")
        .otherwise("ok")
    )
    return profiles.withColumn("status", status)


def scan_files(
    files_df: DataFrame, quarantine_dir: str, months: Sequence[date] = ()
) -> DataFrame:
    """Return ``path``, ``run_month`` and the feed columns, matched by exact name, for all rows in valid files.

    Each file is decoded once, reading only the feed columns. Files that are ``empty``, ``unreadable`` or have a
    non-string feed column (``not_text``) yield no rows. They are recorded in ``quarantine_dir``, overwriting earlier
    entries for their months and for ``months``.
    """
    parquet_files_df = spread(
        filter_parquet_files(files_df).select("path", "run_month", "content")
    )
    schema = StructType(
        [
            *parquet_files_df.drop("content").schema,
            *string_fields("reason", *FEED_COLUMNS),
        ]
    )
    scanned_df = materialize(
        parquet_files_df.mapInArrow(
            partial(parquet_tasks.scan_files, columns=FEED_COLUMNS), schema
        )
    )
    quarantine_table = DatedTable(
        files_df.sparkSession, quarantine_dir, FILE_FINDINGS_LAYOUT
    )
    quarantine_table.replace_partitions(
        scanned_df.filter(F.col("reason").isNotNull()), months
    )
    return scanned_df.filter(F.col("reason").isNull()).drop("reason")


def scan_folder(
    spark: SparkSession, raw_dir: str, months: Sequence[date], quarantine_dir: str
) -> DataFrame:
    """Run :func:`scan_files` on the files for ``months`` under ``raw_dir``."""
    return scan_files(read_files(spark, raw_dir, months), quarantine_dir, months)
