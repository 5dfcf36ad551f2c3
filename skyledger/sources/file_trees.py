"""Read and write directory trees as DataFrames with one row per file."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.file_names import extract_partition_value, unescape_path
from skyledger.runtime import job_settings, create_literal_df, materialize
from skyledger.sources.filesystem import RETIRED_DIR, FileSystem
from skyledger.tasks import files as file_tasks

# Supported month directory layouts, relative to the root. Each level may also be Hive-style (column=value).
MONTH_FOLDER_GLOBS = (
    "run_month={month:%Y-%m-%d}",
    "*/{{*=,}}{month:%Y}/{{*=,}}{month:%m}",
    "{{*=,}}{month:%Y}/{{*=,}}{month:%m}",
    "*/{month:%Y%m}",
    "{month:%Y%m}",
)

# Matches a network= path segment, or a first segment that is neither numeric nor another column=value.
NETWORK_PATTERN = r"(?:(?:\A|/)network=|\A(?![0-9]+/|[^/]*=))([^/]+)/"

# Captures the year and month from a landing directory name: 202301 or run_month=2023-01-01.
LANDED_MONTH_PATTERN = r"(?:\A|/)(?:run_month=)?([0-9]{4})-?([0-9]{2})(?:-01)?/"
STAGING_DIR = "_staged"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class MissingMonthError(LookupError):
    """Raised when a requested month has no input data."""

    def __init__(self, location: str, months: Iterable[date]):
        super().__init__(
            f"{location} has nothing for {', '.join(f'{month:%Y-%m}' for month in sorted(months))}"
        )


def find_month_folders(spark: SparkSession, root: str, month: date) -> list[str]:
    """Return the directories for ``month`` under ``root``."""
    fs = FileSystem(spark, root)
    patterns = (
        f"{fs.qualified(root)}/{template.format(month=month)}"
        for template in MONTH_FOLDER_GLOBS
    )
    return [folder for pattern in patterns for folder in fs.glob(pattern)]


def read_files(
    spark: SparkSession, root: str, months: Sequence[date], must_exist: bool = False
) -> DataFrame:
    """Read the files for ``months`` as root-relative ``path``, ``network``, ``run_month`` and binary ``content``.

    Other months are not listed. With ``must_exist``, raise :class:`MissingMonthError` if a month has no files.
    """
    monthly_dfs = [
        create_literal_df(spark, [], "path string, content binary, run_month date")
    ]
    for month in months:
        month_df = _read_folders(spark, find_month_folders(spark, root, month))
        if month_df is not None:
            monthly_dfs.append(month_df.withColumn("run_month", F.lit(month)))
        elif must_exist:
            raise MissingMonthError(root, [month])
    return reduce(DataFrame.union, monthly_dfs).select(
        _relative_path(spark, root).alias("path"),
        extract_network_from_path(spark, root).alias("network"),
        "run_month",
        "content",
    )


def extract_network_from_path(
    spark: SparkSession, root: str, path: Column | None = None
) -> Column:
    """Extract the network from the directories below ``root`` in a file's absolute ``path``."""
    return F.regexp_extract(_relative_path(spark, root, path), NETWORK_PATTERN, 1)


def read_text_files(
    spark: SparkSession, root: str, months: Sequence[date]
) -> DataFrame:
    """Like :func:`read_files`, but decode ``content`` as UTF-8, replacing invalid bytes."""
    return read_files(spark, root, months).withColumn(
        "content", _decode_utf8("content")
    )


def stream_text_files(
    spark: SparkSession, root: str, max_bytes_per_trigger: int
) -> DataFrame:
    """Stream the ``path``, ``run_month`` and text ``content`` of files landing in month directories under ``root``.

    Files must be complete before they get their final name. Files outside a month directory have a null run month.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    path = _relative_path(spark, root)
    year, month = (
        F.regexp_extract(path, LANDED_MONTH_PATTERN, group) for group in (1, 2)
    )
    run_month = F.concat_ws("-", year, month).try_cast("date")
    return reader.load(root, maxBytesPerTrigger=max_bytes_per_trigger).select(
        path.alias("path"),
        run_month.alias("run_month"),
        _decode_utf8("content").alias("content"),
    )


def write_binary_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` unchanged to its ``path`` under ``folder``, from the executors."""
    folder = FileSystem(files_df.sparkSession, folder).qualified(folder)
    write_fn = partial(file_tasks.write_files, folder=folder)
    files_df.select("path", "content").mapInArrow(write_fn, "path string").write.format(
        "noop"
    ).mode("append").save()


def overwrite_partitions(
    spark: SparkSession,
    write_fn: Callable[[str, str, Sequence[str]], None],
    root: str,
    levels: Sequence[str],
    months: Sequence[date],
) -> DataFrame:
    """Write data for ``months`` partitioned by ``levels``, overwriting only the leaf partitions that receive rows.

    Returns the ``levels`` values of partitions that fail to publish. These keep their data and do not block others.
    All output is first staged by ``write_fn(root, path, levels)``. If every month is new, whole subtrees are moved
    into place; otherwise the executors swap the leaf directories individually.
    """
    fs = FileSystem(spark, root)
    root = fs.qualified(root)
    with job_settings(spark):
        write_fn(root, f"{root}/{STAGING_DIR}", levels)
    if any(find_month_folders(spark, root, month) for month in months):
        depth = len(levels) - 1
        parent_dirs = [
            ("/".join(path.split("/")[-depth:]),)
            for path in fs.glob(f"{root}/{STAGING_DIR}" + "/*=*" * depth)
        ]
        publish = partial(
            file_tasks.publish_leaves,
            folder=root,
            staged=STAGING_DIR,
            retired=f"{RETIRED_DIR}/{uuid.uuid4().hex}",
        )
        failed_df = materialize(
            create_literal_df(spark, parent_dirs, "branch string").mapInArrow(
                publish, "leaf string"
            )
        )
    else:
        fs.move(f"{root}/{STAGING_DIR}", root)
        failed_df = create_literal_df(spark, [], "leaf string")
    return failed_df.select(
        *(
            extract_partition_value(F.col("leaf"), column).alias(column)
            for column in levels
        )
    )


def _read_folders(spark: SparkSession, folders: list[str]) -> DataFrame | None:
    if not folders:
        return None
    with job_settings(spark):
        scan = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folders)
        )
    # The scan omits zero-byte files, but inputFiles() includes them. Keep that listing in the JVM.
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    if uris.isEmpty():
        return None
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    paths_df = DataFrame(uri_dataset.toDF(), spark).select(
        _strip_scheme(unescape_path(F.col("value"))).alias("path")
    )
    scanned_df = scan.select(_strip_scheme(F.col("path")).alias("path"), "content")
    empty_files_df = paths_df.join(scanned_df, "path", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    return scanned_df.union(empty_files_df)


def _decode_utf8(column_name: str) -> Column:
    return F.make_valid_utf8(F.col(column_name).cast("string"))


def _relative_path(
    spark: SparkSession, root: str, path: Column | None = None
) -> Column:
    prefix = _strip_scheme(F.lit(FileSystem(spark, root).qualified(root)))
    return F.substr(
        _strip_scheme(F.col("path") if path is None else path), F.length(prefix) + 2
    )


def _strip_scheme(uri: Column) -> Column:
    return F.regexp_replace(uri, r"\A[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")
