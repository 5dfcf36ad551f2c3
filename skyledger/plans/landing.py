"""Jobs that convert between CSV files and the all-string raw layer."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.csv_text import split_cells, split_lines
from skyledger.functions.file_names import (
    FILE_NAME_COLUMNS,
    is_valid_file_name,
    parse_file_name,
    extract_file_prefix,
)
from skyledger.runtime import (
    run_concurrently,
    use_small_input_splits,
    create_literal_df,
    materialize,
)
from skyledger.schema import RAW_COLUMNS, RUN_MONTH_FIELD, string_fields
from skyledger.sources.csv_files import (
    EXTRA_COLUMNS_FIELD,
    MAX_EXTRA_COLUMNS,
    PARSED_COLUMNS,
    ROWS_PER_FILE,
    distribute_chunks,
    repartition_for_chunks,
    parse_documents,
    read_chunks,
    split_documents,
    with_extra_columns,
    write_chunks,
)
from skyledger.sources.dated_table import DatedTable, Layout
from skyledger.sources.file_trees import find_month_folders, read_text_files
from skyledger.sources.raw_files import FILE_FINDINGS_LAYOUT

# The month in a file's name can differ from the run month that landed it. Partition by run month first, so that
# converting a redelivered file never overwrites an earlier run's output for the same station and month.
ROUTED_LAYOUT = Layout(
    StructType(
        [RUN_MONTH_FIELD, *string_fields("path", *FILE_NAME_COLUMNS, *PARSED_COLUMNS)]
    ),
    folders=("file_year", "file_month", "file_station"),
)
COMPACTED_LAYOUT = Layout(
    StructType([RUN_MONTH_FIELD, *string_fields(*PARSED_COLUMNS)])
)
EXPORT_SCHEMA = StructType(
    [*string_fields(*RAW_COLUMNS), RUN_MONTH_FIELD, *string_fields("file_station")]
)


def is_csv_file() -> Column:
    """Check whether ``path`` ends in ``.csv``, which indicates a fully written CSV file."""
    return F.col("path").endswith(".csv")


def parse_csv_files(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Parse each file's ``content`` into one row of strings per data line, preceded by the ``keep`` columns.

    The chunks of a large file are distributed round-robin across tasks, regardless of the number of other files.
    """
    files_with_slot = files.withColumn("slot", F.hash("path").cast("long"))
    chunks = split_documents(
        files_with_slot, split_lines(F.col("content")), (*keep, "slot")
    )
    return parse_documents(distribute_chunks(chunks), keep)


def conversion_findings(files: DataFrame) -> DataFrame:
    """Return the files that :func:`convert_files` skips or cannot parse, with the reason for each."""
    header = split_cells(F.regexp_extract("content", r"[^\r\n]+", 0))
    reason = (
        F.when(~is_csv_file(), "not_csv")
        .when(~is_valid_file_name("path"), "bad_name")
        .when(~F.col("content").rlike(r"[^\r\n]"), "empty")
        .when(~F.arrays_overlap(header, F.lit(list(RAW_COLUMNS))), "unreadable_header")
    )
    return files.select("path", "run_month", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def convert_files(
    files: DataFrame, output_dir: str, months: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Convert the landed files of ``months`` to Parquet, partitioned by the year, month and station in their names.

    Returns the stored rows (``output_dir/raw``) and findings (``output_dir/findings``). Invalid files do not fail
    the job, and a rerun overwrites all previous output for these run months.
    """
    spark = files.sparkSession
    files = files.filter(F.col("run_month").isin(list(months)))
    raw_table = DatedTable(spark, f"{output_dir}/raw", ROUTED_LAYOUT)
    findings_table = DatedTable(spark, f"{output_dir}/findings", FILE_FINDINGS_LAYOUT)
    csv_files = files.filter(is_csv_file() & is_valid_file_name("path")).withColumns(
        parse_file_name("path")
    )
    rows = parse_csv_files(csv_files, keep=("run_month", "path", *FILE_NAME_COLUMNS))
    # All rows of a file belong to the same output partition, so no shuffle is needed.
    run_concurrently(
        spark,
        [
            lambda: raw_table.replace_partitions(rows, months, shuffle=False),
            lambda: findings_table.replace_partitions(
                conversion_findings(files), months
            ),
        ],
    )
    return raw_table.read(months), findings_table.read(months)


def convert_folder(
    spark: SparkSession, csv_dir: str, output_dir: str, months: Sequence[date]
) -> tuple[DataFrame, DataFrame]:
    """Run :func:`convert_files` on a directory of CSV files."""
    return convert_files(read_text_files(spark, csv_dir, months), output_dir, months)


def compact_reports(
    rows: DataFrame, output_dir: str, months: Sequence[date] = ()
) -> DataFrame:
    """Write all-string rows as Parquet partitioned by month, compacted into as few files as their size allows.

    Overwrites the partitions for ``months`` and for every month in ``rows``. Returns the full table at ``output_dir``.
    """
    table = DatedTable(rows.sparkSession, output_dir, COMPACTED_LAYOUT)
    table.replace_partitions(rows, months)
    return table.read()


def compact_files(
    files: DataFrame, output_dir: str, months: Sequence[date] = ()
) -> DataFrame:
    """Parse CSV files and write them with :func:`compact_reports`. Column order may vary between files."""
    rows = parse_csv_files(files.filter(is_csv_file()), keep=("run_month",))
    return compact_reports(rows, output_dir, months)


def compact_folder(
    spark: SparkSession, csv_dir: str, output_dir: str, months: Sequence[date]
) -> DataFrame:
    """Run :func:`compact_files` on a directory of CSV files."""
    return compact_files(read_text_files(spark, csv_dir, months), output_dir, months)


def load_with_schema_evolution(
    files: DataFrame, output_dir: str, months: Sequence[date]
) -> DataFrame:
    """Load files like :func:`compact_files`, promoting extra header fields to columns that can be selected and pruned.

    Each month is written with the columns found in its own files, so adding a column never rewrites earlier months.
    Returns the full table at ``output_dir`` with a merged schema, where a column is null for months that lack it.
    """
    spark = files.sparkSession
    csv_files = files.filter(is_csv_file() & F.col("run_month").isin(list(months)))
    parsed_df = materialize(parse_csv_files(csv_files, keep=("run_month",)))
    for month in sorted(months):
        rows = with_extra_columns(parsed_df.filter(F.col("run_month") == month))
        if len(rows.columns) - len(parsed_df.columns) < MAX_EXTRA_COLUMNS:
            rows = rows.drop(EXTRA_COLUMNS_FIELD)
        DatedTable(spark, output_dir, Layout(rows.schema)).replace_partitions(
            rows, [month]
        )
    if not DatedTable(spark, output_dir, COMPACTED_LAYOUT).partitions():
        return create_literal_df(
            spark, [], StructType([*string_fields(*RAW_COLUMNS), RUN_MONTH_FIELD])
        )
    return spark.read.parquet(output_dir, mergeSchema=True)


def column_inventory(raw_df: DataFrame) -> DataFrame:
    """Profile each string column per run month: ``extra`` flag, row count, non-null count, minimum and maximum."""

    def profile_column(name: str) -> Column:
        column = F.col(f"`{name.replace('`', '``')}`")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name not in RAW_COLUMNS).alias("extra"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled_cells"),
            F.min(column).alias("least_value"),
            F.max(column).alias("greatest_value"),
        )

    profiles = F.array(
        *(profile_column(name) for name in raw_df.columns if name != "run_month")
    )
    return (
        raw_df.groupBy("run_month")
        .agg(profiles.alias("described"))
        .select("run_month", F.inline("described"))
    )


def export_csv(
    raw_df: DataFrame,
    output_dir: str,
    months: Sequence[date],
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write raw reports as CSV with headers, partitioned by month and source station, and read the files back.

    Each partition is split into files of ``rows_per_file`` rows, plus one for any remainder. A rerun fully
    overwrites each month's partition.
    """
    spark = raw_df.sparkSession
    rows = raw_df.select(
        "run_month",
        extract_file_prefix("source_file").alias("file_station"),
        *RAW_COLUMNS,
    )

    def export_month(month: date) -> None:
        partition_columns = ["file_station"]
        month_df = rows.filter(F.col("run_month") == month).drop("run_month")
        chunks = repartition_for_chunks(month_df, partition_columns, rows_per_file)
        write_chunks(
            chunks,
            output_dir,
            f"{output_dir}/run_month={month}",
            partition_columns,
            rows_per_file,
        )

    with use_small_input_splits(spark):
        run_concurrently(spark, (partial(export_month, month) for month in months))
    folders = [
        folder
        for month in months
        for folder in find_month_folders(spark, output_dir, month)
    ]
    return read_chunks(spark, folders, EXPORT_SCHEMA, ("run_month", "file_station"))


def export_inventory(exported_df: DataFrame) -> DataFrame:
    """Count the rows, files and characters written by :func:`export_csv` per month and station."""
    # An empty partition value is read back as null.
    station = F.coalesce("file_station", F.lit("")).alias("file_station")
    file_stats = exported_df.groupBy("run_month", station, "file").agg(
        F.count("*").alias("row_count"),
        F.sum(F.length(F.concat_ws("", *RAW_COLUMNS))).alias("text_length"),
    )
    # With the library's input split settings, each task reads several times as many small files.
    with use_small_input_splits(exported_df.sparkSession):
        file_stats = materialize(file_stats)
    return file_stats.groupBy("run_month", "file_station").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("files"),
        F.sum("text_length").alias("text_length"),
    )
