"""Parse CSV documents using their own headers, and read and write fixed-size CSV files with headers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.csv_text import split_cells, split_lines
from skyledger.functions.file_names import extract_partition_value, unescape_path
from skyledger.operators.skew import number_skewed_rows, split_skewed_groups
from skyledger.runtime import (
    NO_CHECKSUM_OPTIONS,
    get_parallelism,
    job_settings,
    create_literal_df,
)
from skyledger.schema import RAW_COLUMNS, string_fields
from skyledger.sources.small_files import is_on_disk, write_partitioned_files
from skyledger.tasks.folders import FileFormat, write_lines

ROWS_PER_FILE = 100_000

# Holds the values of columns outside the feed schema as a JSON object.
EXTRA_COLUMNS_FIELD = "extra_columns"
PARSED_COLUMNS = (*RAW_COLUMNS, EXTRA_COLUMNS_FIELD)
# Without this limit, headerless files could add an unbounded number of columns.
MAX_EXTRA_COLUMNS = 1000

# RFC 4180, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default the parser allocates a million-character buffer per file, regardless of file size.
READ_BUFFER_CHARS = 16 * 1024


def split_documents(
    documents: DataFrame,
    lines: Column,
    passthrough_columns: Sequence[str],
    rows_per_chunk: int = ROWS_PER_FILE,
) -> DataFrame:
    """Split each CSV document's ``lines`` into chunks so that large documents can be processed in parallel.

    Each row has the ``passthrough_columns``, a ``chunk`` index, and ``content`` that starts with the document's header.
    """
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(rows_per_chunk)
    )

    def build_chunk(start: Column) -> Column:
        return F.concat_ws(
            "\r\n", F.get("lines", 0), F.slice("lines", start, rows_per_chunk)
        )

    with_lines = documents.select(
        *passthrough_columns, F.array_remove(lines, "").alias("lines")
    )
    return with_lines.select(
        *passthrough_columns,
        F.posexplode_outer(F.transform(chunk_starts, build_chunk)).alias(
            "chunk", "content"
        ),
    )


def distribute_chunks(chunks: DataFrame) -> DataFrame:
    """Distribute each document's chunks round-robin across partitions, starting at its ``slot``."""
    num_partitions = get_parallelism(chunks.sparkSession)
    with_partition_id = chunks.withColumn(
        "slot",
        F.pmod(F.col("slot") + F.col("chunk"), F.lit(num_partitions)).cast("int"),
    )
    return with_partition_id.repartitionById(num_partitions, "slot")


def parse_documents(
    documents: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Parse CSV ``content`` into one row per data line: ``passthrough_columns``, then string :data:`PARSED_COLUMNS`.

    Spark's CSV reader applies one header to all files by position, which misaligns values when column order
    differs. This parser uses each document's first non-empty line as its header. Missing columns and missing
    or empty cells become null, and cells beyond the header are dropped.
    """
    header, cells = F.col("header"), F.col("cells")
    known_columns = F.lit(list(PARSED_COLUMNS))

    def get_column_index(name: Column) -> Column:
        return (F.array_position(header, name) - 1).cast("int")

    def get_cell(index: Column) -> Column:
        text = F.get(cells, index)
        return F.when(text != "", text)

    extra_columns = F.array_except(header, known_columns)
    with_indices = (
        documents.select(
            *passthrough_columns,
            F.array_remove(split_lines(F.col("content")), "").alias("lines"),
        )
        .withColumn("header", split_cells(F.get("lines", 0)))
        .select(
            *passthrough_columns,
            "lines",
            F.transform(known_columns, get_column_index).alias("places"),
            F.map_from_arrays(
                extra_columns, F.transform(extra_columns, get_column_index)
            ).alias("extra_places"),
        )
    )
    # A non-outer explode would add an inferred filter that splits every document two more times.
    records = (
        with_indices.select(
            *passthrough_columns,
            "places",
            "extra_places",
            F.posexplode_outer("lines").alias("number", "line"),
        )
        .filter(F.col("number") > 0)
        .withColumn("cells", split_cells(F.col("line")))
    )
    extras_json = F.to_json(
        F.transform_values("extra_places", lambda _, index: get_cell(index))
    )
    parsed = {
        name: get_cell(F.col("places")[index])
        for index, name in enumerate(PARSED_COLUMNS)
    }
    parsed[EXTRA_COLUMNS_FIELD] = F.when(
        F.size("extra_places") > 0, extras_json
    ).otherwise(parsed[EXTRA_COLUMNS_FIELD])
    return records.select(
        *passthrough_columns, *(value.alias(name) for name, value in parsed.items())
    )


def with_extra_columns(parsed: DataFrame) -> DataFrame:
    """Expand the :data:`EXTRA_COLUMNS_FIELD` JSON of materialized rows into one string column per key.

    Names that are empty or collide case-insensitively with another column are prefixed with ``csv_``. Only the
    :data:`MAX_EXTRA_COLUMNS` most frequent keys are expanded; the rest remain in the JSON object.
    """
    name_counts = (
        parsed.select(F.explode(F.json_object_keys(EXTRA_COLUMNS_FIELD)).alias("name"))
        .groupBy("name")
        .count()
    )
    extra_values = F.from_json(EXTRA_COLUMNS_FIELD, "map<string, string>")
    used_names = {"", *map(str.lower, parsed.columns)}
    columns = []
    for name, _ in sorted(
        name_counts.orderBy(F.desc("count"), "name").limit(MAX_EXTRA_COLUMNS).collect()
    ):
        alias = name
        while alias.lower() in used_names:
            alias = f"csv_{alias}"
        used_names.add(alias.lower())
        columns.append(F.try_element_at(extra_values, F.lit(name)).alias(alias))
    return parsed.select("*", *columns)


def repartition_for_chunks(
    rows: DataFrame, keys: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Repartition rows so that :func:`build_chunk_writer` produces at most one partially filled file per group.

    A group that fits in one task goes to a single partition. Skewed groups are spread out in file-sized chunks.
    """
    non_skewed, skewed = split_skewed_groups(rows, keys)
    chunked = non_skewed.withColumn("chunk", F.lit(0).cast("long"))
    if skewed is not None:
        numbered = number_skewed_rows(skewed, keys, order=(), name="line")
        chunked = chunked.union(
            numbered.select(*rows.columns, F.floor((F.col("line") - 1) / rows_per_file))
        )
    return chunked.repartition(*keys, "chunk").drop("chunk")


def build_chunk_writer(
    rows: DataFrame, keys: Sequence[str], rows_per_file: int = ROWS_PER_FILE
) -> DataFrameWriter:
    """Build a CSV writer partitioned by ``keys``. Each file has a header and at most ``rows_per_file`` rows."""
    writer = rows.write.format("csv").mode("overwrite").partitionBy(*keys)
    return writer.options(
        **CSV_DIALECT, **NO_CHECKSUM_OPTIONS, maxRecordsPerFile=rows_per_file
    )


def write_chunks(
    rows: DataFrame,
    root: str,
    path: str,
    keys: Sequence[str],
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Overwrite ``path``, located under ``root``, with CSV files in the :func:`build_chunk_writer` layout."""
    if not is_on_disk(rows.sparkSession, path):
        build_chunk_writer(rows, keys, rows_per_file).save(
            path, partitionOverwriteMode="static"
        )
        return
    data_columns = [name for name in rows.columns if name not in keys]
    lines = rows.select(
        *keys, F.to_csv(F.struct(*data_columns), CSV_DIALECT).alias("line")
    )
    file_format = FileFormat(
        ".csv", partial(write_lines, header=",".join(data_columns)), rows_per_file
    )
    write_partitioned_files(lines, root, path, keys, file_format)


def read_chunks(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    levels: Sequence[str],
) -> DataFrame:
    """Read :func:`build_chunk_writer` output from ``folders``, adding a ``file`` column. Fails on a header mismatch.

    The partition columns in ``levels`` are parsed from the path, and are null if it has no matching partition folder.
    """
    if not folders:
        return create_literal_df(
            spark, [], StructType([*schema, *string_fields("file")])
        )
    data_schema = StructType([field for field in schema if field.name not in levels])
    reader = spark.read.schema(data_schema).options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False
    )
    reader = reader.option("inputBufferSize", READ_BUFFER_CHARS)
    with job_settings(spark):
        rows = reader.csv(
            list(folders), recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
    rows = rows.withColumns(
        {
            "path": unescape_path(F.col("_metadata.file_path")),
            "file": F.col("_metadata.file_name"),
        }
    )
    partition_values = {
        name: extract_partition_value(F.col("path"), name).cast(schema[name].dataType)
        for name in levels
    }
    return rows.withColumns(partition_values).select(*schema.names, "file")
