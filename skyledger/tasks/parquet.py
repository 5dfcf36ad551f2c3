"""Read Parquet files from bytes one at a time, so that a corrupt file does not affect the others."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type

ROWS_PER_BATCH = 16_384
READ_ERRORS = (pa.ArrowException, OSError, ValueError)

PROFILE_SCHEMA = "row_count bigint, fields array<struct<name: string, type: string, missing: bigint>>"
FIELDS_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("type", pa.string()), ("missing", pa.int64())])
)


def to_sql_type(arrow_type: pa.DataType) -> str:
    """Return the Spark SQL name of an Arrow type, or its Arrow name if Spark has no equivalent."""
    try:
        return from_arrow_type(arrow_type).simpleString()
    except TypeError:
        return str(arrow_type)


def profile_file(
    content: pa.Buffer, marker: str
) -> tuple[int | None, list[dict] | None]:
    """Return a file's row count and each column's name, type and missing count, or ``(None, None)`` if unreadable."""
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(content))
        fields = [
            {"name": field.name, "type": to_sql_type(field.type), "missing": 0}
            for field in parquet_file.schema_arrow
        ]
        marker_scalar = pa.scalar(marker)
        for batch in parquet_file.iter_batches(ROWS_PER_BATCH, use_threads=False):
            for field, column in zip(fields, batch.columns):
                field["missing"] += column.null_count
                if field["type"] == "string":
                    field["missing"] += pc.equal(column, marker_scalar).true_count
        return parquet_file.metadata.num_rows, fields
    except READ_ERRORS:
        return None, None


def profile_files(
    batches: Iterator[pa.RecordBatch], marker: str
) -> Iterator[pa.RecordBatch]:
    """Profile each row's file, replacing ``content`` with the columns of :data:`PROFILE_SCHEMA`."""
    for batch in batches:
        profiles = [
            profile_file(content.as_buffer(), marker) for content in batch["content"]
        ]
        yield (
            batch.drop_columns(["content"])
            .append_column(
                "row_count",
                pa.array([row_count for row_count, _ in profiles], pa.int64()),
            )
            .append_column(
                "fields", pa.array([fields for _, fields in profiles], FIELDS_TYPE)
            )
        )


def read_text_columns(content: pa.Buffer | None, columns: Sequence[str]) -> pa.Table:
    """Read the ``columns`` present in a file. If they cannot be read as strings, return one row with the ``reason``."""
    if not content:
        return pa.table({"reason": ["empty"]})
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(content))
        fields = [field for field in parquet_file.schema_arrow if field.name in columns]
        if any(to_sql_type(field.type) != "string" for field in fields):
            return pa.table({"reason": ["not_text"]})
        return parquet_file.read(
            list({field.name for field in fields}), use_threads=False
        )
    except READ_ERRORS:
        return pa.table({"reason": ["unreadable"]})


def scan_files(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``content`` into the file's rows, appending ``reason`` and ``columns`` (null if missing)."""
    for batch in batches:
        metadata = batch.drop_columns(["content"])
        for index, content in enumerate(batch["content"]):
            table = read_text_columns(content.as_buffer(), columns)
            columns_by_name = dict(zip(table.column_names[::-1], table.columns[::-1]))
            null_column = pa.nulls(table.num_rows, pa.string())
            arrays = {
                name: pa.repeat(metadata[name][index], table.num_rows)
                for name in metadata.column_names
            }
            arrays |= {
                name: columns_by_name.get(name, null_column).cast(pa.string())
                for name in ("reason", *columns)
            }
            yield from pa.table(arrays).to_batches(ROWS_PER_BATCH)
