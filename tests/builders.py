"""Builders for test rows and files. Unspecified columns default to null."""

import io
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.functions.clock import truncate_to_month
from skyledger.sources.datasets import DATASET_SCHEMAS

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2023, month, 1) for month in range(1, 6))


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(dataset: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``dataset``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(DATASET_SCHEMAS[dataset]))


def make_df(spark: SparkSession, dataset: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of ``dataset``."""
    return spark.createDataFrame(
        make_arrow_table(dataset, rows), DATASET_SCHEMAS[dataset]
    )


def report(
    station: str | None, timestamp: str | None, run_month: date = JANUARY, **readings
) -> dict:
    """Build a bronze row."""
    return {
        "station": station,
        "valid": timestamp and at(timestamp),
        "run_month": run_month,
        **readings,
    }


def make_raw_report(
    station: str | None, valid: str | None, run_month: date = JANUARY, **fields
) -> dict:
    """Build a raw row."""
    return {
        "station": station,
        "valid": valid,
        "run_month": run_month,
        "source_file": "n/SRC_1.parquet",
        **fields,
    }


def make_fact_row(
    observation_id: str, station: str, timestamp: str, **readings
) -> dict:
    """Build a fact table row."""
    keys = {
        "observation_id": observation_id,
        "station": station,
        "observation_time": at(timestamp),
    }
    return {**keys, "partition_date": truncate_to_month(at(timestamp)), **readings}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as tuples, sorted with nulls first. Timestamps are returned in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_parquet_bytes(**columns: list) -> bytes:
    """Serialize the given columns to Parquet bytes."""
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def write_tree(root: Path, files: Mapping[str, bytes | str]) -> str:
    """Create files under ``root`` and return the root path as a string."""
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(root)


def list_data_files(folder: Path, suffix: str = ".parquet") -> set[str]:
    """Return the relative paths of data files under ``folder``, skipping the hidden paths that readers ignore."""
    paths = (path.relative_to(folder) for path in folder.rglob(f"*{suffix}"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
