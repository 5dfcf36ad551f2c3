"""Assertion helpers that compare a DataFrame with a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each dataset in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any row order. Floats get a tolerance for summation order."""
    actual = _normalize_timestamps(actual)
    expected = _normalize_timestamps(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            column_values = zip(actual.column_names, actual_row, expected_row)
            differences = {
                name: (left, right)
                for name, left, right in column_values
                if not _values_match(left, right)
            }
            assert not differences, f"{differences} in {actual_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of running ``sql`` on the datasets in ``data_dir``."""
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows, in any order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timezone-aware timestamps to epoch integers so that each engine's display time zone is ignored."""
    columns = [
        column.cast(pa.int64()) if getattr(column.type, "tz", None) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    exact_indices = [
        index
        for index, data_type in enumerate(table.schema.types)
        if not pa.types.is_floating(data_type)
    ]
    float_indices = [
        index for index in range(table.num_columns) if index not in exact_indices
    ]

    def sort_key(row: tuple) -> tuple:
        rounded_floats = (
            -math.inf if row[index] is None else round(row[index] + 1e-9, 5)
            for index in float_indices
        )
        return repr([row[index] for index in exact_indices]), *rounded_floats

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-8)
    return left == right
