"""Test validation, scanning and routing of raw Parquet files. The corrupt files used here are synthetic."""

import io

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.plans import raw_checks, routing
from skyledger.queries import raw
from skyledger.schema import FEED_COLUMNS
from skyledger.sources.datasets import dataset_path
from skyledger.sources.file_trees import MissingMonthError, read_files
from skyledger.sources.raw_files import read_raw, scan_folder
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    list_data_files,
    make_parquet_bytes,
    values,
    write_tree,
)

SQL_TYPES = {"string": "string", "double": "double", "int64": "bigint"}


@pytest.fixture(scope="module")
def good_files(data_dir) -> dict[str, tuple[pa.Table, str]]:
    """Map each readable, non-empty Parquet file to its table (read without Spark) and its baseline file path."""
    valid_files, baselines = {}, {}
    for file in (
        pq.read_table(dataset_path(data_dir, "raw_files")).sort_by("path").to_pylist()
    ):
        try:
            table = pq.read_table(io.BytesIO(file["content"]))
        except (pa.ArrowException, OSError):
            continue
        if file["path"].endswith(".parquet") and table.num_rows:
            valid_files[file["path"]] = table, baselines.setdefault(
                (file["network"], file["run_month"]), file["path"]
            )
    return valid_files


def missing(column: pa.ChunkedArray) -> int:
    return sum(cell in (None, "M") for cell in column.to_pylist())


def types(table: pa.Table) -> dict[str, str]:
    return {field.name: SQL_TYPES[str(field.type)] for field in table.schema}


def test_file_validation_matches_pyarrow(spark, data_dir, good_files):
    report_df = raw.raw_file_validation(spark, data_dir).filter("status = 'ok'")
    assert values(
        report_df, "path", "row_count", "missing_cells", "schema_matches"
    ) == [
        (
            path,
            table.num_rows,
            sum(map(missing, table.columns)),
            table.schema == good_files[baseline][0].schema,
        )
        for path, (table, baseline) in good_files.items()
    ]


def test_missing_value_profile_matches_pyarrow(spark, data_dir, good_files):
    assert values(raw.file_missing_profile(spark, data_dir)) == sorted(
        (
            path,
            name,
            table.num_rows,
            missing(table[name]),
            missing(table[name]) / table.num_rows,
        )
        for path, (table, _) in good_files.items()
        for name in table.column_names
    )


def test_schema_drift_matches_pyarrow(spark, data_dir, good_files):
    expected = []
    for path, (table, baseline) in good_files.items():
        schema, base_schema = types(table), types(good_files[baseline][0])
        expected += [
            (path, baseline, "only_in_file", name, None, schema[name])
            for name in schema.keys() - base_schema
        ]
        expected += [
            (path, baseline, "only_in_baseline", name, base_schema[name], None)
            for name in base_schema.keys() - schema
        ]
        mismatched = [
            name
            for name in schema.keys() & base_schema
            if schema[name] != base_schema[name]
        ]
        expected += [
            (path, baseline, "type_mismatch", name, base_schema[name], schema[name])
            for name in mismatched
        ]
        if schema == base_schema and list(schema) != list(base_schema):
            expected.append((path, baseline, "reordered", None, None, None))
    assert len({row[2] for row in expected}) == 4
    assert values(raw.schema_drift(spark, data_dir)) == sorted(expected)


def test_fixed_schema_scan_returns_all_rows_from_string_typed_files(
    spark, data_dir, good_files
):
    expected = [
        (path, *(row.get(name) for name in FEED_COLUMNS))
        for path, (table, _) in good_files.items()
        if all(types(table).get(name, "string") == "string" for name in FEED_COLUMNS)
        for row in table.to_pylist()
    ]
    actual = values(raw.raw_fixed_schema_scan(spark, data_dir), "path", *FEED_COLUMNS)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.fixture
def raw_dir(tmp_path) -> str:
    valid_bytes = make_parquet_bytes(
        station=["A", "A"], tmpf=["1", "M"], other=[None, "x"]
    )
    files = {
        "N1/2023/01/A/a 100%.parquet": b"",
        "N1/2023/01/A/b.parquet": valid_bytes[:-9],
        "N1/2023/01/A/c.parquet": make_parquet_bytes(station=pa.array([], pa.string())),
        "N1/2023/01/A/deeper/d (1) 5%.parquet": valid_bytes,
        "N1/2023/01/B/e.parquet": make_parquet_bytes(tmpf=[1.5]),
        "N1/2023/01/B/e.parquet.md5": b"0",
        "N2/2023/01/B/f.parquet": make_parquet_bytes(
            station=pa.array(["M"]).dictionary_encode()
        ),
        "N1/2023/02/A/g.parquet": valid_bytes,
    }
    return write_tree(tmp_path / "raw", files)


def test_validate_folder_checks_each_file_against_network_baseline(spark, raw_dir):
    report_df = raw_checks.validate_folder(spark, raw_dir, [JANUARY])
    assert values(
        report_df, "path", "status", "row_count", "missing_cells", "schema_matches"
    ) == [
        ("N1/2023/01/A/a 100%.parquet", "empty", None, None, None),
        ("N1/2023/01/A/b.parquet", "unreadable", None, None, None),
        ("N1/2023/01/A/c.parquet", "no_rows", 0, None, None),
        ("N1/2023/01/A/deeper/d (1) 5%.parquet", "ok", 2, 2, True),
        ("N1/2023/01/B/e.parquet", "ok", 1, 0, False),
        ("N2/2023/01/B/f.parquet", "ok", 1, 1, True),
    ]


def test_missing_month_raises_error(spark, raw_dir):
    with pytest.raises(MissingMonthError, match="2023-03"):
        raw_checks.validate_folder(spark, raw_dir, [MARCH])
    with pytest.raises(MissingMonthError, match="2023-03"):
        read_raw(spark, raw_dir, [MARCH])


def test_permissive_scan_quarantines_bad_files(spark, tmp_path, raw_dir):
    scanned_df = scan_folder(spark, raw_dir, [JANUARY], f"{tmp_path}/aside")
    assert values(scanned_df, "station", "tmpf", "dwpf") == [
        ("A", "1", None),
        ("A", "M", None),
        ("M", None, None),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/aside"), "reason") == [
        ("empty",),
        ("not_text",),
        ("unreadable",),
    ]


def test_strict_scan_fails_only_for_month_with_bad_file(spark, raw_dir):
    assert values(read_raw(spark, raw_dir, [FEBRUARY]), "tmpf", "run_month") == [
        ("1", FEBRUARY),
        ("M", FEBRUARY),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_raw(spark, raw_dir, [JANUARY]).collect()


def test_routing_copies_bytes_and_prefers_correctly_placed_file_on_conflict(
    spark, tmp_path
):
    files = {
        "N1/2023/01/0/A_202301.parquet": b"misfiled",
        "N1/2023/01/A/A_202301.parquet": b"in place",
        "N1/2023/01/A/a_202212.PARQUET": b"\x00\xff",
        "N1/2023/01/A/B_202301.parquet": b"",
        "N1/2023/01/A/by-hand.parquet": b"skipped",
    }
    routing.route_files(
        read_files(spark, write_tree(tmp_path / "in", files), [JANUARY]),
        f"{tmp_path}/out",
    )
    assert {
        name: (tmp_path / "out" / name).read_bytes()
        for name in list_data_files(tmp_path / "out", ".*")
    } == {
        "N1/2023/01/A/A_202301.parquet": b"in place",
        "N1/2022/12/a/a_202212.PARQUET": b"\x00\xff",
        "N1/2023/01/B/B_202301.parquet": b"",
    }
