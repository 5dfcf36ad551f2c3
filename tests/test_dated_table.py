"""Tests for partitioned table writes and recovery from interrupted writes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.runtime import create_literal_df
from skyledger.sources.dated_table import DatedTable, Layout
from skyledger.sources.filesystem import FileSystem
from tests.builders import APRIL, FEBRUARY, JANUARY, MARCH, list_data_files, values
from tests.stopping import calls_of, stop_at

SCHEMA = "id string, run_month date, value int"
EXISTING_ROWS = [
    ("a", JANUARY, 1),
    ("b", JANUARY, 2),
    ("c", FEBRUARY, 3),
    ("d", MARCH, 4),
    ("e", None, 5),
]
CHANGES = [("a", JANUARY, 10), ("c", APRIL, None), ("f", MARCH, 6)]
EXPECTED_MERGED_ROWS = sorted([EXISTING_ROWS[1], *EXISTING_ROWS[3:], *CHANGES])


def open_table(spark, folder) -> DatedTable:
    return DatedTable(
        spark, str(folder), Layout(StructType.fromDDL(SCHEMA), unique_key="id")
    )


def make_table_df(spark, rows):
    return create_literal_df(spark, rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path) -> DatedTable:
    table = open_table(spark, tmp_path)
    table.append(make_table_df(spark, EXISTING_ROWS))
    return table


def test_merge_creates_table_from_empty_input(spark, tmp_path):
    table = open_table(spark, tmp_path / "new")
    assert not table.exists()
    table.merge(make_table_df(spark, []), ["id"])
    assert table.exists()
    assert values(table.read()) == []


def test_merge_moves_rows_between_partitions_without_rewriting_others(
    spark, tmp_path, table
):
    march_files = list_data_files(tmp_path / "run_month=2023-03-01")
    table.merge(make_table_df(spark, CHANGES), ["id"])
    assert (
        values(spark.read.parquet(str(tmp_path)), "id", "run_month", "value")
        == EXPECTED_MERGED_ROWS
    )
    assert march_files < list_data_files(tmp_path / "run_month=2023-03-01")


@pytest.mark.parametrize(
    ("method", "fragment"),
    [
        ("move", "_retired/"),
        ("move", "new/run_month=2023-04"),
        ("move", "kept/"),
        ("move", "_published"),
    ],
)
def test_merge_interrupted_during_publish_recovers_on_next_access(
    spark, tmp_path, table, method, fragment
):
    with stop_at(FileSystem, method, fragment):
        table.merge(make_table_df(spark, CHANGES), ["id"])
    assert values(open_table(spark, tmp_path).read()) == EXPECTED_MERGED_ROWS


def test_write_interrupted_before_commit_is_discarded(spark, table):
    with stop_at(FileSystem, "create_text", "_pending"):
        table.merge(make_table_df(spark, CHANGES), ["id"])
    table.append(make_table_df(spark, [("z", APRIL, 0)]))
    assert values(table.read()) == [*EXISTING_ROWS, ("z", APRIL, 0)]


def test_replace_partitions_preserves_existing_data_when_input_fails(spark, table):
    failing_df = table.read([JANUARY]).withColumn(
        "value", F.raise_error("no input").cast("int")
    )
    with pytest.raises(Exception, match="no input"):
        table.replace_partitions(failing_df, [JANUARY])
    assert values(table.read()) == EXISTING_ROWS


def test_replace_partitions_can_read_target_table_and_clear_partitions(table):
    table.replace_partitions(
        table.read().filter("id = 'a'"), [FEBRUARY, None], label="trim"
    )
    assert values(table.read()) == [EXISTING_ROWS[0], EXISTING_ROWS[3]]
    assert table.has_applied("trim")
    assert not table.has_applied("other")


@pytest.mark.parametrize("folders", [(), ("id",)])
def test_multi_file_partition_is_fully_overwritten(spark, tmp_path, folders):
    table = DatedTable(
        spark, str(tmp_path), Layout(StructType.fromDDL(SCHEMA), folders=folders)
    )
    table.append(make_table_df(spark, EXISTING_ROWS))
    new_rows = [(key, JANUARY, 0) for key in ("007", "b", "{x}", "}")]
    table.replace_partitions(
        make_table_df(spark, new_rows).repartitionByRange(4, "id"), shuffle=False
    )
    assert values(table.read()) == sorted([*new_rows, *EXISTING_ROWS[2:]])


def test_merge_rewrites_only_files_with_matching_keys(spark, tmp_path, table):
    original_files = list_data_files(tmp_path)
    table.append(
        make_table_df(spark, [("x", JANUARY, 0), ("y", JANUARY, 0)]).coalesce(1),
        shuffle=False,
    )
    [matched_file] = list_data_files(tmp_path) - original_files
    table.merge(make_table_df(spark, [("x", JANUARY, 1)]), ["id"])
    assert original_files < list_data_files(
        tmp_path
    ) and matched_file not in list_data_files(tmp_path)
    assert values(table.read()) == [
        *EXISTING_ROWS,
        ("x", JANUARY, 1),
        ("y", JANUARY, 0),
    ]


def test_merge_updates_row_only_when_source_version_is_higher(spark, table):
    source_rows = [("a", APRIL, 1), ("b", APRIL, 1), ("c", APRIL, 4), ("z", APRIL, 0)]
    table.merge(make_table_df(spark, source_rows), ["id"], version=F.col("value"))
    assert values(table.read()) == [
        *EXISTING_ROWS[:2],
        source_rows[2],
        *EXISTING_ROWS[3:],
        source_rows[3],
    ]


def test_replace_partitions_move_count_is_independent_of_station_count(spark, tmp_path):
    table = DatedTable(
        spark, str(tmp_path), Layout(StructType.fromDDL(SCHEMA), folders=("id",))
    )
    move_counts = []
    for station_count in (30, 1, 30):
        with calls_of(FileSystem, "move") as calls:
            table.replace_partitions(
                make_table_df(
                    spark, [(f"S{index}", JANUARY, 0) for index in range(station_count)]
                )
            )
        move_counts.append(len(calls))
    assert move_counts[1] == move_counts[2] <= 5


def test_replace_partitions_interrupted_between_moves_recovers_on_next_access(
    spark, tmp_path, table
):
    with stop_at(FileSystem, "move", "new/run_month=2023-03"):
        table.replace_partitions(make_table_df(spark, CHANGES))
    assert values(open_table(spark, tmp_path).read()) == sorted(
        [*CHANGES, EXISTING_ROWS[2], EXISTING_ROWS[4]]
    )


def test_catalog_tracks_added_and_dropped_partitions(spark, tmp_path):
    table = DatedTable(
        spark, str(tmp_path), Layout(StructType.fromDDL(SCHEMA)), name="changing"
    )
    for rows in (EXISTING_ROWS, CHANGES, EXISTING_ROWS):
        table.replace_all(make_table_df(spark, rows))
        assert values(spark.table("changing"), "id", "run_month", "value") == rows


def test_append_rejects_input_with_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="value"):
        open_table(spark, tmp_path).append(
            make_table_df(spark, EXISTING_ROWS).drop("value")
        )


def test_replace_all_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        open_table(spark, tmp_path).replace_all(make_table_df(spark, EXISTING_ROWS))
    assert (tmp_path / "notes.txt").exists()
