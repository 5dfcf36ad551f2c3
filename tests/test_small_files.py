"""Test the contents of station-partitioned directories and how often their many small files are accessed."""

from hashlib import md5
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.plans import bronze, landing, monthly, onboarding
from skyledger.runtime import create_literal_df, overridden
from skyledger.schema import string_fields
from skyledger.sources import csv_files, dated_table
from skyledger.sources.small_files import write_partitioned_files
from skyledger.sources.warehouse import Warehouse
from skyledger.tasks.folders import FileFormat, write_parquet
from tests.builders import (
    JANUARY,
    at,
    list_data_files,
    make_df,
    make_parquet_bytes,
    make_raw_report,
    report,
    values,
    write_tree,
)
from tests.plans import get_physical_plan
from tests.stopping import calls_of

# Synthetic station IDs that need escaping or could be misparsed in a partition path.
EDGE_CASE_STATIONS = [
    "0007",
    "a/b",
    "50%",
    "%41",
    "x=y",
    " Z ",
    "a+b",
    "é",
    "[*]",
    "a\nb",
    "..",
    "",
    None,
]


def list_partition_dirs(root: Path, suffix: str = ".parquet") -> set[str]:
    return {name.rsplit("/", 1)[0] for name in list_data_files(root, suffix)}


def test_task_writer_matches_spark_partition_layout(spark, tmp_path, monkeypatch):
    df = make_df(
        spark,
        "bronze_observations",
        [report(name, "2023-01-01 12:00", tmpf=1.5) for name in EDGE_CASE_STATIONS],
    )
    task_table, spark_table = (
        bronze.bronze_folders(spark, f"{tmp_path}/{name}")
        for name in ("by tasks", "by spark")
    )
    with calls_of(DataFrameWriter, "partitionBy") as partitioned_writes:
        task_table.append(df)
    monkeypatch.setattr(dated_table, "is_on_disk", lambda *_: False)
    spark_table.append(df)

    assert partitioned_writes == []
    assert list_partition_dirs(tmp_path / "by tasks") == list_partition_dirs(
        tmp_path / "by spark"
    )
    assert values(task_table.read()) == values(spark_table.read())
    assert task_table.read().count() == len(EDGE_CASE_STATIONS)


def test_failed_task_and_interrupted_write_leave_no_stale_rows(spark, tmp_path):
    def write_and_fail_first_attempt(batches, stream):
        write_parquet(batches, stream)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    path = write_tree(
        tmp_path / "tree", {"station=OLD/a.parquet": make_parquet_bytes(id=[-1])}
    )
    df = spark.range(0, 23, numPartitions=1).withColumn("station", F.lit("A"))
    write_partitioned_files(
        df,
        str(tmp_path),
        path,
        ["station"],
        FileFormat(".parquet", write_and_fail_first_attempt, 5, 2),
    )

    assert values(spark.read.parquet(path)) == [(row_id, "A") for row_id in range(23)]
    footers = [
        pq.read_metadata(f"{path}/{name}")
        for name in list_data_files(tmp_path / "tree")
    ]
    assert sorted((footer.num_rows, footer.num_row_groups) for footer in footers) == [
        (3, 1),
        (10, 2),
        (10, 2),
    ]


def test_peak_time_backfill_compares_only_candidate_reports(spark, tmp_path):
    times = [f"2023-01-01 12:{minute:02d}" for minute in range(20)]
    content = make_parquet_bytes(
        station=["A"] * 20,
        valid=times,
        peak_wind_time=["2023-01-01 11:10", *["M"] * 19],
    )
    raw_dir = write_tree(tmp_path / "raw", {"2023/01/a.parquet": content})
    bronze_dir = str(tmp_path / "bronze")
    bronze.clean_months(spark, raw_dir, bronze_dir, [JANUARY])
    original_number_rows = bronze.number_rows
    row_counts = []

    def number_rows_spy(df, *args):
        row_counts.append(df.count())
        return original_number_rows(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bronze, "number_rows", number_rows_spy)
        bronze.add_peak_times(spark, raw_dir, bronze_dir, [JANUARY])
    backfilled_df = bronze.bronze_folders(spark, bronze_dir, peak_times=True).read()
    assert values(backfilled_df, "peak_wind_at") == [(None,)] * 19 + [
        (at("2023-01-01 11:10"),)
    ]
    assert row_counts == [1, 1]


def test_small_bronze_files_share_input_partitions_despite_later_config_changes(
    spark, tmp_path
):
    max_partitions = 4 * spark.sparkContext.defaultParallelism
    table = bronze.bronze_folders(spark, str(tmp_path))
    table.append(
        make_df(
            spark,
            "bronze_observations",
            [report(f"S{i}", None) for i in range(2 * max_partitions)],
        )
    )
    stored_df = table.read()
    with overridden(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        assert stored_df.rdd.getNumPartitions() <= max_partitions
        assert stored_df.count() == 2 * max_partitions
    assert "PartitionFilters: [isnotnull(station" in get_physical_plan(
        table.read().filter("station = 'S1'")
    )


def test_task_writer_matches_spark_csv_output_byte_for_byte(spark, tmp_path):
    # Synthetic values that exercise CSV quoting, including one longer than the reader's buffer.
    cells = [
        " a ",
        "1,2",
        'say "hi"',
        "é",
        "two\nlines",
        "#",
        "back\\slash",
        "",
        None,
        '", ' * 20_000,
    ]
    schema = StructType(string_fields("first", "second", "file_station"))
    records = [
        (cell, cell, station)
        for station in EDGE_CASE_STATIONS
        if station != ""
        for cell in cells
    ]
    df = create_literal_df(spark, records, schema).coalesce(1)
    with calls_of(DataFrameWriter, "partitionBy") as partitioned_writes:
        csv_files.write_chunks(
            df, str(tmp_path), f"{tmp_path}/tasks", ["file_station"], rows_per_file=1
        )
    csv_files.build_chunk_writer(df, ["file_station"], rows_per_file=1).save(
        f"{tmp_path}/spark"
    )

    def read_csv_bytes(root: Path) -> list[tuple[str, bytes]]:
        return sorted(
            (name.split("/")[0], (root / name).read_bytes())
            for name in list_data_files(root, ".csv")
        )

    assert partitioned_writes == []
    assert read_csv_bytes(tmp_path / "tasks") == read_csv_bytes(tmp_path / "spark")
    roundtrip_df = csv_files.read_chunks(
        spark, [f"{tmp_path}/tasks"], schema, ["file_station"]
    ).drop("file")
    assert values(roundtrip_df.fillna("", ["first", "second"])) == values(
        df.fillna("", ["first", "second"])
    )


def test_schema_audit_lists_and_reads_each_month_once(spark, tmp_path):
    rows = [
        report(station, None, tmpf=1.0)
        for station in ("!}", *(f"S{i}" for i in range(11)))
    ]
    bronze.bronze_folders(spark, str(tmp_path)).append(
        make_df(spark, "bronze_observations", rows * 2)
    )
    with calls_of(DataFrameReader, "parquet") as read_calls:
        audit_df = bronze.audit_stored_schema(spark, str(tmp_path))

    assert read_calls.count((f"{tmp_path}/run_month={JANUARY}",)) == 1
    assert not any("station=" in path for path in audit_df.inputFiles())
    counts = values(
        audit_df.filter("column_name IN ('tmpf', 'valid')"),
        "column_name",
        "row_count",
        "null_cells",
    )
    assert counts == [("tmpf", 24, 0), ("valid", 24, 24)]


def test_csv_export_uses_task_writer_and_empty_rerun_clears_month(spark, tmp_path):
    raw_df = make_df(
        spark, "raw_observations", [make_raw_report("A", "t", metar=' "é", ')] * 5
    )
    with calls_of(DataFrameWriter, "partitionBy") as partitioned_writes:
        exported_df = landing.export_csv(
            raw_df, str(tmp_path), [JANUARY], rows_per_file=2
        )
    assert partitioned_writes == []
    assert values(landing.export_inventory(exported_df)) == [(JANUARY, "SRC", 5, 3, 40)]
    assert values(landing.export_csv(raw_df.limit(0), str(tmp_path), [JANUARY])) == []


def test_onboarding_publishes_prepared_files_without_rewriting(spark, tmp_path):
    content = make_parquet_bytes(station=["A"], valid=["2023-01-05 00:00"])
    raw_dir = write_tree(tmp_path / "raw", {"N1/2023/01/a.parquet": content})
    warehouse = Warehouse(spark, f"{tmp_path}/all tables", "handed_over")
    for _ in range(2):
        onboarding.onboard_networks(
            warehouse, raw_dir, f"{tmp_path}/bronze", ["N1"], [JANUARY]
        )

    [prepared_dir] = (tmp_path / "all tables").glob("onboardings/*/prepared")
    for table in ("bronze", "staging", "fact"):
        assert (
            list_data_files(tmp_path / "all tables" / table)
            == list_data_files(prepared_dir / table)
            != set()
        )
    base_id = md5(b"2023-01-05 00:00:00-A-1").hexdigest()
    expected_id = md5(f"{base_id}{prepared_dir.parent.name}".encode()).hexdigest()
    for table in (warehouse.staging, warehouse.fact):
        assert values(table.read(), "observation_id") == [(expected_id,)]


def test_monthly_job_uses_task_writer_for_station_partitions(spark, tmp_path):
    raw_df = make_df(
        spark,
        "raw_observations",
        [
            make_raw_report(station, "2023-01-01 12:00")
            for station in EDGE_CASE_STATIONS
        ],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/tables")
    bronze_dir = f"{tmp_path}/bronze"
    with calls_of(DataFrameWriter, "partitionBy") as partitioned_writes:
        monthly.load_bronze(warehouse, raw_df, bronze_dir, [JANUARY])
    assert partitioned_writes == [(["run_month"],)] * 2
    assert values(bronze.read_cleaned_months(spark, bronze_dir, [JANUARY])) == values(
        warehouse.bronze.read()
    )
