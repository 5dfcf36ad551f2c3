"""End-to-end tests that run jobs through the CLI, as a scheduler would."""

import inspect
from datetime import date

import pyarrow.parquet as pq
import pytest

from skyledger import cli
from skyledger.operators.constraints import ConstraintError
from skyledger.reports.named import REPORTS
from skyledger.sources.datasets import dataset_path
from skyledger.sources.file_trees import MissingMonthError
from tests.builders import (
    list_data_files,
    make_parquet_bytes,
    make_arrow_table,
    values,
    write_tree,
)
from tests.odd_rows import NEW_YEAR, catalog, feature, response, make_revision

# Synthetic feed response shared by all three stations. The last report has a future timestamp.
RESPONSE_BODY = """# comment
station,valid,lon,lat,tmpf,skyc1,peak_wind_time
ST01,2024-01-01 12:00,100,50,50,CLR,2024-01-01 12:10
ST02,2024-01-01 12:30,110,55,68,FEW,M
ST03,2024-01-01 13:00,M,60,M,SCT,M
ST02,2999-01-01 00:00,120,M,M,BKN,M
"""
STATIONS = ("ST01", "ST02", "ST03")


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing a recorded feed."""
    datasets = {
        "station_catalogs": [
            catalog(NEW_YEAR, [feature(station) for station in STATIONS])
        ],
        "feed_responses": [
            response(index, station, 200, RESPONSE_BODY)
            for index, station in enumerate(STATIONS)
        ],
    }
    for name, rows in datasets.items():
        pq.write_table(make_arrow_table(name, rows), dataset_path(str(tmp_path), name))
    return lambda command: cli.main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
    )


def test_pipeline_from_feed_extraction_to_constraint_checks(spark, tmp_path, run):
    run("extract --recording @ --months 2024-01 --output @/extract")
    run("validate --input @/extract/raw --months 2024-01 --report @/validation")
    assert (
        values(spark.read.parquet(f"{tmp_path}/validation"), "status", "row_count")
        == [("ok", 4)] * 3
    )

    monthly_command = "monthly --input @/extract/raw --output @/bronze --warehouse @/tables --database end_to_end --months"
    run(f"{monthly_command} 2024-01")
    assert len(list((tmp_path / "bronze/run_month=2024-01-01").glob("station=*"))) == 3
    assert values(spark.table("end_to_end.bronze_quality"), "row_count", "status") == [
        (4, "warning")
    ]
    assert values(
        spark.table("end_to_end.fact"),
        "station",
        "sky_level_1_coverage",
        "peak_wind_time",
    ) == [
        ("ST01", None, None),
        ("ST02", "FEW", None),
        ("ST03", "SCT", None),
    ]
    assert values(spark.table("end_to_end.station_summary"), "avg_air_temperature") == [
        (None,),
        (10.0,),
        (20.0,),
    ]

    fact_files = list_data_files(tmp_path / "tables/fact")
    with pytest.raises(MissingMonthError, match="2024-02"):
        run(f"{monthly_command} 2024-01..2024-02")
    run(f"{monthly_command} 2024-01")
    assert list_data_files(tmp_path / "tables/fact") == fact_files

    run("check --warehouse @/tables --database end_to_end --report @/constraints")
    failed_checks_df = spark.read.parquet(f"{tmp_path}/constraints").filter(
        "failures > 0"
    )
    assert values(failed_checks_df, "model", "column_name") == [
        ("dim_station", "lon"),
        ("staging", "observation_time"),
        ("staging", "sky_level_1_coverage"),
        ("station_summary", "lon"),
    ]


def test_monthly_job_fails_on_bad_raw_files_unless_skipped(spark, tmp_path, run):
    # Synthetic files: one valid, one truncated, and one with a numeric column instead of a string column.
    valid_content = make_parquet_bytes(station=["ST01"], valid=["2024-01-01 12:00"])
    files = {
        "good": valid_content,
        "cut": valid_content[:-9],
        "typed": make_parquet_bytes(station=["ST02"], tmpf=[1.0]),
    }
    write_tree(
        tmp_path / "raw/N1/2024/01",
        {f"{name}.parquet": content for name, content in files.items()},
    )
    monthly_command = "monthly --months 2024-01 --input @/raw --output @/bronze --warehouse @/tables --database tolerant"
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run(monthly_command)
    assert values(spark.table("tolerant.raw_file_findings"), "status") == [
        ("ok",),
        ("ok",),
        ("unreadable",),
    ]

    run(f"{monthly_command} --skip-bad-files")
    assert values(spark.table("tolerant.fact"), "station") == [("ST01",)]
    assert values(spark.read.parquet(f"{tmp_path}/tables/raw_set_aside"), "reason") == [
        ("not_text",),
        ("unreadable",),
    ]


def test_feed_to_bronze_then_incremental_load(spark, run):
    warehouse_args = "--warehouse @/tables --database stepwise"
    run(
        f"feed-to-bronze --recording @ --months 2024-01..2024-02 --output @/layers {warehouse_args}"
    )
    run(f"increment {warehouse_args}")
    assert [
        spark.table(f"stepwise.{table}").count()
        for table in ("bronze", "staging", "fact")
    ] == [4, 4, 3]


def test_processes_landing_files_with_individual_commands(spark, tmp_path, run):
    write_tree(
        tmp_path / "csv",
        {"N1/202401/ST01_202401_chunk0.csv": RESPONSE_BODY.removeprefix("# comment\n")},
    )
    revisions = make_arrow_table(
        "observation_revisions", [make_revision(1, 1, "added", "ST09", "2024-01-02")]
    )
    pq.write_table(revisions, tmp_path / "revisions.parquet")
    month_args = "--months 2024-01"
    warehouse_args = "--warehouse @/tables --database by_steps"
    for command in (
        f"convert {month_args} --input @/csv --output @/converted",
        f"compact {month_args} --input @/csv --output @/raw",
        f"route {month_args} --input @/converted/raw --output @/routed",
        f"clean {month_args} --input @/raw --output @/bronze --as-of 2024-01-01T12:45",
        f"evolve {month_args} --input @/csv --output @/evolving",
        f"peak-times {month_args} --input @/raw --output @/bronze --as-of 2024-01-01T12:45",
        "audit --input @/bronze --report @/audit",
        f"load {month_args} --input @/bronze {warehouse_args}",
        f"increment --trial {warehouse_args}",
        f"backfill {month_args} {warehouse_args}",
        f"lookback {month_args} {warehouse_args}",
        f"rebuild {warehouse_args}",
        f"revise --input @/revisions.parquet {warehouse_args}",
        f"recluster {month_args} {warehouse_args}",
        f"publish {warehouse_args}",
        "report freshness --warehouse @/tables --run-months 2024-01 --report @/freshness",
    ):
        run(command)
    assert values(spark.table("by_steps.dim_station"), "station") == [
        ("ST01",),
        ("ST02",),
        ("ST09",),
    ]
    assert len(list_data_files(tmp_path / "tables/fact")) == 1
    assert values(spark.read.parquet(f"{tmp_path}/audit"), "status") == [("ok",)] * 31
    assert spark.table("by_steps.trial_fact").count() == 2
    assert values(spark.read.parquet(f"{tmp_path}/freshness"), "minutes_behind") == [
        (0,),
        (690,),
        (720,),
    ]


def test_check_fails_when_station_dimension_is_unpublished_or_stale(tmp_path, run):
    warehouse_args = "--warehouse @/tables --database lagging"

    def add_station(station: str) -> None:
        revisions = make_arrow_table(
            "observation_revisions",
            [make_revision(1, 1, station, station, "2024-01-02")],
        )
        pq.write_table(revisions, tmp_path / f"{station}.parquet")
        run(f"revise --input @/{station}.parquet {warehouse_args}")

    add_station("ST01")
    with pytest.raises(FileNotFoundError, match="not been published"):
        run(f"check {warehouse_args}")
    run(f"publish {warehouse_args}")
    add_station("ST02")
    with pytest.raises(ConstraintError, match="fact.station"):
        run(f"check {warehouse_args}")


def test_chained_streams_process_csv_files_incrementally(spark, tmp_path, run):
    header, first_row, second_row, *_ = RESPONSE_BODY.splitlines()[1:]
    for index, lines in enumerate([(first_row,), (first_row, second_row)]):
        write_tree(
            tmp_path / "csv",
            {f"N1/202401/ST01_202401_chunk{index}.csv": "\n".join((header, *lines))},
        )
        run("stream raw --input @/csv --output @/raw")
        run("stream bronze --input @/raw/table --output @/bronze")
        run("stream conditions --input @/bronze/table --output @/conditions")
    assert (
        values(spark.read.parquet(f"{tmp_path}/raw/table"), "run_month")
        == [(NEW_YEAR,)] * 3
    )
    conditions_df = spark.read.parquet(f"{tmp_path}/conditions/table")
    assert values(conditions_df, "station", "tmpf", "reports") == [
        ("ST01", 50.0, 1),
        ("ST02", 68.0, 1),
    ]
    with pytest.raises(SystemExit, match="needs --fact"):
        run("stream fact --input @/bronze/table --output @/fact")


@pytest.mark.parametrize("name", REPORTS)
def test_report_tables_match_required_build_parameters(name):
    parameters = inspect.signature(REPORTS[name].build).parameters.values()
    assert (
        tuple(param.name for param in parameters if param.default is param.empty)
        == REPORTS[name].tables
    )


def test_parse_months_expands_range_and_rejects_reversed_range():
    assert cli.parse_months("2023-12..2024-01") == [date(2023, 12, 1), NEW_YEAR]
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["validate", "--input", "raw", "--months", "2024-02..2024-01"]
        )
