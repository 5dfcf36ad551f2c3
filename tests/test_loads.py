"""Tests for incremental loads, idempotent reruns and backfill recovery."""

import pytest

from skyledger.operators.keys import with_observation_keys
from skyledger.plans import backfill, fill_values, loads, onboarding
from skyledger.sources.dated_table import DatedTable
from skyledger.sources.filesystem import FileSystem
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    FEBRUARY,
    JANUARY,
    at,
    list_data_files,
    make_fact_row,
    make_df,
    make_parquet_bytes,
    report,
    values,
    write_tree,
)
from tests.comparing import assert_same_rows
from tests.odd_rows import make_revision
from tests.stopping import calls_of, stop_at

REPORTS = [
    report("A", "2023-01-01", tmpf=30.0, drct=0.0),
    report("A", "2023-01-02", tmpf=50.0, drct=90.0),
    report("A", "2023-01-03", drct=400.0),
    report("A", None),
    report("A", "2023-01-03", FEBRUARY, tmpf=70.0, drct=10.0),
    report("B", "2023-01-02", FEBRUARY, tmpf=70.0, drct=10.0),
    report("A", "2023-02-01", FEBRUARY, drct=-5.0),
    report("B", "2023-02-01", FEBRUARY),
    report(None, "2023-02-02", FEBRUARY, tmpf=10.0),
    report("B", None, FEBRUARY),
]

# January's nulls are not imputed. February's late-arriving rows are dropped, and only station A has means to impute.
EXPECTED_FACT_ROWS = [
    ("A", at("2023-01-01"), 30.0, 360.0),
    ("A", at("2023-01-02"), 50.0, 90.0),
    ("A", at("2023-01-03"), None, None),
    ("A", at("2023-02-01"), 40.0, 225.0),
    ("B", at("2023-02-01"), None, None),
]
EXPECTED_LOAD_LOG = [
    (JANUARY, 4, 4, 3, 3, at("2023-01-03"), 40.0),
    (FEBRUARY, 6, 3, 2, 5, at("2023-02-01"), 40.0),
]


@pytest.fixture
def bronze(spark):
    return make_df(spark, "bronze_observations", REPORTS)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def read_fact_values(warehouse: Warehouse) -> list[tuple]:
    return values(
        warehouse.fact.read(),
        "station",
        "observation_time",
        "air_temperature",
        "wind_direction",
    )


def test_backfill_recovers_from_failure_at_each_write_and_is_idempotent(
    spark, tmp_path, bronze, warehouse
):
    backfill.backfill(warehouse, bronze, JANUARY, JANUARY)
    failure_points = [
        ("move", "staging/_staged/new/partition_date="),
        ("create_text", "fact/_staged/new/_pending"),
        ("move", "fact/_staged/new/partition_date="),
        ("create_text", "load_log/_staged/new/_pending"),
    ]
    for method, path_fragment in failure_points:
        with stop_at(FileSystem, method, path_fragment):
            backfill.backfill(
                Warehouse(spark, str(tmp_path)), bronze, JANUARY, FEBRUARY
            )
    backfill.backfill(Warehouse(spark, str(tmp_path)), bronze, JANUARY, FEBRUARY)

    assert read_fact_values(warehouse) == EXPECTED_FACT_ROWS
    assert warehouse.staging.read().count() == 7
    assert values(backfill.load_log(warehouse).read()) == EXPECTED_LOAD_LOG
    assert values(
        spark.read.parquet(warehouse.path("station_means")),
        "station",
        "avg_wind_direction",
    ) == [("A", 225)]

    files_before = list_data_files(tmp_path)
    backfill.backfill(warehouse, bronze, JANUARY, FEBRUARY)
    assert list_data_files(tmp_path) == files_before


def revise_report_time(
    spark, warehouse: Warehouse, old_time: str, new_time: str
) -> None:
    [(key,)] = values(
        warehouse.fact.read().filter(f"observation_time = '{old_time} 00:00:00Z'"),
        "observation_id",
    )
    revisions_df = make_df(
        spark, "observation_revisions", [make_revision(1, 1, key, "A", new_time)]
    )
    loads.apply_revisions(warehouse.fact, revisions_df)


def test_trial_load_is_isolated_and_full_load_is_idempotent(bronze, warehouse):
    loads.load_staging(warehouse, bronze, row_cap=2)
    assert values(loads.load_fact(warehouse, row_cap=1), "observation_time") == [
        (at("2023-01-01"),)
    ]
    assert warehouse.trial_staging.read().count() == 2
    assert not warehouse.staging.exists() and not warehouse.fact.exists()
    for expected_inserts in (7, 0):
        loads.load_staging(warehouse, bronze)
        assert loads.load_fact(warehouse).count() == expected_inserts
    assert warehouse.staging.read().count() == len(REPORTS)


@pytest.mark.parametrize("load", [loads.load_fact, loads.merge_lookback])
def test_report_backdated_by_revision_is_not_reloaded(spark, warehouse, load):
    loads.load_fact(warehouse, make_df(spark, "bronze_observations", REPORTS[:2]))
    revise_report_time(spark, warehouse, "2023-01-02", "2022-06-01")
    load(warehouse, make_df(spark, "bronze_observations", REPORTS[:3]))
    times, keys = zip(
        *values(warehouse.fact.read(), "observation_time", "observation_id")
    )
    assert (
        times == (at("2022-06-01"), at("2023-01-01"), at("2023-01-03"))
        and len(set(keys)) == 3
    )


def test_revision_between_interruption_and_restart_causes_no_data_loss(
    spark, bronze, warehouse
):
    backfill.backfill(warehouse, bronze, JANUARY, JANUARY)
    backfill.MonthLoad(warehouse, bronze, FEBRUARY).stage()
    revise_report_time(spark, warehouse, "2023-01-03", "2023-01-02 06:00")
    backfill.backfill(warehouse, bronze)
    assert read_fact_values(warehouse) == [
        *EXPECTED_FACT_ROWS[:2],
        ("A", at("2023-01-02 06:00"), None, None),
        *EXPECTED_FACT_ROWS[3:],
    ]
    assert values(backfill.load_log(warehouse).read()) == EXPECTED_LOAD_LOG


def test_monthly_load_does_not_list_or_scan_older_partitions(spark, bronze, warehouse):
    warehouse.fact.append(
        make_df(spark, "silver_observations", [make_fact_row("old", "Z", "2020-01-01")])
    )
    backfill.backfill(warehouse, bronze, JANUARY, JANUARY)
    with calls_of(DatedTable, "_scan") as scans, calls_of(
        FileSystem, "fingerprint"
    ) as listings:
        backfill.backfill(warehouse, bronze)
    assert scans and "2020-01" not in repr(scans + listings)
    assert values(backfill.load_log(warehouse).read(), "fact_rows") == [(4,), (6,)]


def test_onboarding_loads_network_history_exactly_once_after_failure(spark, tmp_path):
    def make_month_file(times: list[str], readings: list[str]) -> bytes:
        return make_parquet_bytes(
            station=["A"] * len(times),
            valid=[f"2023-{time} 00:00" for time in times],
            tmpf=readings,
        )

    files = {
        "N1/2023/01/a.parquet": make_month_file(["01-05"], ["10"]),
        "N1/2023/02/a.parquet": make_month_file(["02-20"], ["M"]),
        "N2/2023/01/a.parquet": make_month_file(["01-05"], ["30"]),
        "N2/2023/02/a.parquet": make_month_file(["01-04", "02-03"], ["0", "M"]),
    }
    warehouse = Warehouse(spark, f"{tmp_path}/tables", "onboarded")
    folders = (write_tree(tmp_path / "raw", files), f"{tmp_path}/bronze")
    months = [JANUARY, FEBRUARY]
    onboarding.onboard_networks(warehouse, *folders, ["N1"], months)
    with stop_at(FileSystem, "create_text", "tables/fact/_staged/new/_pending"):
        onboarding.onboard_networks(warehouse, *folders, ["N2"], months)
    published = onboarding.onboard_networks(warehouse, *folders, ["N2"], months)

    assert [(time.day, value) for _, time, value, _ in read_fact_values(warehouse)] == [
        (5, 10),
        (5, 30),
        (3, 30),
        (20, 10),
    ]
    assert len(set(values(warehouse.fact.read(), "observation_id"))) == 4
    assert (
        spark.read.parquet(folders[1]).count() == warehouse.bronze.read().count() == 5
    )
    assert values(published["station_means"], "avg_air_temperature") == [(20.0,)]
    with pytest.raises(ValueError, match="already covers"):
        onboarding.onboard_networks(warehouse, *folders, ["N2", "N3"], months)


def test_rebuild_keeps_late_rows_imputes_first_month_and_overwrites_fact(
    spark, bronze, warehouse
):
    warehouse.fact.append(
        make_df(spark, "silver_observations", [make_fact_row("old", "Z", "2020-01-01")])
    )
    loads.rebuild_fact(warehouse, bronze)
    assert values(warehouse.fact.read(), "station", "air_temperature") == [
        *[("A", 30.0), *[("A", 50.0)] * 3, ("A", 70.0)],
        *[("B", 70.0)] * 2,
    ]


def test_lookback_merge_is_idempotent_and_preserves_older_partitions(
    spark, tmp_path, warehouse
):
    existing = [
        make_fact_row("1", "A", "2023-01-05"),
        make_fact_row("2", "A", "2023-02-20"),
        make_fact_row("3", "A", "2023-02-20"),
    ]
    warehouse.fact.append(make_df(spark, "silver_observations", existing))
    january_files = list_data_files(tmp_path / "fact/partition_date=2023-01-01")
    late_rows = [
        report("A", time, tmpf=1.0)
        for time in ("2023-02-06", "2023-02-07", "2023-02-20")
    ]
    for _ in range(2):
        loads.merge_lookback(
            warehouse, make_df(spark, "bronze_observations", late_rows)
        )
    assert values(warehouse.fact.read(), "observation_time", "air_temperature") == [
        (at("2023-01-05"), None),
        (at("2023-02-07"), 1.0),
        (at("2023-02-20"), 1.0),
    ]
    assert list_data_files(tmp_path / "fact/partition_date=2023-01-01") == january_files


def test_refresh_means_recomputes_totals_only_for_changed_months(
    spark, tmp_path, warehouse
):
    def make_fact_df(*readings: tuple[str, str, float]):
        rows = [
            make_fact_row(key, "A", day, air_temperature=value)
            for key, day, value in readings
        ]
        return make_df(spark, "silver_observations", rows)

    warehouse.fact.append(
        make_fact_df(
            ("1", "2023-01-01", 10.0),
            ("2", "2023-01-02", 20.0),
            ("3", "2023-02-01", 0.0),
        )
    )
    fill_values.refresh_means(warehouse)
    files_before = list_data_files(tmp_path / "station_totals")
    warehouse.fact.merge(make_fact_df(("3", "2023-02-01", 60.0)), ["observation_id"])
    means_df = fill_values.refresh_means(warehouse)

    assert_same_rows(means_df, fill_values.station_means(warehouse.fact.read()))
    assert values(means_df, "avg_air_temperature") == [(30.0,)]
    assert {
        name[:10]
        for name in list_data_files(tmp_path / "station_totals") - files_before
    } == {"2023-02-01"}


def test_observation_keys_are_independent_of_row_order_and_other_stations(spark):
    rows = [report("A", "2023-01-01", tmpf=tmpf) for tmpf in (2.0, None, 1.0, 1.0)]
    single_station_df = with_observation_keys(
        make_df(spark, "bronze_observations", rows)
    )
    mixed_df = with_observation_keys(
        make_df(spark, "bronze_observations", [report("B", "2023-01-01"), *rows[::-1]])
    )
    assert values(single_station_df, "ordinal", "tmpf") == [
        (1, None),
        (2, 1.0),
        (3, 1.0),
        (4, 2.0),
    ]
    assert_same_rows(mixed_df.filter("station = 'A'"), single_station_df)
