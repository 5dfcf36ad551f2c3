"""Tests for the plausibility and delivery audits, using synthetic rows with known data quality issues."""

import json

import pytest

from skyledger.audits import deliveries, plausibility
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    at,
    make_fact_row,
    make_df,
    make_raw_report,
    report,
    values,
)


def test_impossible_readings_checks_range_and_cross_column_rules_and_ignores_nulls(
    spark,
):
    rows = [
        report(
            "FINE", "2023-01-01", tmpf=135.0, dwpf=100.0, relh=0.0, sknt=10.0, gust=10.0
        ),
        report("GAPS", "2023-01-01", dwpf=50.0, gust=1.0),
        report("DAMP", None, tmpf=40.0, dwpf=101.0),
        report("WIND", "2023-01-01", sknt=20.0, gust=15.0),
    ]
    violations_df = plausibility.impossible_readings(
        make_df(spark, "bronze_observations", rows)
    )
    assert values(violations_df, "station", "column_name", "rule", "value") == [
        ("DAMP", "dwpf", "above_temperature", 101.0),
        ("DAMP", "dwpf", "out_of_range", 101.0),
        ("WIND", "gust", "below_wind_speed", 15.0),
    ]


def test_stuck_period_counts_distinct_hours_spans_gaps_and_ends_on_value_change(spark):
    hourly_temps = [5.0, 5.0, None, 5.0, 6.0, 6.0, 6.0, 7.0, 7.0, 7.0]
    rows = [
        report("A", f"2023-01-01 {hour:02}:00", tmpf=tmpf)
        for hour, tmpf in enumerate(hourly_temps)
    ]
    rows += [
        report("A", "2023-01-01 05:30", tmpf=6.1),
        *[report("BUSY", "2023-01-01", tmpf=1.0)] * 9,
    ]
    periods_df = plausibility.stuck_periods(
        make_df(spark, "bronze_observations", rows), min_hours=3
    )
    assert values(periods_df) == [
        ("A", at("2023-01-01 00:00"), at("2023-01-01 04:00"), 5.0, 3),
        ("A", at("2023-01-01 07:00"), None, 7.0, 3),
    ]


def test_positions_are_compared_with_first_catalog_entry_of_same_month(spark):
    def make_catalog_row(network: str, lon: float) -> dict:
        features = [{"properties": {"sid": "A"}, "geometry": {"coordinates": [lon, 0]}}]
        return {
            "network": network,
            "run_month": JANUARY,
            "status": 200,
            "body": json.dumps({"features": features}),
        }

    rows = [
        report("A", None, lat=0.0, lon=lon)
        for lon in (-180.0, -180.0, 179.0, 999.0, None)
    ]
    rows.append(report("A", None, FEBRUARY, lat=0.0, lon=0.0))
    catalogs_df = make_df(
        spark,
        "station_catalogs",
        [make_catalog_row("N2", 0.0), make_catalog_row("N1", 180.0)],
    )
    positions_df = plausibility.find_position_mismatches(
        catalogs_df, make_df(spark, "bronze_observations", rows)
    )
    assert values(positions_df, "lon", "reports", "distance_km", "misplaced") == [
        (-180.0, 2, pytest.approx(0, abs=1e-6), False),
        (179.0, 1, pytest.approx(111.195, abs=1e-3), True),
    ]


def test_duplicate_files_reference_earliest_file_and_exclude_header_only_files(spark):
    files = [
        ("z.csv", JANUARY, "h\n1\n\n2\n"),
        ("a.csv", FEBRUARY, "h\n1\n\n2\n"),
        ("b.csv.tmp", FEBRUARY, "h\n1\n\n2\n"),
        ("c.csv", JANUARY, "h\n"),
        ("d.csv", JANUARY, "h\n"),
    ]
    rows = [
        {"path": path, "run_month": month, "content": content}
        for path, month, content in files
    ]
    assert values(
        deliveries.find_duplicate_files(make_df(spark, "landing_files", rows))
    ) == [("a.csv", FEBRUARY, "z.csv", 2)]


def test_cross_month_duplicates_count_once_per_later_month_regardless_of_formatting(
    spark,
):
    readings = [
        (JANUARY, "10"),
        (FEBRUARY, "10.0"),
        (FEBRUARY, "1e1"),
        (FEBRUARY, "11"),
        (MARCH, " 10"),
    ]
    rows = [
        make_raw_report("A", "2023-02-01 00:00", month, tmpf=tmpf)
        for month, tmpf in readings
    ]
    rows += [make_raw_report("M", "junk", FEBRUARY), make_raw_report(None, None, MARCH)]
    assert values(
        deliveries.count_cross_month_duplicates(
            make_df(spark, "raw_observations", rows)
        )
    ) == [
        (FEBRUARY, "A", JANUARY, 1),
        (MARCH, None, FEBRUARY, 1),
        (MARCH, "A", JANUARY, 1),
    ]


def test_freshness_is_relative_to_latest_report_across_stations(spark):
    latest_times = {
        "A": "2023-01-10",
        "B": "2023-01-09",
        "C": "2023-01-08 23:59",
        None: "2023-03-01",
    }
    bronze_df = make_df(
        spark,
        "bronze_observations",
        [report(*station_time) for station_time in latest_times.items()],
    )
    fact_df = make_df(
        spark,
        "silver_observations",
        [make_fact_row("1", "A", "2022-01-01"), make_fact_row("2", "D", "2023-01-02")],
    )
    assert values(
        deliveries.freshness(bronze_df, fact_df), "station", "minutes_behind", "status"
    ) == [
        ("A", 0, "fresh"),
        ("B", 1440, "fresh"),
        ("C", 1441, "late"),
        ("D", 11520, "silent"),
    ]


def test_revision_batch_is_compared_with_state_after_previous_batch(spark):
    def make_revision(
        batch_no: int, revision_id: int, key: str, visibility: float | None
    ) -> dict:
        return make_fact_row(
            key,
            "A",
            "2023-01-01",
            visibility=visibility,
            batch_no=batch_no,
            revision_id=revision_id,
        )

    fact_df = make_df(
        spark,
        "silver_observations",
        [make_fact_row("old", "A", "2023-01-01", visibility=1.0)],
    )
    rows = [
        make_revision(1, 1, "old", 9.0),
        *[make_revision(1, 2, "old", None)] * 2,
        make_revision(1, 3, "new", 2.0),
    ]
    rows += [make_revision(2, 4, "old", 1.0), make_revision(2, 5, "new", 3.0)]
    changes_df = deliveries.preview_revision_changes(
        make_df(spark, "observation_revisions", rows), fact_df
    )
    assert values(changes_df.filter("changed + withdrawn + supplied > 0")) == [
        (1, "visibility", 1, 1, 0, 1, 0),
        (2, "visibility", 0, 2, 1, 0, 1),
    ]
