"""Test checks, audits and reports on small edge-case inputs against hand-calculated expected results."""

from collections.abc import Callable
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pytest import approx

from skyledger.queries import loads, quality, raw, stations, weather
from skyledger.sources.datasets import dataset_path
from tests.builders import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    MAY,
    at,
    make_fact_row,
    make_raw_report,
    report,
    make_arrow_table,
    values,
)
from tests.odd_rows import JUNE, catalog, feature

DATASET_NAMES = {
    "bronze": "bronze_observations",
    "fact": "silver_observations",
    "raw": "raw_observations",
    "catalogs": "station_catalogs",
}
NOON = "2023-01-10 12:00"
LATER = "2023-01-20 12:00"
DEGREES_PER_KM = 1 / 111.19492664455873


@pytest.fixture
def ask(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that writes the given rows as Parquet datasets and runs a query on them."""

    def run_query(query: Callable, **datasets: list[dict]) -> DataFrame:
        for alias, rows in datasets.items():
            pq.write_table(
                make_arrow_table(DATASET_NAMES[alias], rows),
                dataset_path(str(tmp_path), DATASET_NAMES[alias]),
            )
        return query(spark, str(tmp_path))

    return run_query


def point_north_of_origin(km: float) -> dict:
    return {"lat": km * DEGREES_PER_KM, "lon": 0.0}


def test_duplicate_keys_conflict_only_when_readings_differ(ask):
    rows = [
        report("A", NOON),
        report("A", NOON, FEBRUARY),
        *(report("B", NOON, tmpf=t) for t in (1.0, 1.0, None)),
    ]
    passing_rows = [report("a", NOON), *[report(None, NOON), report("A", None)] * 2]
    result_df = ask(quality.check_unique, bronze=rows + passing_rows)
    assert values(result_df) == [
        ("A", at(NOON), 2, 1, False),
        ("B", at(NOON), 3, 2, True),
    ]


def test_not_null_check_ignores_empty_strings_and_excludes_null_station_from_station_count(
    ask,
):
    rows = [
        report("A", NOON, skyc1=""),
        report("A", NOON),
        report("B", NOON),
        report(None, NOON),
    ]
    result_df = ask(quality.check_not_null, bronze=rows)
    assert values(result_df.filter("column_name IN ('skyc1', 'station', 'valid')")) == [
        (JANUARY, "skyc1", 4, 3, 0.75, 1),
        (JANUARY, "station", 4, 1, 0.25, 0),
        (JANUARY, "valid", 4, 0, 0.0, 0),
    ]


def test_accepted_values_check_requires_exact_cloud_cover_match(ask):
    rows = [
        report("A", NOON, skyc1="CLR", skyc2="VV "),
        report("A", NOON, skyc1="CLR", skyc2="VV"),
    ]
    result_df = ask(
        quality.check_accepted_values,
        bronze=[*rows, report(None, NOON, skyc1="CLR", skyc4="")],
    )
    assert values(result_df) == [
        ("skyc1", "CLR", 3, 1),
        ("skyc2", "VV ", 1, 1),
        ("skyc4", "", 1, 0),
    ]


def test_relationships_check_counts_unmatched_stations_and_codes_with_first_seen_month(
    ask,
):
    fact_rows = [
        make_fact_row("1", "A", NOON, present_weather_code="RA", lat=1.0),
        make_fact_row("2", "A", NOON, lat=2.0),
    ]
    rows = [
        report("A", NOON, wxcodes="RA"),
        report("a", NOON, MARCH),
        report("a", None, FEBRUARY, wxcodes="RA "),
    ]
    result_df = ask(
        quality.check_relationships,
        fact=fact_rows,
        bronze=[*rows, report(None, NOON, wxcodes="")],
    )
    assert values(result_df) == [
        ("station", "a", 2, FEBRUARY),
        ("wxcodes", "", 1, JANUARY),
        ("wxcodes", "RA ", 1, FEBRUARY),
    ]


def test_direction_range_check_is_inclusive_and_reports_each_failing_column(ask):
    rows = [
        report("A", NOON, drct=0.0, peak_wind_drct=360.0),
        report(None, None, drct=-0.5, peak_wind_drct=360.5),
    ]
    assert values(
        ask(quality.check_direction_range, bronze=[*rows, report("A", NOON)])
    ) == [
        (JANUARY, None, None, "drct", "lower_bound", -0.5),
        (JANUARY, None, None, "peak_wind_drct", "upper_bound", 360.5),
    ]


def test_impute_lookup_fills_only_nulls_for_known_stations(ask):
    fact_rows = [
        make_fact_row(str(t), "A", NOON, air_temperature=t) for t in (10.0, 15.0, None)
    ] + [make_fact_row("4", "B", NOON)]
    rows = [
        report("A", None),
        report("A", None, tmpf=999.0),
        report("B", None),
        report("C", None),
        report(None, None),
    ]
    assert values(
        ask(loads.impute_lookup, bronze=rows, fact=fact_rows),
        "station",
        "air_temperature",
        "filled",
    ) == [
        (None, None, False),
        ("A", 12.5, True),
        ("A", 999.0, False),
        ("B", None, False),
        ("C", None, False),
    ]


def test_layer_reconciliation_counts_dropped_rows_under_first_matching_reason(ask):
    january_rows = [
        make_raw_report("A", NOON, tmpf="1"),
        make_raw_report("A", NOON, tmpf="1.0"),
        make_raw_report("", LATER),
    ]
    february_keys = [
        ("A", LATER),
        ("M", NOON),
        ("A", "2023-01-20 12:01"),
        ("A", "2025-01-01 00:01"),
        ("M", "M"),
    ]
    result_df = ask(
        quality.layer_reconciliation,
        raw=january_rows + [make_raw_report(*key, FEBRUARY) for key in february_keys],
    )
    assert values(result_df) == [
        (JANUARY, 3, 1, 2, 0, 0, 1, 1),
        (FEBRUARY, 5, 0, 5, 2, 2, 0, 1),
    ]


def test_row_at_watermark_is_late_and_null_station_row_advances_watermark(ask):
    january_rows = [
        report("A", NOON),
        report("A", "2023-01-10 10:29:30"),
        report(None, LATER),
        report("B", None),
    ]
    february_rows = [
        report("A", "2023-01-19 12:00", FEBRUARY),
        report("B", "2023-01-20 12:01", FEBRUARY),
    ]
    result_df = ask(
        quality.late_row_audit,
        bronze=january_rows + february_rows,
        fact=[make_fact_row("1", "Z", NOON)],
    )
    assert values(result_df) == [
        (JANUARY, "A", at(NOON), 2, 1, 90),
        (FEBRUARY, "A", at(LATER), 1, 0, 1440),
    ]


def test_imputation_audit_treats_out_of_range_direction_as_missing(ask):
    rows = [
        report("A", NOON),
        *(
            report("A", LATER, drct=direction)
            for direction in (0.0, 360.0, 361.0, None)
        ),
    ]
    result_df = ask(
        quality.imputation_audit,
        bronze=rows,
        fact=[make_fact_row("1", "A", NOON, wind_direction=90.0)],
    )
    assert values(result_df.filter("measure IN ('wind_direction', 'wind_speed')")) == [
        ("A", "wind_direction", 4, 2, 2, 0, 90.0),
        ("A", "wind_speed", 4, 0, 0, 4, None),
    ]


def test_drift_is_flagged_only_beyond_two_standard_deviations(ask):
    fact_rows = [
        make_fact_row(str(t), "A", NOON, air_temperature=t) for t in (10.0, 20.0)
    ]
    rows = [
        report("A", None, tmpf=25.0),
        *(report("A", NOON, FEBRUARY, tmpf=t) for t in (4.0, 5.0)),
    ]
    assert values(
        ask(
            quality.measure_drift,
            fact=fact_rows,
            bronze=[*rows, report("B", NOON, tmpf=1.0)],
        )
    ) == [
        ("A", JANUARY, "air_temperature", 1, 25.0, 15.0, 5.0, False),
        ("A", FEBRUARY, "air_temperature", 2, 4.5, 15.0, 5.0, True),
        ("B", JANUARY, "air_temperature", 1, 1.0, None, None, None),
    ]


def test_fill_method_accuracy_requires_both_adjacent_hours(ask):
    rows = [
        report("A", f"2023-01-10 {hour:02}:53", tmpf=t)
        for hour, t in {1: 10.0, 2: 14.0, 3: 12.0, 5: 99.0}.items()
    ]
    result_df = ask(
        quality.fill_method_accuracy,
        bronze=rows,
        fact=[make_fact_row("1", "A", NOON, air_temperature=20.0)],
    )
    assert values(result_df) == [("A", 1, 6.0, 4.0, 3.0)]


def test_catalog_coverage_joins_listed_and_reporting_stations_by_month(ask):
    catalogs = [
        catalog(JANUARY, [feature("A"), feature("A"), feature("B")], "N1"),
        catalog(JANUARY, [feature("A")], "N2"),
    ]
    timestamps = [
        NOON,
        "2023-01-10 12:59",
        "2023-01-31 23:59",
        "2023-02-01 00:00",
        None,
    ]
    rows = [*(report("A", ts) for ts in timestamps), report("C", NOON)]
    result_df = ask(
        quality.catalog_coverage,
        catalogs=[*catalogs, catalog(FEBRUARY, [feature("C")])],
        bronze=rows,
    )
    assert values(result_df) == [
        (JANUARY, "A", 2, 5, 2, "ok"),
        (JANUARY, "B", 1, 0, 0, "silent"),
        (JANUARY, "C", 0, 1, 1, "unlisted"),
    ]


def test_cast_loss_report_counts_empty_strings_and_breaks_ties_by_smallest_value(ask):
    rows = [
        make_raw_report("A", "2023-02-30 00:00", p01i=value)
        for value in (None, "M", " 1e-2 ", "T", "T", "", "", "1,5")
    ]
    result_df = ask(raw.cast_loss_report, raw=rows).filter(
        "column_name IN ('p01i', 'valid')"
    )
    assert values(result_df) == [
        (JANUARY, "p01i", 1, 1, 1, 5, ""),
        (JANUARY, "valid", 0, 0, 0, 8, "2023-02-30 00:00"),
    ]


def test_crosscheck_compares_raw_values_to_metar_excluding_remarks(ask):
    metar = "KAAA 101200Z VRB05KT 1/2SM M05/ A2992 RMK 27040KT 20/10"
    rows = [
        make_raw_report("A", NOON, metar=metar, tmpf=value, sknt="5")
        for value in ("23", "24.5", "41", "M")
    ]
    result_df = ask(raw.coded_report_crosscheck, raw=rows).filter(
        "column_name IN ('tmpf', 'dwpf', 'drct', 'sknt')"
    )
    expected = [
        ("drct", 0, 0, 0, 0),
        ("dwpf", 0, 0, 0, 0),
        ("sknt", 4, 4, 0, 0),
        ("tmpf", 4, 2, 1, 1),
    ]
    assert values(result_df.drop("run_month")) == expected


def test_catalog_history_skips_malformed_catalog_and_closes_period_on_empty_catalog(
    ask,
):
    old_feature = feature("A", "Old", [1, 2])
    new_feature = feature("A", "New")
    payloads = {
        JANUARY: [old_feature, new_feature],
        FEBRUARY: "<html>",
        MARCH: [old_feature],
        APRIL: [new_feature],
        MAY: [],
        JUNE: [new_feature],
    }
    assert values(
        ask(
            stations.catalog_history,
            catalogs=[catalog(*snapshot) for snapshot in payloads.items()],
        )
    ) == [
        ("ODD", "A", JANUARY, APRIL, "Old", 1.0, 2.0),
        ("ODD", "A", APRIL, MAY, "New", None, None),
        ("ODD", "A", JUNE, None, "New", None, None),
    ]


def test_spike_must_be_more_than_25_degrees_from_median_of_even_sized_window(ask):
    def make_hourly_reports(station: str, readings: list[float]) -> list[dict]:
        return [
            report(station, f"2023-01-10 {hour:02}:00", tmpf=tmpf)
            for hour, tmpf in enumerate(readings)
        ]

    rows = [
        *make_hourly_reports("A", [10, 10, 10, 40.5, 20, 20]),
        *make_hourly_reports("EDGE", [10, 10, 10, 40, 20, 20]),
        *make_hourly_reports("FEW", [1, 1, 1, 99]),
    ]
    assert values(ask(stations.temperature_spikes, bronze=rows)) == [
        ("A", at("2023-01-10 03:00"), 40.5, 15.0, 6)
    ]


def test_neighbour_fill_weights_by_inverse_squared_distance_with_1km_floor_and_50km_radius(
    ask,
):
    neighbour_rows = [
        report(f"D{km}", NOON, tmpf=tmpf, **point_north_of_origin(km))
        for km, tmpf in ((0.2, 10.0), (2, 30.0), (49.9, 0.0), (50.1, 9.0))
    ]
    rows_to_fill = [
        report("GAP", ts, **point_north_of_origin(0))
        for ts in ("2023-01-10 12:59", "2023-01-10 13:00")
    ]
    assert values(
        ask(
            stations.neighbour_fill,
            bronze=[*neighbour_rows, *rows_to_fill, report("NOWHERE", NOON)],
        )
    ) == [
        (
            "GAP",
            at(NOON),
            3,
            approx((10 + 30 / 4) / (1 + 1 / 4 + 1 / 49.9**2), rel=1e-9),
        ),
        ("GAP", at("2023-01-10 13:00"), 0, None),
    ]


def test_station_means_propagate_only_from_earlier_hops(ask):
    sites = {
        "A": (0, 1000.0),
        "B": (10, 1010.0),
        "C": (29, None),
        "D": (39, None),
        "E": (58, None),
        "F": (89, None),
    }
    fact_rows = [
        make_fact_row(
            station,
            station,
            NOON,
            sea_level_pressure=pressure,
            **point_north_of_origin(km),
        )
        for station, (km, pressure) in sites.items()
    ]
    result_df = ask(
        stations.propagated_station_means,
        fact=[*fact_rows, make_fact_row("G", "G", NOON, sea_level_pressure=990.0)],
    )
    expected = [
        ("A", 1000, 0),
        ("B", 1010, 0),
        ("C", 1005, 1),
        ("D", 1010, 1),
        ("E", 1007.5, 2),
        ("F", None, None),
    ]
    assert values(result_df) == [*expected, ("G", 990, 0)]


def test_daily_weather_has_a_row_per_station_and_calendar_day(ask):
    monday_rows = [
        make_fact_row(
            str(t),
            "A",
            "2023-01-02 23:59",
            air_temperature=t,
            wind_gust=t,
            visibility=t,
        )
        for t in (32.0, 50.0)
    ]
    assert values(
        ask(
            weather.daily_station_weather,
            fact=[*monday_rows, make_fact_row("0", "B", "2022-12-31 23:59")],
        )
    ) == [
        ("A", date(2023, 1, 1), True, 0, *[None] * 5),
        ("A", date(2023, 1, 2), False, 2, 0.0, 5.0, 10.0, 50.0, 32.0),
        ("B", date(2023, 1, 1), True, 0, *[None] * 5),
        ("B", date(2023, 1, 2), False, 0, *[None] * 5),
    ]


def test_weekly_rollup_starts_weeks_on_sunday_and_averages_over_rows(ask):
    readings = [
        ("A", "2024-01-06", 10.0),
        ("A", "2024-01-07", 20.0),
        ("B", "2024-01-08", 60.0),
        ("C", "2022-12-31", 0.0),
    ]
    fact_rows = [
        make_fact_row(day, station, day, air_temperature=value)
        for station, day, value in readings
    ]
    assert values(
        ask(weather.weekly_weather_rollup, fact=fact_rows).drop(
            "avg_wind_speed", "max_gust"
        )
    ) == [
        ("all", None, None, None, 3, 2, 2, 30.0),
        ("station", "A", None, None, 2, 2, 1, 15.0),
        ("station", "B", None, None, 1, 0, 1, 60.0),
        ("station_week", "A", 2024, 0, 1, 1, 1, 10.0),
        ("station_week", "A", 2024, 1, 1, 1, 1, 20.0),
        ("station_week", "B", 2024, 1, 1, 0, 1, 60.0),
        ("week", None, 2024, 0, 1, 1, 1, 10.0),
        ("week", None, 2024, 1, 2, 1, 2, 40.0),
    ]


def test_duplicate_weather_codes_count_once_per_report(ask):
    observations = [
        (NOON, "-ra  RA +RA -"),
        (NOON, "br -RA"),
        (LATER, " RA"),
        (LATER, None),
    ]
    fact_rows = [
        make_fact_row(str(i), "A", ts, present_weather_code=code)
        for i, (ts, code) in enumerate(observations)
    ]
    assert values(ask(weather.weather_phenomena_counts, fact=fact_rows)) == [
        ("A", "BR", 1, 0, 0, 1),
        ("A", "RA", 3, 2, 1, 2),
    ]


def test_daily_precipitation_sums_max_running_total_per_hour(ask):
    precipitation_by_time = {
        "01:10": "0.25",
        "01:53": " 0.5",
        "01:59": "T",
        "02:10": "0",
        "02:53": "T",
        "03:53": "T",
        "04:53": "-1",
        "05:53": "1",
    }
    rows = [
        make_raw_report("A", f"2023-01-10 {time}", p01i=value)
        for time, value in precipitation_by_time.items()
    ]
    result_df = ask(
        weather.daily_precipitation,
        raw=[
            *rows,
            make_raw_report("A", LATER, p01i="M"),
            make_raw_report("M", NOON, p01i="9"),
        ],
    )
    assert values(result_df) == [
        ("A", date(2023, 1, 10), 1.5, 3, 2, 2),
        ("A", date(2023, 1, 20), None, 0, 0, 0),
    ]


def test_flight_category_hours_classifies_boundary_values_and_uses_worst_category_per_hour(
    ask,
):
    cases_by_category = {
        "lifr": [
            {"skyc2": " vv", "skyl2": 499.0, "skyc1": "BKN", "skyl1": 900.0},
            {"vsby": 0.99},
        ],
        "ifr": [{"skyc1": "OVC", "skyl1": 500.0}, {"vsby": 1.0}],
        "mvfr": [{"skyc1": "BKN", "skyl1": 3000.0, "vsby": 10.0}, {"vsby": 5.0}],
        "vfr": [
            {"skyc1": "BKN", "skyl1": 3001.0, "vsby": 5.1},
            {"skyc1": "SCT", "skyl1": 100.0, "vsby": 10.0},
        ],
        "unknown": [{"skyc1": "OVC", "skyl1": 3001.0}, {"skyc1": "OVC"}],
    }
    rows = [
        report(category, ts, **case)
        for category, cases in cases_by_category.items()
        for ts, case in zip((NOON, LATER), cases)
    ]
    assert values(
        ask(
            weather.flight_category_hours,
            bronze=[*rows, report("ifr", "2023-01-10 12:59", vsby=10.0)],
        )
    ) == [
        ("ifr", 0, 2, 0, 0, 0),
        ("lifr", 2, 0, 0, 0, 0),
        ("mvfr", 0, 0, 2, 0, 0),
        ("unknown", 0, 0, 0, 0, 2),
        ("vfr", 0, 0, 0, 2, 0),
    ]


def test_wind_rose_wraps_north_sector_and_buckets_calm_winds_separately(ask):
    winds = [
        (0, 10),
        (360, 19.9),
        (348.75, 10),
        (11.25, 45),
        (999, 0),
        (361, 5),
        (None, 5),
        (90, None),
    ]
    result_df = ask(
        weather.wind_rose,
        bronze=[
            report("A", NOON, drct=direction, sknt=speed) for direction, speed in winds
        ],
    )
    assert values(result_df) == [
        ("A", -1, 0, 1, 0.2),
        ("A", 0, 10, 3, 0.6),
        ("A", 1, 30, 1, 0.2),
    ]


def test_vector_mean_direction_wraps_at_north_and_is_null_for_opposite_winds(ask):
    winds = [
        ("N", 350, 5),
        ("N", 10, 5),
        ("N", 90, 0),
        ("NONE", 0, 5),
        ("NONE", 180, 5),
        ("SKEW", 0, 4),
        ("SKEW", 90, 3),
    ]
    result_df = ask(
        weather.vector_mean_wind,
        bronze=[
            report(station, NOON, drct=direction, sknt=speed)
            for station, direction, speed in winds
        ],
    )
    assert values(result_df) == [
        ("N", 2, 360.0, 0.984808, 180.0),
        ("NONE", 2, None, 0.0, 270.0),
        ("SKEW", 2, 36.8699, 0.714286, 225.0),
    ]


def test_peak_wind_events_returns_top_five_and_breaks_ties_by_earliest_time(ask):
    peaks = [
        (1, "40", "350"),
        (1, "40", "0"),
        (1, "39", "90"),
        (2, " 50", "999"),
        *((day, "30", "10") for day in (6, 5, 4, 3)),
    ]
    rows = [
        make_raw_report(
            "A",
            None,
            peak_wind_time=f"2023-01-0{day} 00:00",
            peak_wind_gust=gust,
            peak_wind_drct=direction,
        )
        for day, gust, direction in peaks
    ]
    result_df = ask(
        weather.peak_wind_events,
        raw=[
            *rows,
            make_raw_report("A", NOON, peak_wind_time="1435", peak_wind_gust="99"),
        ],
    )
    expected = [
        (2, 50.0, None),
        (1, 40.0, 360.0),
        (3, 30.0, 10.0),
        (4, 30.0, 10.0),
        (5, 30.0, 10.0),
    ]
    assert values(result_df) == [
        ("A", rank, at(f"2023-01-0{day}"), *wind)
        for rank, (day, *wind) in enumerate(expected, 1)
    ]
