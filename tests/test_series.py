"""Test time series operators against plain Python loops, using series that span many time buckets."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators import series
from skyledger.runtime import create_literal_df
from tests.builders import at, values

SPAN = timedelta(hours=1)


@pytest.fixture(scope="module")
def timelines() -> dict[str, list[tuple]]:
    """Generate (time, value) pairs per station. Stations differ in how often the value changes."""
    rng, points_by_station = random.Random(3), {}
    for station, change_probability in {
        "steady": 0.0,
        "slow": 0.05,
        "busy": 0.4,
        "restless": 1.0,
    }.items():
        time, value, points_by_station[station] = at("1969-12-30"), None, []
        for _ in range(300):
            time += timedelta(minutes=rng.choice([1, 5, 10, 10, 30, 31, 200]))
            value = (
                rng.choice([None, 1, 2]) if rng.random() < change_probability else value
            )
            points_by_station[station].append((time, value))
    return dict(sorted(points_by_station.items()))


@pytest.fixture
def points(spark, timelines):
    rows = [
        (station, *point)
        for station, timeline in timelines.items()
        for point in timeline
    ]
    return create_literal_df(
        spark, rows[::-1], "station string, time timestamp, value int"
    )


def test_find_gaps_returns_intervals_longer_than_threshold(points, timelines):
    threshold = timedelta(minutes=30)
    assert values(series.find_gaps(points, "time", threshold)) == [
        (station, start, end)
        for station, timeline in timelines.items()
        for (start, _), (end, _) in pairwise(timeline)
        if end - start > threshold
    ]


def test_bounding_points_are_found_across_time_buckets(points, timelines):
    expected = []
    for station, timeline in timelines.items():
        non_null_times = [time for time, value in timeline if value is not None]
        for null_time in (time for time, value in timeline if value is None):
            prev_time = max(
                (time for time in non_null_times if time < null_time), default=None
            )
            expected.append(
                (
                    station,
                    null_time,
                    prev_time,
                    min(
                        (time for time in non_null_times if time > null_time),
                        default=None,
                    ),
                )
            )
    bounds_df = series.find_bounding_points(points, "time", "value", SPAN)
    assert (
        values(
            bounds_df.selectExpr(
                "station", "time", "before.time AS since", "after.time AS until"
            )
        )
        == expected
    )


def test_constant_runs_are_merged_across_time_buckets(points, timelines):
    expected = []
    for station, timeline in timelines.items():
        runs = [list(run) for _, run in groupby(timeline, key=lambda point: point[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (station, run[0][0], end, run[0][1], len(run))
            for run, end in zip(runs, end_times)
        ]
    assert (
        values(series.find_constant_runs(points, "time", ["value"], SPAN)) == expected
    )


def test_nested_intervals_are_merged_into_enclosing_interval(spark):
    time_ranges = [
        ("01:00", "09:00"),
        ("03:00", "03:00"),
        ("06:00", "06:00"),
        ("10:00", "10:00"),
        ("11:01", "11:01"),
    ]
    rows = [
        ("A", at(f"2023-01-01 {start}"), at(f"2023-01-01 {end}"), 1)
        for start, end in time_ranges
    ]
    intervals_df = create_literal_df(
        spark, rows, "station string, first timestamp, last timestamp, size int"
    )
    assert values(
        series.merge_intervals(
            intervals_df, "first", "last", SPAN, {"size": F.sum("size")}
        )
    ) == [
        ("A", at("2023-01-01 01:00"), at("2023-01-01 10:00"), 4),
        ("A", at("2023-01-01 11:01"), at("2023-01-01 11:01"), 1),
    ]


@pytest.mark.parametrize(("first", "last", "min_count"), [(-3, -1, 1), (-10, 0, 4)])
def test_trailing_mean_matches_sliding_window_average(spark, first, last, min_count):
    rng = random.Random(2)
    rows = [
        (station, hour, rng.choice([None, 1.0, 2.5, -4.0]))
        for station in "AB"
        for hour in range(60)
    ]
    hourly_df = create_literal_df(
        spark, rng.sample(rows, 70), "station string, hour bigint, value double"
    )
    window = Window.partitionBy("station").orderBy("hour")
    frame = window.rangeBetween(first, last)
    expected_mean = F.when(
        F.count("value").over(frame) >= min_count, F.avg("value").over(frame)
    )
    actual_mean = series.trailing_mean(F.col("value"), window, first, last, min_count)
    assert values(hourly_df.withColumn("mean", actual_mean)) == values(
        hourly_df.withColumn("mean", expected_mean)
    )
