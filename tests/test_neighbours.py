"""Test neighbour searches against brute force, including dense clusters, a pole and the date line."""

import math
import random

import pytest
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, place
from skyledger.operators.components import connected_components
from skyledger.operators.neighbours import find_nearest_neighbours, find_neighbourhoods
from skyledger.reports import nearby
from skyledger.runtime import create_literal_df, materialize
from tests.builders import make_fact_row, make_df, report, values
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def positions() -> dict[str, tuple[float, float]]:
    uniform = random.Random(4).uniform
    coords = [(45.0, 7.0)] * 100
    coords += [(uniform(45.1, 45.101), uniform(7.0, 7.001)) for _ in range(100)]
    coords += [(uniform(44.5, 45.5), uniform(6.5, 7.5)) for _ in range(60)]
    coords += [(uniform(89.6, 90), uniform(-180, 180)) for _ in range(15)]
    coords += [
        (uniform(-0.3, 0.3), (uniform(179.6, 180.4) + 180) % 360 - 180)
        for _ in range(15)
    ]
    coords += [(uniform(-60, -50), uniform(0, 10)) for _ in range(30)]
    return {f"S{index:03}": coord for index, coord in enumerate(coords)}


@pytest.fixture(scope="module")
def places(spark, positions):
    rows = [(station, *coord) for station, coord in positions.items()]
    stations_df = create_literal_df(
        spark, rows, "station string, lat double, lon double"
    )
    return materialize(
        stations_df.select(
            "station", place(F.col("lat"), F.col("lon")).alias("place")
        ).coalesce(2)
    )


def great_circle_km(*coords: tuple[float, float]) -> float:
    angles = [(math.radians(lat), math.radians(lon)) for lat, lon in coords]
    vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in angles
    ]
    return 2 * EARTH_RADIUS_KM * math.asin(math.dist(*vectors) / 2)


def test_nearest_neighbours_match_brute_force(places, positions):
    expected = []
    for station, origin in positions.items():
        distances = sorted(
            (great_circle_km(origin, dest), other)
            for other, dest in positions.items()
            if other != station
        )
        expected += [
            (station, rank, other)
            for rank, (km, other) in enumerate(distances[:3], 1)
            if km <= 100
        ]
    assert (
        values(
            find_nearest_neighbours(places, 3, 100.0), "station", "rank", "neighbour"
        )
        == expected
    )


def test_neighbourhoods_cover_each_neighbour_once_without_enumerating_dense_pairs(
    places, positions
):
    links_df, members_df = find_neighbourhoods(places, 30.0, max_cell_stations=16)
    expected_pairs = [
        (station, other)
        for station, origin in positions.items()
        for other, dest in positions.items()
        if great_circle_km(origin, dest) <= 30
    ]
    group_members = {}
    for group_id, member in members_df.collect():
        group_members.setdefault(group_id, []).append(member)
    links = links_df.collect()
    assert (
        sorted(
            (station, member)
            for station, group_id in links
            for member in group_members[group_id]
        )
        == expected_pairs
    )
    assert len(links) < len(expected_pairs) / 5


def test_connected_components_handles_chains_star_and_isolated_node(spark):
    edges = [(node, node + 1) for node in range(40) if node != 19] + [
        (100, leaf) for leaf in range(101, 200)
    ]
    labels_df = connected_components(
        create_literal_df(spark, [*edges, (300, 300)], "one int, other int")
    )
    components = {}
    for node, component in values(labels_df):
        components.setdefault(component, []).append(node)
    assert sorted(components.values()) == [
        list(range(20)),
        list(range(20, 41)),
        list(range(100, 200)),
        [300],
    ]


def test_splitting_dense_cell_balances_tasks_and_preserves_fill_result(
    spark, monkeypatch
):
    uniform = random.Random(5).uniform
    partition_sizes = []
    rows = [
        report(
            f"S{n}",
            "2023-01-01",
            lat=uniform(45, 45.05),
            lon=uniform(7, 7.05),
            tmpf=n % 2 * n or None,
        )
        for n in range(400)
    ]
    bronze_df = make_df(spark, "bronze_observations", rows)
    original_join = nearby._pair_in_lanes
    expected_df = nearby.fill_from_neighbours(bronze_df)

    def join_and_record_sizes(searches_df, donors_df):
        pairs_df = original_join(searches_df, donors_df)
        partition_sizes.extend(
            size
            for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return pairs_df

    monkeypatch.setattr(nearby, "PAIRS_PER_LANE", 500)
    monkeypatch.setattr(nearby, "_pair_in_lanes", join_and_record_sizes)
    assert_same_rows(nearby.fill_from_neighbours(bronze_df), expected_df)
    assert (
        sum(partition_sizes) == 200 * 200
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_propagate_means_runs_fewer_than_two_jobs_per_hop(spark):
    chain = [
        make_fact_row(str(n), f"S{n:02}", "2023-01-01", lat=n / 5, lon=0.0)
        for n in range(60)
    ]
    chain[0]["sea_level_pressure"] = 1000.0
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    filled_rows = values(
        nearby.propagate_means(make_df(spark, "silver_observations", chain))
    )
    assert filled_rows == [(f"S{n:02}", 1000.0, n) for n in range(60)]
    assert scheduler.numTotalJobs() - jobs_before < 2 * 60
