"""Find nearby backup stations and impute missing values from neighbouring stations."""

import itertools
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_hour
from skyledger.functions.geo import (
    grid_cell,
    neighbor_cells,
    arc_to_chord_km,
    place,
    euclidean_distance_km,
    chord_to_arc_km,
)
from skyledger.operators.components import connected_components
from skyledger.operators.imputation import drop_null_keys
from skyledger.operators.neighbours import (
    DISTANCE_TOLERANCE_FACTOR,
    find_nearest_neighbours,
    find_neighbourhoods,
    singleton_bundle_id,
    latest_station_positions,
)
from skyledger.operators.skew import (
    materialize_lookup,
    save_and_check_size,
    allow_skew_join,
)
from skyledger.runtime import (
    get_parallelism,
    build_iterative_session,
    materialize,
    scratch_folder,
    write_and_reload,
)

# Lower bound on donor distance, which caps the weight of very close donors.
MIN_DONOR_KM = 1.0
# Approximate limit on join pairs per salt bucket (lane), so that a dense cell and hour cannot overload one task.
PAIRS_PER_LANE = 1_000_000


def backup_candidates(
    fact: DataFrame, count: int = 3, radius_km: float = 100.0
) -> DataFrame:
    """Return each station's ``count`` nearest neighbours within ``radius_km``."""
    return find_nearest_neighbours(
        materialize(latest_station_positions(fact, "observation_time")),
        count,
        radius_km,
    )


def backup_groups(fact: DataFrame, radius_km: float = 30.0) -> DataFrame:
    """Find connected components of stations linked within ``radius_km``. The group id is the smallest station id."""
    positions = materialize(latest_station_positions(fact, "observation_time"))
    bundles_in_range, members = find_neighbourhoods(positions, radius_km)
    edges = bundles_in_range.unionByName(members).select(
        singleton_bundle_id("station"), "bundle"
    )
    stations = positions.select("station", singleton_bundle_id("station").alias("node"))
    labelled = materialize(
        stations.join(connected_components(edges), "node").drop("node")
    )
    groups = labelled.groupBy("component").agg(
        F.min("station").alias("group_id"), F.count("*").alias("group_size")
    )
    return labelled.join(allow_skew_join(groups), "component").drop("component")


def propagate_means(
    fact: DataFrame, measure: str = "sea_level_pressure", radius_km: float = 30.0
) -> DataFrame:
    """Impute ``measure`` for stations that never reported it by propagating neighbour means breadth-first.

    Stations with readings get their own mean, with ``hops`` set to 0. At each further hop, an unfilled station
    gets the mean of its neighbours' values. Unreachable stations stay null.
    """
    stations = materialize(
        fact.groupBy("station").agg(F.avg(measure).alias("fill_value"))
    )
    bundles_in_range, members = find_neighbourhoods(
        materialize(latest_station_positions(fact, "observation_time")), radius_km
    )
    # A station belongs to at most one bundle per grid level, so the collected list stays small.
    with_bundles = stations.join(
        members.groupBy("station").agg(F.collect_list("bundle").alias("homes")),
        "station",
        "left",
    )
    unfilled = (
        with_bundles.filter(F.isnull("fill_value"))
        .join(bundles_in_range, "station")
        .drop("fill_value")
    )
    propagated = _propagate_by_hop(
        with_bundles.filter(F.isnotnull("fill_value")), unfilled
    )
    return stations.select("station").join(
        propagated.select("station", "fill_value", "hops"), "station", "left"
    )


def fill_from_neighbours(
    bronze: DataFrame, measure: str = "tmpf", radius_km: float = 50.0
) -> DataFrame:
    """Impute missing hourly values of ``measure`` from nearby stations' readings in the same hour.

    The ``donors`` are weighted by inverse squared distance. Co-located stations are aggregated first, and the
    join is partitioned by hour and grid cell. Donors in dense cells are replicated across tasks.
    """
    reports = drop_null_keys(bronze)
    hourly = reports.groupBy("station", utc_hour("valid").alias("hour_start")).agg(
        F.avg(measure).alias("value")
    )
    positions = latest_station_positions(reports, "valid").select(
        "station", "place.lat", "place.lon"
    )
    hourly = materialize(hourly.join(materialize_lookup(positions), "station"))
    gaps = hourly.filter(F.col("value").isNull())
    site_hour_keys = ["hour_start", "lat", "lon"]

    cell_size = 2 * DISTANCE_TOLERANCE_FACTOR * arc_to_chord_km(radius_km)
    position = place(F.col("lat"), F.col("lon"))
    donors = (
        hourly.filter(F.col("value").isNotNull())
        .groupBy(site_hour_keys)
        .agg(F.sum("value").alias("total"), F.count("*").alias("donors"))
        .select(
            "hour_start",
            grid_cell(position, cell_size).alias("cell"),
            position.alias("other"),
            "total",
            "donors",
        )
    )
    searches = gaps.select(site_hour_keys).distinct().withColumn("place", position)
    searches = searches.withColumn(
        "cell", F.explode(neighbor_cells(F.col("place"), cell_size))
    )
    chord = euclidean_distance_km(F.col("place"), F.col("other"))
    distance = F.col("distance")
    weight = 1 / (distance * distance)
    estimates = (
        _pair_in_lanes(searches, donors)
        .filter(chord <= arc_to_chord_km(radius_km))
        .withColumn("distance", F.greatest(chord_to_arc_km(chord), F.lit(MIN_DONOR_KM)))
        .groupBy(site_hour_keys)
        .agg(
            F.sum("donors").alias("donors"),
            (F.sum(weight * F.col("total")) / F.sum(weight * F.col("donors"))).alias(
                measure
            ),
        )
    )
    filled = gaps.join(allow_skew_join(estimates), site_hour_keys, "left")
    return filled.select(
        "station", "hour_start", F.coalesce("donors", F.lit(0)).alias("donors"), measure
    )


def _pair_in_lanes(searches: DataFrame, donors: DataFrame) -> DataFrame:
    """Run a salted join on hour and cell. Each search hashes to one salt (``lane``); donors are replicated to all."""
    join_keys = ["hour_start", "cell"]
    key_counts = (
        searches.groupBy(join_keys)
        .agg(F.count("*").alias("searches"))
        .join(donors.groupBy(join_keys).count(), join_keys)
    )
    required_salts = F.least(
        F.ceil(F.col("searches") * F.col("count") / PAIRS_PER_LANE), "searches"
    )
    skewed_keys = materialize_lookup(
        key_counts.select(*join_keys, required_salts.alias("lanes")).filter("lanes > 1")
    )
    num_salts = F.coalesce("lanes", F.lit(1))
    num_partitions = get_parallelism(searches.sparkSession)
    searches = searches.join(skewed_keys, join_keys, "left").withColumn(
        "lane", F.pmod(F.xxhash64("lat", "lon"), num_salts)
    )
    donors = donors.join(skewed_keys, join_keys, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # The inputs are small but produce many pairs. Repartition explicitly, or Spark would coalesce them into one task.
    searches, donors = (
        df.drop("lanes").repartition(num_partitions, *join_keys, "lane")
        for df in (searches, donors)
    )
    return searches.join(donors.hint("merge"), [*join_keys, "lane"])


def _propagate_by_hop(seeds: DataFrame, unfilled: DataFrame) -> DataFrame:
    """Propagate values breadth-first from ``seeds``. ``unfilled`` has one row per station and ``bundle`` in range."""
    spark = seeds.sparkSession
    folder = scratch_folder(seeds.sparkSession, "waves")
    iterative_session = build_iterative_session(spark)

    def save(rows: DataFrame, path: str) -> DataFrame:
        return iterative_session.read.schema(
            write_and_reload(rows, path).schema
        ).parquet(path)

    def save_unfilled(rows: DataFrame) -> tuple[DataFrame, bool, int]:
        observation = Observation()
        observed = rows.observe(
            observation, F.approx_count_distinct("station").alias("stations")
        )
        return (
            *save_and_check_size(
                observed, partial(save, path=scratch_folder(spark, "waiting"))
            ),
            observation.get["stations"],
        )

    def read_filled(session: SparkSession) -> DataFrame:
        return session.read.schema(f"{seeds.schema.toDDL()}, hops int").parquet(folder)

    frontier, is_frontier_small = save_and_check_size(
        seeds, partial(save, path=f"{folder}/hops=0")
    )
    unfilled, is_unfilled_small, unfilled_count = save_unfilled(unfilled)
    recent_frontiers, filled_count = [frontier], 0
    for hops in itertools.count(1):
        # Only the current frontier supplies values, since a neighbour in an earlier one would already have filled
        # the station. Its filled neighbours are all in the last two frontiers, so the anti join needs only those.
        bundle_totals = frontier.select(
            F.explode("homes").alias("bundle"), "fill_value"
        ).groupBy("bundle")
        bundle_totals = bundle_totals.agg(
            F.sum("fill_value").alias("total"), F.count("*").alias("donors")
        )
        reached = unfilled.join(
            (
                F.broadcast(bundle_totals)
                if is_frontier_small and not is_unfilled_small
                else bundle_totals
            ),
            "bundle",
        )
        next_frontier = reached.groupBy("station", "homes").agg(
            (F.sum("total") / F.sum("donors")).alias("fill_value")
        )
        observation = Observation()
        next_frontier = next_frontier.join(
            reduce(DataFrame.unionByName, recent_frontiers), "station", "left_anti"
        )
        next_frontier = next_frontier.observe(observation, F.count("*").alias("rows"))
        frontier, is_frontier_small = save_and_check_size(
            next_frontier, partial(save, path=f"{folder}/hops={hops}")
        )
        if not observation.get["rows"]:
            return read_filled(spark)
        recent_frontiers = [recent_frontiers[-1], frontier]
        filled_count = filled_count + observation.get["rows"]
        if 2 * filled_count >= unfilled_count:
            unfilled, is_unfilled_small, unfilled_count = save_unfilled(
                unfilled.join(read_filled(iterative_session), "station", "left_anti")
            )
            filled_count = 0
