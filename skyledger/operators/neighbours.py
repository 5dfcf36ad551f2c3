"""Exact nearest-neighbour and radius searches that avoid all-pairs comparison of stations in dense areas."""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    grid_cell,
    neighbor_cells,
    child_cells,
    arc_to_chord_km,
    great_circle_km,
    is_valid_position,
    place,
    euclidean_distance_km,
)
from skyledger.operators.skew import allow_skew_join, top_per_group
from skyledger.runtime import materialize_and_count

# Pad the grid by this factor so that matches depend on the exact distance, never on rounding error.
DISTANCE_TOLERANCE_FACTOR = 1 + 1e-6

# Each level halves the cell size, so 100 km shrinks to about a centimetre at the finest level.
GRID_LEVELS = 24

# Maximum number of stations in a cell for pairwise comparison.
MAX_CELL_STATIONS = 64


class Neighbourhoods(NamedTuple):
    """The result of a radius search, with neighbouring stations grouped into bundles.

    ``reach`` maps each ``station`` to the ``bundle`` IDs that cover every station within the radius exactly
    once, including itself. ``members`` maps each ``bundle`` to its ``station`` IDs. Most bundles contain a
    single station, but a dense cluster that lies entirely within a station's radius forms one bundle.
    """

    reach: DataFrame
    members: DataFrame


def latest_station_positions(reports_df: DataFrame, time_col: str) -> DataFrame:
    """Return each station's latest valid position as ``place``, breaking ties by lowest lat, then lon."""
    latest_first = F.struct(-F.unix_micros("latest"), "lat", "lon")
    positions_df = (
        reports_df.filter(is_valid_position(F.col("lat"), F.col("lon")))
        .groupBy("station", "lat", "lon")
        .agg(F.max(time_col).alias("latest"))
        .groupBy("station")
        .agg(F.min(latest_first).alias("position"))
    )
    return positions_df.select(
        "station", place(F.col("position.lat"), F.col("position.lon")).alias("place")
    )


def find_nearest_neighbours(
    positions_df: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Return each station's ``k`` nearest neighbours within ``radius_km``, ranked by distance, then ID.

    Each station's search radius is limited to the diagonal of its smallest enclosing cell with at least ``k``
    other stations. Stations in dense areas therefore search very small cells, keeping the cost close to linear.
    """
    # Among stations at the same position, only the first k + 1 can be a nearest neighbour.
    candidates_df = top_per_group(positions_df, ["place"], ["station"], k + 1).drop(
        "rank"
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(GRID_LEVELS - 1)))
    search_radius = arc_to_chord_km(radius_km) / F.pow(F.lit(2), "level")
    enclosing_cell = grid_cell(F.col("place"), search_radius / math.sqrt(3))
    search_cell_size = 2 * DISTANCE_TOLERANCE_FACTOR * search_radius

    candidates_df = candidates_df.withColumn("level", levels)
    eligible_cells_df = (
        candidates_df.groupBy("level", enclosing_cell.alias("cell"))
        .count()
        .filter(F.col("count") > k)
    )
    search_cells_df = (
        positions_df.withColumn("level", levels)
        .withColumn("cell", enclosing_cell)
        .join(allow_skew_join(eligible_cells_df), ["level", "cell"], "left")
        .groupBy("station", "place")
        .agg(
            F.max(
                F.when(F.col("count").isNotNull(), F.col("level")).otherwise(0)
            ).alias("level")
        )
        .withColumn("limit", DISTANCE_TOLERANCE_FACTOR * search_radius)
        .withColumn("cell", F.explode(neighbor_cells(F.col("place"), search_cell_size)))
    )
    candidate_cells_df = candidates_df.select(
        "level",
        grid_cell(F.col("place"), search_cell_size).alias("cell"),
        F.col("station").alias("neighbour"),
        F.col("place").alias("other"),
    )
    neighbours_df = (
        search_cells_df.join(candidate_cells_df, ["level", "cell"])
        .filter(euclidean_distance_km(F.col("place"), F.col("other")) <= F.col("limit"))
        .select(
            "station",
            "neighbour",
            great_circle_km(F.col("place"), F.col("other")).alias("distance_km"),
        )
        .filter(
            (F.col("neighbour") != F.col("station"))
            & (F.col("distance_km") <= radius_km)
        )
    )
    ranked_df = top_per_group(
        neighbours_df, ["station"], ["distance_km", "neighbour"], k
    )
    return ranked_df.select("station", "rank", "neighbour", "distance_km")


def singleton_bundle_id(station: Column | str) -> Column:
    """Return the ID of the bundle that contains only this station."""
    return F.concat(F.lit("station "), station)


def find_neighbourhoods(
    positions_df: DataFrame,
    radius_km: float,
    max_cell_stations: int = MAX_CELL_STATIONS,
) -> Neighbourhoods:
    """Find all stations within ``radius_km`` of each other.

    Each station searches its surrounding grid cells. Sparse cells use pairwise comparison. A dense cell is
    included whole if its bounding box is entirely inside the radius, pruned if it is entirely outside, and
    otherwise split into eight child cells.
    """
    chord_km = arc_to_chord_km(radius_km)
    cell_size = 2 * DISTANCE_TOLERANCE_FACTOR * chord_km
    search_cells_df = positions_df.withColumn(
        "cell", F.explode(neighbor_cells(F.col("place"), cell_size))
    )
    reach_dfs = []
    member_dfs = [
        positions_df.select(singleton_bundle_id("station").alias("bundle"), "station")
    ]
    for level in range(GRID_LEVELS):
        cell_stations_df = positions_df.select(
            grid_cell(F.col("place"), cell_size / 2**level).alias("cell"),
            F.col("station").alias("resident"),
            F.col("place").alias("other"),
        )
        nearest_km, farthest_km = _box_distances(F.col("place"))
        action = (
            F.when(
                (F.col("residents") <= max_cell_stations)
                | F.lit(level == GRID_LEVELS - 1),
                "compare",
            )
            .when(farthest_km * DISTANCE_TOLERANCE_FACTOR <= chord_km, "take")
            .otherwise("split")
        )
        search_cells_df = search_cells_df.join(
            allow_skew_join(_bounding_boxes(cell_stations_df)), "cell"
        ).filter(nearest_km <= chord_km * DISTANCE_TOLERANCE_FACTOR)
        search_cells_df, dense_cell_count = materialize_and_count(
            search_cells_df.select("station", "place", "cell", action.alias("action")),
            "action != 'compare'",
        )
        candidate_pairs_df = search_cells_df.filter(F.col("action") == "compare").join(
            cell_stations_df, "cell"
        )
        within_radius_df = candidate_pairs_df.filter(
            great_circle_km(F.col("place"), F.col("other")) <= radius_km
        )
        reach_dfs.append(
            within_radius_df.select(
                "station", singleton_bundle_id("resident").alias("bundle")
            )
        )
        if not dense_cell_count:
            break
        bundle_id = F.concat(F.lit(f"cell {level} "), F.col("cell").cast("string"))
        contained_cells_df = search_cells_df.filter(F.col("action") == "take")
        reach_dfs.append(contained_cells_df.select("station", bundle_id))
        member_dfs.append(
            cell_stations_df.join(
                allow_skew_join(contained_cells_df.select("cell").distinct()), "cell"
            ).select(bundle_id, "resident")
        )
        cells_to_split_df = search_cells_df.filter(F.col("action") == "split")
        search_cells_df = cells_to_split_df.select(
            "station", "place", F.explode(child_cells(F.col("cell"))).alias("cell")
        )
    return Neighbourhoods(
        reduce(DataFrame.union, reach_dfs), reduce(DataFrame.union, member_dfs)
    )


def _bounding_boxes(cell_stations_df: DataFrame) -> DataFrame:
    return cell_stations_df.groupBy("cell").agg(
        F.count("*").alias("residents"),
        *(F.min(F.col("other")[axis]).alias(f"min_{axis}") for axis in AXES),
        *(F.max(F.col("other")[axis]).alias(f"max_{axis}") for axis in AXES),
    )


def _box_distances(point: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distances from a point to a bounding box."""
    axis_offsets = [
        (F.col(f"min_{axis}") - point[axis], point[axis] - F.col(f"max_{axis}"))
        for axis in AXES
    ]
    nearest_km = F.sqrt(
        sum(
            F.greatest(below_min, above_max, F.lit(0.0)) ** 2
            for below_min, above_max in axis_offsets
        )
    )
    farthest_km = F.sqrt(
        sum(F.least(below_min, above_max) ** 2 for below_min, above_max in axis_offsets)
    )
    return nearest_km, farthest_km
