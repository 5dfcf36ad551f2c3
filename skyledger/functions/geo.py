"""Geographic distances and a 3D Cartesian grid for spatial indexing.

A 3D grid avoids a discontinuity at the antimeridian and narrow cells at the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def place(lat: Column, lon: Column) -> Column:
    """Build a point struct of ``lat``, ``lon`` and Earth-centred ``x``, ``y`` and ``z`` in kilometres."""
    parallel_radius = EARTH_RADIUS_KM * F.cos(F.radians(lat))
    return F.struct(
        lat.alias("lat"),
        lon.alias("lon"),
        (parallel_radius * F.cos(F.radians(lon))).alias("x"),
        (parallel_radius * F.sin(F.radians(lon))).alias("y"),
        (EARTH_RADIUS_KM * F.sin(F.radians(lat))).alias("z"),
    )


def great_circle_km(point_a: Column, point_b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(point_b[field] - point_a[field]) / 2), 2)

    hav_angle = haversine("lat") + F.cos(F.radians(point_a["lat"])) * F.cos(
        F.radians(point_b["lat"])
    ) * haversine("lon")
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_angle, F.lit(1.0))))


def euclidean_distance_km(point_a: Column, point_b: Column) -> Column:
    """Compute the Euclidean (chord) distance between two points, which needs no trigonometry."""
    return F.sqrt(
        sum(
            (point_a[axis] - point_b[axis]) * (point_a[axis] - point_b[axis])
            for axis in AXES
        )
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(chord_km / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )


def grid_cell(point: Column, cell_size_km: Column | float) -> Column:
    """Return the grid cell containing a point."""
    return F.struct(*(F.floor(point[axis] / cell_size_km).alias(axis) for axis in AXES))


def cell_block(corner: list[Column]) -> Column:
    """Return the 2x2x2 block of cells starting at ``corner``."""
    offsets = [(x, y, z) for x in (0, 1) for y in (0, 1) for z in (0, 1)]
    return F.array(
        *(
            F.struct(
                *(
                    (start + delta).alias(axis)
                    for start, delta, axis in zip(corner, offset, AXES)
                )
            )
            for offset in offsets
        )
    )


def neighbor_cells(point: Column, cell_size_km: Column | float) -> Column:
    """Return the eight cells that cover everything within half a cell width of a point."""
    return cell_block([F.floor(point[axis] / cell_size_km - 0.5) for axis in AXES])


def child_cells(cell: Column) -> Column:
    """Subdivide a cell into eight cells of half the width."""
    return cell_block([cell[axis] * 2 for axis in AXES])
