"""Plausibility checks for invalid readings that pass cleaning and all declared constraints, and so affect the means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_hour
from skyledger.functions.geo import great_circle_km, is_valid_position
from skyledger.operators.checks import CellRule, find_rule_violations
from skyledger.operators.imputation import drop_null_keys
from skyledger.operators.skew import allow_skew_join
from skyledger.sources.catalogs import (
    parse_catalog_snapshots,
    explode_snapshot_stations,
)

# Physically plausible bounds in the feed's units, with a margin beyond the world records.
PLAUSIBLE_RANGES = {
    "tmpf": (-130, 135),
    "dwpf": (-140, 100),
    "relh": (0, 100),
    "sknt": (0, 220),
    "p01i": (0, 16),
    "alti": (25, 33),
    "mslp": (850, 1090),
    "vsby": (0, 250),
    "gust": (0, 230),
}


def impossible_readings(bronze: DataFrame) -> DataFrame:
    """Find readings that are out of range or inconsistent with another reading in the same report."""
    rules = [
        CellRule(name, "out_of_range", F.col(name).between(*bounds))
        for name, bounds in PLAUSIBLE_RANGES.items()
    ]
    rules += [
        CellRule("dwpf", "above_temperature", F.col("dwpf") <= F.col("tmpf")),
        CellRule("gust", "below_wind_speed", F.col("gust") >= F.col("sknt")),
        CellRule(
            "peak_wind_gust",
            "below_wind_speed",
            F.col("peak_wind_gust") >= F.col("sknt"),
        ),
    ]
    return find_rule_violations(bronze, rules, keep=("run_month", "station", "valid"))


def stuck_periods(
    bronze: DataFrame, reading: str = "tmpf", min_hours: int = 6
) -> DataFrame:
    """Find periods in which a station's ``reading`` stayed constant across at least ``min_hours`` hourly buckets.

    Hours with no reading do not end a period. ``stuck_until`` is the next hour with a different value, if any.
    """
    constant_value = F.when(F.min(reading) == F.max(reading), F.min(reading))
    hourly = (
        drop_null_keys(bronze)
        .filter(F.col(reading).isNotNull())
        .groupBy("station", utc_hour("valid").alias("hour"))
        .agg(constant_value.alias(reading))
    )
    station_window = Window.partitionBy("station").orderBy("hour")
    is_run_start = ~F.col(reading).eqNullSafe(F.lag(reading).over(station_window))
    return (
        hourly.withColumns(
            {"starts": is_run_start, "next_hour": F.lead("hour").over(station_window)}
        )
        .withColumn("run", F.count_if("starts").over(station_window))
        .groupBy("station", "run", reading)
        .agg(
            F.min("hour").alias("stuck_from"),
            F.max_by("next_hour", "hour").alias("stuck_until"),
            F.count(reading).alias("hours"),
        )
        .filter(F.col("hours") >= min_hours)
        .select("station", "stuck_from", "stuck_until", reading, "hours")
    )


def find_position_mismatches(
    catalogs: DataFrame, bronze: DataFrame, tolerance_km: float = 1.0
) -> DataFrame:
    """Compare reported and catalog positions per station and run month, flagging distances over ``tolerance_km``.

    Uses each station's first listing by network, then catalog order. Stations with no catalog position are excluded.
    """
    keys = ["run_month", "station"]
    has_valid_position = is_valid_position(F.col("lat"), F.col("lon"))
    listings = explode_snapshot_stations(parse_catalog_snapshots(catalogs)).filter(
        has_valid_position
    )
    listed = listings.groupBy(keys).agg(
        F.min(F.struct("network", "position", "lat", "lon")).alias("listed")
    )
    reported = (
        bronze.filter(has_valid_position)
        .groupBy(*keys, "lat", "lon")
        .agg(F.count("*").alias("reports"))
    )
    distance = great_circle_km(F.struct("lat", "lon"), F.col("listed"))
    return reported.join(allow_skew_join(listed), keys).select(
        *reported.columns,
        distance.alias("distance_km"),
        (distance > tolerance_km).alias("misplaced")
    )
