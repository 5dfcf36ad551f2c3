"""Wind statistics from observed values, treating directions as circular data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.parsing import parse_minute, parse_number, parse_station
from skyledger.functions.weather import NORTH, compass_direction, compass_sector
from skyledger.operators.imputation import drop_null_keys
from skyledger.operators.skew import top_per_group

CALM_SECTOR = -1

# Lower bounds of the speed bands, in knots.
SPEED_BANDS = (0, 10, 20, 30)


def has_wind_direction() -> Column:
    """Check whether a bronze report has a positive wind speed and a valid compass direction."""
    return (F.col("sknt") > 0) & F.col("drct").between(0, NORTH)


def wind_roses(bronze: DataFrame) -> DataFrame:
    """Compute each station's share of reports by compass sector and speed band, with a separate sector for calms."""
    speed = F.col("sknt")
    sector = F.when(speed == 0, CALM_SECTOR).otherwise(compass_sector(F.col("drct")))
    band = F.greatest(
        *(F.when(speed >= lower_bound, lower_bound) for lower_bound in SPEED_BANDS)
    )
    return (
        drop_null_keys(bronze)
        .filter((speed == 0) | has_wind_direction())
        .groupBy("station", sector.alias("sector"), band.alias("speed_band"))
        .agg(F.count("*").alias("cnt"))
        .withColumn(
            "share", F.col("cnt") / F.sum("cnt").over(Window.partitionBy("station"))
        )
    )


def prevailing_winds(bronze: DataFrame) -> DataFrame:
    """Compute each station's vector mean wind direction, steadiness and arithmetic mean direction.

    The vector mean of winds from 350 and 10 degrees is north, whereas their arithmetic mean is south.
    """
    speed, bearing = F.col("sknt"), F.radians("drct")
    east = F.sum(speed * F.sin(bearing))
    north = F.sum(speed * F.cos(bearing))
    steadiness = F.round(F.hypot(east, north) / F.sum(speed), 6)
    direction = compass_direction(
        F.round(F.pmod(F.degrees(F.atan2(east, north)), NORTH), 4)
    )
    return (
        drop_null_keys(bronze)
        .filter(has_wind_direction())
        .groupBy("station")
        .agg(
            F.count("*").alias("reports"),
            F.when(steadiness != 0, direction).alias("vector_direction"),
            steadiness.alias("steadiness"),
            F.avg(compass_direction(F.col("drct"))).alias("arithmetic_direction"),
        )
    )


def get_top_peak_winds(raw: DataFrame, count: int = 5) -> DataFrame:
    """Return each station's strongest peak winds and their times. Uses raw data because bronze loses the time."""
    peaks = raw.select(
        parse_station(F.col("station")).alias("station"),
        parse_minute(F.col("peak_wind_time")).alias("peak_time"),
        parse_number(F.col("peak_wind_gust")).alias("gust"),
        compass_direction(parse_number(F.col("peak_wind_drct"))).alias("direction"),
    )
    events = (
        drop_null_keys(peaks, "peak_time")
        .filter(F.col("gust").isNotNull())
        .groupBy("station", "peak_time")
        .agg(F.max(F.struct("gust", "direction")).alias("peak"))
        .select("station", "peak_time", "peak.*")
    )
    ranked = top_per_group(events, ["station"], [F.desc("gust"), "peak_time"], count)
    return ranked.select("station", "rank", "peak_time", "gust", "direction")
