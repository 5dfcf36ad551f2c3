"""SCD Type 2 histories of station attributes, with validity periods that join each report to exactly one row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.series import find_constant_runs
from skyledger.operators.skew import first_per_group, materialize_lookup
from skyledger.sources.catalogs import (
    parse_catalog_snapshots,
    explode_snapshot_stations,
)


def listing_history(catalogs: DataFrame) -> DataFrame:
    """Collapse a network's consecutive snapshots into validity periods for each station's name and location.

    Unreadable catalogs are skipped and do not close a period. Window partitions hold at most one row per month.
    """
    snapshots = parse_catalog_snapshots(catalogs).filter(F.col("features").isNotNull())
    next_snapshot_month = F.lead("run_month").over(
        Window.partitionBy("network").orderBy("run_month")
    )
    periods = materialize_lookup(
        snapshots.select("network", "run_month", next_snapshot_month.alias("valid_to"))
    )
    listings = explode_snapshot_stations(parse_catalog_snapshots(catalogs)).join(
        periods, ["network", "run_month"]
    )
    partitioned_listings = listings.repartition("network", "station")
    listings = first_per_group(
        partitioned_listings, ["network", "station", "run_month"], ["position"]
    )

    tracked_columns = ("name", "lon", "lat")
    station_window = Window.partitionBy("network", "station").orderBy("run_month")
    expected_listing = F.lag(
        F.struct(F.col("valid_to").alias("run_month"), *tracked_columns)
    ).over(station_window)
    return (
        listings.withColumn(
            "starts",
            ~F.struct("run_month", *tracked_columns).eqNullSafe(expected_listing),
        )
        .withColumn("run", F.count_if("starts").over(station_window))
        .groupBy("network", "station", "run", *tracked_columns)
        .agg(
            F.min("run_month").alias("valid_from"),
            F.max_by("valid_to", "run_month").alias("valid_to"),
        )
        .select("network", "station", "valid_from", "valid_to", *tracked_columns)
    )


def position_history(fact: DataFrame) -> DataFrame:
    """Return the validity periods of each station's locations, breaking timestamp ties by the smallest (lat, lon)."""
    positions = (
        fact.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("station", "observation_time")
        .agg(F.min(F.struct("lat", "lon")).alias("position"))
        .select("station", "observation_time", "position.*")
    )
    return find_constant_runs(
        positions, "observation_time", ("lat", "lon")
    ).withColumnRenamed("points", "report_times")
