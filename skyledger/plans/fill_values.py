"""Persisted station means, used by the next load to impute missing values."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.imputation import mean_name, measure_means
from skyledger.operators.skew import materialize_lookup
from skyledger.runtime import run_concurrently, create_literal_df, write_and_reload
from skyledger.schema import MEASURE_COLUMNS
from skyledger.sources.dated_table import Partition
from skyledger.sources.warehouse import Warehouse

MEANS_TABLE = "station_means"
TOTALS_SCHEMA = "station string, reports long, " + ", ".join(
    f"count_{name} long, sum_{name} double" for name in MEASURE_COLUMNS
)


def as_means_table(means: DataFrame) -> DataFrame:
    """Select the published columns. ``avg_`` duplicates ``avg_visibility`` for consumers that use that name."""
    columns = ["station", *map(mean_name, MEASURE_COLUMNS)]
    columns.insert(columns.index("avg_wind_gust") + 1, "avg_visibility AS avg_")
    return means.selectExpr(*columns)


def station_means(fact: DataFrame) -> DataFrame:
    """Compute the mean of all 22 measures per station. Directions also use the arithmetic mean."""
    return as_means_table(measure_means(fact))


def measure_totals(fact: DataFrame) -> DataFrame:
    """Compute the number of ``reports`` and the count and sum of every measure per station.

    Unlike means, these aggregates are additive across months.
    """
    agg_exprs = (
        F.expr(f"{agg_func}({name}) AS {agg_func}_{name}")
        for name in MEASURE_COLUMNS
        for agg_func in ("count", "sum")
    )
    return fact.groupBy("station").agg(F.count("*").alias("reports"), *agg_exprs)


def monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return :func:`measure_totals` for each month of the current fact table.

    Totals are cached by partition version, so a load lists and reads only the months that changed since the
    previous load, regardless of how much history the table holds.
    """
    spark, fact = warehouse.spark, warehouse.fact
    paths = {
        month: f"{warehouse.path('station_totals')}/{month}"
        for month in fact.partitions()
    }

    def refresh_if_stale(month: Partition, version: str) -> None:
        if not warehouse.files.exists(
            marker_path := f"{paths[month]}/_version_{version}"
        ):
            write_and_reload(measure_totals(fact.read([month])), paths[month])
            warehouse.files.create_text(marker_path)

    run_concurrently(
        spark,
        (
            partial(refresh_if_stale, *month_version)
            for month_version in fact.versions().items()
        ),
    )
    return (
        spark.read.schema(TOTALS_SCHEMA).parquet(*paths.values())
        if paths
        else create_literal_df(spark, [], TOTALS_SCHEMA)
    )


def current_means(warehouse: Warehouse) -> DataFrame:
    """Compute the :func:`station_means` of the current fact table from its monthly totals."""
    mean_exprs = (
        F.expr(f"try_divide(sum(sum_{name}), sum(count_{name})) AS {mean_name(name)}")
        for name in MEASURE_COLUMNS
    )
    return as_means_table(monthly_totals(warehouse).groupBy("station").agg(*mean_exprs))


def store_means(warehouse: Warehouse, means: DataFrame) -> DataFrame:
    """Overwrite the stored means and return them as a lookup table for joining to reports."""
    return materialize_lookup(means, save=partial(warehouse.replace_table, MEANS_TABLE))


def refresh_means(warehouse: Warehouse) -> DataFrame:
    """Store the :func:`current_means`. A load calls this before modifying the fact table."""
    return store_means(warehouse, current_means(warehouse))
