"""Models derived from the fact table: station means, four dimensions, and four report views."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import date_sequence, is_weekend, sunday_week, utc_date
from skyledger.plans.fill_values import MEANS_TABLE, current_means, station_means
from skyledger.runtime import run_concurrently, create_literal_df, materialize
from skyledger.schema import FACT_SCHEMA, SKY_COVERAGE_CODES
from skyledger.sources.warehouse import Warehouse

CALENDAR_START = date(2023, 1, 1)

# SQL expression and decimal places for each station summary column. The dew point is Fahrenheit minus (32 / 1.8),
# which is not Celsius, but is the value downstream consumers have always received.
SUMMARY_STATISTICS = {
    "avg_wind_speed": ("avg(wind_speed)", 2),
    "avg_dew_point": ("avg(dew_point_temperature - 32 / 1.8D)", 2),
    "avg_air_temperature": ("avg((air_temperature - 32) / 1.8D)", 2),
    "max_air_temperature": ("max((air_temperature - 32) / 1.8D)", 2),
    "min_air_temperature": ("min((air_temperature - 32) / 1.8D)", 2),
    "avg_visibility": ("avg(visibility)", 2),
    "avg_wind_direction": ("avg(wind_direction)", 0),
    "max_gust": ("max(wind_gust)", 0),
    "avg_gust": ("avg(wind_gust)", 2),
}
CELSIUS_DEW_POINT = {"avg_dew_point_c": ("avg((dew_point_temperature - 32) / 1.8D)", 2)}


class View(NamedTuple):
    """A report defined as a SQL template over ``{fact}``, since catalog views can only be defined in SQL."""

    query: str
    order: str = ""

    def sql(self) -> str:
        """Return the full SQL statement, including any ORDER BY clause."""
        return f"{self.query} {self.order}"


def _summary_view(statistics: Mapping[str, tuple[str, int]]) -> View:
    # Round to 8 decimals first so that floating-point summation order does not affect how ties are rounded.
    columns = (
        f"round(round({expr}, 8), {decimals}) AS {name}"
        for name, (expr, decimals) in statistics.items()
    )
    return View(
        f"SELECT station, lat, lon, {', '.join(columns)} FROM {{fact}} GROUP BY ALL"
    )


def _frequency_view(column: str) -> View:
    query = f"SELECT station, {column}, count(*) AS cnt FROM {{fact}} WHERE {column} IS NOT NULL GROUP BY ALL"
    return View(query, order=f"ORDER BY station, cnt DESC, {column}")


COUNTED_COLUMNS = {
    "sky_coverage_counts": "sky_level_1_coverage",
    "weather_code_counts": "present_weather_code",
    "wind_direction_counts": "wind_direction",
}
VIEWS = {
    "station_summary": _summary_view(SUMMARY_STATISTICS),
    **{view: _frequency_view(column) for view, column in COUNTED_COLUMNS.items()},
}


def report(fact: DataFrame, view_name: str) -> DataFrame:
    """Run the named query from :data:`VIEWS` against ``fact``."""
    return fact.sparkSession.sql(VIEWS[view_name].sql(), fact=fact)


def summary_with_celsius_dew_point(fact: DataFrame) -> DataFrame:
    """Return the station summary with an extra column for the dew point correctly converted to Celsius."""
    return fact.sparkSession.sql(
        _summary_view(SUMMARY_STATISTICS | CELSIUS_DEW_POINT).sql(), fact=fact
    )


def station_dimension(fact: DataFrame) -> DataFrame:
    """Return one row per station and reported position. A station that moved has multiple rows."""
    return fact.select("station", "lat", "lon").distinct()


def weather_code_dimension(fact: DataFrame) -> DataFrame:
    """Return the distinct non-null present-weather codes, without splitting or normalizing them."""
    return (
        fact.select(F.col("present_weather_code").alias("weather_code"))
        .dropna()
        .distinct()
    )


def sky_coverage_dimension(
    spark: SparkSession, codes: Sequence[str] = SKY_COVERAGE_CODES
) -> DataFrame:
    """Return the accepted sky coverage codes, whether or not they appear in the data."""
    return create_literal_df(
        spark, [(code,) for code in sorted(codes)], "sky_level_coverage string"
    )


def date_dimension(fact: DataFrame, start: date = CALENDAR_START) -> DataFrame:
    """Return one row per day from ``start`` to the latest date in ``fact``, or no rows if that date is earlier."""
    max_date_df = fact.agg(utc_date(F.max("observation_time")).alias("last"))
    return max_date_df.select(
        F.explode(date_sequence(F.lit(start), F.col("last"))).alias("date_day")
    ).select(
        "date_day",
        F.year("date_day").cast("long").alias("year"),
        F.month("date_day").cast("long").alias("month"),
        sunday_week("date_day").alias("week_of_year"),
        F.lit("test").alias("test_ci_jobs"),
        is_weekend("date_day").alias("is_weekend"),
    )


def derived_tables(
    fact: DataFrame, means: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Return the models materialized as tables, keyed by name. Pass precomputed ``means`` to avoid an extra scan."""
    return {
        MEANS_TABLE: station_means(fact) if means is None else means,
        "dim_station": station_dimension(fact),
        "dim_weather_code": weather_code_dimension(fact),
        "dim_sky_coverage": sky_coverage_dimension(fact.sparkSession),
        "dim_date": date_dimension(fact),
    }


def derived_models(fact: DataFrame) -> dict[str, DataFrame]:
    """Return all nine models keyed by name, without writing or sorting them."""
    return derived_tables(fact) | {
        name: fact.sparkSession.sql(view.query, fact=fact)
        for name, view in VIEWS.items()
    }


def build_key_only_fact(fact: DataFrame) -> DataFrame:
    """Reduce ``fact`` in one scan to a small DataFrame that preserves every model's keys but not its measures."""
    station_cols = ["station", "lat", "lon"]
    counted_cols = COUNTED_COLUMNS.values()
    grouped = fact.groupingSets(
        [[*station_cols, column] for column in counted_cols],
        *station_cols,
        *counted_cols,
    )
    keys_df = materialize(
        grouped.agg(F.max("observation_time").alias("observation_time"))
    )
    return keys_df.to(FACT_SCHEMA)


def publish(warehouse: Warehouse, fact: str | None = None) -> dict[str, DataFrame]:
    """Rebuild the derived tables, publish the views, and return each model as read from the catalog.

    Models are built from the catalog table named by ``fact``, which defaults to the warehouse's fact table.
    """
    spark = warehouse.spark
    means = None
    if fact is None:
        warehouse.fact.register()
        fact, means = warehouse.name("fact"), current_means(warehouse)
    tables = derived_tables(spark.table(fact), means)
    tasks = [
        partial(warehouse.replace_table, table, df) for table, df in tables.items()
    ]
    tasks += [
        partial(warehouse.replace_view, name, view.sql().format(fact=fact))
        for name, view in VIEWS.items()
    ]
    run_concurrently(spark, tasks)
    return {model: spark.table(warehouse.name(model)) for model in (*tables, *VIEWS)}


def published_models(warehouse: Warehouse, fact: DataFrame) -> dict[str, DataFrame]:
    """Return all nine models as consumers see them: the last published tables, and the views over ``fact``."""
    models = derived_models(fact)
    for table in models.keys() - VIEWS.keys():
        if not warehouse.files.exists(warehouse.path(table)):
            raise FileNotFoundError(
                f"The models of {warehouse.location} have not been published"
            )
        models[table] = warehouse.spark.read.schema(models[table].schema).parquet(
            warehouse.path(table)
        )
    return models


def model_inventory(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return each model's name, kind (table or view) and row count."""
    counts = (
        df.agg(
            F.lit(model).alias("model"),
            F.lit("view" if model in VIEWS else "table").alias("kind"),
            F.count("*").alias("row_count"),
        )
        for model, df in models.items()
    )
    return reduce(DataFrame.union, counts)
