"""Weather aggregations by day, week, phenomenon and flight category."""

import string
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    date_sequence,
    is_weekend,
    utc_midnight_lit,
    period_index,
    sunday_week,
    utc_date,
    utc_hour,
)
from skyledger.functions.parsing import parse_minute, parse_number, parse_station
from skyledger.functions.weather import (
    FLIGHT_CATEGORIES,
    ceiling,
    fahrenheit_to_celsius,
    flight_category,
)
from skyledger.operators.cleaning import cutoff_time
from skyledger.operators.imputation import drop_null_keys
from skyledger.plans.models import CALENDAR_START
from skyledger.schema import FEED_ALTITUDE_COLUMNS, FEED_COVERAGE_COLUMNS, TRACE_MARKER


def daily_weather(fact: DataFrame, start: date = CALENDAR_START) -> DataFrame:
    """Aggregate weather by station and day from ``start`` to the last day in ``fact``, keeping days with no reports."""
    last_day = fact.agg(utc_date(F.max("observation_time"))).scalar()
    date_spine = (
        fact.select("station")
        .distinct()
        .withColumn("last_day", last_day)
        .select(
            "station",
            F.explode(date_sequence(F.lit(start), F.col("last_day"))).alias("date_day"),
        )
    )
    temperature_aggs = (
        F.round(fahrenheit_to_celsius(agg_func("air_temperature")), 8).alias(
            f"{name}_temperature_c"
        )
        for name, agg_func in (("min", F.min), ("avg", F.avg), ("max", F.max))
    )
    daily_stats = fact.groupBy(
        "station", utc_date("observation_time").alias("date_day")
    ).agg(
        F.count("*").alias("reports"),
        *temperature_aggs,
        F.max("wind_gust").alias("max_gust"),
        F.min("visibility").alias("min_visibility"),
    )
    date_spine = date_spine.withColumn("is_weekend", is_weekend("date_day"))
    return date_spine.join(daily_stats, ["station", "date_day"], "left").fillna(
        {"reports": 0}
    )


def weekly_rollup(fact: DataFrame, start: date = CALENDAR_START) -> DataFrame:
    """Aggregate ``fact`` by station and week from ``start``, with station and week subtotals and a grand total."""
    day = utc_date("observation_time")
    avg_columns = ("air_temperature", "wind_speed")
    # Pre-aggregate sums and counts by station and week so the grouping sets don't expand every report four times.
    weekly_stats = (
        fact.filter(F.col("observation_time") >= utc_midnight_lit(start))
        .groupBy(
            "station",
            F.year(day).cast("long").alias("year"),
            sunday_week(day).alias("week_of_year"),
        )
        .agg(
            F.count("*").alias("reports"),
            F.count_if(is_weekend(day)).alias("weekend_reports"),
            *(F.sum(name).alias(f"sum_{name}") for name in avg_columns),
            *(F.count(name).alias(f"count_{name}") for name in avg_columns),
            F.max("wind_gust").alias("max_gust"),
        )
    )
    keys = ["station", "year", "week_of_year"]
    by_station = F.grouping("station") == 0
    by_week = F.grouping("year") == 0
    level = (
        F.when(by_station & by_week, "station_week")
        .when(by_station, "station")
        .when(by_week, "week")
    )
    totals = weekly_stats.groupingSets([keys, keys[:1], keys[1:], []], *keys).agg(
        level.otherwise("all").alias("level"),
        F.sum("reports").alias("reports"),
        F.sum("weekend_reports").alias("weekend_reports"),
        F.count_distinct("station").alias("stations"),
        *(
            F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
                f"avg_{name}"
            )
            for name in avg_columns
        ),
        F.max("max_gust").alias("max_gust"),
    )
    return totals.select("level", *totals.drop("level").columns)


def phenomena_counts(fact: DataFrame) -> DataFrame:
    """Count reports (total, light and heavy) and distinct days by station and individual weather code."""
    # Pre-aggregate identical code strings so each is split only once per station and day.
    code_string_counts = (
        fact.filter(F.col("present_weather_code").isNotNull())
        .groupBy(
            "station", utc_date("observation_time").alias("day"), "present_weather_code"
        )
        .count()
    )
    uppercased = F.translate(
        "present_weather_code", string.ascii_lowercase, string.ascii_uppercase
    )
    codes = F.array_distinct(
        F.transform("pieces", lambda token: F.regexp_replace(token, r"\A[-+]", ""))
    )

    def count_with_intensity(prefix: str) -> Column:
        has_intensity = F.array_contains("pieces", F.concat(F.lit(prefix), "code"))
        return F.sum(F.when(has_intensity, F.col("count")).otherwise(0))

    return (
        code_string_counts.withColumn("pieces", F.split(uppercased, " "))
        .withColumn("code", F.explode(F.array_remove(codes, "")))
        .groupBy("station", "code")
        .agg(
            F.sum("count").alias("reports"),
            count_with_intensity("-").alias("light_reports"),
            count_with_intensity("+").alias("heavy_reports"),
            F.count_distinct("day").alias("days"),
        )
    )


def precipitation_by_day(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute daily precipitation per station, reading raw strings to preserve trace markers.

    The feed reports a running total within each hour, so the hourly amount is the maximum value.
    """
    reports = raw.select(
        parse_station(F.col("station")).alias("station"),
        parse_minute(F.col("valid")).alias("valid"),
        parse_number(F.col("p01i")).alias("amount"),
        (F.col("p01i") == TRACE_MARKER).alias("trace"),
    )
    amount = F.col("amount")
    observation_time = F.col("valid")
    # Invalid or post-cutoff timestamps form a null group that is dropped later; filtering here would parse each twice.
    hour = F.when(observation_time <= cutoff_time(as_of), utc_hour(observation_time))
    hourly_totals = (
        reports.filter(F.col("station").isNotNull())
        .groupBy("station", hour.alias("hour"))
        .agg(
            F.max(F.when(amount >= 0, amount)).alias("amount"),
            F.max("trace").alias("trace"),
            F.count(hour).alias("timed"),
        )
        .filter(F.col("timed") > 0)
    )
    return hourly_totals.groupBy("station", utc_date("hour").alias("date_day")).agg(
        F.sum(amount).alias("inches"),
        F.count(amount).alias("measured_hours"),
        F.count_if(amount > 0).alias("wet_hours"),
        F.count_if(F.col("trace") & (amount.isNull() | (amount == 0))).alias(
            "trace_hours"
        ),
    )


def hours_by_flight_category(bronze: DataFrame) -> DataFrame:
    """Count the hours in each flight category per station, using the worst category reported in each hour."""
    sky_layers = [
        (F.col(coverage), F.col(altitude))
        for coverage, altitude in zip(FEED_COVERAGE_COLUMNS, FEED_ALTITUDE_COLUMNS)
    ]
    hourly_categories = (
        drop_null_keys(bronze)
        .withColumn("ceiling", ceiling(sky_layers))
        .groupBy("station", period_index("valid", HOUR))
        .agg(F.min(flight_category(F.col("ceiling"), F.col("vsby"))).alias("category"))
    )
    return hourly_categories.groupBy("station").agg(
        *(
            F.count_if(F.col("category") == index).alias(f"{name}_hours")
            for index, name in enumerate(FLIGHT_CATEGORIES)
        )
    )
