"""Data quality constraints for the warehouse models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import NORTH
from skyledger.operators.constraints import (
    ERROR,
    accepted_values,
    enforce,
    evaluate,
    holds,
    not_null,
    relationship,
    unique,
)
from skyledger.operators.keys import to_staging
from skyledger.schema import (
    COVERAGE_COLUMNS,
    DIRECTION_COLUMNS,
    FEED_TO_FACT_COLUMNS,
    FEED_READING_COLUMNS,
    SKY_COVERAGE_CODES,
    get_bronze_type,
)
from skyledger.sources.warehouse import Warehouse

PRIMARY_KEYS = {
    "staging": "observation_id",
    "fact": "observation_id",
    "station_means": "station",
    "station_summary": "station",
    "dim_station": "station",
    "dim_sky_coverage": "sky_level_coverage",
    "dim_weather_code": "weather_code",
    "dim_date": "date_day",
}

NOT_NULL_COLUMNS = {
    "staging": ("station", "observation_time"),
    "fact": ("station", "observation_time"),
    "station_summary": ("lat", "lon"),
    "dim_station": ("lat", "lon"),
    "dim_date": ("year", "month", "week_of_year", "is_weekend"),
    "sky_coverage_counts": ("station", "sky_level_1_coverage"),
    "weather_code_counts": ("station", "present_weather_code"),
    "wind_direction_counts": ("station", "wind_direction"),
}


def not_negative(degrees: Column) -> Column:
    """Check the lower bound of a direction as reported by the feed."""
    return degrees >= 0


def positive(degrees: Column) -> Column:
    """Check the lower bound of a direction in the fact table, where north is stored as 360."""
    return degrees > 0


def within_circle(degrees: Column) -> Column:
    """Check that a direction does not exceed 360 degrees."""
    return degrees <= NORTH


CONSTRAINTS = (
    *(
        rule(model, key)
        for model, key in PRIMARY_KEYS.items()
        for rule in (unique, not_null)
    ),
    *(
        not_null(model, column)
        for model, columns in NOT_NULL_COLUMNS.items()
        for column in columns
    ),
    *(
        holds("staging", column, "lower_bound", not_negative)
        for column in DIRECTION_COLUMNS
    ),
    *(holds("fact", column, "lower_bound", positive) for column in DIRECTION_COLUMNS),
    *(
        holds(model, column, "upper_bound", within_circle)
        for model in ("staging", "fact")
        for column in DIRECTION_COLUMNS
    ),
    accepted_values("staging", COVERAGE_COLUMNS[0], SKY_COVERAGE_CODES),
    *(
        accepted_values("fact", column, SKY_COVERAGE_CODES)
        for column in COVERAGE_COLUMNS
    ),
    relationship("fact", "station", ("dim_station", "station"), ERROR),
    relationship("fact", "present_weather_code", ("dim_weather_code", "weather_code")),
    *(
        relationship("fact", column, ("dim_sky_coverage", "sky_level_coverage"))
        for column in COVERAGE_COLUMNS
    ),
)


def build_staging_for_checks(bronze: DataFrame) -> DataFrame:
    """Build the staging model from all of ``bronze``, keeping only the columns that its constraints check.

    The set of ids does not depend on the readings, so reading columns without a constraint are pruned from the scan.
    """
    checked_columns = {
        constraint.column for constraint in CONSTRAINTS if constraint.model == "staging"
    }
    pruned_columns = {
        name: F.lit(None).cast(get_bronze_type(name))
        for name in FEED_READING_COLUMNS
        if FEED_TO_FACT_COLUMNS[name] not in checked_columns
    }
    return to_staging(bronze.withColumns(pruned_columns)).select(
        *sorted(checked_columns)
    )


def check_models(models: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Evaluate :data:`CONSTRAINTS` and write ``constraint_report``, then raise if any ``error`` constraint failed."""
    report = warehouse.replace_table("constraint_report", evaluate(CONSTRAINTS, models))
    enforce(report)
    return report
