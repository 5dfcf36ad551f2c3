"""Column expressions for unit conversions, wind directions, cloud layers and flight categories."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import SKY_COVERAGE_CODES

NORTH = 360.0
COMPASS_SECTORS = 16

# Cloud cover codes that form a ceiling: broken, overcast and vertical visibility.
CEILING_PATTERN = r"(?i)\A *(?:BKN|OVC|VV) *\z"

# Ordered by severity, worst first.
FLIGHT_CATEGORIES = ("lifr", "ifr", "mvfr", "vfr", "unknown")


def fahrenheit_to_celsius(degrees: Column) -> Column:
    """Convert degrees Fahrenheit to Celsius."""
    return (degrees - 32) / 1.8


def celsius_to_fahrenheit(degrees: Column) -> Column:
    """Convert degrees Celsius to Fahrenheit."""
    return degrees * 1.8 + 32


def compass_direction(degrees: Column) -> Column:
    """Normalise a direction to (0, 360], with north as 360. Out-of-range values become null."""
    return F.when(degrees == 0, NORTH).when(degrees.between(0, NORTH), degrees)


def compass_sector(degrees: Column) -> Column:
    """Return the 22.5-degree sector index, counting clockwise from sector 0, which is centred on north."""
    width = NORTH / COMPASS_SECTORS
    return (F.floor((degrees + width / 2) / width) % COMPASS_SECTORS).cast("int")


def accepted_coverage(
    code: Column, accepted: Sequence[str] = SKY_COVERAGE_CODES
) -> Column:
    """Return the cloud cover code if it exactly matches one of ``accepted``, otherwise null."""
    return F.when(code.isin(*accepted), code)


def ceiling(layers: Iterable[tuple[Column, Column]]) -> Column:
    """Return the lowest altitude among the ``(coverage, altitude)`` layers with BKN, OVC or VV coverage."""
    return F.least(
        *(
            F.when(coverage.rlike(CEILING_PATTERN), altitude)
            for coverage, altitude in layers
        )
    )


def flight_category(ceiling_feet: Column, visibility_miles: Column) -> Column:
    """Return the report's index in :data:`FLIGHT_CATEGORIES`. Lower values mean worse weather."""
    category_index = FLIGHT_CATEGORIES.index
    return (
        F.when((ceiling_feet < 500) | (visibility_miles < 1), category_index("lifr"))
        .when((ceiling_feet < 1000) | (visibility_miles < 3), category_index("ifr"))
        .when((ceiling_feet <= 3000) | (visibility_miles <= 5), category_index("mvfr"))
        .when(visibility_miles.isNotNull(), category_index("vfr"))
        .otherwise(category_index("unknown"))
    )
