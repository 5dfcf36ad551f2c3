"""Parse readings from raw METAR text, such as ``BOS 011254Z 29008G18KT 10SM FEW040 M03/M11 A2992 RMK AO2``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.weather import celsius_to_fahrenheit

# METAR groups for wind, temperature and dew point (whole degrees Celsius), and the altimeter setting.
WIND_PATTERN = r" ([0-9]{3}|VRB)([0-9]{2,3})(?:G([0-9]{2,3}))?KT "
TEMPERATURE_PATTERN = r" (M?[0-9]{2})/(M?[0-9]{2})? "
ALTIMETER_PATTERN = r" A([0-9]{4}) "

# Maximum difference between a feed value and its METAR value that rounding alone can explain.
ROUNDING_TOLERANCES = {
    "tmpf": 1.5,
    "dwpf": 1.5,
    "drct": 5.5,
    "sknt": 1.0,
    "gust": 1.0,
    "alti": 0.015,
}


def extract_metar_body(metar: Column) -> Column:
    """Return the report text before the free-text remarks, padded with a space at both ends."""
    return F.concat(F.lit(" "), F.substring_index(metar, " RMK", 1), F.lit(" "))


def parse_metar_readings(metar_body: Column) -> dict[str, Column]:
    """Parse the output of :func:`extract_metar_body` into readings keyed by feed column.

    Values use the feed column's unit and are null if not reported.
    """

    def extract_number(pattern: str, group: int) -> Column:
        digits = F.nullif(F.regexp_extract(metar_body, pattern, group), F.lit(""))
        return F.replace(digits, F.lit("M"), F.lit("-")).try_cast("double")

    return {
        "tmpf": celsius_to_fahrenheit(extract_number(TEMPERATURE_PATTERN, 1)),
        "dwpf": celsius_to_fahrenheit(extract_number(TEMPERATURE_PATTERN, 2)),
        "drct": extract_number(WIND_PATTERN, 1),
        "sknt": extract_number(WIND_PATTERN, 2),
        "gust": extract_number(WIND_PATTERN, 3),
        "alti": extract_number(ALTIMETER_PATTERN, 1) / 100,
    }
