"""Weather report columns and schemas for each layer: raw text, typed bronze and the fact table."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps feed columns, in feed order, to the descriptive names used in staging and the fact table.
FEED_TO_FACT_COLUMNS = {
    "station": "station",
    "valid": "observation_time",
    "lon": "lon",
    "lat": "lat",
    "tmpf": "air_temperature",
    "dwpf": "dew_point_temperature",
    "relh": "relative_humidity",
    "drct": "wind_direction",
    "sknt": "wind_speed",
    "p01i": "precipitation",
    "alti": "pressure_altimeter",
    "mslp": "sea_level_pressure",
    "vsby": "visibility",
    "gust": "wind_gust",
    "skyc1": "sky_level_1_coverage",
    "skyc2": "sky_level_2_coverage",
    "skyc3": "sky_level_3_coverage",
    "skyc4": "sky_level_4_coverage",
    "skyl1": "sky_level_1_altitude",
    "skyl2": "sky_level_2_altitude",
    "skyl3": "sky_level_3_altitude",
    "skyl4": "sky_level_4_altitude",
    "wxcodes": "present_weather_code",
    "ice_accretion_1hr": "ice_accretion_1hr",
    "ice_accretion_3hr": "ice_accretion_3hr",
    "ice_accretion_6hr": "ice_accretion_6hr",
    "peak_wind_gust": "peak_wind_gust",
    "peak_wind_drct": "peak_wind_drct",
    "peak_wind_time": "peak_wind_time",
    "feel": "apparent_temperature",
    "snowdepth": "snow_depth",
}

# The feed's sentinel values for a missing reading and for precipitation too small to measure.
MISSING_MARKER = "M"
TRACE_MARKER = "T"

# Cloud cover codes allowed in the fact table.
SKY_COVERAGE_CODES = ("FEW", "OVC", "SCT", "BKN", "NSC", "VV")

FEED_COLUMNS = tuple(FEED_TO_FACT_COLUMNS)
FEED_COVERAGE_COLUMNS = ("skyc1", "skyc2", "skyc3", "skyc4")
FEED_ALTITUDE_COLUMNS = ("skyl1", "skyl2", "skyl3", "skyl4")
FEED_DIRECTION_COLUMNS = ("drct", "peak_wind_drct")
FEED_STRING_COLUMNS = ("station", *FEED_COVERAGE_COLUMNS, "wxcodes")
FEED_NUMERIC_COLUMNS = tuple(
    name for name in FEED_COLUMNS if name not in (*FEED_STRING_COLUMNS, "valid")
)
FEED_MEASURE_COLUMNS = tuple(
    name for name in FEED_NUMERIC_COLUMNS if name not in ("lon", "lat")
)
FEED_READING_COLUMNS = tuple(
    name for name in FEED_COLUMNS if name not in ("station", "valid")
)

# Raw files also include the encoded METAR report, which downstream layers drop.
RAW_COLUMNS = (*FEED_COLUMNS, "metar")

COVERAGE_COLUMNS = tuple(FEED_TO_FACT_COLUMNS[name] for name in FEED_COVERAGE_COLUMNS)
DIRECTION_COLUMNS = tuple(FEED_TO_FACT_COLUMNS[name] for name in FEED_DIRECTION_COLUMNS)
MEASURE_COLUMNS = tuple(FEED_TO_FACT_COLUMNS[name] for name in FEED_MEASURE_COLUMNS)
READING_COLUMNS = tuple(FEED_TO_FACT_COLUMNS[name] for name in FEED_READING_COLUMNS)


def get_bronze_type(column: str) -> DataType:
    """Return a feed column's data type in bronze and downstream layers."""
    if column == "valid":
        return TimestampType()
    return StringType() if column in FEED_STRING_COLUMNS else DoubleType()


def string_fields(*names: str) -> list[StructField]:
    """Return a nullable string field for each name."""
    return [StructField(name, StringType()) for name in names]


RUN_MONTH_FIELD = StructField("run_month", DateType())

BRONZE_SCHEMA = StructType(
    [
        RUN_MONTH_FIELD,
        *(StructField(name, get_bronze_type(name)) for name in FEED_COLUMNS),
    ]
)

# Optional bronze field with the feed's ``peak_wind_time`` parsed as a timestamp. The column of that name is numeric.
PEAK_WIND_AT_FIELD = StructField("peak_wind_at", TimestampType())

FACT_SCHEMA = StructType(
    [
        *string_fields("observation_id", "station"),
        StructField("observation_time", TimestampType()),
        StructField("partition_date", DateType()),
        *(
            StructField(FEED_TO_FACT_COLUMNS[name], get_bronze_type(name))
            for name in FEED_READING_COLUMNS
        ),
    ]
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)
