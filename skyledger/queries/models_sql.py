"""The results of :mod:`skyledger.queries.models`, stated in DuckDB's SQL."""

from skyledger.queries.shared_sql import ACCEPTED_COVERAGES, expand_template, utc
from skyledger.schema import MEASURE_COLUMNS


def station_summary_sql(fact: str) -> str:
    """Build the station summary query over the ``fact`` relation."""

    def round_sql(expr: str, decimals: int = 2) -> str:
        return f"round(({expr})::DECIMAL(28, 8), {decimals})::DOUBLE"

    return f"""
        SELECT station, lat, lon,
               {round_sql("avg(wind_speed)")} AS avg_wind_speed,
               {round_sql("avg(dew_point_temperature) - 32 / 1.8")} AS avg_dew_point,
               {expand_template(round_sql("(@(air_temperature) - 32) / 1.8") + " AS @_air_temperature", ("avg", "max", "min"))},
               {round_sql("avg(visibility)")} AS avg_visibility,
               {round_sql("avg(wind_direction)", 0)} AS avg_wind_direction,
               {round_sql("max(wind_gust)", 0)} AS max_gust,
               {round_sql("avg(wind_gust)")} AS avg_gust
        FROM {fact}
        GROUP BY ALL
    """


def _value_counts_sql(column: str) -> str:
    return f"""
        SELECT station, {column}, count(*) AS cnt FROM silver_observations
        WHERE {column} IS NOT NULL GROUP BY ALL ORDER BY station, cnt DESC
    """


_AFTER_GUST = MEASURE_COLUMNS.index("wind_gust") + 1

STATION_MEANS = f"""
SELECT station, {expand_template("avg(@) AS avg_@", MEASURE_COLUMNS[:_AFTER_GUST])},
       avg(visibility) AS avg_, {expand_template("avg(@) AS avg_@", MEASURE_COLUMNS[_AFTER_GUST:])}
FROM silver_observations
GROUP BY station
"""

STATION_SUMMARY = station_summary_sql("silver_observations")
SKY_COVERAGE_COUNTS = _value_counts_sql("sky_level_1_coverage")
WEATHER_CODE_COUNTS = _value_counts_sql("present_weather_code")
WIND_DIRECTION_COUNTS = _value_counts_sql("wind_direction")

DIM_STATION = (
    "SELECT DISTINCT station, lat, lon FROM silver_observations ORDER BY station"
)

DIM_WEATHER_CODE = """
SELECT DISTINCT present_weather_code AS weather_code FROM silver_observations
WHERE weather_code IS NOT NULL ORDER BY weather_code
"""

DIM_DATE = f"""
SELECT date_day, year(date_day) AS year, month(date_day) AS month,
       strftime(date_day, '%U')::BIGINT AS week_of_year, 'test' AS test_ci_jobs, isodow(date_day) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(DATE '2023-01-01', last, INTERVAL 1 DAY))::DATE AS date_day
    FROM (SELECT max({utc("observation_time")}) AS last FROM silver_observations)
)
"""

TABLE_MODELS = {
    "station_means": STATION_MEANS,
    "dim_station": DIM_STATION,
    "dim_weather_code": DIM_WEATHER_CODE,
    "dim_sky_coverage": f"SELECT unnest(list_value{ACCEPTED_COVERAGES}) AS sky_level_coverage",
    "dim_date": DIM_DATE,
}

VIEW_MODELS = {
    "station_summary": STATION_SUMMARY,
    "sky_coverage_counts": SKY_COVERAGE_COUNTS,
    "weather_code_counts": WEATHER_CODE_COUNTS,
    "wind_direction_counts": WIND_DIRECTION_COUNTS,
}

PUBLISH_MODELS = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{kind}' AS kind, count(*) AS row_count FROM ({query})"
    for kind, models in (("table", TABLE_MODELS), ("view", VIEW_MODELS))
    for model, query in models.items()
)
