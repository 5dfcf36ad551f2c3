"""The exact results of :mod:`skyledger.queries.weather`, stated in DuckDB's SQL."""

from skyledger.queries.models_sql import DIM_DATE
from skyledger.queries.shared_sql import (
    AS_OF,
    KEYED_BRONZE,
    expand_template,
    parse_minute,
    number,
    utc,
    utc_hour,
)

DAILY_STATION_WEATHER = f"""
SELECT s.station, date_day, is_weekend, count(observation_id) AS reports,
       {expand_template("round((@(air_temperature) - 32) / 1.8, 8) AS @_temperature_c", ("min", "avg", "max"))},
       max(wind_gust) AS max_gust, min(visibility) AS min_visibility
FROM (
    SELECT station, unnest((SELECT list(date_day) FROM ({DIM_DATE}))) AS date_day
    FROM (SELECT DISTINCT station FROM silver_observations)
) s
JOIN ({DIM_DATE}) USING (date_day)
LEFT JOIN silver_observations f ON f.station = s.station AND {utc("observation_time")}::DATE = date_day
GROUP BY ALL
"""

WEEKLY_WEATHER_ROLLUP = f"""
SELECT ['station_week', 'station', 'week', 'all'][grouping(station, year) + 1] AS level,
       station, year, week_of_year, count(*) AS reports, count(*) FILTER (isodow(time) > 5) AS weekend_reports,
       count(DISTINCT station) AS stations, avg(air_temperature) AS avg_air_temperature,
       avg(wind_speed) AS avg_wind_speed, max(wind_gust) AS max_gust
FROM (
    SELECT *, {utc("observation_time")} AS time, year(time) AS year, strftime(time, '%U')::BIGINT AS week_of_year
    FROM silver_observations
)
WHERE time >= DATE '2023-01-01'
GROUP BY GROUPING SETS ((station, year, week_of_year), (station), (year, week_of_year), ())
HAVING count(*) > 0
"""

WEATHER_PHENOMENA_COUNTS = f"""
SELECT station,
       translate(
           regexp_replace(piece, '^[-+]', ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
       ) AS code,
       count(DISTINCT observation_id) AS reports,
       count(DISTINCT observation_id) FILTER (piece LIKE '-%') AS light_reports,
       count(DISTINCT observation_id) FILTER (piece LIKE '+%') AS heavy_reports,
       count(DISTINCT {utc("observation_time")}::DATE) AS days
FROM (SELECT *, unnest(string_split(present_weather_code, ' ')) AS piece FROM silver_observations)
WHERE piece NOT IN ('', '-', '+')
GROUP BY ALL
"""

DAILY_PRECIPITATION = f"""
SELECT station, {utc("hour")}::DATE AS date_day, sum(amount) AS inches, count(amount) AS measured_hours,
       count(*) FILTER (amount > 0) AS wet_hours, count(*) FILTER (trace AND ifnull(amount, 0) = 0) AS trace_hours
FROM (
    SELECT station, {utc_hour("time")} AS hour, max(total) FILTER (total >= 0) AS amount,
           bool_or(p01i = 'T') AS trace
    FROM (SELECT *, {parse_minute("valid")} AS time, {number("p01i")} AS total FROM raw_observations)
    WHERE station NOT IN ('', 'M') AND time <= {AS_OF}
    GROUP BY ALL
)
GROUP BY ALL
"""

FLIGHT_CATEGORY_HOURS = f"""
WITH hours AS (
    SELECT station, min(vsby) AS miles,
           min(least({expand_template("CASE WHEN upper(trim(skyc@)) IN ('BKN', 'OVC', 'VV') THEN skyl@ END", "1234")})) AS feet,
           CASE WHEN feet < 500 OR miles < 1 THEN 'lifr'
                WHEN feet < 1000 OR miles < 3 THEN 'ifr'
                WHEN feet <= 3000 OR miles <= 5 THEN 'mvfr'
                WHEN miles IS NOT NULL THEN 'vfr'
                ELSE 'unknown' END AS category
    FROM {KEYED_BRONZE} GROUP BY station, {utc_hour("valid")}
)
SELECT station, {expand_template("count(*) FILTER (category = '@') AS @_hours", ("lifr", "ifr", "mvfr", "vfr", "unknown"))}
FROM hours
GROUP BY station
"""

WIND_ROSE = f"""
SELECT *, cnt / sum(cnt) OVER (PARTITION BY station) AS share
FROM (
    SELECT station, CASE WHEN sknt = 0 THEN -1 ELSE floor((drct + 11.25) / 22.5)::INT % 16 END AS sector,
           least(floor(sknt / 10) * 10, 30)::INT AS speed_band, count(*) AS cnt
    FROM {KEYED_BRONZE} WHERE sknt = 0 OR (sknt > 0 AND drct BETWEEN 0 AND 360) GROUP BY ALL
)
"""

VECTOR_MEAN_WIND = f"""
SELECT station, reports,
       CASE WHEN steadiness > 0 THEN if(bearing <= 0, bearing + 360, bearing) END AS vector_direction,
       steadiness, arithmetic_direction
FROM (
    SELECT station, count(*) AS reports, avg(if(drct = 0, 360, drct)) AS arithmetic_direction,
           sum(sknt * sin(radians(drct))) AS east, sum(sknt * cos(radians(drct))) AS north,
           round(sqrt(east ^ 2 + north ^ 2) / sum(sknt), 6) AS steadiness,
           round(degrees(atan2(east, north)), 4) AS bearing
    FROM {KEYED_BRONZE} WHERE sknt > 0 AND drct BETWEEN 0 AND 360 GROUP BY station
)
"""

PEAK_WIND_EVENTS = f"""
WITH peaks AS (
    SELECT station, {parse_minute("peak_wind_time")} AS peak_time, {number("peak_wind_gust")} AS knots,
           {number("peak_wind_drct")} AS bearing
    FROM raw_observations WHERE station NOT IN ('', 'M') AND peak_time IS NOT NULL AND knots IS NOT NULL
    QUALIFY knots = max(knots) OVER (PARTITION BY station, peak_time)
)
SELECT station, row_number() OVER (PARTITION BY station ORDER BY knots DESC, peak_time)::INT AS rank, peak_time,
       knots AS gust, max(if(bearing = 0, 360, bearing)) FILTER (bearing BETWEEN 0 AND 360) AS direction
FROM peaks
GROUP BY station, peak_time, knots
QUALIFY rank <= 5
"""

CLIPPED_STATION_MEANS = """
WITH RECURSIVE passes AS (
    SELECT station, measure, list(value) AS kept, count(*) AS total, 0 AS rounds
    FROM bronze_observations UNPIVOT (value FOR measure IN (tmpf, dwpf, relh, sknt))
    WHERE station IS NOT NULL GROUP BY station, measure
    UNION ALL
    SELECT station, measure, [v FOR v IN kept IF abs(v - mean) <= reach] AS fewer, total, rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 0.000001 AS reach FROM passes)
    WHERE rounds < 10 AND greatest(list_max(kept) - mean, mean - list_min(kept)) > reach
)
SELECT station, measure, len(kept) AS kept, total - len(kept) AS dropped, list_avg(kept) AS mean, rounds
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY station, measure)
"""
