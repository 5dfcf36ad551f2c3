"""The results of :mod:`skyledger.queries.audits`, stated in DuckDB's SQL."""

from skyledger.audits.deliveries import REVISABLE_COLUMNS
from skyledger.audits.plausibility import PLAUSIBLE_RANGES
from skyledger.queries.shared_sql import (
    FEED_LIST,
    KEYED_BRONZE,
    LISTINGS,
    distance_km,
    expand_template,
    cast_feed_column,
    utc_hour,
)
from skyledger.schema import FEED_COLUMNS

_PLAUSIBILITY_RULES = (
    *(
        (name, "out_of_range", f"{name} < {low} OR {name} > {high}")
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    ),
    ("dwpf", "above_temperature", "dwpf > tmpf"),
    ("gust", "below_wind_speed", "gust < sknt"),
    ("peak_wind_gust", "below_wind_speed", "peak_wind_gust < sknt"),
)

IMPLAUSIBLE_READINGS = " UNION ALL ".join(f"""
    SELECT run_month, station, valid, '{name}' AS column_name, '{rule}' AS rule, {name} AS value
    FROM bronze_observations WHERE {predicate}
    """ for name, rule, predicate in _PLAUSIBILITY_RULES)

STUCK_THERMOMETERS = f"""
WITH hours AS (
    SELECT station, {utc_hour("valid")} AS hour, CASE WHEN count(DISTINCT tmpf) = 1 THEN min(tmpf) END AS tmpf
    FROM {KEYED_BRONZE} WHERE tmpf IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT *, lead(hour) OVER along AS next_hour,
           row_number() OVER along - row_number() OVER (PARTITION BY station, tmpf ORDER BY hour) AS run
    FROM hours WINDOW along AS (PARTITION BY station ORDER BY hour)
)
SELECT station, min(hour) AS stuck_from, arg_max_null(next_hour, hour) AS stuck_until, tmpf, count(*) AS hours
FROM runs WHERE tmpf IS NOT NULL GROUP BY station, tmpf, run HAVING count(*) >= 6
"""

CATALOG_POSITION_CHECK = f"""
WITH listed AS (
    SELECT * FROM {LISTINGS} WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY run_month, station ORDER BY network, position) = 1
),
reported AS (
    SELECT run_month, station, lat, lon, count(*) AS reports FROM bronze_observations
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
)
SELECT reported.*, {distance_km("reported", "listed")} AS distance_km, distance_km > 1 AS misplaced
FROM reported JOIN listed USING (run_month, station)
"""

COPIED_LANDING_FILES = r"""
SELECT path, run_month, first_value(path) OVER (PARTITION BY content ORDER BY run_month, path) AS original_path,
       len([line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> '']) - 1 AS data_lines
FROM landing_files WHERE path LIKE '%.csv'
QUALIFY path <> original_path AND data_lines > 0
"""

RESENT_REPORTS = f"""
WITH typed AS (
    SELECT DISTINCT run_month, {", ".join(f"{cast_feed_column(name)} AS {name}" for name in FEED_COLUMNS)}
    FROM raw_observations
)
SELECT run_month, station, first_run_month, count(*) AS reports
FROM (SELECT *, min(run_month) OVER (PARTITION BY {FEED_LIST}) AS first_run_month FROM typed)
WHERE run_month > first_run_month GROUP BY ALL
"""

STATION_FRESHNESS = f"""
WITH stations AS (
    SELECT station, max(valid) AS last_time,
           (epoch_us(max(max(valid)) OVER ()) - epoch_us(max(valid))) // 60000000 AS minutes_behind
    FROM (SELECT station, valid FROM {KEYED_BRONZE} UNION ALL SELECT station, observation_time FROM silver_observations)
    GROUP BY station
)
SELECT *, CASE WHEN minutes_behind > 7 * 1440 THEN 'silent' WHEN minutes_behind > 1440 THEN 'late' ELSE 'fresh' END
       AS status
FROM stations
"""

_COLUMN_IMPACT = """
    SELECT batch_no, '@' AS column_name,
           count(*) FILTER (old_row IS NULL) AS inserted_rows, count(old_row) AS replaced_rows,
           count(*) FILTER (old_row.@ <> new_row.@) AS changed,
           count(old_row.@) FILTER (new_row.@ IS NULL) AS withdrawn,
           count(new_row.@) FILTER (old_row IS NOT NULL AND old_row.@ IS NULL) AS supplied
    FROM steps GROUP BY batch_no
"""
_REVISABLE_STRUCT = f"struct_pack({expand_template('@', REVISABLE_COLUMNS)})"

REVISION_IMPACT = f"""
WITH winners AS (
    SELECT observation_id, batch_no, arg_max({_REVISABLE_STRUCT}, revision_id) AS cells FROM observation_revisions GROUP BY ALL
),
steps AS MATERIALIZED (
    SELECT winner.batch_no, winner.cells AS new_row, coalesce(earlier.cells, stored.cells) AS old_row
    FROM winners winner
    ASOF LEFT JOIN winners earlier
        ON earlier.observation_id = winner.observation_id AND winner.batch_no > earlier.batch_no
    LEFT JOIN (SELECT observation_id, {_REVISABLE_STRUCT} AS cells FROM silver_observations) stored
        ON stored.observation_id = winner.observation_id
)
{expand_template(_COLUMN_IMPACT, REVISABLE_COLUMNS, " UNION ALL ")}
"""
