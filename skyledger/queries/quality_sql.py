"""The results of :mod:`skyledger.queries.quality`, stated in DuckDB's SQL."""

from skyledger.operators.constraints import Constraint
from skyledger.plans.declared_constraints import CONSTRAINTS
from skyledger.queries.models_sql import TABLE_MODELS, VIEW_MODELS
from skyledger.queries.shared_sql import (
    ACCEPTED_COVERAGES,
    FACT_WATERMARK,
    FEED_LIST,
    KEYED_BRONZE,
    LISTINGS,
    MIN_WATERMARK,
    cleaned,
    expand_template,
    unpivot_measures,
    normalized,
    staged,
    utc,
)
from skyledger.schema import FEED_COLUMNS

_STAGING = staged("bronze_observations")
_MODELS = {
    "staging": _STAGING,
    "fact": "FROM silver_observations",
    **TABLE_MODELS,
    **VIEW_MODELS,
}
_EARLIER_MONTHS = (
    "(ORDER BY run_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def _failure_count_sql(constraint: Constraint) -> str:
    model = constraint.model
    column = constraint.column
    parent_model, parent_column = constraint.parent or ("", "")
    violation_clause = {
        "not_null": f"WHERE {column} IS NULL",
        "unique": f"WHERE {column} IS NOT NULL GROUP BY ALL HAVING count(*) > 1",
        "accepted_values": f"WHERE {column} NOT IN {ACCEPTED_COVERAGES} GROUP BY ALL",
        "relationships": f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_column} FROM {parent_model})",
        "lower_bound": f"WHERE {column} {'<' if model == 'staging' else '<='} 0",
        "upper_bound": f"WHERE {column} > 360",
    }[constraint.rule]
    return f"""
        SELECT '{model}' AS model, '{column}' AS column_name, '{constraint.rule}' AS rule,
               '{constraint.severity}' AS severity, count(*) AS failures
        FROM (SELECT {column} FROM {model} {violation_clause})
    """


CONSTRAINT_REPORT = f"""
WITH {", ".join(f"{model} AS MATERIALIZED ({query})" for model, query in _MODELS.items())}
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM ({" UNION ALL ".join(map(_failure_count_sql, CONSTRAINTS))})
"""

CHECK_UNIQUE = f"""
SELECT station, valid, count(*) AS row_count, count(DISTINCT row({FEED_LIST})) AS versions,
       versions > 1 AS conflicting
FROM {KEYED_BRONZE}
GROUP BY station, valid
HAVING count(*) > 1
"""

CHECK_NOT_NULL = expand_template(
    """
    SELECT run_month, '@' AS column_name, count(*) AS row_count, count(*) - count(@) AS failures,
           failures / row_count AS null_ratio,
           count(DISTINCT station) - count(DISTINCT station) FILTER (@ IS NOT NULL) AS empty_stations
    FROM bronze_observations GROUP BY run_month
    """,
    FEED_COLUMNS,
    " UNION ALL ",
)

CHECK_ACCEPTED_VALUES = f"""
SELECT column_name, value, count(*) AS failures, count(DISTINCT station) AS stations
FROM bronze_observations UNPIVOT (value FOR column_name IN (skyc1, skyc2, skyc3, skyc4))
WHERE value NOT IN {ACCEPTED_COVERAGES}
GROUP BY ALL
"""

CHECK_RELATIONSHIPS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS value, count(*) AS failures, min(run_month) AS first_run_month
    FROM bronze_observations b ANTI JOIN silver_observations s ON b.{column} = s.{fact_column}
    WHERE {column} IS NOT NULL GROUP BY ALL
    """
    for column, fact_column in (
        ("station", "station"),
        ("wxcodes", "present_weather_code"),
    )
)

CHECK_DIRECTION_RANGE = """
SELECT run_month, station, valid, column_name,
       CASE WHEN value < 0 THEN 'lower_bound' ELSE 'upper_bound' END AS rule, value
FROM bronze_observations UNPIVOT (value FOR column_name IN (drct, peak_wind_drct))
WHERE value NOT BETWEEN 0 AND 360
"""

LAYER_RECONCILIATION = f"""
WITH bronze AS MATERIALIZED {cleaned("raw_observations")},
marks AS (SELECT run_month, max(max(valid)) OVER {_EARLIER_MONTHS} AS mark FROM bronze GROUP BY run_month),
fates AS (
    SELECT run_month, CASE WHEN valid IS NULL THEN 'no_time' WHEN valid <= mark THEN 'late'
                           WHEN station IS NULL THEN 'no_station' ELSE 'fact' END AS fate
    FROM bronze JOIN marks USING (run_month)
)
SELECT run_month, raw_rows, raw_rows - count(*) AS duplicate_rows, count(*) AS bronze_rows,
       {expand_template("count(*) FILTER (fate = '@') AS @_rows", ("no_time", "late", "no_station", "fact"))}
FROM fates JOIN (SELECT run_month, count(*) AS raw_rows FROM raw_observations GROUP BY ALL) USING (run_month)
GROUP BY run_month, raw_rows
"""

LATE_ROW_AUDIT = f"""
WITH marks AS (
    SELECT run_month, coalesce(
        greatest(max(max(valid)) OVER {_EARLIER_MONTHS}, (SELECT max(observation_time) FROM silver_observations)),
        {MIN_WATERMARK}
    ) AS mark
    FROM bronze_observations GROUP BY run_month
)
SELECT run_month, station, mark, count(*) AS late_rows, count(*) FILTER (valid = mark) AS tied_rows,
       max(epoch_us(mark) - epoch_us(valid)) // 60000000 AS max_minutes_late
FROM bronze_observations JOIN marks USING (run_month)
WHERE valid <= mark
GROUP BY ALL
"""

IMPUTATION_AUDIT = f"""
SELECT station, measure, row_count, observed,
       CASE WHEN fill_value IS NULL THEN 0 ELSE row_count - observed END AS filled,
       row_count - observed - filled AS unfilled, fill_value
FROM (
    SELECT station, measure, count(*) AS row_count, count(value) AS observed
    FROM {unpivot_measures(normalized(_STAGING), "station, observation_time")}
    WHERE observation_time > {FACT_WATERMARK} GROUP BY ALL
) LEFT JOIN (
    SELECT station, measure, avg(value) AS fill_value
    FROM {unpivot_measures("silver_observations", "station")} GROUP BY ALL
) USING (station, measure)
"""

FILL_METHOD_ACCURACY = f"""
WITH hourly AS (
    SELECT station, floor(epoch(valid) / 3600) AS hour, avg(tmpf) AS value
    FROM {KEYED_BRONZE} WHERE tmpf IS NOT NULL GROUP BY ALL
)
SELECT h.station, count(*) AS hours, avg(abs(h.value - mean)) AS mean_error,
       avg(abs(h.value - b.value)) AS carried_error,
       avg(abs(h.value - (a.value + b.value) / 2)) AS interpolated_error
FROM hourly h
JOIN hourly b ON b.station = h.station AND b.hour = h.hour - 1
JOIN hourly a ON a.station = h.station AND a.hour = h.hour + 1
LEFT JOIN (SELECT station, avg(air_temperature) AS mean FROM silver_observations GROUP BY ALL) m
    ON m.station = h.station
GROUP BY h.station
"""

MEASURE_DRIFT = f"""
SELECT station, run_month, measure, n, mean, base_mean, base_sd,
       abs(mean - base_mean) > 2 * base_sd + 0.000001 AS drifted
FROM (
    SELECT station, run_month, measure, count(*) AS n, avg(value) AS mean
    FROM {unpivot_measures(_STAGING, "station, run_month")}
    WHERE station IS NOT NULL AND value IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT station, measure, avg(value) AS base_mean,
           CASE WHEN stddev_pop(value) < 0.001 THEN 0 ELSE stddev_pop(value) END AS base_sd
    FROM {unpivot_measures("silver_observations", "station")} GROUP BY ALL
) USING (station, measure)
"""

CATALOG_COVERAGE = f"""
SELECT run_month, station, count(DISTINCT network) AS networks, count(*) FILTER (network IS NULL) AS reports,
       count(DISTINCT date_trunc('hour', time)) FILTER (date_trunc('month', time) = run_month) AS hours_covered,
       CASE WHEN reports = 0 THEN 'silent' WHEN networks = 0 THEN 'unlisted' ELSE 'ok' END AS status
FROM (
    SELECT run_month, station, NULL AS network, {utc("valid")} AS time FROM bronze_observations
    UNION ALL SELECT run_month, station, network, NULL FROM {LISTINGS}
)
WHERE station IS NOT NULL AND run_month IN (SELECT run_month FROM bronze_observations)
GROUP BY run_month, station
"""
