"""The results of :mod:`skyledger.queries.bronze`, stated in DuckDB's SQL."""

from skyledger.queries.ingest_sql import MONTHLY_EXTRACT_TO_RAW
from skyledger.queries.shared_sql import (
    AS_OF,
    FEED_LIST,
    cleaned,
    expand_template,
    parse_minute,
    cast_feed_column,
)
from skyledger.schema import (
    FEED_COLUMNS,
    FEED_NUMERIC_COLUMNS,
    FEED_READING_COLUMNS,
    FEED_STRING_COLUMNS,
)

_LATEST_MONTH = "(SELECT max(run_month) FROM bronze_observations)"

_KEY_CHECKS = """
    count(*) - count(@) AS @_nulls, @_nulls / count(*) AS @_null_ratio, @_null_ratio > 0.2 AS @_warning
"""

RAW_TO_BRONZE = f"SELECT * FROM {cleaned('raw_observations')}"

MONTHLY_FEED_TO_BRONZE_TABLE = f"SELECT * FROM {cleaned(f'({MONTHLY_EXTRACT_TO_RAW})')}"

BRONZE_QUALITY_REPORT = f"""
SELECT run_month, count(*) AS row_count, count(DISTINCT row({FEED_LIST})) AS distinct_rows,
       distinct_rows < row_count AS has_duplicates, {expand_template(_KEY_CHECKS, ("station", "valid"))},
       max(
           (typeof(valid) NOT LIKE 'TIMESTAMP%')::BIGINT
           + {expand_template("(typeof(@) <> 'VARCHAR')::BIGINT", FEED_STRING_COLUMNS, " + ")}
           + {expand_template("(typeof(@) <> 'DOUBLE')::BIGINT", FEED_NUMERIC_COLUMNS, " + ")}
       ) AS schema_findings
FROM bronze_observations
GROUP BY run_month
"""

BRONZE_TABLE_APPEND = f"""
SELECT run_month, nullif(station, '') AS station, count(*) AS row_count,
       min(valid) AS first_valid, max(valid) AS last_valid,
       {expand_template("count(@)", FEED_READING_COLUMNS, " + ")} AS filled_cells
FROM (
    SELECT * FROM bronze_observations
    UNION ALL SELECT * FROM bronze_observations WHERE run_month = {_LATEST_MONTH}
)
GROUP BY ALL
"""

BRONZE_MONTH_RELOAD = f"""
SELECT run_month, {FEED_LIST} FROM bronze_observations WHERE run_month < {_LATEST_MONTH}
UNION ALL
SELECT DISTINCT run_month, {FEED_LIST} FROM bronze_observations WHERE run_month = {_LATEST_MONTH}
"""

PEAK_TIME_BACKFILL = f"""
SELECT * REPLACE (nullif(station, '') AS station, CASE WHEN valid <= {AS_OF} THEN valid END AS valid)
FROM (
    SELECT run_month, {", ".join(f"{cast_feed_column(column)} AS {column}" for column in FEED_COLUMNS)},
           max({parse_minute("raw_observations.peak_wind_time")}) AS peak_wind_at
    FROM raw_observations GROUP BY ALL
)
"""
