"""The results of :mod:`skyledger.queries.ingest`, stated in DuckDB's SQL."""

from skyledger.queries.shared_sql import (
    CSV_FILES,
    LISTINGS,
    CLASSIFIED_RESPONSES,
    csv_rows,
    expand_template,
)
from skyledger.schema import RAW_COLUMNS

_REQUESTS = f"""(
    SELECT DISTINCT network, run_month, station FROM {LISTINGS}
    WHERE run_month IN (SELECT run_month FROM feed_responses)
)"""

_LATEST_VALID_RESPONSES = f"""(
    SELECT network, run_month, station AS file_station, lines
    FROM {_REQUESTS} JOIN {CLASSIFIED_RESPONSES} USING (network, run_month, station)
    WHERE verdict = 'ok'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY network, run_month, station)
)"""

_NAME_PARTS = """
    split_part(name, '_', 1) AS file_station,
    split_part(name, '_', 2)[1:4] AS file_year,
    split_part(name, '_', 2)[5:6] AS file_month
"""

STATION_CATALOG = f"SELECT network, run_month, position, station FROM {LISTINGS}"

FETCH_MANIFEST = f"""
SELECT DISTINCT network, run_month, station,
       date_trunc('month', run_month)::DATE AS start_date,
       last_day(run_month) + 1 AS end_date,
       'data=all&tz=Etc/UTC&format=comma&latlon=yes'
           || strftime(start_date, '&year1=%Y&month1=%m&day1=%d')
           || strftime(end_date, '&year2=%Y&month2=%m&day2=%d')
           || '&&station=' || station AS query
FROM {LISTINGS}
"""

FETCH_PAYLOADS = f"""
SELECT network, run_month, station,
       CASE WHEN status IS NULL THEN 'no_answer' WHEN status >= 400 THEN 'bad_status' ELSE 'fetched' END AS outcome,
       status, strlen(body) AS body_bytes, md5(body) AS body_md5
FROM {_REQUESTS} LEFT JOIN feed_responses USING (network, run_month, station)
QUALIFY row_number() OVER (PARTITION BY network, run_month, station ORDER BY response_id DESC) = 1
"""

PAYLOAD_SCREEN = f"""
SELECT response_id, station, run_month, verdict,
       CASE WHEN verdict = 'ok' THEN greatest(len([l FOR l IN lines IF l <> '']) - 1, 0) END AS data_lines
FROM {CLASSIFIED_RESPONSES}
"""

INGEST_FAILURES = f"""
SELECT network, run_month, station, count(response_id) AS attempts,
       coalesce(arg_max(verdict, response_id), 'not_fetched') AS reason,
       arg_max_null(status, response_id) AS last_status
FROM {_REQUESTS} LEFT JOIN {CLASSIFIED_RESPONSES} USING (network, run_month, station)
GROUP BY ALL
HAVING count(*) FILTER (verdict = 'ok') = 0
"""

MONTHLY_EXTRACT_TO_RAW = f"SELECT * FROM {csv_rows(_LATEST_VALID_RESPONSES, 'network, run_month, file_station')}"

CSV_TO_RAW_PARQUET = "SELECT * FROM " + csv_rows(
    f"(SELECT *, {_NAME_PARTS} FROM {CSV_FILES} WHERE regexp_matches(name, '^[A-Za-z0-9]+_[0-9]{{6}}'))",
    "path, file_station, file_year, file_month",
)

CSV_MONTH_COMPACTION = f"SELECT * FROM {csv_rows(CSV_FILES, 'run_month')}"

CSV_CHUNK_EXPORT = f"""
SELECT run_month, split_part(regexp_extract(source_file, '[^/]*$'), '_', 1) AS file_station,
       count(*) AS row_count, ceil(count(*) / 100000)::BIGINT AS files,
       sum({expand_template("ifnull(length(@), 0)", RAW_COLUMNS, " + ")})::BIGINT AS text_length
FROM raw_observations
GROUP BY ALL
"""

FILENAME_ROUTING = f"""
WITH routes AS (
    SELECT path, {_NAME_PARTS}, concat_ws('/', network, file_year, file_month, file_station, name) AS target_path
    FROM (SELECT path, network, regexp_extract(path, '[^/]*$') AS name FROM raw_files)
    WHERE regexp_matches(name, '^[A-Za-z0-9]+_[0-9]{{6}}') AND name ILIKE '%.parquet'
)
SELECT path,
       CASE WHEN target_path IS NULL THEN 'skip' WHEN target_path = path THEN 'in_place' ELSE 'route' END AS action,
       file_station, file_year, file_month, target_path
FROM raw_files LEFT JOIN routes USING (path)
"""
