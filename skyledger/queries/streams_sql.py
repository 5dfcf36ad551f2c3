"""The tables that :mod:`skyledger.queries.streams` end with, stated in DuckDB's SQL."""

from skyledger.queries.bronze_sql import RAW_TO_BRONZE
from skyledger.queries.shared_sql import (
    CSV_FILES,
    KEYED_BRONZE,
    LATEST_REVISIONS,
    CLASSIFIED_RESPONSES,
    csv_rows,
    expand_template,
    filled,
    unpivot_measures,
    normalized,
    staged,
    utc_hour,
)

_NORMALIZED = normalized(staged("bronze_observations"))
_CONDITIONS = ("valid", "tmpf", "dwpf", "sknt", "drct", "vsby", "wxcodes")

STREAM_LANDING_INGEST = f"SELECT * FROM {csv_rows(CSV_FILES, 'path, run_month')}"

STREAM_RAW_TO_BRONZE = RAW_TO_BRONZE

# The streamed fact table, excluding its observation IDs because they are randomly generated.
FILLED_REPORTS = f"SELECT * EXCLUDE (observation_id, run_month) FROM {filled(_NORMALIZED, 'silver_observations')}"

STREAM_REVISION_UPSERT = f"SELECT * FROM {LATEST_REVISIONS}"

STREAM_FEED_HEALTH = f"""
SELECT to_timestamp((floor(epoch(fetched_at) / 900) - quarters_back) * 900) AS period_start,
       count(*) AS responses, count(*) FILTER (verdict <> 'ok') AS failures, failures / responses AS failure_ratio
FROM (SELECT fetched_at, verdict, unnest(range(4)) AS quarters_back FROM {CLASSIFIED_RESPONSES})
GROUP BY period_start
"""

STREAM_STATION_MEANS = f"""
SELECT station, measure, count(*) AS n, avg(value) AS mean
FROM ({unpivot_measures("silver_observations", "station")} UNION ALL {unpivot_measures(_NORMALIZED, "station")})
WHERE value IS NOT NULL
GROUP BY ALL
"""

STREAM_HOURLY_WEATHER = f"""
SELECT station, {utc_hour("valid")} AS hour_start, count(*) AS reports, avg(tmpf) AS avg_tmpf,
       avg(sknt) AS avg_sknt, max(gust) AS max_gust, max(p01i) AS max_p01i, min(vsby) AS min_vsby
FROM {KEYED_BRONZE}
GROUP BY ALL
"""

STREAM_LATEST_CONDITIONS = f"""
SELECT station, {expand_template("@", _CONDITIONS)}, count(*) OVER (PARTITION BY station) AS reports
FROM {KEYED_BRONZE}
QUALIFY row_number() OVER (PARTITION BY station ORDER BY {expand_template("@ DESC NULLS LAST", _CONDITIONS)}) = 1
"""

STREAM_LOW_VISIBILITY_EPISODES = f"""
SELECT station, min(valid) AS episode_start, max(valid) AS episode_end, count(*) AS reports, min(vsby) AS min_vsby
FROM (
    SELECT *, count(*) FILTER (pause > 90 * 60) OVER (PARTITION BY station ORDER BY valid) AS episode
    FROM (
        SELECT *, epoch(valid) - epoch(lag(valid) OVER (PARTITION BY station ORDER BY valid)) AS pause
        FROM {KEYED_BRONZE} WHERE vsby < 3
    )
)
GROUP BY station, episode
"""
