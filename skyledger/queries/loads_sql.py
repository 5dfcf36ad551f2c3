"""The results of :mod:`skyledger.queries.loads`, stated in DuckDB's SQL."""

from skyledger.queries.models_sql import station_summary_sql
from skyledger.queries.shared_sql import (
    FACT_LIST,
    FACT_WATERMARK,
    FEED_LIST,
    LATEST_REVISIONS,
    MIN_WATERMARK,
    cleaned,
    expand_template,
    filled,
    normalized,
    staged,
    utc,
    with_keys,
)
from skyledger.schema import READING_COLUMNS


def _monthly_increments(bronze: str, initial_watermark: str | None = None) -> str:
    """Build SQL for the rows staged by monthly loads. Without an initial watermark, the first month loads in full."""
    is_initial_load = "false" if initial_watermark else "month_number = 1"
    return f"""(
        SELECT rows.* FROM {bronze} rows JOIN (
            SELECT run_month, row_number() OVER (ORDER BY run_month) AS month_number,
                   max(max(valid)) OVER (ORDER BY run_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
            FROM {bronze} GROUP BY run_month
        ) USING (run_month)
        WHERE {is_initial_load} OR valid > greatest(mark, {initial_watermark or MIN_WATERMARK})
    )"""


def _monthly_loads(bronze: str, onto_stored_fact: bool = False) -> str:
    """Build the ``staging`` and ``fact`` CTEs, appending one month to ``fact`` per recursive step."""
    next_batch = (
        "(SELECT * FROM pending WHERE step = (SELECT max(step) + 1 FROM versions))"
    )
    return f"""
        WITH RECURSIVE bronze AS MATERIALIZED (SELECT * FROM {bronze}),
        staging AS MATERIALIZED {staged(_monthly_increments("bronze", FACT_WATERMARK if onto_stored_fact else None))},
        pending AS MATERIALIZED (SELECT *, dense_rank() OVER (ORDER BY run_month) AS step FROM {normalized("staging")}),
        versions AS (
            SELECT stored.*, NULL::DATE AS run_month, 0::BIGINT AS step
            FROM (SELECT 1) LEFT JOIN silver_observations stored ON {onto_stored_fact}
            UNION ALL (
                SELECT * REPLACE (step + 1 AS step) FROM versions WHERE step < (SELECT max(step) FROM pending)
                UNION ALL SELECT * FROM {filled(next_batch, "versions")}
            )
        ),
        fact AS (SELECT * FROM versions WHERE step = (SELECT max(step) FROM versions) AND station IS NOT NULL)
    """


def _imputed_after_watermark(watermark: str) -> str:
    incoming = normalized(
        staged(f"(SELECT * FROM bronze_observations WHERE valid > {watermark})")
    )
    return filled(incoming, "silver_observations")


OBSERVATION_KEYS = f"SELECT observation_id, ordinal, {FEED_LIST} FROM {with_keys('bronze_observations')}"

IMPUTE_LOOKUP = """
SELECT station, valid, tmpf, coalesce(tmpf, mean) AS air_temperature, tmpf IS NULL AND mean IS NOT NULL AS filled
FROM bronze_observations
LEFT JOIN (SELECT station, avg(air_temperature) AS mean FROM silver_observations GROUP BY ALL) USING (station)
"""

STAGING_INCREMENTAL_LOAD = (
    f"SELECT {FACT_LIST} FROM {staged(_monthly_increments('bronze_observations'))}"
)

TRIAL_STAGING_BUILD = f"""
SELECT {FACT_LIST} FROM {staged("bronze_observations")} JOIN (
    SELECT observation_id, ordinal FROM {with_keys("bronze_observations")}
) USING (observation_id)
ORDER BY observation_time NULLS LAST, {expand_template("@ NULLS FIRST", ("station", *READING_COLUMNS))}, ordinal
LIMIT 100
"""

SILVER_INCREMENTAL_LOAD = (
    f"SELECT {FACT_LIST} FROM {_imputed_after_watermark(FACT_WATERMARK)}"
)

SILVER_FULL_REFRESH = f"""
WITH reports AS {normalized(staged("bronze_observations"))}
SELECT {FACT_LIST} FROM {filled("reports", "reports")}
"""

SILVER_LOOKBACK_MERGE = f"""
WITH incoming AS {_imputed_after_watermark(f"{FACT_WATERMARK} - INTERVAL 336 HOURS")},
fates AS (
    SELECT station, observation_time, air_temperature, 'inserted' AS fate FROM incoming
    UNION ALL
    SELECT station, observation_time, air_temperature, CASE WHEN EXISTS (
        FROM incoming i WHERE i.station = s.station AND i.observation_time = s.observation_time
    ) THEN 'removed' ELSE 'kept' END
    FROM silver_observations s
)
SELECT station, date_trunc('month', {utc("observation_time")})::DATE AS month,
       {expand_template("count(*) FILTER (fate = '@') AS @_rows", ("kept", "removed", "inserted"))},
       avg(air_temperature) FILTER (fate <> 'removed') AS avg_air_temperature
FROM fates
GROUP BY ALL
"""

INCREMENTAL_UPSERT = f"SELECT {FACT_LIST} FROM {LATEST_REVISIONS}"

# The layout report without the file count, which depends on the cluster.
STATION_MONTH_SPANS = """
SELECT partition_date, station, count(*) AS row_count,
       min(observation_time) AS first_time, max(observation_time) AS last_time
FROM silver_observations
GROUP BY ALL
"""

BACKFILL_MONTHS = (
    f"{_monthly_loads('bronze_observations')} SELECT {FACT_LIST} FROM fact"
)

BACKFILL_RESUME = f"""
{_monthly_loads("bronze_observations", onto_stored_fact=True)}
SELECT m.run_month, rows_read,
       (SELECT count(*) FROM staging WHERE run_month = m.run_month) AS rows_staged,
       (SELECT count(*) FROM fact WHERE run_month = m.run_month) AS rows_added,
       (SELECT count(*) FROM fact WHERE ifnull(run_month <= m.run_month, true)) AS fact_rows,
       (SELECT max(observation_time) FROM fact WHERE ifnull(run_month <= m.run_month, true)) AS fact_mark,
       (SELECT avg(air_temperature) FROM fact WHERE run_month = m.run_month) AS avg_air_temperature
FROM (SELECT run_month, count(*) AS rows_read FROM bronze GROUP BY ALL) m
"""

MONTHLY_RAW_TO_WAREHOUSE = (
    f"{_monthly_loads(cleaned('raw_observations'))} {station_summary_sql('fact')}"
)

_IS_NEW_NETWORK = "split_part(source_file, '/', 1) = (SELECT max(split_part(source_file, '/', 1)) FROM raw_observations)"

NETWORK_ONBOARDING = f"""
SELECT station, partition_date, count(*) FILTER (is_first) AS rows_before, count(*) AS rows_after,
       avg(air_temperature) AS avg_air_temperature
FROM (
    ({_monthly_loads(cleaned(f"(FROM raw_observations WHERE NOT {_IS_NEW_NETWORK})"))} SELECT *, true AS is_first FROM fact)
    UNION ALL ({_monthly_loads(cleaned(f"(FROM raw_observations WHERE {_IS_NEW_NETWORK})"))} SELECT *, false FROM fact)
)
GROUP BY ALL
"""
