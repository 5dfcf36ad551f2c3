"""The results of :mod:`skyledger.queries.stations`, stated by brute force in DuckDB's SQL."""

from skyledger.queries.shared_sql import (
    KEYED_BRONZE,
    LISTINGS,
    SNAPSHOTS,
    distance_km,
    utc_hour,
)


def _distances(relation: str, time_column: str) -> str:
    """Return CTEs for the latest valid station ``positions`` and the pairwise ``distances`` between them."""
    return f"""
        positions AS MATERIALIZED (
            SELECT station, lat, lon FROM {relation} WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
            QUALIFY row_number() OVER (PARTITION BY station ORDER BY {time_column} DESC, lat, lon) = 1
        ),
        distances AS MATERIALIZED (
            SELECT a.station, b.station AS neighbour, {distance_km("a", "b")} AS km
            FROM positions a JOIN positions b ON a.station <> b.station AND abs(a.lat - b.lat) <= 1
        )
    """


CATALOG_HISTORY = f"""
WITH snapshots AS (
    SELECT network, run_month, row_number() OVER in_order AS number, lead(run_month) OVER in_order AS next
    FROM {SNAPSHOTS} WINDOW in_order AS (PARTITION BY network ORDER BY run_month)
),
listings AS (
    SELECT * FROM {LISTINGS} QUALIFY position = min(position) OVER (PARTITION BY network, run_month, station)
)
SELECT network, station, min(run_month) AS valid_from, arg_max_null(next, run_month) AS valid_to, name, lon, lat
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY network, station, name, lon, lat ORDER BY number) AS run
    FROM listings JOIN snapshots USING (network, run_month)
)
GROUP BY network, station, name, lon, lat, run
"""

STATION_LOCATION_HISTORY = """
WITH points AS (
    SELECT station, observation_time AS time, lat, lon FROM silver_observations
    WHERE lat IS NOT NULL AND lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, observation_time ORDER BY lat, lon) = 1
)
SELECT station, min(time) AS valid_from, lead(min(time)) OVER (PARTITION BY station ORDER BY min(time)) AS valid_to,
       lat, lon, count(*) AS report_times
FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY time)
              - row_number() OVER (PARTITION BY station, lat, lon ORDER BY time) AS run
    FROM points
)
GROUP BY station, lat, lon, run
"""

REPORTING_GAPS = f"""
SELECT station, lag(valid) OVER (PARTITION BY station ORDER BY valid) AS gap_start, valid AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes
FROM (SELECT DISTINCT station, valid FROM {KEYED_BRONZE})
QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 180 * 60000000::BIGINT
"""

TEMPERATURE_INTERPOLATION = f"""
WITH points AS (SELECT station, valid, epoch(valid) AS at_s, avg(tmpf) AS tmpf FROM {KEYED_BRONZE} GROUP BY ALL),
known AS (SELECT * FROM points WHERE tmpf IS NOT NULL)
SELECT p.station, p.valid, b.valid AS before_time, a.valid AS after_time,
       CASE WHEN a.at_s - b.at_s <= 6 * 3600
            THEN b.tmpf + (a.tmpf - b.tmpf) * (p.at_s - b.at_s) / (a.at_s - b.at_s) END AS tmpf
FROM points p
ASOF LEFT JOIN known b ON b.station = p.station AND b.valid < p.valid
ASOF LEFT JOIN known a ON a.station = p.station AND a.valid > p.valid
WHERE p.tmpf IS NULL
"""

TEMPERATURE_SPIKES = f"""
SELECT station, valid, tmpf, median(tmpf) OVER context AS context_median, count(*) OVER context AS context_size
FROM {KEYED_BRONZE}
WHERE tmpf IS NOT NULL
WINDOW context AS (
    PARTITION BY station ORDER BY floor(epoch(valid) / 3600) RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING
)
QUALIFY context_size >= 5 AND abs(tmpf - context_median) > 25
"""

NEAREST_STATIONS = f"""
WITH {_distances("silver_observations", "observation_time")}
SELECT station, row_number() OVER (PARTITION BY station ORDER BY km, neighbour)::INT AS rank,
       neighbour, km AS distance_km
FROM distances
WHERE km <= 100
QUALIFY rank <= 3
"""

STATION_GROUPS = f"""
WITH RECURSIVE {_distances("silver_observations", "observation_time")},
reached AS (
    SELECT station, station AS member FROM positions
    UNION SELECT r.station, d.neighbour FROM reached r JOIN distances d ON d.station = r.member AND km <= 30
)
SELECT station, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""

PROPAGATED_STATION_MEANS = f"""
WITH RECURSIVE {_distances("silver_observations", "observation_time")},
fills (station, fill_value, hops) USING KEY (station) AS (
    SELECT station, avg(sea_level_pressure), 0 FROM silver_observations
    WHERE sea_level_pressure IS NOT NULL GROUP BY station
    UNION ALL
    SELECT d.station, avg(f.fill_value), max(f.hops) + 1
    FROM distances d JOIN recurring.fills f ON f.station = d.neighbour AND km <= 30
    WHERE d.station NOT IN (SELECT station FROM recurring.fills)
    GROUP BY d.station
)
SELECT * FROM (SELECT DISTINCT station FROM silver_observations) LEFT JOIN fills USING (station)
"""

NEIGHBOUR_FILL = f"""
WITH {_distances(KEYED_BRONZE, "valid")},
hours AS (
    SELECT station, {utc_hour("valid")} AS hour_start, avg(tmpf) AS value
    FROM {KEYED_BRONZE} SEMI JOIN positions USING (station) GROUP BY ALL
),
offers AS (
    SELECT d.station, hour_start, value AS offer, 1 / greatest(km, 1) ^ 2 AS weight
    FROM distances d JOIN hours h ON h.station = d.neighbour WHERE km <= 50 AND value IS NOT NULL
)
SELECT station, hour_start, count(offer) AS donors, sum(offer * weight) / sum(weight) AS tmpf
FROM hours LEFT JOIN offers USING (station, hour_start)
WHERE value IS NULL
GROUP BY ALL
"""
