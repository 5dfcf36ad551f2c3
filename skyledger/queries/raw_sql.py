"""The results of :mod:`skyledger.queries.raw` that DuckDB's SQL can state."""

from skyledger.queries.shared_sql import AS_OF, expand_template, parse_minute, number
from skyledger.schema import FEED_NUMERIC_COLUMNS

CAST_LOSS_REPORT = f"""
WITH texts AS (
    SELECT run_month, column_name, text, count(*) AS cells,
           CASE WHEN text IS NULL THEN 'null'
                WHEN text = 'M' THEN 'marker'
                WHEN column_name = 'valid' AND {parse_minute("text")} IS NOT NULL THEN 'parsed'
                WHEN column_name <> 'valid' AND {number("text")} IS NOT NULL THEN 'parsed'
                ELSE 'lost' END AS fate
    FROM raw_observations UNPIVOT INCLUDE NULLS (text FOR column_name IN (valid, {expand_template("@", FEED_NUMERIC_COLUMNS)}))
    GROUP BY run_month, column_name, text
)
SELECT run_month, column_name,
       {expand_template("ifnull(sum(cells) FILTER (fate = '@'), 0)::BIGINT AS @_cells", ("null", "marker", "parsed", "lost"))},
       first(text ORDER BY cells DESC, text) FILTER (fate = 'lost') AS top_lost_value
FROM texts
GROUP BY ALL
"""

_CODED_READINGS = {
    "tmpf": ("' (M?[0-9][0-9])/(M?[0-9][0-9])? '", "* 1.8 + 32", 1.5),
    "dwpf": ("' M?[0-9][0-9]/(M?[0-9][0-9])? '", "* 1.8 + 32", 1.5),
    "drct": ("' ([0-9]{3}|VRB)[0-9]{2,3}(G[0-9]{2,3})?KT '", "", 5.5),
    "sknt": ("' (?:[0-9]{3}|VRB)([0-9]{2,3})(G[0-9]{2,3})?KT '", "", 1),
    "gust": ("' (?:[0-9]{3}|VRB)[0-9]{2,3}(?:G([0-9]{2,3}))?KT '", "", 1),
    "alti": ("' A([0-9]{4}) '", "/ 100", 0.015),
}

CODED_REPORT_CROSSCHECK = " UNION ALL ".join(f"""
    SELECT run_month, '{column}' AS column_name, count(coded) AS coded_cells,
           count(*) FILTER (abs(cell - coded) <= {tolerance}) AS agreeing,
           count(*) FILTER (abs(cell - coded) > {tolerance}) AS conflicting,
           count(coded) FILTER (cell IS NULL) AS recoverable
    FROM (
        SELECT run_month, {number(column)} AS cell,
               regexp_extract(' ' || split_part(metar, ' RMK', 1) || ' ', {pattern}, 1) AS digits,
               try_cast(replace(digits, 'M', '-') AS DOUBLE) {conversion} AS coded
        FROM raw_observations
    )
    GROUP BY run_month
    """ for column, (pattern, conversion, tolerance) in _CODED_READINGS.items())

RAW_QUARANTINE = f"""
SELECT run_month, source_file, station, valid, metar,
       CASE WHEN ifnull(station, '') IN ('', 'M') THEN 'no_station'
            WHEN ifnull(valid, 'M') = 'M' THEN 'no_time'
            WHEN {parse_minute("valid")} IS NULL THEN 'bad_time'
            WHEN {parse_minute("valid")} > {AS_OF} THEN 'future_time' END AS reason
FROM raw_observations
WHERE reason IS NOT NULL
"""
