"""DuckDB SQL fragments shared by the SQL versions of the queries."""

from collections.abc import Iterable

from skyledger.schema import (
    COVERAGE_COLUMNS,
    DIRECTION_COLUMNS,
    FACT_COLUMNS,
    FEED_TO_FACT_COLUMNS,
    FEED_COLUMNS,
    FEED_NUMERIC_COLUMNS,
    FEED_READING_COLUMNS,
    MEASURE_COLUMNS,
    RAW_COLUMNS,
)

AS_OF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
MIN_WATERMARK = "TIMESTAMPTZ '1900-01-01 00:00:00+00'"
ACCEPTED_COVERAGES = "('FEW', 'OVC', 'SCT', 'BKN', 'NSC', 'VV')"

FEED_LIST = ", ".join(FEED_COLUMNS)
FACT_LIST = ", ".join(FACT_COLUMNS)

FACT_WATERMARK = f"(SELECT coalesce(max(observation_time), {MIN_WATERMARK}) FROM silver_observations)"
KEYED_BRONZE = "(SELECT * FROM bronze_observations WHERE station IS NOT NULL AND valid IS NOT NULL)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, replacing each ``@`` with the name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"timezone('UTC', {timestamp})"


def utc_hour(timestamp: str) -> str:
    """Return SQL that truncates a timezone-aware timestamp to the start of its UTC hour."""
    return f"timezone('UTC', date_trunc('hour', {utc(timestamp)}))"


def distance_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between the ``lat`` and ``lon`` of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        sin(radians({right}.lat - {left}.lat) / 2) ^ 2
        + cos(radians({left}.lat)) * cos(radians({right}.lat)) * sin(radians({right}.lon - {left}.lon) / 2) ^ 2
    )))"""


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if it is invalid."""
    pattern = " *[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS DOUBLE) END"


def parse_minute(expr: str) -> str:
    """Return SQL that strictly parses a ``YYYY-MM-DD HH:MM`` string as a UTC timestamp, or null if it is invalid."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M') = {expr} THEN timezone('UTC', {parsed}) END"


def cast_feed_column(column: str) -> str:
    """Return SQL that casts a raw feed column to its bronze type."""
    if column == "valid":
        return parse_minute(column)
    return (
        number(column) if column in FEED_NUMERIC_COLUMNS else f"nullif({column}, 'M')"
    )


def cleaned(raw: str) -> str:
    """Return a subquery that casts, deduplicates and cleans raw rows into bronze rows."""
    typed_columns = ", ".join(
        f"{cast_feed_column(column)} AS {column}" for column in FEED_COLUMNS
    )
    return f"""(
        SELECT * REPLACE (nullif(station, '') AS station, CASE WHEN valid <= {AS_OF} THEN valid END AS valid)
        FROM (SELECT DISTINCT run_month, {typed_columns} FROM {raw})
    )"""


def with_keys(bronze: str) -> str:
    """Return a subquery that adds ``ordinal`` and the ``observation_id`` surrogate key to bronze rows."""
    time_str = f"strftime({utc('valid')}, '%Y-%m-%d %H:%M:%S')"
    return f"""(
        SELECT *, md5(concat_ws('-', ifnull({time_str}, '_null_'), ifnull(station, '_null_'), ordinal)) AS observation_id
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY station, valid ORDER BY {expand_template("@ NULLS FIRST", FEED_READING_COLUMNS)}
            ) AS ordinal
            FROM {bronze}
        )
    )"""


def staged(bronze: str) -> str:
    """Return a subquery that maps bronze rows to the staging schema, with ``run_month`` appended."""
    reading_columns = ", ".join(
        f"{name} AS {FEED_TO_FACT_COLUMNS[name]}" for name in FEED_READING_COLUMNS
    )
    return f"""(
        SELECT observation_id, station, valid AS observation_time,
               date_trunc('month', {utc("valid")})::DATE AS partition_date, {reading_columns}, run_month
        FROM {with_keys(bronze)}
    )"""


def normalized(relation: str) -> str:
    """Return a subquery of staging rows with non-null keys, nulling invalid directions and sky coverage codes."""
    directions = expand_template(
        "CASE WHEN @ = 0 THEN 360 WHEN @ BETWEEN 0 AND 360 THEN @ END AS @",
        DIRECTION_COLUMNS,
    )
    coverages = expand_template(
        f"CASE WHEN @ IN {ACCEPTED_COVERAGES} THEN @ END AS @", COVERAGE_COLUMNS
    )
    return f"""(
        SELECT * REPLACE ({directions}, {coverages})
        FROM {relation} WHERE station IS NOT NULL AND observation_time IS NOT NULL
    )"""


def filled(relation: str, history: str) -> str:
    """Return a subquery that imputes null measures in normalized rows with the station means of ``history``."""
    return f"""(
        SELECT r.* REPLACE ({expand_template("coalesce(r.@, m.@) AS @", MEASURE_COLUMNS)})
        FROM {relation} r
        LEFT JOIN (SELECT station, {expand_template("avg(@) AS @", MEASURE_COLUMNS)} FROM {history} GROUP BY station) m
            ON m.station = r.station
    )"""


def unpivot_measures(relation: str, key_columns: str) -> str:
    """Return a subquery that unpivots measures into ``key_columns``, ``measure`` and a nullable ``value``."""
    return f"""(
        SELECT {key_columns}, measure, value
        FROM {relation} UNPIVOT INCLUDE NULLS (value FOR measure IN ({expand_template("@", MEASURE_COLUMNS)}))
    )"""


def csv_rows(documents: str, passthrough: str) -> str:
    """Return a subquery that parses each document's CSV ``lines`` into raw columns, plus ``passthrough`` columns."""

    def split_fields(line: str) -> str:
        raw_fields = (
            f"""regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?|[^,]*)', 1)"""
        )
        unquoted = """replace(regexp_extract(c, '^"((?:[^"]|"")*)', 1), '""', '"')"""
        return f"""[CASE WHEN c LIKE '"%' THEN {unquoted} ELSE c END FOR c IN {raw_fields}]"""

    return f"""(
        SELECT {passthrough}, {expand_template("nullif(cells[list_position(header, '@')], '') AS @", RAW_COLUMNS)}
        FROM (
            SELECT {passthrough}, header, {split_fields("line")} AS cells
            FROM (
                SELECT {passthrough}, {split_fields("kept[1]")} AS header, unnest(kept[2:]) AS line
                FROM (SELECT {passthrough}, [l FOR l IN lines IF l <> ''] AS kept FROM {documents})
            )
        )
    )"""


SNAPSHOTS = """(
    SELECT network, run_month, json_extract(document, '$.features[*]') AS features
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM station_catalogs)
    WHERE status = 200 AND json_type(document, '$.features') = 'ARRAY'
)"""

LISTINGS = f"""(
    SELECT network, run_month, position::INT AS position,
           json_extract_string(feature, '$.properties.sid') AS station,
           json_extract_string(feature, '$.properties.sname') AS name,
           try_cast(json_extract_string(feature, '$.geometry.coordinates[0]') AS DOUBLE) AS lon,
           try_cast(json_extract_string(feature, '$.geometry.coordinates[1]') AS DOUBLE) AS lat
    FROM (SELECT *, unnest(features) AS feature, unnest(range(len(features))) AS position FROM {SNAPSHOTS})
    WHERE json_type(feature, '$.properties.sid') = 'VARCHAR' AND station <> ''
)"""

CLASSIFIED_RESPONSES = r"""(
    SELECT *, CASE WHEN status IS NULL THEN 'no_answer'
                   WHEN status >= 400 THEN 'bad_status'
                   WHEN body ILIKE '%<html%' OR body ILIKE '%<!doctype%' THEN 'html'
                   WHEN len(lines) <= 1 THEN 'no_data'
                   ELSE 'ok' END AS verdict
    FROM (
        SELECT *, [
            l FOR l IN regexp_split_to_array(trim(ifnull(body, ''), E' \t\r\n'), '\r?\n') IF l NOT LIKE '#%'
        ] AS lines
        FROM feed_responses
    )
)"""

CSV_FILES = r"""(
    SELECT *, regexp_extract(path, '[^/]*$') AS name, regexp_split_to_array(content, '\r?\n') AS lines
    FROM landing_files WHERE ends_with(path, '.csv')
)"""

LATEST_REVISIONS = f"""(
    SELECT * FROM (
        SELECT {FACT_LIST}, batch_no, revision_id FROM observation_revisions
        UNION ALL SELECT {FACT_LIST}, NULL, NULL FROM silver_observations
    )
    QUALIFY row_number() OVER (
        PARTITION BY observation_id ORDER BY batch_no DESC NULLS LAST, revision_id DESC
    ) = 1
)"""
