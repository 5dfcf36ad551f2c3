"""Tests for column expressions, using the Python standard library as a reference where possible."""

import csv
import io
import random
import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from skyledger.functions import clock, csv_text, parsing, weather
from skyledger.runtime import create_literal_df
from tests.builders import at


def evaluate(spark, expression, inputs, kind="string") -> list:
    df = create_literal_df(spark, [(value,) for value in inputs], f"value {kind}")
    return df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()


def random_texts(tokens: list[str], count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)]


def test_parse_number_accepts_only_ascii_decimals(spark):
    valid = {"10": 10, " -1.5 ": -1.5, "+.5": 0.5, "2.": 2, "1E3": 1000, "0007": 7}
    invalid = [
        "M",
        "T",
        "",
        " ",
        None,
        "12,5",
        "1d",
        "NaN",
        "Infinity",
        "0x1p3",
        "−4",
        "٣",
        "1\n",
        "1 2",
        ".",
    ]
    assert evaluate(spark, parsing.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_minute_accepts_only_valid_utc_minutes(spark):
    valid = ["2023-01-01 00:00", "2024-02-29 23:59", "2023-03-12 02:30"]
    invalid = [
        "bad",
        "2023-02-30 00:00",
        "2023-01-01 24:00",
        "2023-1-1 2:00",
        "2023-01-01 00:00:00",
        "2023-01-01",
        None,
    ]
    assert evaluate(spark, parsing.parse_minute, valid + invalid) == [
        *map(at, valid),
        *[None] * len(invalid),
    ]


def test_split_cells_round_trips_csv_writer_output(spark):
    cells = random_texts(["a", " ", ",", '"', "é", "\\", "#"], 1200)
    records = [cells[start : start + 3] for start in range(0, len(cells), 3)] + [
        ["", '"x", ' * 20_000]
    ]
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        lines.append(buffer.getvalue())
    assert evaluate(spark, csv_text.split_cells, lines) == records


def test_split_cells_keeps_unterminated_quoted_field(spark):
    assert evaluate(spark, csv_text.split_cells, ['a,"b, ""c']) == [["a", 'b, "c']]


def test_payload_requires_two_non_comment_lines(spark):
    bodies = random_texts(["a", "#", "\n", "\r\n", " ", "\t", "\r"], 2000)
    expected = [
        [line for line in re.split("\r?\n", body.strip()) if not line.startswith("#")]
        for body in bodies
    ]
    assert evaluate(spark, csv_text.payload_lines, bodies) == expected
    reasons = evaluate(
        spark, lambda body: csv_text.classify_payload_failure(F.lit(200), body), bodies
    )
    assert reasons == [None if len(lines) > 1 else "no_data" for lines in expected]


def test_classify_payload_failure_returns_first_matching_reason(spark):
    body = F.lit("<HTML>")
    reasons = evaluate(
        spark,
        lambda status: csv_text.classify_payload_failure(status, body),
        [None, 400, 399],
        "int",
    )
    assert reasons == ["no_answer", "bad_status", "html"]


def test_weeks_start_on_sunday(spark):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(0, 12_000, 3)]
    assert evaluate(spark, clock.sunday_week, days, "date") == [
        int(day.strftime("%U")) for day in days
    ]
    assert evaluate(spark, clock.is_weekend, days, "date") == [
        day.weekday() >= 5 for day in days
    ]


def test_calendar_functions_ignore_session_time_zone(spark):
    times = [at("2023-03-01 00:10"), at("1969-12-31 23:59:59.5")]
    assert evaluate(spark, clock.utc_month, times, "timestamp") == [
        date(2023, 3, 1),
        date(1969, 12, 1),
    ]
    assert evaluate(spark, clock.utc_hour, times, "timestamp") == [
        at("2023-03-01 00:00"),
        at("1969-12-31 23:00"),
    ]
    assert evaluate(spark, clock.utc_text, times, "timestamp") == [
        "2023-03-01 00:10:00",
        "1969-12-31 23:59:59",
    ]


def test_month_range_crosses_year_boundary():
    assert clock.month_range(date(2023, 12, 31), date(2024, 1, 2)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]


def test_compass_direction_maps_north_to_360_and_out_of_range_to_null(spark):
    directions = evaluate(
        spark, weather.compass_direction, [0.0, 0.5, 360.0, -5.0, 400.0, None], "double"
    )
    assert directions == [360, 0.5, 360, None, None, None]


def test_accepted_coverage_requires_exact_match(spark):
    assert evaluate(spark, weather.accepted_coverage, ["FEW", "CLR", "few", "VV "]) == [
        "FEW",
        None,
        None,
        None,
    ]
