"""Tests that the monthly job's optimized code paths return the same rows as the unoptimized ones."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from skyledger.functions.parsing import are_plain_numeric
from skyledger.operators.cleaning import cast_reports, cast_feed_column
from skyledger.operators.skew import count_row_occurrences
from skyledger.plans import bronze, monthly
from skyledger.plans.loads import filter_after_watermark
from skyledger.runtime import materialize, overridden
from skyledger.schema import FEED_COLUMNS
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    at,
    list_data_files,
    make_df,
    make_raw_report,
    report,
    values,
)
from tests.stopping import calls_of


def test_station_partitions_are_built_from_bronze_files_without_second_sort(
    spark, tmp_path
):
    rows = [
        make_raw_report(station, f"2023-01-0{day} 12:00", tmpf="1")
        for day in (1, 2)
        for station in ("A", "0007")
    ]
    raw_df = make_df(spark, "raw_observations", rows)
    warehouse = Warehouse(spark, f"{tmp_path}/all tables")
    bronze_dir = tmp_path / "bronze"
    with calls_of(type(raw_df), "sortWithinPartitions") as sort_calls:
        monthly.load_bronze(warehouse, raw_df, str(bronze_dir), [JANUARY])

    assert sum("station" in keys for keys in sort_calls) == 1
    assert sorted(name.split("/")[1] for name in list_data_files(bronze_dir)) == [
        "station=0007",
        "station=A",
    ]
    assert values(
        bronze.read_cleaned_months(spark, str(bronze_dir), [JANUARY])
    ) == values(cast_reports(raw_df))


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"spark.sql.parquet.outputTimestampType": "INT96"},
        {"spark.sql.parquet.datetimeRebaseModeInWrite": "LEGACY"},
    ],
)
def test_replace_from_overwrites_only_specified_months(spark, tmp_path, settings):
    source = Warehouse(spark, f"{tmp_path}/tables").bronze
    target = bronze.bronze_folders(spark, f"{tmp_path}/bronze")
    old_rows = [report("OLD", None, month) for month in (JANUARY, FEBRUARY, MARCH)]
    new_rows = [
        report("A", "1500-01-01 12:00"),
        report(None, "2023-01-01 12:00"),
        report("A", None, MARCH),
    ]
    target.append(make_df(spark, "bronze_observations", old_rows))
    with overridden(spark, settings):
        source.append(make_df(spark, "bronze_observations", new_rows))
        target.replace_from(source, [JANUARY, FEBRUARY])
    assert values(target.read()) == values(
        make_df(spark, "bronze_observations", [*new_rows[:2], old_rows[2]])
    )


def test_row_level_numeric_fast_path_matches_per_column_casts(spark):
    # Synthetic values: all short strings of plain numeric characters, plus others only a lenient cast would accept.
    cells = [
        "".join(chars)
        for length in range(5)
        for chars in product("01.-M", repeat=length)
    ]
    cells += [
        None,
        "1d",
        "1f",
        "NaN",
        "inf",
        "0x1p3",
        "1\n",
        "\t1",
        " 1 ",
        "+1",
        "1e3",
        "1e999",
        "T",
        "٣",
    ]
    rows = [
        make_raw_report("A", None, tmpf=cell, gust=gust)
        for cell in cells
        for gust in ("2.5", "2d", None)
    ]
    raw_df = materialize(make_df(spark, "raw_observations", rows))
    assert values(
        raw_df.select(are_plain_numeric("tmpf", "gust").alias("plain")).distinct()
    ) == [(False,), (True,)]
    expected_df = raw_df.select(
        "run_month", *(cast_feed_column(name).alias(name) for name in FEED_COLUMNS)
    )
    assert cast_reports(raw_df).collect() == expected_df.collect()


@pytest.mark.parametrize("limits", [None, "tiny_limits"])
def test_prefiltering_by_key_finds_all_duplicates(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    noon = "2023-01-01 12:00"
    duplicate_rows = [
        report("A", noon, tmpf=1.0),
        report(None, None),
        report("B", None, tmpf=2.0),
    ] * 2
    unique_rows = [
        report("A", noon, tmpf=2.0),
        report("A", noon, FEBRUARY, tmpf=1.0),
        report(None, noon),
    ]
    df = make_df(spark, "bronze_observations", duplicate_rows + unique_rows)
    assert values(count_row_occurrences(df, ["station", "valid"])) == values(
        df.groupBy(*df.columns).count()
    )
    months = [JANUARY, FEBRUARY, MARCH]
    assert values(bronze.quality_report(df, months, keys_first=True)) == values(
        bronze.quality_report(df, months)
    )


def test_bulk_watermark_filter_matches_default_and_reuses_generated_code(spark, capsys):
    times = [None, "2023-01-31 23:59", "2023-02-01 00:00", "2023-03-01 00:00"]
    df = materialize(
        make_df(spark, "bronze_observations", [report("A", time) for time in times])
    )
    generated_code = set()
    for watermark in map(at, times[1:]):
        filtered_df = filter_after_watermark(df, "valid", watermark, bulk=True)
        assert values(filtered_df) == values(
            filter_after_watermark(df, "valid", watermark)
        )
        filtered_df.explain("codegen")
        generated_code.add(capsys.readouterr().out.split("Generated code:")[1])
    assert len(generated_code) == 1
