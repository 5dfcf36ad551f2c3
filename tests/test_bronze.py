"""Tests for cleaning, validating and reloading monthly bronze partitions."""

import pyarrow.parquet as pq
import pytest

from skyledger.operators.cleaning import clean_reports
from skyledger.plans import bronze, raw_checks
from skyledger.queries.bronze import bronze_quality_report
from skyledger.sources.file_trees import MissingMonthError
from skyledger.sources.warehouse import Warehouse
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    at,
    list_data_files,
    make_df,
    make_parquet_bytes,
    make_raw_report,
    report,
    make_arrow_table,
    values,
    write_tree,
)


def test_cleaning_casts_columns_and_preserves_empty_strings(spark):
    rows = [
        make_raw_report(
            "A",
            "2023-01-01 12:00",
            tmpf="25.0",
            skyc1="CLR",
            skyc2="",
            peak_wind_time="2023-01-01 12:10",
        ),
        make_raw_report("A", "2023-01-01 12:00", tmpf="M", skyc1="M", skyc2=""),
    ]
    cleaned_df = clean_reports(make_df(spark, "raw_observations", rows))
    assert values(cleaned_df, "tmpf", "skyc1", "skyc2", "peak_wind_time", "valid") == [
        (None, None, "", None, at("2023-01-01 12:00")),
        (25.0, "CLR", "", None, at("2023-01-01 12:00")),
    ]


def test_deduplicates_after_casting_and_before_nulling_future_timestamps(spark):
    rows = [
        make_raw_report("A", "2023-01-01 00:00", tmpf="10", metar="one"),
        make_raw_report("A", "2023-01-01 00:00", tmpf="10.0", metar="other"),
        make_raw_report("A", "2023-01-01 00:00", FEBRUARY, tmpf="10"),
        make_raw_report("B", "2023-01-01 00:01"),
        make_raw_report("B", "2023-01-01 00:02"),
    ]
    cleaned_df = clean_reports(
        make_df(spark, "raw_observations", rows), as_of=at("2023-01-01 00:00")
    )
    assert (
        values(cleaned_df, "station", "valid")
        == [("A", at("2023-01-01 00:00"))] * 2 + [("B", None)] * 2
    )


def test_cleaning_rerun_removes_stale_station_partitions(spark, tmp_path):
    files = {
        "2023/01/a.parquet": make_parquet_bytes(station=["OLD"]),
        "2023/02/a.parquet": make_parquet_bytes(station=["1E3"]),
    }
    raw_dir = write_tree(tmp_path / "raw", files)
    bronze_dir = str(tmp_path / "bronze")
    bronze.clean_months(spark, raw_dir, bronze_dir, [JANUARY, FEBRUARY])
    write_tree(
        tmp_path / "raw", {"2023/01/a.parquet": make_parquet_bytes(station=["001"])}
    )
    bronze.clean_months(spark, raw_dir, bronze_dir, [JANUARY])

    cleaned_df = bronze.read_cleaned_months(spark, bronze_dir, [JANUARY, FEBRUARY])
    assert values(cleaned_df, "run_month", "station") == [
        (JANUARY, "001"),
        (FEBRUARY, "1E3"),
    ]
    assert [
        path.name
        for path in (tmp_path / "bronze/run_month=2023-01-01").glob("station=*")
    ] == ["station=001"]


def test_append_raises_when_cleaned_month_is_missing(spark, tmp_path):
    with pytest.raises(MissingMonthError):
        bronze.append_months(spark, str(tmp_path), "unused", [JANUARY])


def test_reload_month_is_idempotent(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).bronze
    table.append(
        make_df(
            spark,
            "bronze_observations",
            [report("A", None), report("A", None, FEBRUARY)] * 2,
        )
    )
    for _ in range(2):
        bronze.reload_month(table, FEBRUARY)
        assert values(table.read(), "run_month") == [
            (JANUARY,),
            (JANUARY,),
            (FEBRUARY,),
        ]


def test_quality_report_lists_type_mismatches_and_missing_columns(spark):
    rows = [make_raw_report("A", "2023-01-01 00:00")] * 2 + [make_raw_report("A", None)]
    [summary] = bronze.quality_report(
        make_df(spark, "raw_observations", rows).drop("skyc4")
    ).collect()
    assert (summary.row_count, summary.distinct_rows, summary.status) == (
        3,
        2,
        "warning",
    )
    assert (
        summary.station_warning,
        summary.valid_warning,
        summary.schema_findings,
    ) == (False, True, 26)
    assert "valid: expected timestamp, found string" in summary.schema_details
    assert "skyc4: expected string, found no column" in summary.schema_details


def test_quality_query_uses_actual_file_schema(spark, tmp_path):
    table = make_arrow_table(
        "bronze_observations", [report("A", "2023-01-01")]
    ).drop_columns(["skyc4", "gust", "tmpf"])
    pq.write_table(
        table.append_column("tmpf", [["warm"]]),
        tmp_path / "bronze_observations.parquet",
    )
    assert values(
        bronze_quality_report(spark, str(tmp_path)), "row_count", "schema_findings"
    ) == [(1, 3)]


def test_audits_stored_schema_separately_per_month(spark, tmp_path, caplog):
    files = {
        "run_month=2023-01-01/station=0007/a.parquet": make_parquet_bytes(
            valid=["noon", None, None], other=[1, 2, 3]
        ),
        "run_month=2023-02-01/station=1E3/a.parquet": make_parquet_bytes(
            valid=[at("2023-02-01")], tmpf=[1.0]
        ),
        "run_month=2023-03-01/_SUCCESS": b"",
    }
    bronze_dir = write_tree(tmp_path, files)
    audit_df = bronze.audit_stored_schema(spark, bronze_dir).filter(
        "column_name IN ('station', 'valid', 'tmpf')"
    )
    assert values(audit_df.drop("expected_type")) == [
        (JANUARY, "station", "string", "ok", 3, 0),
        (JANUARY, "tmpf", None, "absent", 3, None),
        (JANUARY, "valid", "string", "mistyped", 3, 2),
        (FEBRUARY, "station", "string", "ok", 1, 0),
        (FEBRUARY, "tmpf", "double", "ok", 1, 0),
        (FEBRUARY, "valid", "timestamp", "ok", 1, 0),
    ]
    assert all(
        part in caplog.text
        for part in ("'has_duplicates': True", "'valid_warning': True", "'failed'")
    )
    assert len([path for path in tmp_path.rglob("*") if path.is_file()]) == len(files)

    # Add a synthetic file that is not valid Parquet.
    write_tree(tmp_path, {"run_month=2023-03-01/station=A/a.parquet": "station,valid"})
    with pytest.raises(Exception, match="(?i)footer"):
        bronze.audit_stored_schema(spark, bronze_dir, [MARCH])


def test_backfilling_peak_times_matches_cleaning_with_peak_times(spark, tmp_path):
    columns = {
        "valid": ["2023-01-01 12:00"] * 3
        + ["2050-01-01 00:00", "2051-01-01 00:00", "2023-01-02 00:00"],
        "peak_wind_time": [
            "2023-01-01 11:10",
            "2023-01-01 11:50",
            "M",
            "2050-01-01 00:00",
            "M",
            "1435",
        ],
    }
    content = make_parquet_bytes(station=["A"] * 6, **columns)
    raw_dir = write_tree(
        tmp_path / "raw", {"2023/01/a.parquet": content, "2023/02/a.parquet": content}
    )
    bronze_dir = str(tmp_path / "bronze")
    bronze.clean_months(spark, raw_dir, bronze_dir, [JANUARY])
    bronze.clean_months(spark, raw_dir, bronze_dir, [FEBRUARY], peak_times=True)
    february_files = list_data_files(tmp_path / "bronze/run_month=2023-02-01")
    for _ in range(2):
        bronze.add_peak_times(spark, raw_dir, bronze_dir, [JANUARY])

    assert list_data_files(tmp_path / "bronze/run_month=2023-02-01") == february_files
    for month in (JANUARY, FEBRUARY):
        stored_df = bronze.bronze_folders(spark, bronze_dir, peak_times=True).read(
            [month]
        )
        assert values(stored_df, "valid", "peak_wind_at", "peak_wind_time") == [
            (None, None, None),
            (None, at("2050-01-01"), None),
            (at("2023-01-01 12:00"), at("2023-01-01 11:50"), None),
            (at("2023-01-02"), None, 1435.0),
        ]


def test_quality_report_warns_above_20_percent_nulls_and_fails_empty_month(spark):
    rows = [
        report(f"S{index}", "2023-01-01" if index > 0 else None) for index in range(5)
    ]
    rows += [
        report(f"S{index}", "2023-02-01" if index > 1 else None, FEBRUARY)
        for index in range(5)
    ]
    quality_df = bronze.quality_report(
        make_df(spark, "bronze_observations", rows), [JANUARY, FEBRUARY, MARCH]
    )
    assert values(quality_df, "run_month", "row_count", "valid_warning", "status") == [
        (JANUARY, 5, False, "passed"),
        (FEBRUARY, 5, True, "warning"),
        (MARCH, 0, None, "failed"),
    ]


def test_rerun_with_valid_rows_clears_quarantine_partition(spark, tmp_path):
    invalid_df = make_df(
        spark, "raw_observations", [make_raw_report("M", "bad", tmpf="T")]
    )
    quarantined_df = raw_checks.quarantine_reports(invalid_df, str(tmp_path), [JANUARY])
    assert values(quarantined_df, "tmpf", "reason") == [("T", "no_station")]
    valid_df = make_df(
        spark, "raw_observations", [make_raw_report("A", "2023-01-01 00:00")]
    )
    assert (
        values(raw_checks.quarantine_reports(valid_df, str(tmp_path), [JANUARY])) == []
    )
