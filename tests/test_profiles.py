"""Test the error bounds of approximate statistics and the stopping conditions of outlier clipping."""

import math

import pandas as pd
import pytest

from skyledger.audits import profiles
from skyledger.queries import raw, weather
from skyledger.schema import RAW_COLUMNS
from skyledger.sources.datasets import dataset_path
from tests.builders import make_df, report, values


@pytest.fixture(scope="module")
def bronze(medium_dir) -> pd.DataFrame:
    return pd.read_parquet(dataset_path(medium_dir, "bronze_observations"))


@pytest.mark.parametrize("folder", ["data_dir", "medium_dir"])
def test_distinct_estimates_are_within_five_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    raw_pdf = pd.read_parquet(dataset_path(folder, "raw_observations"))
    periods = {
        "all": raw_pdf,
        **{
            f"{month:%Y-%m}": month_pdf
            for month, month_pdf in raw_pdf.groupby("run_month")
        },
    }
    profile = raw.approx_distinct_profile(spark, folder).collect()
    assert len(profile) == len(periods) * len(RAW_COLUMNS)
    for period, column, non_missing_count, estimate in profile:
        non_missing_values = [
            value for value in periods[period][column] if value not in (None, "M")
        ]
        assert non_missing_count == len(non_missing_values)
        assert estimate == pytest.approx(len(set(non_missing_values)), rel=0.05)


def test_approx_frequent_weather_includes_frequent_codes_and_excludes_rare_codes(
    spark, medium_dir, bronze
):
    rows = weather.approx_frequent_weather(spark, medium_dir).collect()
    for month, codes in bronze.groupby("run_month").wxcodes:
        counts, total = codes.value_counts(), codes.count()
        estimates = {
            row.wxcodes: row.estimate
            for row in rows
            if (row.run_month, row.total) == (month, total)
        }
        assert (
            set(counts[counts >= total / 100].index)
            <= set(estimates)
            <= set(counts[counts >= total / 200].index)
        )
        assert all(
            abs(estimate - counts[code]) <= total / 200
            for code, estimate in estimates.items()
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, medium_dir, bronze
):
    readings_pdf = bronze.melt(
        "station", ["tmpf", "dwpf", "sknt", "mslp", "vsby"]
    ).dropna()
    groups = dict(list(readings_pdf.groupby(["station", "variable"]).value))
    estimates = weather.approx_measure_quantiles(spark, medium_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group = groups[row.station, row.measure]
        assert row.n == len(group)
        for name, probability in profiles.QUANTILES.items():
            min_rank = (group < row[name]).sum() + 1
            max_rank = (group <= row[name]).sum()
            tolerance = row.n / 100 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * row.n <= max_rank + tolerance


def test_clipping_drops_one_outlier_per_pass_up_to_max_passes_and_handles_non_finite_values(
    spark,
):
    series = {
        "peeled": [1.0] * 30 + [1e3, 1e6, 1e9],
        "single": [5.0],
        "unbounded": [1.0, math.inf, math.nan],
    }
    rows = [
        report(station, None, tmpf=value)
        for station, readings in series.items()
        for value in readings
    ]
    clipped_df = profiles.clipped_means(
        make_df(spark, "bronze_observations", rows), max_passes=2
    )
    assert values(clipped_df, "station", "kept", "dropped", "rounds") == [
        ("peeled", 31, 2, 2),
        ("single", 1, 0, 0),
        ("unbounded", 3, 0, 0),
    ]
