"""Tests for model accuracy on held-out data, data leakage and robustness."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.learning.climate_types import PROFILE_COLUMNS, cluster_stations
from skyledger.learning.forecast import learn_forecast
from skyledger.learning.pressure import learn_pressure
from skyledger.learning.sensor_faults import score_reports
from skyledger.learning.visibility import learn_low_visibility
from skyledger.operators.keys import with_fact_names
from skyledger.queries import learned
from skyledger.sources.datasets import dataset_path, read_dataset
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MAY,
    at,
    make_fact_row,
    make_df,
    report,
    values,
)


@pytest.fixture
def bronze(spark, medium_dir):
    return read_dataset(spark, medium_dir, "bronze_observations")


def add_anomalous_station(spark, bronze):
    anomalies = {"alti": math.inf, "tmpf": 1e300, "relh": math.nan, "lon": math.nan}
    rows = [
        report("NEW", "2023-05-05", MAY, **anomalies),
        report("NEW", "2023-05-06", MAY, alti=30.0),
    ]
    return bronze.union(make_df(spark, "bronze_observations", rows))


def test_pressure_model_halves_baseline_rmse_without_target_leakage(
    spark, medium_dir, bronze
):
    bronze = add_anomalous_station(spark, bronze)
    predictions_df, metrics = learn_pressure(bronze)
    results = predictions_df.toArrow().to_pandas()
    reports = pd.read_parquet(dataset_path(medium_dir, "bronze_observations"))
    training = reports[reports.run_month < MAY].dropna(
        subset=["station", "valid", "alti"]
    )
    baseline = results.station.map(training.groupby("station").mslp.mean()).fillna(
        training.mslp.mean()
    )

    assert np.isfinite(results.predicted_mslp).all()
    assert metrics["model_rmse"] == pytest.approx(
        ((results.mslp - results.predicted_mslp) ** 2).mean() ** 0.5
    )
    assert metrics["baseline_rmse"] == pytest.approx(
        ((results.mslp - baseline) ** 2).mean() ** 0.5
    )
    assert metrics["model_rmse"] < 0.5 * metrics["baseline_rmse"]

    masked_df = learn_pressure(
        bronze.withColumn("mslp", F.when(F.col("run_month") < MAY, F.col("mslp")))
    ).predictions
    assert [value for (value,) in values(masked_df, "predicted_mslp")] == pytest.approx(
        sorted(results.predicted_mslp)
    )


def test_forecast_beats_persistence_baseline_without_lookahead(spark, bronze):
    bronze = add_anomalous_station(spark, bronze)
    predictions_df, metrics = learn_forecast(bronze)
    results = (
        predictions_df.toArrow().to_pandas().sort_values(["station", "hour_start"])
    )
    assert np.isfinite(results.forecast).all()
    assert metrics["model_mae"] == pytest.approx(
        (results.actual - results.forecast).abs().mean()
    )
    assert metrics["model_mae"] < 0.8 * (results.actual - results.tmpf).abs().mean()

    shifted = results.assign(hour_start=results.hour_start - timedelta(hours=3))
    joined = results.merge(
        shifted, "left", ["station", "hour_start"], suffixes=("", "_later")
    )
    assert joined.actual.equals(joined.tmpf_later)

    truncated_df = learn_forecast(
        bronze.where(F.col("valid") < at("2023-05-15"))
    ).predictions
    forecasts = [
        row[-1] for row in values(truncated_df, "station", "hour_start", "forecast")
    ]
    assert forecasts == pytest.approx(
        list(results.forecast[results.hour_start < at("2023-05-15")])
    )


def test_low_visibility_model_has_high_auc_without_weather_codes(spark, bronze):
    predictions_df, metrics = learn_low_visibility(
        add_anomalous_station(spark, bronze).drop("wxcodes")
    )
    results = predictions_df.toArrow().to_pandas()
    assert results.probability.between(0, 1).all()
    positives, negatives = (
        results.probability[results.is_low == label].to_numpy()
        for label in (True, False)
    )
    assert metrics["area_under_roc"] == pytest.approx(
        (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    )
    assert metrics["area_under_roc"] > 0.9


def test_models_return_fallback_predictions_without_training_data(spark):
    row = report("A", "2023-01-02", tmpf=7.0, alti=30.0, mslp=1.0, vsby=1.0)
    bronze = make_df(spark, "bronze_observations", [row])
    assert values(learn_pressure(bronze).predictions, "predicted_mslp") == [(None,)]
    assert values(learn_forecast(bronze).predictions, "forecast") == [(7.0,)]
    assert values(learn_low_visibility(bronze).predictions, "probability") == [(0.5,)]


def test_models_predict_with_single_training_example(spark):
    run_months = {
        "2023-01-02 00:00": JANUARY,
        "2023-01-02 03:00": JANUARY,
        "2023-02-02 00:00": FEBRUARY,
    }
    rows = [
        report("A", time, month, tmpf=7.0, vsby=9.0)
        for time, month in run_months.items()
    ]
    bronze = make_df(spark, "bronze_observations", rows)
    assert values(learn_forecast(bronze).predictions, "forecast") == [(7.0,)]
    assert values(learn_low_visibility(bronze).predictions, "probability") == [(0.0,)]


def test_climate_clusters_are_compact_and_independent_of_partitioning(
    spark, medium_dir
):
    clusters_df = learned.station_climate_clusters(spark, medium_dir)
    stations = clusters_df.toArrow().to_pandas()
    profiles = stations[list(PROFILE_COLUMNS)]
    standardized = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = standardized.groupby(stations.cluster).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == stations.cluster).mean() >= 0.95
    assert (
        squared_distances[stations.index, stations.cluster].sum()
        <= 0.6 * (standardized.to_numpy() ** 2).sum()
    )
    reclustered_df = cluster_stations(
        read_dataset(spark, medium_dir, "silver_observations").repartition(5)
    )
    assert values(reclustered_df, "station", "cluster") == values(
        clusters_df, "station", "cluster"
    )


def test_clustering_groups_identical_profiles_and_handles_infinity(spark):
    means = {"dew_point_temperature": 1.0, "wind_speed": 1.0, "visibility": 1.0}
    temperatures = {"A": 5.0, "B": 5.0, "C": math.inf}
    rows = [
        make_fact_row(name, name, "2023-01-01", air_temperature=value, **means)
        for name, value in temperatures.items()
    ]
    clusters_df = cluster_stations(
        make_df(spark, "silver_observations", rows), min_reports=1
    )
    assert values(clusters_df, "cluster") == [(0,)] * 3


def humidity(tmpf: float, dwpf: float) -> float:
    vapor, saturation = (
        math.exp(17.625 * (value - 32) / (value + 405.47)) for value in (dwpf, tmpf)
    )
    return round(100 * vapor / saturation, 2)


def make_healthy_reports(station: str, start: str, temp_offset: float) -> list[dict]:
    """Generate ten days of synthetic hourly reports with consistent sensor readings."""
    rng, rows = random.Random(station + start), []
    for hour in range(240):
        tmpf = round(
            40 + temp_offset + 10 * math.sin(hour * math.tau / 24) + rng.gauss(0, 1.5)
        )
        dwpf = tmpf - rng.randrange(2, 15)
        alti = round(rng.gauss(30, 0.1), 2)
        readings = {
            "tmpf": tmpf,
            "dwpf": dwpf,
            "relh": humidity(tmpf, dwpf),
            "sknt": rng.randrange(15),
        }
        pressure = {"alti": alti, "mslp": round(alti * 33.8639 + (59 - tmpf) / 20, 1)}
        rows.append(
            report(
                station,
                (at(start) + timedelta(hours=hour)).isoformat(),
                **readings,
                **pressure
            )
        )
    return rows


def test_detects_injected_sensor_faults_without_flagging_seasonal_warming_or_gales(
    spark,
):
    stations = (
        "FINE",
        "GALE",
        "CALM",
        "STUCK",
        "VANE",
        "BAROMETER",
        "SPIKE",
        "GUST",
        "DRIFT",
        "WARMING",
        "COOLING",
        "BOTH",
    )
    history = [
        row
        for station in stations
        for row in make_healthy_reports(station, "2023-01-01", 0)
    ]
    for row in history[::9]:
        row["tmpf"] = 40.0
    new_reports = {
        station: make_healthy_reports(station, "2023-05-01", 30)
        for station in (*stations, "NEW")
    }
    for row in new_reports["STUCK"][100:124]:
        row["tmpf"] = 55.5
    new_reports["SPIKE"][50]["tmpf"] += 60
    new_reports["GUST"][50]["sknt"] = 70
    for hour in range(240):
        new_reports["VANE"][hour]["sknt"] = 7
        new_reports["BAROMETER"][hour] |= {"alti": 30.01, "mslp": 1016.0}
        new_reports["DRIFT"][hour]["mslp"] += 2.5 * hour / 240
        new_reports["BOTH"][hour]["dwpf"] += hour / 6
        for station, sign in (("WARMING", 1), ("COOLING", -1), ("BOTH", 1)):
            row = new_reports[station][hour]
            row["tmpf"] += sign * hour / 6
            row["relh"] = min(100.0, humidity(row["tmpf"], row["dwpf"]))
        if 100 <= hour < 112:
            new_reports["GALE"][hour]["sknt"] = 40 + hour % 6
        if 100 <= hour < 124:
            new_reports["CALM"][hour]["sknt"] = 0

    bronze = make_df(
        spark,
        "bronze_observations",
        [row for rows in new_reports.values() for row in rows],
    )
    scored_df = score_reports(
        bronze, with_fact_names(make_df(spark, "bronze_observations", history))
    )
    counts = {
        tuple(row[:3]): row[3]
        for row in scored_df.groupBy("station", "fault", "sensor").count().collect()
    }
    assert sum(counts.values()) == 240 * len(new_reports)
    faults = {key: count for key, count in counts.items() if key[1]}
    assert faults.pop(("DRIFT", "drifting", "pressure")) > 60
    assert all(
        faults.pop((station, "drifting", "temperature")) > 60
        for station in ("WARMING", "COOLING", "BOTH")
    )
    # The COOLING station's temperature occasionally drops below the dew point before its drift is detected.
    assert faults.pop(("COOLING", "inconsistent", "temperature"), 0) < 5
    assert faults == {
        ("STUCK", "stuck", "temperature"): 24,
        ("VANE", "stuck", "wind"): 240,
        ("BAROMETER", "stuck", "pressure"): 240,
        ("SPIKE", "inconsistent", "humidity"): 1,
        ("GUST", "inconsistent", "wind"): 1,
    }
