"""Test scoring and memory use when detecting runs of repeated sensor readings."""

import math
import re

import pytest

from skyledger.learning import sensor_faults
from tests.builders import make_df, report, values
from tests.plans import get_physical_plan


def test_runs_are_scored_with_one_sort_and_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(sensor_faults, "REPORTS_PER_TASK", 1)
    wind_speeds = [None, 5.0, 5.0, None, 5.0, 7.0, 0.0, 0.0, 3.0, 3.0, 3.0, 3.0]
    rows = [
        report("A", f"2023-01-01 {hour:02d}:00", sknt=speed)
        for hour, speed in enumerate(wind_speeds)
    ]
    bronze_df = make_df(spark, "bronze_observations", rows)
    fact_df = make_df(spark, "silver_observations", [])
    scored_df = sensor_faults.score_reports(bronze_df, fact_df)

    plan = get_physical_plan(scored_df)
    assert re.search(r"hashpartitioning\(station#\d+, 13\), REPARTITION_BY_NUM", plan)
    assert (
        len(
            re.findall(
                r"^\(\d+\) Sort$",
                plan[plan.index("REPARTITION_BY_NUM") :],
                re.MULTILINE,
            )
        )
        == 1
    )
    base_score = -math.log10(sensor_faults.USUAL_REPEAT_CHANCE)
    calm_score = -math.log10(sensor_faults.CALM_REPEAT_CHANCE)
    expected = [
        0,
        2 * base_score,
        2 * base_score,
        0,
        2 * base_score,
        0,
        calm_score,
        calm_score,
        *[3 * base_score] * 4,
    ]
    assert [
        score for _, score in values(scored_df, "observation_time", "stuck_score")
    ] == pytest.approx(expected)
