"""Tests for derived models and their data quality constraints."""

from datetime import date

import pytest

from skyledger.operators import constraints
from skyledger.plans import models
from skyledger.plans.declared_constraints import CONSTRAINTS, check_models
from skyledger.runtime import create_literal_df
from skyledger.sources.warehouse import Warehouse
from tests.builders import make_fact_row, make_df, values


def make_fact_df(spark, *rows: dict):
    return make_df(spark, "silver_observations", rows)


def test_summary_adds_celsius_dew_point_as_separate_column(spark):
    readings = {
        "air_temperature": 50.0,
        "dew_point_temperature": 50.0,
        "wind_speed": 1.005,
    }
    rows = [
        make_fact_row(str(angle), "A", "2023-01-01", wind_direction=angle, **readings)
        for angle in (350.0, 11.0)
    ]
    summary_df = models.summary_with_celsius_dew_point(make_fact_df(spark, *rows))
    columns = (
        "avg_air_temperature",
        "avg_dew_point",
        "avg_wind_speed",
        "avg_wind_direction",
        "max_gust",
    )
    assert values(summary_df, *columns) == [(10.0, 32.22, 1.01, 181.0, None)]
    assert values(summary_df, "avg_dew_point_c") == [(10.0,)]


def test_date_dimension_is_empty_when_fact_is_empty_or_ends_before_start_date(spark):
    assert values(models.date_dimension(make_fact_df(spark))) == []
    assert (
        values(
            models.date_dimension(
                make_fact_df(spark, make_fact_row("1", "A", "2022-12-30"))
            )
        )
        == []
    )


def test_date_dimension_assigns_week_zero_before_first_sunday(spark):
    dates_df = models.date_dimension(
        make_fact_df(spark, make_fact_row("1", "A", "2024-01-07")),
        start=date(2023, 12, 31),
    )
    assert [week for _, week in values(dates_df, "date_day", "week_of_year")] == [
        53,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
    ]


def test_views_reflect_fact_changes_immediately_and_tables_refresh_on_publish(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "published")
    warehouse.fact.append(make_fact_df(spark, make_fact_row("1", "A", "2023-01-01")))
    models.publish(warehouse)
    warehouse.fact.merge(
        make_fact_df(spark, make_fact_row("1", "B", "2023-02-01")), ["observation_id"]
    )
    assert values(spark.table("published.station_summary"), "station") == [("B",)]
    assert values(spark.table("published.dim_station"), "station") == [("A",)]
    assert values(models.publish(warehouse)["dim_station"], "station") == [("B",)]


def test_rejects_database_registered_to_another_warehouse(spark, tmp_path):
    Warehouse(spark, f"{tmp_path}/one place", "taken")
    Warehouse(spark, f"{tmp_path}/one place", "taken")
    with pytest.raises(ValueError, match="taken"):
        Warehouse(spark, f"{tmp_path}/other", "taken")


def test_each_constraint_type_counts_its_violations(spark):
    tables = {
        "child": create_literal_df(
            spark,
            [(value,) for value in (1, 1, 1, 2, 2, 3, 4, None, None)],
            "value int",
        ),
        "parent": create_literal_df(spark, [(2,), (2,), (9,), (None,)], "key int"),
    }
    rules = [
        constraints.not_null("child", "value"),
        constraints.unique("child", "value", constraints.ERROR),
        constraints.accepted_values("child", "value", [3]),
        constraints.relationship("child", "value", ("parent", "key")),
        constraints.holds("child", "value", "large", lambda value: value > 3),
        constraints.holds("child", "value", "positive", lambda value: value > 0),
    ]
    assert values(
        constraints.evaluate(rules, tables), "rule", "failures", "status"
    ) == [
        ("accepted_values", 3, "warn"),
        ("large", 6, "warn"),
        ("not_null", 2, "warn"),
        ("positive", 0, "pass"),
        ("relationships", 5, "warn"),
        ("unique", 2, "error"),
    ]


def test_constraints_are_unique_and_only_station_relationship_has_error_severity():
    assert (
        len({(check.model, check.column, check.rule) for check in CONSTRAINTS})
        == len(CONSTRAINTS)
        == 53
    )
    assert [check.parent for check in CONSTRAINTS if check.severity == "error"] == [
        ("dim_station", "station")
    ]


def test_constraint_error_is_raised_after_report_is_written(spark, tmp_path):
    fact_df = make_fact_df(
        spark,
        make_fact_row("1", "A", "2023-01-01"),
        make_fact_row("2", "NEW", "2023-01-01"),
    )
    stale_models = {
        "staging": fact_df,
        "fact": fact_df,
        **models.derived_models(fact_df.filter("station = 'A'")),
    }
    with pytest.raises(
        constraints.ConstraintError,
        match=r"relationships on fact.station \(1 failures\)",
    ):
        check_models(stale_models, Warehouse(spark, str(tmp_path)))
    assert spark.read.parquet(f"{tmp_path}/constraint_report").count() == 53
