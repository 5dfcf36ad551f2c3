"""Test physical plan properties that affect query scalability."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.operators.cleaning import clean_by_station
from skyledger.operators.constraints import evaluate
from skyledger.operators.keys import to_staging
from skyledger.plans import extract
from skyledger.plans.declared_constraints import CONSTRAINTS
from skyledger.plans.loads import filter_after_watermark
from skyledger.plans.models import derived_models, build_key_only_fact
from skyledger.queries import ingest, models, quality, raw, stations, weather
from skyledger.sources.csv_files import parse_documents
from skyledger.sources.datasets import read_dataset
from skyledger.tasks.parquet import read_text_columns
from tests.builders import at, make_df, make_parquet_bytes
from tests.plans import get_physical_plan
from tests.stopping import calls_of


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        stations.nearest_stations,
        stations.neighbour_fill,
        stations.temperature_interpolation,
        weather.daily_station_weather,
        quality.late_row_audit,
        ingest.fetch_manifest,
    ],
)
def test_query_avoids_cross_joins_and_python_udfs(spark, data_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Pandas",
        get_physical_plan(query(spark, data_dir)),
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = get_physical_plan(models.wind_direction_counts(spark, data_dir))
    assert "ReadSchema: struct<station:string,wind_direction:double>" in plan
    assert "PushedFilters: [IsNotNull(wind_direction)]" in plan


def test_staging_pushes_down_watermark_filter_and_shuffles_once(spark, data_dir):
    bronze_df = read_dataset(spark, data_dir, "bronze_observations")
    plan = get_physical_plan(
        to_staging(
            filter_after_watermark(bronze_df, "valid", at("2023-04-01")), clustered=True
        )
    )
    assert "GreaterThan(valid," in plan
    assert count_shuffles(plan) == 1


def test_cleaning_deduplicates_and_partitions_by_station_in_one_shuffle(
    spark, data_dir
):
    plan = get_physical_plan(
        clean_by_station(read_dataset(spark, data_dir, "raw_observations"))
    )
    assert count_shuffles(plan) == 1
    assert "metar" not in plan


def test_csv_documents_are_split_once_and_not_shuffled(spark, data_dir):
    plan = get_physical_plan(
        parse_documents(read_dataset(spark, data_dir, "landing_files"), ["path"])
    )
    assert plan.count("split(replace(content") == 1
    assert count_shuffles(plan) == 0


def test_response_bodies_are_shuffled_once_and_not_revalidated(spark, data_dir):
    feed, months = ingest.recorded_feed(spark, data_dir)
    attempts_df = feed.attempts(extract.planned_requests(feed, months))
    plan = get_physical_plan(
        extract.parse_latest_responses(
            attempts_df, extract.validate_attempts(attempts_df)
        )
    )
    assert count_shuffles(plan) == 1
    assert "doctype" not in plan


def test_constraints_scan_fact_twice_after_key_only_fact_is_built(spark, data_dir):
    fact_df = read_dataset(spark, data_dir, "silver_observations")
    tables = {
        "staging": make_df(spark, "silver_observations", []),
        "fact": fact_df,
        **derived_models(build_key_only_fact(fact_df)),
    }
    read_schemas = re.findall(
        r"Location: (?!.*step_).*\n(?:.+\n)*?ReadSchema: (.*)",
        get_physical_plan(evaluate(CONSTRAINTS, tables)),
    )
    assert len(read_schemas) == 2 and "struct<observation_id:string>" in read_schemas


def test_fixed_schema_scan_decodes_each_file_once_and_reads_only_feed_columns(
    spark, data_dir
):
    with calls_of(type(spark.range(0)), "mapInArrow") as arrow_calls:
        scanned_df = raw.raw_fixed_schema_scan(spark, data_dir)
    assert len(arrow_calls) == 1 and "Arrow" not in get_physical_plan(scanned_df)
    with calls_of(pq.ParquetFile, "read") as read_calls:
        read_text_columns(
            pa.py_buffer(make_parquet_bytes(station=["A"], metar=["long"])),
            ["station", "valid"],
        )
    assert read_calls == [(["station"],)]
