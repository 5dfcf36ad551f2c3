"""Test that each deterministic query matches its reference SQL in DuckDB."""

import importlib
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from skyledger.queries import (
    bronze,
    bronze_sql,
    ingest,
    ingest_sql,
    loads,
    loads_sql,
    models,
    streams,
    streams_sql,
)
from tests.comparing import assert_matches_sql, assert_same_table, run_sql

AREAS = (
    "ingest",
    "raw",
    "bronze",
    "loads",
    "models",
    "quality",
    "audits",
    "stations",
    "weather",
    "streams",
)


def queries_with_sql() -> list:
    """Return test cases pairing each query with the same-named constant in its companion SQL module."""
    cases = []
    for area in AREAS:
        statements = vars(importlib.import_module(f"skyledger.queries.{area}_sql"))
        for name, query in vars(
            importlib.import_module(f"skyledger.queries.{area}")
        ).items():
            if callable(query) and name.upper() in statements:
                cases.append(pytest.param(query, statements[name.upper()], id=name))
    return cases


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[Callable, Future]:
    """Return a future per selected query. Queries run concurrently because a single query leaves most cores idle."""
    cases = (
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    )
    queries = [case.callspec.params["query"] for case in cases]

    def run_query(query: Callable):
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        return {
            query: pool.submit(inheritable_thread_target(spark)(run_query), query)
            for query in queries
        }


@pytest.mark.parametrize(("query", "sql"), queries_with_sql())
def test_query_matches_its_sql(results, data_dir, query, sql):
    assert_same_table(results[query].result(), run_sql(sql, data_dir))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            bronze.raw_to_bronze, bronze_sql.RAW_TO_BRONZE, id="raw_to_bronze"
        ),
        pytest.param(
            ingest.csv_chunk_export, ingest_sql.CSV_CHUNK_EXPORT, id="csv_chunk_export"
        ),
        pytest.param(
            loads.silver_lookback_merge,
            loads_sql.SILVER_LOOKBACK_MERGE,
            id="silver_lookback_merge",
        ),
    ],
)
def test_query_matches_sql_with_hot_keys_split_and_broadcast_disabled(
    spark, data_dir, tiny_limits, query, sql
):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_clustered_fact_writes_one_file_per_small_station_month(spark, data_dir):
    layout_df = loads.clustered_fact_layout(spark, data_dir)
    assert_matches_sql(layout_df.drop("files"), loads_sql.STATION_MONTH_SPANS, data_dir)
    assert {row.files for row in layout_df.collect()} == {1}


def test_streamed_fact_contains_imputed_rows_with_unique_ids(spark, data_dir):
    fact_df = streams.stream_silver_fill(spark, data_dir)
    assert_matches_sql(
        fact_df.drop("observation_id"), streams_sql.FILLED_REPORTS, data_dir
    )
    assert (
        fact_df.select("observation_id").dropna().distinct().count() == fact_df.count()
    )


@pytest.mark.parametrize(
    "query",
    [
        models.sky_coverage_counts,
        models.weather_code_counts,
        models.wind_direction_counts,
    ],
)
def test_frequencies_are_sorted_by_station_then_count_descending(
    spark, data_dir, query
):
    sort_keys = [(row.station, -row.cnt) for row in query(spark, data_dir).collect()]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("query", [models.dim_station, models.dim_weather_code])
def test_dimensions_are_sorted_by_key(spark, data_dir, query):
    keys = [row[0] for row in query(spark, data_dir).collect()]
    assert keys == sorted(keys)
