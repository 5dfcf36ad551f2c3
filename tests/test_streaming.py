"""Test that streams produce the same final table with out-of-order input, multiple batches and restarts."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.queries import streams_sql
from skyledger.queries.settings import AS_OF
from skyledger.sources.datasets import dataset_path, read_dataset, stream_dataset
from skyledger.sources.filesystem import FileSystem
from skyledger.streaming import layers, monitors
from skyledger.streaming.folders import start_folder_stream
from skyledger.streaming.jobs import StreamJob, snapshot_to_table
from tests.builders import at, make_raw_report, report, make_arrow_table, values
from tests.comparing import assert_same_table, run_sql
from tests.stopping import stop_at

RAW = "raw_observations"
BRONZE = "bronze_observations"


def write_input_batch(folder: Path, dataset: str, batch_id: int, table) -> None:
    path = Path(dataset_path(str(folder), dataset))
    path.mkdir(exist_ok=True)
    pq.write_table(table, path / f"{batch_id}.parquet")


@pytest.fixture
def check(spark, data_dir, tmp_path) -> Callable:
    """Return a helper that streams a dataset in two random batches, restarts between them, and compares with SQL."""

    def assert_stream_matches_sql(
        dataset: str, sql: str, start_stream: Callable[[DataFrame, str], StreamJob]
    ) -> None:
        table = pq.read_table(dataset_path(data_dir, dataset))
        shuffled_indices = random.Random(5).sample(
            range(table.num_rows), table.num_rows
        )
        for batch_id in (0, 1):
            write_input_batch(
                tmp_path, dataset, batch_id, table.take(shuffled_indices[batch_id::2])
            )
            result_df = start_stream(
                stream_dataset(spark, str(tmp_path), dataset), f"{tmp_path}/out"
            ).drain()
        expected = run_sql(sql, data_dir)
        assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)

    return assert_stream_matches_sql


@pytest.fixture
def fact(spark, data_dir) -> DataFrame:
    return read_dataset(spark, data_dir, "silver_observations")


def test_landing_ingest_matches_sql(check):
    check("landing_files", streams_sql.STREAM_LANDING_INGEST, layers.ingest_files)


def test_cleaning_matches_sql(check):
    sql = streams_sql.STREAM_RAW_TO_BRONZE
    check(
        RAW, sql, lambda raw_df, out_dir: layers.clean_to_bronze(raw_df, out_dir, AS_OF)
    )


def test_cleaning_deduplicates_on_raw_values_and_is_idempotent_on_replay(
    spark, tmp_path
):
    def run_stream() -> DataFrame:
        raw_df = stream_dataset(spark, str(tmp_path), RAW)
        return layers.clean_to_bronze(raw_df, f"{tmp_path}/out", AS_OF).drain()

    first_batch = [
        make_raw_report("", "2023-01-01 00:00"),
        make_raw_report("A", "2050-01-01 00:00"),
    ]
    write_input_batch(tmp_path, RAW, 0, make_arrow_table(RAW, first_batch))
    run_stream()
    duplicates_after_cleaning = [
        make_raw_report("M", "2023-01-01 00:00"),
        make_raw_report("A", "2051-01-01 00:00"),
    ]
    write_input_batch(
        tmp_path, RAW, 1, make_arrow_table(RAW, first_batch + duplicates_after_cleaning)
    )
    with stop_at(FileSystem, "move", "_published"):
        run_stream()
    assert (
        values(run_stream(), "station", "valid")
        == [(None, at("2023-01-01"))] * 2 + [("A", None)] * 2
    )


def test_imputation_matches_sql(check, fact):
    check(
        BRONZE,
        streams_sql.FILLED_REPORTS,
        lambda bronze_df, out_dir: layers.fill_to_fact(bronze_df, fact, out_dir),
    )


def test_revision_upsert_matches_sql(check, fact):
    sql = streams_sql.STREAM_REVISION_UPSERT
    check(
        "observation_revisions",
        sql,
        lambda df, out_dir: layers.merge_revisions(df, fact, out_dir),
    )


def test_feed_health_matches_sql(check):
    check("feed_responses", streams_sql.STREAM_FEED_HEALTH, monitors.watch_feed)


def test_latest_conditions_match_sql(check):
    check(BRONZE, streams_sql.STREAM_LATEST_CONDITIONS, monitors.track_conditions)


def test_station_means_match_sql(check, fact):
    check(
        BRONZE,
        streams_sql.STREAM_STATION_MEANS,
        lambda df, out_dir: monitors.track_means(df, fact, out_dir),
    )


def test_low_visibility_episodes_match_sql(check):
    check(
        BRONZE,
        streams_sql.STREAM_LOW_VISIBILITY_EPISODES,
        monitors.track_low_visibility,
    )


def test_late_report_merges_episodes_across_month_boundary(spark, tmp_path):
    for batch_id, times in enumerate(
        [("2023-01-31 23:00", "2023-02-01 02:00"), ("2023-02-01 00:30",)]
    ):
        write_input_batch(
            tmp_path,
            BRONZE,
            batch_id,
            make_arrow_table(BRONZE, [report("A", time, vsby=1.0) for time in times]),
        )
        job = monitors.track_low_visibility(
            stream_dataset(spark, str(tmp_path), BRONZE), f"{tmp_path}/out"
        )
        episodes = values(job.drain(), "episode_start", "episode_end", "reports")
    assert episodes == [(at("2023-01-31 23:00"), at("2023-02-01 02:00"), 3)]


def test_batch_replayed_after_failure_is_counted_exactly_once(spark, tmp_path):
    def run_stream() -> DataFrame:
        return monitors.track_hourly_weather(
            stream_dataset(spark, str(tmp_path), BRONZE), f"{tmp_path}/out"
        ).drain()

    first_batch = [
        report("A", "2023-01-01 05:10", tmpf=10.0),
        report("A", "2023-01-02 05:10", gust=3.0),
    ]
    write_input_batch(tmp_path, BRONZE, 0, make_arrow_table(BRONZE, first_batch))
    run_stream()
    write_input_batch(
        tmp_path,
        BRONZE,
        1,
        make_arrow_table(BRONZE, [report("A", "2023-01-01 05:59", tmpf=40.0)] * 2),
    )
    with stop_at(FileSystem, "move", "_published"):
        run_stream()
    assert values(run_stream(), "hour_start", "reports", "avg_tmpf", "max_gust") == [
        (at("2023-01-01 05:00"), 3, 30.0, None),
        (at("2023-01-02 05:00"), 1, None, 3.0),
    ]
    assert [path.name for path in (tmp_path / "out/table/_applied").glob("batch*")] == [
        "batch@1"
    ]


def test_failed_snapshot_write_leaves_previous_snapshot_readable(spark, tmp_path):
    def run_stream(
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        counts_df = (
            stream_dataset(spark, str(tmp_path), BRONZE).groupBy("station").count()
        )
        return snapshot_to_table(counts_df, f"{tmp_path}/out", None, transform).drain()

    write_input_batch(
        tmp_path, BRONZE, 0, make_arrow_table(BRONZE, [report("A", None)])
    )
    run_stream()
    write_input_batch(
        tmp_path, BRONZE, 1, make_arrow_table(BRONZE, [report("A", None)])
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        run_stream(
            lambda df: df.withColumn(
                "count", F.raise_error("stopped on purpose").cast("long")
            )
        )
    assert values(spark.read.parquet(f"{tmp_path}/out/table")) == [("A", 1)]
    assert values(run_stream()) == [("A", 2)]


def test_backlog_is_processed_in_bounded_batches_with_configured_partitions(
    spark, tmp_path
):
    for batch_id in range(3):
        write_input_batch(
            tmp_path,
            BRONZE,
            batch_id,
            make_arrow_table(BRONZE, [report("A", f"2023-01-0{batch_id + 1}")]),
        )
    paths = dataset_path(str(tmp_path), BRONZE), f"{tmp_path}/out"
    job = start_folder_stream(spark, "conditions", *paths, batch_bytes=1, partitions=3)
    assert values(job.drain(), "valid", "reports") == [(at("2023-01-03"), 3)]
    batches = job.query.recentProgress
    assert [
        (batch.numInputRows, batch.stateOperators[0].numShufflePartitions)
        for batch in batches
    ] == [(1, 3)] * 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
