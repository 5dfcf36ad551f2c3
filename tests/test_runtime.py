"""Test scratch storage and Spark session settings."""

from types import SimpleNamespace

import pytest

from skyledger.runtime import (
    LISTING_PARALLELISM_SETTING,
    run_concurrently,
    job_settings,
    materialize,
    materialize_and_count,
    scratch_folder,
    scratch_scope,
)
from skyledger.sources.filesystem import FileSystem


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    materialized_df, match_count = materialize_and_count(spark.range(10), "id > 6")
    assert match_count == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_job_settings_restores_config_on_exit(spark):
    with job_settings(spark):
        with job_settings(spark):
            assert spark.conf.get(LISTING_PARALLELISM_SETTING, None)
        assert spark.conf.get(LISTING_PARALLELISM_SETTING, None)
    assert spark.conf.get(LISTING_PARALLELISM_SETTING, None) is None


def test_job_settings_does_not_override_explicit_session_config(spark):
    with job_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_run_concurrently_raises_after_other_steps_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, lambda: finished.append(True)])
    assert finished


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    [outer_file] = materialize(spark.range(1).coalesce(1)).inputFiles()
    with scratch_scope(spark):
        [[inner_file]] = run_concurrently(
            spark, [lambda: materialize(spark.range(1).coalesce(1)).inputFiles()]
        )
    fs = FileSystem(spark, outer_file)
    assert fs.exists(outer_file) and not fs.exists(inner_file)
