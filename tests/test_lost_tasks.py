"""Tests that rows are written exactly once when a task fails midway and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skyledger.operators.keys import to_staging
from skyledger.sources.datasets import read_dataset
from skyledger.sources.file_trees import write_binary_files
from skyledger.sources.warehouse import Warehouse
from tests.builders import list_data_files, values
from tests.comparing import assert_same_rows


@pytest.fixture
def dying_once(tmp_path):
    """Yield a DataFrame transform that fails each task's first attempt after its rows have been emitted."""
    failure_marker = tmp_path / "died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise RuntimeError("made-up loss of an executor")

    def with_task_failure(df: DataFrame) -> DataFrame:
        return df.mapInArrow(fail_first_attempt, df.schema)

    yield with_task_failure
    assert failure_marker.exists()


def test_task_retry_merges_hot_key_rows_exactly_once(
    spark, data_dir, tmp_path, tiny_limits, dying_once
):
    bronze = read_dataset(spark, data_dir, "bronze_observations")
    skewed_df = bronze.withColumn("valid", bronze.run_month.cast("timestamp"))
    staged_df = to_staging(skewed_df, clustered=True)
    table = Warehouse(spark, f"{tmp_path}/warehouse").staging
    table.merge(dying_once(staged_df), ["observation_id"], shuffle=False)
    assert_same_rows(table.read(), staged_df)
    assert table.read().select("observation_id").distinct().count() == bronze.count()


def test_task_retry_writes_complete_binary_files(spark, data_dir, tmp_path, dying_once):
    files_df = read_dataset(spark, data_dir, "raw_files").filter(
        "path LIKE '%chunk0.parquet'"
    )
    write_binary_files(dying_once(files_df), f"{tmp_path}/files")
    written_files = {
        name: (tmp_path / "files" / name).read_bytes()
        for name in list_data_files(tmp_path / "files")
    }
    assert written_files == dict(values(files_df, "path", "content"))
