"""I/O for datasets partitioned by station, where cost is dominated by file count rather than row count.

On a local or mounted disk, Hadoop without its native library spawns a ``chmod`` process per file and directory,
and the driver then commits them serially. To avoid this, tasks write and commit the files directly.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.runtime import use_small_input_splits, job_settings, write_and_reload
from skyledger.sources.filesystem import RETIRED_DIR, FileSystem
from skyledger.tasks import folders as folder_tasks
from skyledger.tasks.files import resolve_arrow_path

READ_TASKS_PER_CORE = 4


def is_on_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local or mounted disk."""
    return FileSystem(spark, path).qualified(path).startswith("file:")


def write_partitioned_files(
    df: DataFrame,
    root: str,
    path: str,
    levels: Sequence[str],
    kind: folder_tasks.FileFormat,
    sort_columns: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with ``df``, partitioned by ``levels`` and sorted within files by ``sort_columns``.

    Existing data is archived under ``root``. Spark commits a manifest of temporary files, so only the output of each
    task's successful attempt is moved into place.
    """
    # Sorting is fastest when the leading key has high cardinality.
    sorted_df = df.sortWithinPartitions(*reversed(levels), *sort_columns)
    output_df = sorted_df.withColumns(
        {column: F.col(column).cast("string") for column in levels}
    )
    _write_and_commit(
        output_df,
        partial(folder_tasks.write_drafts, levels=levels, kind=kind),
        root,
        path,
    )


def split_into_partitions(
    spark: SparkSession,
    source_dirs: Sequence[str],
    schema: StructType,
    root: str,
    path: str,
    levels: Sequence[str],
    kind: folder_tasks.FileFormat,
) -> None:
    """Like :func:`write_partitioned_files`, but split the existing files in ``source_dirs``.

    The source must be partitioned by the first of ``levels``, with files sorted by the rest.
    Each task splits its assigned files, which avoids re-sorting rows or converting individual values.
    """
    file_schema = to_arrow_schema(
        StructType([field for field in schema if field.name != levels[0]])
    )
    split = partial(
        folder_tasks.split_files, levels=levels, kind=kind, schema=file_schema
    )
    with use_small_input_splits(spark):
        _write_and_commit(_list_file_paths(spark, source_dirs), split, root, path)


def coalesce_small_file_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files to the task count this library's jobs use, wherever it is later run.

    By default, Spark creates one task per 32 files, and each task adds startup and commit overhead.
    """
    spark = df.sparkSession
    with job_settings(spark):
        num_splits = df.select().rdd.getNumPartitions()
    return df.coalesce(
        max(num_splits, READ_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )


def copy_partitioned_files(
    spark: SparkSession, source_dirs: Sequence[str], depth: int, root: str, path: str
) -> None:
    """Like :func:`write_partitioned_files`, but copy existing files, keeping their last ``depth`` path segments."""
    fs = FileSystem(spark, path)
    fs.set_aside(path, f"{root}/{RETIRED_DIR}/{uuid.uuid4().hex}")
    if source_dirs:
        copy = partial(
            folder_tasks.copy_files,
            root=resolve_arrow_path(fs.qualified(path))[1],
            depth=depth,
        )
        _list_file_paths(spark, source_dirs).mapInArrow(
            copy, "path string"
        ).write.format("noop").mode("append").save()


def _list_file_paths(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(list(folders), recursiveFileLookup=True)
        .select("path")
    )


def _write_and_commit(df: DataFrame, write_fn: Callable, root: str, path: str) -> None:
    fs = FileSystem(df.sparkSession, path)
    run_id = uuid.uuid4().hex
    temp_uri = fs.qualified(f"{root}/_drafts_{run_id}")
    (arrow_fs, temp_dir), (_, output_dir) = resolve_arrow_path(
        temp_uri
    ), resolve_arrow_path(fs.qualified(path))
    temp_files_df = df.mapInArrow(
        partial(write_fn, drafts=temp_dir), "draft string, path string"
    )
    manifest_df = write_and_reload(temp_files_df, f"{temp_uri}/written")

    if fs.names(path):
        fs.set_aside(path, f"{root}/{RETIRED_DIR}/{run_id}")
    arrow_fs.create_dir(output_dir)
    committed_df = manifest_df.mapInArrow(
        partial(folder_tasks.place_drafts, root=output_dir), "path string"
    )
    committed_df.write.format("noop").mode("append").save()
    arrow_fs.delete_dir(temp_dir)
    arrow_fs.open_output_stream(f"{output_dir}/_SUCCESS").close()
