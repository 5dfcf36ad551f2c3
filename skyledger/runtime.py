"""Spark session setup, shared scratch storage and job execution helpers."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8

# Defaults for the library's own writes and file listings on any session. None of these affects results.
JOB_DEFAULTS = {
    # The default timestamp encoding has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods above this size, and casting all feed columns at once would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Monthly station files are small. With the default open cost, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_DEFAULTS = {
    **JOB_DEFAULTS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Monthly loads repeat a few wide plans; these settings reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Write options that disable Hadoop's checksum sidecar files on local or mounted disks. For a small file, the
# checksum costs nearly as much as the file itself. Other file systems ignore these options.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Number of active job_settings contexts that use each (session, config key) pair.
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_SETTINGS_LOCK = threading.Lock()

# The folder of the innermost active scratch_scope.
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    app_name: str = "skyledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Results are the same on any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Check whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count. Passing it to ``repartition`` prevents AQE coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count if explicitly set, otherwise the default parallelism (one task per core)."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )


def build_iterative_session(spark: SparkSession) -> SparkSession:
    """Create a separate session for iterative algorithms that runs each small step as a single job."""
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_SETTING, str(get_parallelism(spark)))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = (
        _SCRATCH_SCOPE.get()
        or spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}_{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store intermediate results in a new folder that is deleted on exit. Do not evaluate lazy results afterwards."""
    folder = scratch_folder(spark, "scope")
    token = _SCRATCH_SCOPE.set(folder)
    try:
        yield
    finally:
        _SCRATCH_SCOPE.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` with ``rows`` and read it back."""
    with job_settings(rows.sparkSession):
        rows.write.mode("overwrite").options(**NO_CHECKSUM_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared scratch storage, which truncates lineage and survives executor loss."""
    return write_and_reload(rows, scratch_folder(rows.sparkSession, "step"))


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count_if(F.expr(condition)).alias("rows"))
    )
    return materialized, observation.get["rows"]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently. Wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


@contextmanager
def job_settings(
    spark: SparkSession, extra: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply :data:`JOB_DEFAULTS` and ``extra``, skipping keys explicitly set on the session.

    Contexts may overlap across threads. The last one to exit restores the original configuration.
    """
    # Cap listing parallelism, or Spark would launch one task per station folder.
    listing_settings = {
        LISTING_PARALLELISM_SETTING: str(2 * spark.sparkContext.defaultParallelism)
    }
    settings = {**JOB_DEFAULTS, **listing_settings, **(extra or {})}
    with _SETTINGS_LOCK:
        applied_keys = [
            key
            for key in settings
            if _SETTING_REF_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            _SETTING_REF_COUNTS[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in applied_keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, overriding any values already set on the session."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_input_splits(spark: SparkSession) -> AbstractContextManager:
    """Return :func:`job_settings` for reading one month of several. One split per core would leave most cores idle."""
    return job_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": str(
                3 * spark.sparkContext.defaultParallelism
            )
        },
    )


def use_small_shuffle_partitions(spark: SparkSession) -> AbstractContextManager:
    """Return :func:`job_settings` for deduplicating reports, which needs many times their shuffle size in memory."""
    initial_partitions = max(
        get_shuffle_partitions(spark), 16 * spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            initial_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return job_settings(spark, settings)
