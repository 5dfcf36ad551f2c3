"""Utilities for running this package's Arrow and NumPy code on Spark's Python workers in size-bounded batches."""

import io
import zipfile
from collections.abc import Iterator
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import SparkSession

from skyledger.runtime import scratch_folder
from skyledger.sources.filesystem import FileSystem

PACKAGE_DIR = Path(__file__).parents[1]
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 1024 * 1024

_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext, and limit the Arrow batch size unless already configured.

    If the package was imported from an archive, it is assumed to have been submitted with the job.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))
    if spark.sparkContext in _PREPARED_CONTEXTS or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(PACKAGE_DIR.parent))
    # Executors that start later also fetch the archive, so it must be stored outside any scratch scope.
    path = f"{Context().run(scratch_folder, spark, 'library')}.zip"
    fs = FileSystem(spark, path)
    fs.create(path, buffer.getvalue())
    spark.sparkContext.addPyFile(fs.qualified(path))
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, and they would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_by_bytes(
    values: pa.Array, max_bytes: int, overhead: int = 0
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``, including ``overhead`` bytes per value.

    A value that exceeds the limit gets its own slice.
    """
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + overhead
    )
    start = 0
    while start < len(end_offsets):
        max_offset = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their zero-based offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
