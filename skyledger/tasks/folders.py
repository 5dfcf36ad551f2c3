"""Task-side writers for output with a very large number of small partition directories."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs

# Match Spark's partition directory naming so that partition discovery recovers the original values.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class FileFormat(NamedTuple):
    """An output file format. A task buffers one block of rows at a time, and ``write`` receives one file's blocks."""

    suffix: str
    write: Callable[[Iterator[pa.Table], pa.NativeFile], None]
    rows_per_block: int
    blocks_per_file: int = 1


def write_parquet(blocks: Iterator[pa.Table], stream: pa.NativeFile) -> None:
    """Write each block as a row group."""
    first_block = next(blocks)
    with pq.ParquetWriter(
        stream, first_block.schema, compression="snappy", store_schema=False
    ) as writer:
        writer.write_table(first_block)
        for block in blocks:
            writer.write_table(block)


def write_lines(blocks: Iterator[pa.Table], stream: pa.NativeFile, header: str) -> None:
    """Write ``header`` and then each row's ``line``."""
    stream.write(f"{header}\n".encode())
    for block in blocks:
        stream.write(
            b"\n".join([*block["line"].cast(pa.large_binary()).to_numpy(), b""])
        )


def write_drafts(
    batches: Iterator[pa.RecordBatch],
    drafts: str,
    levels: Sequence[str],
    kind: FileFormat,
) -> Iterator[pa.RecordBatch]:
    """Write rows to temporary files, and yield each temporary path (``draft``) with its destination ``path``.

    Rows must be sorted by the string partition columns in ``levels``. Each task attempt writes to its own
    directory under ``drafts``, so files from failed attempts are never committed.
    """
    filesystem = fs.LocalFileSystem()
    attempt_id = uuid.uuid4().hex
    manifest = []
    filesystem.create_dir(f"{drafts}/{attempt_id}")
    for partition_dir, slices in groupby(
        _split_by_partition(batches, levels), itemgetter(0)
    ):
        indexed_blocks = enumerate(
            _iter_blocks(map(itemgetter(1), slices), kind.rows_per_block)
        )
        for _, file_blocks in groupby(
            indexed_blocks,
            lambda indexed_block: indexed_block[0] // kind.blocks_per_file,
        ):
            file_name = f"part-{attempt_id}-{len(manifest):06d}{kind.suffix}"
            temp_path = f"{drafts}/{attempt_id}/{len(manifest)}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=64 * 1024
            ) as stream:
                kind.write(map(itemgetter(1), file_blocks), stream)
            manifest.append(
                {"draft": temp_path, "path": f"{partition_dir}/{file_name}"}
            )
    if manifest:
        yield pa.RecordBatch.from_pylist(manifest)


def split_files(
    batches: Iterator[pa.RecordBatch],
    drafts: str,
    levels: Sequence[str],
    kind: FileFormat,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Read the Parquet file at each ``path`` using ``schema``, and pass its rows to :func:`write_drafts`.

    Input files must be partitioned by the first column in ``levels`` and sorted by the remaining ones.
    """

    def read_batches(path: str) -> Iterator[pa.RecordBatch]:
        partition_value = path.split("/")[-2].removeprefix(f"{levels[0]}=")
        with fs.LocalFileSystem().open_input_file(path.removeprefix("file:")) as stream:
            parquet_file = pq.ParquetFile(
                stream, coerce_int96_timestamp_unit="us", pre_buffer=False
            )
            for data_batch in parquet_file.iter_batches(
                columns=schema.names, use_threads=False
            ):
                yield data_batch.cast(schema).append_column(
                    levels[0], pa.repeat(partition_value, data_batch.num_rows)
                )

    data_batches = (
        data_batch
        for batch in batches
        for path in batch["path"].to_pylist()
        for data_batch in read_batches(path)
    )
    return write_drafts(data_batches, drafts, levels, kind)


def place_drafts(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Move each temporary file (``draft``) to its ``path`` under ``root``, unless an earlier attempt already did."""
    filesystem = fs.LocalFileSystem()
    for batch in batches:
        for temp_path, path in zip(
            batch["draft"].to_pylist(), batch["path"].to_pylist()
        ):
            target = f"{root}/{path}"
            if not filesystem.get_file_info(target).is_file:
                filesystem.create_dir(posixpath.dirname(target))
                filesystem.move(temp_path, target)
        yield batch.select(["path"])


def copy_files(
    batches: Iterator[pa.RecordBatch], root: str, depth: int
) -> Iterator[pa.RecordBatch]:
    """Atomically copy each file into ``root``, preserving the last ``depth`` components of its ``path``."""
    filesystem = fs.LocalFileSystem()
    for batch in batches:
        for path in batch["path"].to_pylist():
            target = "/".join([root, *path.split("/")[-depth:]])
            temp_path = f"{posixpath.dirname(target)}/.{uuid.uuid4().hex}.draft"
            filesystem.create_dir(posixpath.dirname(target))
            filesystem.copy_file(path.removeprefix("file:"), temp_path)
            filesystem.move(temp_path, target)
        yield batch


def _split_by_partition(
    batches: Iterator[pa.RecordBatch], levels: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        run_ends = sorted(
            {
                end
                for level in levels
                for end in pc.run_end_encode(batch[level]).run_ends.to_pylist()
            }
        )
        data_batch = batch.drop_columns(list(levels))
        for start, end in zip([0, *run_ends], run_ends):
            dir_names = (
                _format_partition_dir(level, batch[level][start].as_py())
                for level in levels
            )
            yield "/".join(dir_names), data_batch.slice(start, end - start)


def _format_partition_dir(level: str, value: str | None) -> str:
    escaped = (
        ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        if value
        else HIVE_DEFAULT_PARTITION
    )
    return f"{level}={escaped}"


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.Table]:
    buffer, remaining_capacity = [], rows_per_block
    for batch in batches:
        while batch.num_rows >= remaining_capacity:
            yield pa.Table.from_batches([*buffer, batch.slice(0, remaining_capacity)])
            batch = batch.slice(remaining_capacity)
            buffer = []
            remaining_capacity = rows_per_block
        if batch.num_rows:
            buffer.append(batch)
            remaining_capacity -= batch.num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)
