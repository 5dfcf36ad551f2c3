"""File operations that Spark's writers lack: writing exact file names and continuing after a directory fails."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

# Map Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{path}")


def write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each row's ``content`` to its ``path`` relative to ``folder``, and yield the paths.

    Each file is written under a temporary name and then renamed, so failed or duplicate task attempts
    never leave a partial file at the target path.
    """
    filesystem, root = resolve_arrow_path(folder)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if ".." in path.split("/"):
                raise ValueError(f"{path} would lie outside {folder}")
            target = f"{root}/{path}"
            parent = posixpath.dirname(target)
            temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
            filesystem.create_dir(parent)
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            filesystem.move(temp_path, target)
        yield batch.select(["path"])


def publish_leaves(
    batches: Iterator[pa.RecordBatch], folder: str, staged: str, retired: str
) -> Iterator[pa.RecordBatch]:
    """Move the subdirectories of each staged ``branch`` to their final paths, and yield those that fail to move.

    ``staged`` and ``retired`` are relative to ``folder``. Replaced directories are backed up under ``retired``.
    """
    filesystem, root = resolve_arrow_path(folder)
    for batch in batches:
        failed_leaves = []
        for branch in batch["branch"].to_pylist():
            for entry in filesystem.get_file_info(
                fs.FileSelector(f"{root}/{staged}/{branch}")
            ):
                leaf = f"{branch}/{entry.base_name}"
                try:
                    _replace_with_rollback(
                        filesystem,
                        entry.path,
                        f"{root}/{leaf}",
                        f"{root}/{retired}/{leaf}",
                    )
                except OSError:
                    failed_leaves.append(leaf)
        yield pa.record_batch({"leaf": pa.array(failed_leaves, pa.string())})


def _replace_with_rollback(
    filesystem: fs.FileSystem, source: str, target: str, retired: str
) -> None:
    target_exists = filesystem.get_file_info(target).type == fs.FileType.Directory
    filesystem.create_dir(posixpath.dirname(retired if target_exists else target))
    if target_exists:
        filesystem.move(target, retired)
    try:
        filesystem.move(source, target)
    except OSError:
        if target_exists:
            filesystem.move(retired, target)
        raise
