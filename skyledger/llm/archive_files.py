"""Executor-side helpers for parsing ARC and WARC files into records and writing records to WARC files."""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs

from skyledger.tasks.files import resolve_arrow_path

BATCH_BYTES = 4 * 1024 * 1024
READ_BYTES = 16 * 1024 * 1024
GZIP_MAGIC = b"\x1f\x8b"

# An ARC header line. Version 1: URL, IP address, date, content type and length. Version 2 adds result code, checksum,
# location, offset and file name before the length. Old crawlers left spaces in URLs and content types.
ARC_LINE_START = rb"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>\d{12,17}) (?P<mime>\S.*?) "
ARC_LINES = {
    1: re.compile(ARC_LINE_START + rb"(?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        ARC_LINE_START + rb"(?:-?\d+|-) \S+ \S+ \d+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}
CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


class Frame(NamedTuple):
    """An archive record: its uncompressed offset, header ``fields``, content ``block`` and parse error, if any."""

    offset: int
    fields: dict[str, str] | None
    block: bytes = b""
    problem: str | None = None


FRAME_SCHEMA = "archive string, offset long, fields map<string, string>, http_header binary, payload binary, problem string"
FRAME_ARROW_TYPES = (
    pa.string(),
    pa.int64(),
    pa.map_(pa.string(), pa.string()),
    pa.binary(),
    pa.binary(),
    pa.string(),
)


def arc_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Yield the records of an ARC file. Each version block sets the format version for subsequent records."""
    version, offset, is_resyncing = 1, 0, False
    while line := stream.readline():
        is_version_block = line.startswith(b"filedesc:")
        matches = (
            ARC_LINES[candidate].fullmatch(line)
            for candidate in ((2, 1) if is_version_block else (version,))
        )
        match = next(filter(None, matches), None)
        start, offset = offset, offset + len(line)
        if match:
            block = _read(stream, int(match["length"]))
            offset += len(block)
            if is_version_block:
                version = 2 if block.startswith(b"2 ") else 1
            error = "cut short" if len(block) < int(match["length"]) else None
            if not is_version_block and stream.peek(1)[:1] not in (b"", b"\n", b"\r"):
                error = "wrong length"
            fields = {
                name: value.decode(errors="backslashreplace")
                for name, value in match.groupdict().items()
            }
            yield Frame(start, fields | {"version": str(version)}, block, error)
            is_resyncing = error is not None
        elif line.strip() and not is_resyncing:
            yield Frame(start, None, problem="unreadable header")
            is_resyncing = True


def warc_frames(stream: BinaryIO) -> Iterator[Frame]:
    """Yield the records of a WARC file, with header field names lowercased."""
    offset, is_resyncing = 0, False
    while line := stream.readline():
        lines = [line]
        while line.startswith(b"WARC/") and lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        start, offset = offset, offset + len(header)
        if len(lines) > 1 and (length := CONTENT_LENGTH.search(header)):
            block = _read(stream, int(length[1]))
            offset, is_resyncing = offset + len(block), False
            unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
            pairs = (
                field.split(":", 1) for field in unfolded.split("\n") if ":" in field
            )
            fields = {name.lower(): value.strip() for name, value in pairs}
            yield Frame(
                start,
                fields,
                block,
                "cut short" if len(block) < int(length[1]) else None,
            )
        elif line.strip() and not is_resyncing:
            yield Frame(start, None, problem="unreadable header")
            is_resyncing = True


def read_frames(
    files: Iterator[pa.RecordBatch], framing: Callable[[BinaryIO], Iterator[Frame]]
) -> Iterator[pa.RecordBatch]:
    """Parse plain or gzipped files (``path``, ``content``) into :data:`FRAME_SCHEMA` batches of a few megabytes."""

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*rows), FRAME_ARROW_TYPES)
        ]
        return pa.record_batch(
            columns,
            ["archive", "offset", "fields", "http_header", "payload", "problem"],
        )

    rows, buffered_bytes = [], 0
    for path, content in chain.from_iterable(
        zip(batch["path"].to_pylist(), batch["content"]) for batch in files
    ):
        for offset, fields, block, error in _iter_frames(
            content.as_py() or b"", framing
        ):
            header_end = (
                BLANK_LINE_PATTERN.search(block) if block.startswith(b"HTTP/") else None
            )
            payload_start = header_end.end() if header_end else 0
            rows.append(
                (
                    path,
                    offset,
                    fields,
                    block[:payload_start],
                    block[payload_start:],
                    error,
                )
            )
            buffered_bytes += len(block) + 1024
            if buffered_bytes >= BATCH_BYTES:
                yield to_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield to_batch(rows)


def write_drafts(
    batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Gzip each ``record`` separately into hidden staging files of about ``file_bytes`` and yield their final names."""
    filesystem, root = resolve_arrow_path(folder)
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    members = (zlib.compress(record, level, wbits=31) for record in records)
    for first_member in members:
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{root}/.{name}.draft", compression=None, buffer_size=BATCH_BYTES
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                if stream.tell() >= file_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def publish_drafts(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Rename each staging file to its final ``name``. Existing files are skipped, so task retries are idempotent."""
    filesystem, root = resolve_arrow_path(folder)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if filesystem.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
                filesystem.move(f"{root}/.{name}.draft", f"{root}/{name}")
        yield batch


def _iter_frames(
    content: bytes, framing: Callable[[BinaryIO], Iterator[Frame]]
) -> Iterator[Frame]:
    stream = io.BufferedReader(io.BytesIO(content))
    stream = gzip.GzipFile(fileobj=stream) if content.startswith(GZIP_MAGIC) else stream
    try:
        yield from framing(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield Frame(stream.tell(), None, problem="broken compression")


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length header cannot trigger a huge allocation."""
    chunks = []
    while chunk := stream.read(min(length, READ_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
