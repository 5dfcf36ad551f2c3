"""Convert legacy ARC crawls (versions 1 and 2) to WARC 1.1 with payload deduplication, and read WARC files.

Archives are passed as DataFrames with ``path`` and ``content`` columns (see :func:`read_archives`). Python workers
only frame and compress records. IDs, dates, types, digests and revisits are computed with Spark expressions and joins.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import archive_files
from skyledger.llm.workers import prepare_workers
from skyledger.operators.skew import materialize_lookup
from skyledger.runtime import materialize
from skyledger.sources.filesystem import FileSystem

FILE_BYTES = 64 * 1024 * 1024
COMPRESSION_LEVEL = 3
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Values defined by the WARC 1.1 standard and RFC 4648.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under a directory or glob as ``path`` and ``content``. Each must be smaller than 2 GB."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )


def parse_arc_records(archives: DataFrame) -> DataFrame:
    """Parse ARC files into records and derive the additional fields required by WARC.

    - ``record_id`` is a name-based UUID of ``archive`` and ``offset``, so IDs are deterministic across runs.
    - ``date`` is the capture time in ISO format, or the Unix epoch if it is invalid.
    - ``record_type`` is ``warcinfo`` for a version block, ``response`` for an HTTP response, otherwise ``resource``.
    - ``payload_digest`` is the digest of ``payload``, the bytes after ``http_header``.

    Records that do not match their declared length are flagged in ``problem`` and keep the available bytes. Invalid
    header lines and corrupt compression produce a row with a problem and no type. Null and empty files produce no rows.
    """
    frames = _extract_frames(archives, archive_files.arc_frames)
    url = F.col("fields.url")
    date_digits = F.rpad("fields.date", 14, "0")
    date = F.regexp_replace(
        date_digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    record_type = F.when(url.startswith("filedesc:"), "warcinfo").when(
        F.length("http_header") > 0, "response"
    )
    return frames.select(
        "archive",
        "offset",
        _uuid_urn(F.concat_ws("#", "archive", "offset")).alias("record_id"),
        record_type.when(url.isNotNull(), "resource").alias("record_type"),
        F.regexp_replace(F.regexp_replace(url, " ", "%20"), r"\p{Cntrl}", "").alias(
            "url"
        ),
        F.when(date.try_cast("timestamp").isNotNull(), date)
        .otherwise(UNKNOWN_DATE)
        .alias("date"),
        F.when(~F.col("fields.ip").isin("-", "0", "0.0.0.0"), F.col("fields.ip")).alias(
            "ip"
        ),
        F.col("fields.mime").alias("content_type"),
        _sha1_digest(F.col("payload")).alias("payload_digest"),
        "http_header",
        "payload",
        "problem",
    )


def convert_arc(
    archives: DataFrame,
    folder: str,
    order_by: Sequence[Column | str] = ("date",),
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write :func:`parse_arc_records` output to a new ``folder`` as ``.warc.gz``, and return the malformed records.

    Valid responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated. The first by
    ``order_by`` (nulls last, then archive and offset) remains a response, and the rest become revisit records that
    keep only their HTTP header. Payloads are not shuffled if the table of duplicate digests is small enough to
    broadcast.
    """
    can_dedupe = (
        (F.col("record_type") == "response")
        & F.isnull("problem")
        & (F.length("payload") >= min_revisit_bytes)
    )
    # SHA-1 collisions can be crafted, so include a second hash in the key.
    dedup_key = F.when(
        can_dedupe, F.concat("payload_digest", F.hex(F.xxhash64("payload")))
    )
    order_cols = [
        F.col(column) if isinstance(column, str) else column for column in order_by
    ]
    sort_keys = [
        key.alias(f"rank_{n}")
        for n, key in enumerate(expr for c in order_cols for expr in (c.isNull(), c))
    ]
    priority = F.struct(*sort_keys, "archive", "offset", "record_id", "url", "date")
    records = materialize(
        parse_arc_records(archives).withColumns(
            {"identity": dedup_key, "claim": priority}
        )
    )

    payload_groups = records.filter(F.isnotnull("identity")).groupBy("identity")
    duplicates = payload_groups.agg(
        F.min("claim").alias("first"), F.count("*").alias("count")
    ).filter("count > 1")
    originals = duplicates.select(
        "identity",
        F.struct("first.record_id", "first.url", "first.date").alias("original"),
    )
    joined = records.filter(F.isnotnull("record_type")).join(
        materialize_lookup(originals), "identity", "left"
    )
    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    _write(_serialize(joined.withColumn("original", original)), folder, file_bytes)
    return records.filter(F.isnotnull("problem")).select(
        "archive", "offset", "url", "problem"
    )


def parse_warc_records(archives: DataFrame) -> DataFrame:
    """Parse WARC files into ``fields`` (keyed by lowercase name), ``http_header``, ``payload`` and ``problem``.

    Flags the same problems as :func:`parse_arc_records`, plus blocks that do not match their base32 SHA-1 digest.
    """
    declared = F.col("fields")["warc-block-digest"]
    mismatch = declared.rlike("^sha1:[A-Z2-7]{32}$") & (
        declared != _sha1_digest(F.concat("http_header", "payload"))
    )
    problem = F.coalesce("problem", F.when(mismatch, "wrong digest"))
    return _extract_frames(archives, archive_files.warc_frames).withColumn(
        "problem", problem
    )


def extract_captures(records: DataFrame, label: Column) -> DataFrame:
    """Return the ``label`` and payload metadata of each response and revisit from :func:`parse_warc_records`.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1, no prefix) are computed from the stored bytes. For a
    revisit they come from the original response, whose label is in ``refers_to``. All three are null if the
    original is missing.
    """
    fields = F.col("fields")
    metadata = F.struct(
        label.alias("label"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.substring(_sha1_digest(F.col("payload")), -32, 32).alias("payload_digest"),
    )
    field_names = {
        "record_id": "record-id",
        "record_type": "type",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    header_cols = [
        fields[f"warc-{field}"].alias(name) for name, field in field_names.items()
    ]
    captures = records.filter(fields["warc-type"].isin("response", "revisit"))
    captures = materialize(
        captures.select(*header_cols, metadata.alias("own"), "problem")
    )

    referenced_ids = materialize_lookup(
        captures.select(F.col("refers_to").alias("record_id")).distinct()
    )
    originals = captures.filter("record_type = 'response'").join(
        referenced_ids, "record_id"
    )
    originals = originals.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min("own").alias("original")
    )
    resolved = F.when(F.col("record_type") == "revisit", F.col("original")).otherwise(
        F.col("own")
    )
    return captures.join(materialize_lookup(originals), "refers_to", "left").select(
        "own.label",
        resolved.payload_bytes.alias("payload_bytes"),
        resolved.payload_digest.alias("payload_digest"),
        "record_type",
        F.col("original.label").alias("refers_to"),
        "url",
        "problem",
    )


def get_http_header(name: str) -> Column:
    """Extract a field from a record's ``http_header``, or null if it is missing or empty."""
    value = F.regexp_extract(
        F.decode("http_header", "ISO-8859-1"), rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def _extract_frames(archives: DataFrame, framing: Callable) -> DataFrame:
    prepare_workers(archives.sparkSession)
    reader = partial(archive_files.read_frames, framing=framing)
    return archives.select("path", "content").mapInArrow(
        reader, archive_files.FRAME_SCHEMA
    )


def _sha1_digest(data: Column) -> Column:
    """Return the base32 SHA-1 digest prefixed with ``sha1:``. Every ten hex digits map to eight base32 digits."""
    groups = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.concat(
        F.lit("sha1:"),
        F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_ALPHABET),
    )


def _uuid_urn(name: Column) -> Column:
    """Return the UUIDv5 of ``name`` in the URL namespace, formatted as a WARC record ID."""
    digits = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digits, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.regexp_replace(
        F.overlay(digits, variant, 17),
        "(.{8})(.{4}).(.{3})(.{4})(.{12}).+",
        "<urn:uuid:$1-$2-5$3-$4-$5>",
    )


def _serialize(records: DataFrame) -> DataFrame:
    """Serialize each row to a binary WARC ``record``. Rows with an ``original`` become revisits that reference it."""
    is_revisit = F.isnotnull("original")
    is_capture = F.col("record_type") != "warcinfo"
    block = F.when(is_revisit, F.col("http_header")).otherwise(
        F.concat("http_header", "payload")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(is_capture, F.col("url")),
        "WARC-IP-Address": F.when(is_capture, F.col("ip")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Truncated": F.when(is_revisit, "length").when(
            F.isnotnull("problem"), "unspecified"
        ),
        "WARC-Payload-Digest": F.when(is_capture, F.col("payload_digest")),
        "WARC-Block-Digest": _sha1_digest(F.col("block")),
        "Content-Type": F.when(
            F.col("record_type") == "response", HTTP_RESPONSE
        ).otherwise(F.col("content_type")),
        "Content-Length": F.length("block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n")).cast(
        "binary"
    )
    return records.withColumn("block", block).select(
        F.concat(header, "block", F.lit(b"\r\n\r\n")).alias("record")
    )


def _write(serialized: DataFrame, folder: str, file_bytes: int) -> None:
    """Stage the output files and publish those from committed task attempts. Files from lost tasks stay hidden."""
    fs = FileSystem(serialized.sparkSession, folder)
    folder = fs.qualified(folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.create_text(f"{folder}/_STARTED")
    writer = partial(
        archive_files.write_drafts,
        folder=folder,
        file_bytes=file_bytes,
        level=COMPRESSION_LEVEL,
    )
    staged_files = materialize(serialized.mapInArrow(writer, "name string"))
    staged_files.mapInArrow(
        partial(archive_files.publish_drafts, folder=folder), "name string"
    ).count()
    fs.create_text(f"{folder}/_SUCCESS")
