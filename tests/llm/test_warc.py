"""Tests for converting synthetic ARC v1 and v2 files, including corrupt ones, to valid WARC files."""

import base64
import gzip
import hashlib
import uuid
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from skyledger.llm import archive_files, warc
from skyledger.runtime import create_literal_df

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"
# This payload mimics ARC and WARC record headers, so it can only be delimited by its declared length.
EDGE_CASE_PAYLOAD = (
    b"\n\nhttp://inner.example/ 1.2.3.4 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
    + bytes(range(256))
)


def record(header: str, block: bytes, length: int | None = None) -> bytes:
    return f"{header} {length or len(block)}\n".encode() + block + b"\n"


FIRST_ARCHIVE_RECORDS = [
    record(
        "filedesc://one.arc 0 19960923142103 text/plain",
        b"1 0 Crawler\nURL IP-address Archive-date ...\n",
    ),
    record(
        "http://a.example/with space 10.0.0.1 19961104142103 text/html; charset=x",
        HTTP_HEADERS + EDGE_CASE_PAYLOAD,
    ),
    record("dns:a.example 10.0.0.2 199611041421 text/dns", b"10.0.0.1"),
    record("http://a.example/empty 0.0.0.0 19961399000000 no-type", HTTP_HEADERS),
]
SECOND = [
    record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Crawler\nURL ...\n\n",
    ),
    record(
        "http://b.example/ 10.0.0.3 19950101000000 text/html 200 fac069 - 209 two.arc",
        HTTP_HEADERS + EDGE_CASE_PAYLOAD,
    ),
    record(
        "http://b.example/big ::1 19970101000000 text/html 302 - http://c.example/ 9 two.arc",
        HTTP_HEADERS + b"x" * 5_000_000,
    ),
]


def make_archives_df(spark, files: list[tuple]):
    return create_literal_df(spark, files, "path string, content binary").withColumn(
        "offset", F.lit("clashes")
    )


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def read_warc_records(folder: Path) -> list[tuple[dict, bytes]]:
    """Parse and validate WARC files independently of the library, expecting one complete record per gzip member."""
    records = []
    for remaining in map(Path.read_bytes, folder.glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert (version, block[int(fields["Content-Length"]) :]) == (
                "WARC/1.1",
                b"\r\n\r\n",
            )
            assert fields["WARC-Block-Digest"] == f"sha1:{digest(block[:-4])}"
            records.append((fields, block[:-4]))
    return records


def test_arc_v1_and_v2_round_trip_through_warc(spark, tmp_path):
    archives_df = make_archives_df(
        spark,
        [
            ("one.arc", b"".join(FIRST_ARCHIVE_RECORDS)),
            ("two.arc.gz", b"".join(map(gzip.compress, SECOND))),
        ],
    )
    assert warc.convert_arc(archives_df, str(tmp_path), file_bytes=600).collect() == []
    assert len(list(tmp_path.glob("*.warc.gz"))) > 2

    records_by_url = {
        fields.get("WARC-Target-URI"): (fields, block)
        for fields, block in read_warc_records(tmp_path)
    }
    assert {
        url: (fields["WARC-Type"], fields["WARC-Date"], fields.get("WARC-IP-Address"))
        for url, (fields, _) in records_by_url.items()
    } == {
        None: ("warcinfo", "1996-09-23T14:21:03Z", None),
        "http://a.example/with%20space": (
            "revisit",
            "1996-11-04T14:21:03Z",
            "10.0.0.1",
        ),
        "dns:a.example": ("resource", "1996-11-04T14:21:00Z", "10.0.0.2"),
        "http://a.example/empty": ("response", warc.UNKNOWN_DATE, None),
        "http://b.example/": ("response", "1995-01-01T00:00:00Z", "10.0.0.3"),
        "http://b.example/big": ("response", "1997-01-01T00:00:00Z", "::1"),
    }
    (revisit, revisit_block), (response, response_block) = (
        records_by_url["http://a.example/with%20space"],
        records_by_url["http://b.example/"],
    )
    assert (revisit_block, response_block) == (
        HTTP_HEADERS,
        HTTP_HEADERS + EDGE_CASE_PAYLOAD,
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == response["WARC-Payload-Digest"]
        == f"sha1:{digest(EDGE_CASE_PAYLOAD)}"
    )
    expected_id = uuid.uuid5(uuid.NAMESPACE_URL, f"two.arc.gz#{len(SECOND[0])}")
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        == f"<{expected_id.urn}>"
    )

    records_df = warc.parse_warc_records(warc.read_archives(spark, str(tmp_path)))
    assert records_df.select(F.max(warc.get_http_header("SERVER"))).first()[0] == "café"
    assert sorted(
        warc.extract_captures(records_df, F.col("fields")["warc-target-uri"])
        .drop("url")
        .collect()
    ) == [
        ("http://a.example/empty", 0, digest(b""), "response", None, None),
        (
            "http://a.example/with%20space",
            len(EDGE_CASE_PAYLOAD),
            digest(EDGE_CASE_PAYLOAD),
            "revisit",
            "http://b.example/",
            None,
        ),
        (
            "http://b.example/",
            len(EDGE_CASE_PAYLOAD),
            digest(EDGE_CASE_PAYLOAD),
            "response",
            None,
            None,
        ),
        (
            "http://b.example/big",
            5_000_000,
            digest(b"x" * 5_000_000),
            "response",
            None,
            None,
        ),
    ]
    with pytest.raises(FileExistsError):
        warc.convert_arc(archives_df, str(tmp_path))


def test_reports_corruption_without_dropping_valid_records(
    spark, tmp_path, tiny_limits
):
    header = "http://c.example/ 1.1.1.1 20000101000000 text/html"
    files = [
        ("joined", b"".join([*SECOND[:2], *FIRST_ARCHIVE_RECORDS])),
        (
            "noise",
            FIRST_ARCHIVE_RECORDS[0]
            + b"two lines\nof noise\n"
            + FIRST_ARCHIVE_RECORDS[2],
        ),
        (
            "short",
            FIRST_ARCHIVE_RECORDS[0]
            + record(header, HTTP_HEADERS + b"abcdef", len(HTTP_HEADERS) + 2)
            + FIRST_ARCHIVE_RECORDS[2],
        ),
        ("cut", FIRST_ARCHIVE_RECORDS[0] + record(header, HTTP_HEADERS, 10**15)),
        (
            "zipped",
            gzip.compress(FIRST_ARCHIVE_RECORDS[0])
            + gzip.compress(FIRST_ARCHIVE_RECORDS[1])[:-40],
        ),
        ("empty", b""),
        (None, None),
    ]
    problems_df = warc.convert_arc(
        make_archives_df(spark, files), str(tmp_path), min_revisit_bytes=1000
    )
    assert sorted(problems_df.select("archive", "problem").collect()) == [
        ("cut", "cut short"),
        ("noise", "unreadable header"),
        ("short", "wrong length"),
        ("zipped", "broken compression"),
    ]
    kinds = [
        (fields["WARC-Type"], "WARC-Truncated" in fields)
        for fields, _ in read_warc_records(tmp_path)
    ]
    assert [
        kinds.count(kind)
        for kind in [("resource", False), ("response", False), ("response", True)]
    ] == [3, 3, 2]


def test_detects_block_digest_mismatch(spark):
    content = f"WARC/1.0\r\nwarc-block-digest:\r\n sha1:{digest(b'abc')}\r\nContent-Length: 3\r\n\r\n"
    content += "abd\r\n\r\nWARC/1.0\r\nCont"
    records_df = warc.parse_warc_records(
        make_archives_df(spark, [("f", content.encode())])
    )
    assert sorted(records_df.select("offset", "problem").collect()) == [
        (0, "wrong digest"),
        (len(content) - 14, "unreadable header"),
    ]


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    def write_and_fail_once(batches, **kwargs):
        yield from archive_files.write_drafts(batches, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    monkeypatch.setattr(archive_files, "write_drafts", write_and_fail_once)
    warc.convert_arc(
        make_archives_df(spark, [("one.arc", b"".join(FIRST_ARCHIVE_RECORDS))]),
        str(tmp_path),
    )
    assert len(read_warc_records(tmp_path)) == len(FIRST_ARCHIVE_RECORDS) and list(
        tmp_path.glob(".*.draft")
    )


def test_empty_input_creates_readable_empty_directory(spark, tmp_path):
    assert (
        warc.convert_arc(make_archives_df(spark, []), str(tmp_path / "new")).collect()
        == []
    )
    records_df = warc.parse_warc_records(
        warc.read_archives(spark, str(tmp_path / "new"))
    )
    assert warc.extract_captures(records_df, F.col("offset")).collect() == []
