"""Tests for fetching, landing, converting and exporting data on the local file system."""

import json

import pytest
from pyspark.sql import functions as F

from skyledger.functions.csv_text import split_lines
from skyledger.plans import extract, landing, monthly
from skyledger.sources.catalogs import get_listed_stations
from skyledger.sources.csv_files import parse_documents, split_documents
from skyledger.sources.feed import HttpFeed, RecordedFeed
from skyledger.sources.file_trees import read_text_files
from skyledger.sources.filesystem import FileSystem
from skyledger.sources.raw_files import read_raw
from skyledger.streaming.folders import start_folder_stream
from skyledger.tasks.http import RetryingClient
from tests.builders import (
    FEBRUARY,
    JANUARY,
    list_data_files,
    make_df,
    make_raw_report,
    values,
    write_tree,
)
from tests.odd_rows import NEW_YEAR, catalog, feature, response
from tests.stopping import stop_at


def recording(spark, responses: list[dict]) -> RecordedFeed:
    catalogs = [
        catalog(NEW_YEAR, [feature("A"), feature("B")], network)
        for network in ("N1", "N2")
    ]
    return RecordedFeed(
        make_df(spark, "station_catalogs", catalogs),
        make_df(spark, "feed_responses", responses),
    )


def test_http_fetch_retries_and_records_failures_as_rows(spark, tmp_path):
    catalog_json = json.dumps(
        {"features": [feature(sid) for sid in ("GOOD", "BUSY", "GONE", "DOWN")]}
    )

    # Stub the feed so that no network connection is opened.
    def fake_get(url: str) -> tuple[int, str]:
        if url.endswith(("DOWN", "N2.json")):
            raise ConnectionError(url)
        responses = {
            "json": (200, catalog_json),
            "GOOD": (200, url),
            "BUSY": (503, "later"),
            "GONE": (404, ""),
        }
        return responses[url[-4:]]

    feed = HttpFeed(
        spark,
        "feed:{network}.json",
        "feed:reports",
        2,
        RetryingClient(fake_get, pause_seconds=0),
    )
    responses_df = extract.fetch_responses(
        spark, feed, [JANUARY], str(tmp_path), ["N1", "N2"]
    )
    assert values(responses_df.groupBy("station").count()) == [
        ("BUSY", 3),
        ("DOWN", 3),
        ("GONE", 1),
        ("GOOD", 1),
    ]
    assert values(extract.latest_outcomes(responses_df), "station", "outcome") == [
        ("BUSY", "bad_status"),
        ("DOWN", "no_answer"),
        ("GONE", "bad_status"),
        ("GOOD", "fetched"),
    ]
    [(requested_url,)] = values(responses_df.filter("station = 'GOOD'"), "body")
    assert requested_url.endswith(
        "year1=2023&month1=01&day1=01&year2=2023&month2=02&day2=01&&station=GOOD"
    )


def test_default_client_reads_url_and_handles_missing_resource(tmp_path):
    write_tree(tmp_path, {"answer.csv": "é"})
    client = RetryingClient(max_attempts=2, pause_seconds=0)
    assert [
        attempt["body"]
        for attempt in client.attempts((tmp_path / "answer.csv").as_uri())
    ] == ["é"]
    assert [
        attempt["status"] for attempt in client.attempts((tmp_path / "absent").as_uri())
    ] == [None, None]


def test_network_rerun_overwrites_only_its_own_files_and_failures(spark, tmp_path):
    initial_responses = [
        response(0, "A", 200, "tmpf\n1\n2", "N1"),
        response(1, "A", 200, "tmpf\n3", "N2"),
    ]
    extract.extract_to_raw(
        spark, recording(spark, initial_responses), [NEW_YEAR], str(tmp_path)
    )
    new_responses = [
        response(2, "A", 200, "tmpf\n4", "N1"),
        response(3, "B", 200, "tmpf\n5", "N1"),
    ]
    raw, failures = extract.extract_to_raw(
        spark, recording(spark, new_responses), [NEW_YEAR], str(tmp_path), ["N1"]
    )

    assert values(raw, "network", "file_station", "tmpf") == [
        ("N1", "A", "4"),
        ("N1", "B", "5"),
        ("N2", "A", "3"),
    ]
    assert values(failures) == []
    assert values(spark.read.parquet(f"{tmp_path}/failures"), "network", "station") == [
        ("N2", "B")
    ]
    assert len(list_data_files(tmp_path / "landing", ".csv")) == 3
    assert list_data_files(
        tmp_path / "raw/network=N1/year=2024/month=01/file_station=B"
    )
    assert values(read_raw(spark, f"{tmp_path}/raw", [NEW_YEAR]), "tmpf") == [
        ("3",),
        ("4",),
        ("5",),
    ]


def test_catalog_parsing_requires_valid_json_and_ignores_unrelated_fields(spark):
    # Synthetic response bodies: only the first two are valid JSON.
    catalog_json = '{"features":[{"properties":{"sid":"A"}}]}'
    bodies = {
        "repeated key": '{"features":[7,{"properties":{"z":1,"z":2,"sid":"A"}},{"properties":{"sid":"B"}}]}',
        "padded": f" {catalog_json}\n",
        "more fields": f'{catalog_json},"x":1',
        "two documents": f"{catalog_json},{catalog_json}",
        "forged seal": f'{catalog_json},{{"seal":"x"}}]',
        "cut": catalog_json[:-1],
    }
    catalogs = make_df(
        spark,
        "station_catalogs",
        [catalog(NEW_YEAR, body, name) for name, body in bodies.items()],
    )
    expected = [("padded", 0, "A"), ("repeated key", 1, "A"), ("repeated key", 2, "B")]
    assert (
        values(get_listed_stations(catalogs), "network", "position", "station")
        == expected
    )


def test_sequential_loads_preserve_all_networks_in_every_layer(spark, tmp_path):
    feed = recording(
        spark,
        [
            response(0, "A", 200, "tmpf\n1", "N1"),
            response(1, "A", 200, "tmpf\n2", "N2"),
        ],
    )
    for network in ("N1", "N2"):
        monthly.feed_to_bronze_table(
            spark, feed, [NEW_YEAR], str(tmp_path), "fetched_in_turn", [network]
        )
    assert values(
        extract.read_landed(spark, f"{tmp_path}/landing", [NEW_YEAR]), "network"
    ) == [("N1",), ("N2",)]
    for layer in (
        spark.read.parquet(f"{tmp_path}/bronze"),
        spark.table("fetched_in_turn"),
    ):
        assert values(layer, "tmpf") == [(1.0,), (2.0,)]


def test_write_failures_are_recorded_and_retry_lands_only_failed_stations(
    spark, tmp_path
):
    overlong_name, special_name = "L" * 300, "a/b+%é"
    names = ["BLOCKED:1", special_name, overlong_name]
    catalogs = make_df(
        spark,
        "station_catalogs",
        [catalog(NEW_YEAR, [feature(name) for name in [*names, "MUTE"]])],
    )
    responses = [
        response(index, name, 200, f"tmpf\n{index}") for index, name in enumerate(names)
    ]
    feed = RecordedFeed(catalogs, make_df(spark, "feed_responses", responses * 2))
    blocking_file = "landing/run_month=2024-01-01/network=ODD/file_station=BLOCKED%3A1"
    write_tree(tmp_path, {blocking_file: "a file where a folder must go"})

    def run(**options) -> tuple[list, list]:
        extract.extract_stations(spark, feed, [NEW_YEAR], str(tmp_path), **options)
        landed = extract.read_landed(spark, f"{tmp_path}/landing", [NEW_YEAR])
        return values(landed, "file_station", "tmpf"), values(
            spark.read.parquet(f"{tmp_path}/failures"), "station", "reason"
        )

    permanent_failures = [(overlong_name, "write_failed"), ("MUTE", "not_fetched")]
    assert run() == (
        [(special_name, "1")],
        [("BLOCKED:1", "write_failed"), *permanent_failures],
    )
    files_before_retry = list_data_files(tmp_path / "landing", ".csv")
    (tmp_path / blocking_file).unlink()
    assert run(retry=True) == (
        [("BLOCKED:1", "0"), (special_name, "1")],
        permanent_failures,
    )
    assert files_before_retry < list_data_files(tmp_path / "landing", ".csv")


def test_large_file_in_skewed_input_is_split_across_partitions(spark, tmp_path):
    files = {
        f"202301/S{index}_202301.csv": "tmpf\n" + "1\n" * (10 if index else 400_000)
        for index in range(40)
    }
    parsed = landing.parse_csv_files(
        read_text_files(spark, write_tree(tmp_path / "csv", files), [JANUARY]), ["path"]
    )
    row_counts = [
        count for _, count in parsed.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 400_390 and max(row_counts) < 101_000

    streamed = start_folder_stream(
        spark, "raw", f"{tmp_path}/csv", f"{tmp_path}/out"
    ).drain()
    row_counts = [
        count for _, count in streamed.groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(row_counts) == 400_390 and max(row_counts) < 101_000


def test_schema_evolution_adds_columns_without_rewriting_earlier_months(
    spark, tmp_path
):
    def load(month, content: str):
        files = make_df(
            spark,
            "landing_files",
            [{"path": "a.csv", "run_month": month, "content": content}],
        )
        return landing.load_with_schema_evolution(files, str(tmp_path), [month])

    load(JANUARY, "tmpf,elevation\n1,30")
    january_files = list_data_files(tmp_path)
    load(FEBRUARY, "tmpf,dropped\n0,0")
    raw = load(FEBRUARY, "soil.temp `F`,TMPF,run_month,tmpf\n5,x,y,2\n,,,3")
    assert january_files < list_data_files(tmp_path) and "dropped" not in raw.columns
    assert values(raw, "tmpf", "elevation", "csv_TMPF") == [
        ("1", "30", None),
        ("2", None, "x"),
        ("3", None, None),
    ]
    extra_columns = landing.column_inventory(raw).filter("extra AND filled_cells > 0")
    assert values(
        extra_columns, "run_month", "column_name", "row_count", "least_value"
    ) == [
        (JANUARY, "elevation", 1, "30"),
        (FEBRUARY, "csv_TMPF", 2, "x"),
        (FEBRUARY, "csv_run_month", 2, "y"),
        (FEBRUARY, "soil.temp `F`", 2, "5"),
    ]


def test_chunking_preserves_document_rows(spark):
    texts = {
        "long": "\ntmpf,station\r\n1,A \n\n2,B\r\r\n3,#\n 4\n5,E\r",
        "header": "tmpf\n",
        "empty": "",
    }
    files = make_df(
        spark,
        "landing_files",
        [{"path": path, "content": text} for path, text in texts.items()],
    )
    chunks = split_documents(
        files, split_lines(F.col("content")), ["path"], rows_per_chunk=2
    )
    assert values(chunks.filter("path = 'long'"), "chunk") == [(0,), (1,), (2,)]
    assert values(parse_documents(chunks, ["path"])) == values(
        parse_documents(files, ["path"])
    )


def test_extract_rerun_after_interrupted_publish_of_new_month_creates_no_duplicates(
    spark, tmp_path
):
    feed = recording(
        spark,
        [
            response(0, "A", 200, "tmpf\n1", "N1"),
            response(1, "A", 200, "tmpf\n2", "N2"),
        ],
    )
    with stop_at(FileSystem, "move", "raw/_staged/network=N2"):
        extract.extract_to_raw(spark, feed, [NEW_YEAR], str(tmp_path))
    raw, _ = extract.extract_to_raw(spark, feed, [NEW_YEAR], str(tmp_path))
    landed = extract.read_landed(spark, f"{tmp_path}/landing", [NEW_YEAR])
    assert (
        values(raw, "network", "tmpf")
        == values(landed, "network", "tmpf")
        == [("N1", "1"), ("N2", "2")]
    )


def test_extra_columns_are_preserved_from_feed_through_landed_csv_to_compacted_parquet(
    spark, tmp_path
):
    responses = [
        response(0, "A", 200, "tmpf,elevation\n1,30", "N1"),
        response(1, "B", 200, "tmpf\n2", "N1"),
    ]
    extract.extract_to_raw(
        spark, recording(spark, responses), [NEW_YEAR], str(tmp_path)
    )
    compacted = landing.compact_folder(
        spark, f"{tmp_path}/landing", f"{tmp_path}/merged", [NEW_YEAR]
    )
    assert values(compacted, "tmpf", "extra_columns") == [
        ("1", '{"elevation":"30"}'),
        ("2", None),
    ]
    assert values(
        spark.read.parquet(f"{tmp_path}/raw", mergeSchema=True), "elevation"
    ) == [(None,), ("30",)]


@pytest.fixture
def csv_dir(tmp_path) -> str:
    files = {
        "N1/202301/A_202301_chunk0.csv": "station,tmpf,dwpf,elevation\nA,1,2,30\n",
        "N1/202301/001_202212_resent.csv": "dwpf,tmpf,station\r\n4,3,001\r\n",
        "N1/202301/B_202301_chunk0.csv": "",
        "N1/202301/C_202301_chunk0.csv": b"\xff\xfe",
        "N1/202301/D_202301_chunk0.csv.tmp": "station\nD\n",
        "N1/202301/by hand (1).csv": "station\nE\n",
        "N1/202302/A_202302_chunk0.csv": "station\nLATER\n",
    }
    return write_tree(tmp_path / "landed csv", files)


def test_conversion_partitions_by_file_name_keeps_extra_columns_and_reports_invalid_files(
    spark, tmp_path, csv_dir
):
    raw, findings = landing.convert_folder(spark, csv_dir, f"{tmp_path}/out", [JANUARY])
    assert values(
        raw, "file_station", "file_year", "file_month", "tmpf", "extra_columns"
    ) == [
        ("001", "2022", "12", "3", None),
        ("A", "2023", "01", "1", '{"elevation":"30"}'),
    ]
    assert values(findings, "reason", "path") == [
        ("bad_name", "N1/202301/by hand (1).csv"),
        ("empty", "N1/202301/B_202301_chunk0.csv"),
        ("not_csv", "N1/202301/D_202301_chunk0.csv.tmp"),
        ("unreadable_header", "N1/202301/C_202301_chunk0.csv"),
    ]


def test_conversion_returns_empty_results_for_missing_input(spark, tmp_path):
    raw, findings = landing.convert_folder(
        spark, f"{tmp_path}/absent", f"{tmp_path}/out", [JANUARY]
    )
    assert values(raw) == values(findings) == []


def test_compaction_resolves_columns_by_name_and_rerun_overwrites_only_its_month(
    spark, tmp_path, csv_dir
):
    landing.compact_folder(spark, csv_dir, f"{tmp_path}/out", [JANUARY, FEBRUARY])
    compacted = landing.compact_folder(spark, csv_dir, f"{tmp_path}/out", [JANUARY])
    assert values(compacted, "station", "tmpf", "dwpf") == [
        ("001", "3", "4"),
        ("A", "1", "2"),
        ("E", None, None),
        ("LATER", None, None),
    ]
    assert len(list_data_files(tmp_path / "out")) == 2


def test_export_splits_skewed_station_at_row_limit_and_rerun_removes_stale_files(
    spark, tmp_path, tiny_limits
):
    def make_station_reports(**row_counts: int):
        rows = [
            make_raw_report("X", "t", source_file=f"{name}_1")
            for name, n in row_counts.items()
            for _ in range(n)
        ]
        return make_df(spark, "raw_observations", rows)

    landing.export_csv(make_station_reports(OLD=1), str(tmp_path), [JANUARY])
    landing.export_csv(
        make_station_reports(HUB=93, SMALL=12),
        str(tmp_path),
        [JANUARY],
        rows_per_file=10,
    )
    row_counts = {}
    for name in list_data_files(tmp_path, ".csv"):
        header, *lines = (tmp_path / name).read_text().splitlines()
        assert header.startswith("station,valid,lon,lat")
        row_counts.setdefault(name.split("/")[1], []).append(len(lines))
    assert {partition: sorted(counts) for partition, counts in row_counts.items()} == {
        "file_station=HUB": [3, *[10] * 9],
        "file_station=SMALL": [2, 10],
    }
