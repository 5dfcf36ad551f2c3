"""Edge-case rows for every dataset. All data, including the corrupt text and files, is synthetic."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.sources.datasets import dataset_path
from tests.builders import (
    APRIL,
    MARCH,
    MAY,
    at,
    make_fact_row,
    make_parquet_bytes,
    make_raw_report,
    report,
    make_arrow_table,
)

JUNE, JULY, SEPTEMBER, NOVEMBER, DECEMBER = (
    date(2023, month, 1) for month in (6, 7, 9, 11, 12)
)
NEW_YEAR = date(2024, 1, 1)

EDGE_CASE_CSV = (
    "\r\n"
    'tmpf,"station",valid,elevation,Station,metar\r\n'
    '10, A1 ,2024-01-01 00:00,5,x,"say ""hi"", twice"\r\n'
    "\n"
    ",0007\n"
    '1e1,1E3,2024-02-30 00:00,,,"",surplus\n'
    'M,A1,2024-01-02 00:00,5,x,"cut in the midd'
)


def feature(sid: object, name: str = "Field", coordinates: list | None = None) -> dict:
    """Build the GeoJSON feature for one station in a catalog."""
    return {
        "properties": {"sid": sid, "sname": name},
        "geometry": coordinates and {"coordinates": coordinates},
    }


def catalog(
    month: date, body: object, network: str = "ODD", status: int | None = 200
) -> dict:
    """Build a station catalog row. If ``body`` is a list, serialize it as the catalog's features."""
    text = json.dumps({"features": body}) if isinstance(body, list) else body
    return {"network": network, "run_month": month, "status": status, "body": text}


def response(
    index: int, station: str, status: int | None, body: str | None, network: str = "ODD"
) -> dict:
    """Build a feed response row."""
    keys = {
        "response_id": 9000 + index,
        "network": network,
        "station": station,
        "run_month": NEW_YEAR,
    }
    return {
        **keys,
        "fetched_at": at(f"2024-02-01 03:{index * 5:02}"),
        "status": status,
        "body": body,
    }


def file(path: str, month: date, content: bytes | str) -> dict:
    """Build a row for a landing or raw file."""
    return {
        "path": f"ODD/{path}",
        "network": "ODD",
        "run_month": month,
        "content": content,
    }


def make_revision(batch_no: int, revision_id: int, *keys: str, **readings) -> dict:
    """Build a revision row for the fact table."""
    return {
        **make_fact_row(*keys, **readings),
        "batch_no": batch_no,
        "revision_id": 9000 + revision_id,
    }


CATALOGS = [
    catalog(
        MARCH,
        [
            feature("A1", "Old", [1, 2.5]),
            feature(None),
            feature(7),
            5,
            feature("A1"),
            feature(" b"),
        ],
    ),
    catalog(APRIL, json.dumps({"features": [feature("CUT")]})[:-1]),
    catalog(MAY, [feature("A1", "Old", [1.0, 2.5]), feature("")]),
    catalog(JUNE, []),
    catalog(JULY, [feature("A1", "Old", [1, 2.5])]),
    catalog(SEPTEMBER, json.dumps({"features": [feature("TRAIL")]}) + " and more"),
    catalog(NOVEMBER, "{'features': [{'properties': {'sid': 'QUOTES'}}]}"),
    catalog(DECEMBER, [feature("A1", 'Név "2"')]),
    catalog(
        NEW_YEAR,
        [
            feature(sid)
            for sid in ("A1", "a1", "0007", "HTML", "BLANK", "NONE", "NEVER")
        ],
    ),
    catalog(
        NEW_YEAR, '{"features": {"properties": {"sid": "OBJECT"}}}', network="OTHER"
    ),
]

RESPONSES = [
    response(0, "A1", 200, "station,valid\nOLD,2024-01-01 00:00"),
    response(1, "A1", 200, f"# note\n{EDGE_CASE_CSV}"),
    response(2, "A1", 503, "busy"),
    response(3, "a1", 399, " # an outer space\nstation\n\n # data\n#inner\na1\n\n"),
    response(4, "0007", 200, "station,tmpf\n0007,10\n0007,10.00\n0007,-0\n0007,0"),
    response(5, "HTML", 200, "# <!DocType x>\nstation\nA"),
    response(6, "BLANK", 200, "#a\n\n\n#b"),
    response(7, "NONE", 200, "#a\nstation\r\n \t"),
    response(8, "NONE", None, None),
    response(9, "UNLISTED", 200, "station\nA"),
]

LANDING_FILES = [
    file("202311/A1_202311_chunk0.csv", NOVEMBER, EDGE_CASE_CSV),
    file("202312/A1_202311_resent.csv", DECEMBER, "station\nA1\nA1\n"),
    file("202312/0007_2023139.csv", DECEMBER, "valid,station\n#1,0007"),
    file("202312/JUNK_202312.csv", DECEMBER, "no header\nat all"),
    file("202312/É1_202312.csv", DECEMBER, "station\nÉ1"),
]

RAW_FILES = [
    file(
        "2023/09/A1/A1_202309_a.parquet",
        SEPTEMBER,
        make_parquet_bytes(station=["M", "", None], extra=[1, None, 3]),
    ),
    file(
        "2023/09/A1/A1_202309_b.parquet",
        SEPTEMBER,
        make_parquet_bytes(extra=[1], station=["m"]),
    ),
    file(
        "2023/09/A1/A1_202309_c.parquet",
        SEPTEMBER,
        make_parquet_bytes(Station=["M "], extra=["M"]),
    ),
    file("2023/09/B2/A1_202309_c.parquet", SEPTEMBER, b"PAR1 not really PAR1"),
]

RAW_REPORTS = [
    *(
        make_raw_report("A1", "2023-06-05 10:00", JUNE, tmpf=text)
        for text in ("10", " 1e1 ", "+10.", "1d", "NaN", "0x1p3")
    ),
    *(
        make_raw_report("A1", "2023-06-05 11:00", JUNE, p01i=text)
        for text in ("T", "-0.0", "0", "-1", "1\t", "1\n")
    ),
    *(
        make_raw_report("A1", time, JUNE)
        for time in ("2025-01-01 00:01", "2099-01-01 00:00", "2023-02-29 00:00")
    ),
    *(
        make_raw_report("A1", time, JUNE)
        for time in ("2023-06-05 24:00", "2023-6-5 10:00", " 2023-06-05 10:00")
    ),
    *(
        make_raw_report(station, "2023-06-05 10:00", JUNE, p01i=".5")
        for station in ("", "M", None, "a/b=c%20", "M ")
    ),
    make_raw_report(
        "A1",
        "2023-03-12 02:30",
        JULY,
        metar=' a, "b"\\ \r é\n',
        source_file="_odd",
        skyc1="#",
    ),
    make_raw_report(
        "A1",
        None,
        JULY,
        metar="A1 VRB03G105KT 1/2SM M00/ RMK A2992",
        tmpf="32",
        sknt="M",
        gust="15",
    ),
    make_raw_report(
        "#1",
        None,
        JULY,
        peak_wind_time="2023-07-01 00:00",
        peak_wind_gust="30",
        peak_wind_drct="0",
    ),
    make_raw_report(
        "#1",
        None,
        JULY,
        peak_wind_time="2023-07-01 00:00",
        peak_wind_gust="30",
        peak_wind_drct="999",
    ),
]

BRONZE_REPORTS = [
    *[report(None, None, MARCH)] * 3,
    *(
        report(station, "2023-03-12 05:30", MARCH, tmpf=1.0, vsby=2.0)
        for station in ("", " ", "a/b=c%20", "007")
    ),
    *(
        report("A1", "2023-03-12 04:00", MARCH, drct=drct, sknt=5.0)
        for drct in (350.0, 10.0, -5.0, 361.0)
    ),
    *(
        report("A2", "2023-03-12 04:00", MARCH, drct=drct, sknt=30.0, wxcodes="")
        for drct in (0.0, 180.0)
    ),
    *(
        report("A1", f"2023-04-02 {time}", APRIL, vsby=0.5)
        for time in ("00:00", "01:30", "03:00:01", "06:00:02")
    ),
    *(
        report("A3", f"2023-04-09 0{hour}:00", APRIL, tmpf=tmpf)
        for hour, tmpf in enumerate((9.0, 8.0, 90.0, 7.0))
    ),
    *[
        report("A3", "2023-04-09 02:00", APRIL, tmpf=90.0),
        report("A3", "2023-04-09 05:59", APRIL, tmpf=6.0),
    ],
    *(
        report("A3", time, MAY, skyc2=" ovc ", skyl2=400.0)
        for time in ("2023-04-09 04:00", "2023-05-20 00:00")
    ),
    *(
        report(f"E{lon}", "2023-05-02 00:10", MAY, lat=10.0, lon=lon, tmpf=lon)
        for lon in (179.9, -179.95, 181.0)
    ),
    *(
        report(station, "2023-05-02 00:50", MAY, lat=10.0, lon=179.9)
        for station in ("E1", "E2")
    ),
    report("A1", "2023-02-27 00:00", MAY),
    report("A1", "1969-12-31 23:59:59.5", MARCH),
]

FACT_ROWS = [
    *(
        make_fact_row(
            f"m{day}", "A1", f"2023-02-{day:02}", lat=5.0 + (day % 9 == 0), lon=5.0
        )
        for day in range(1, 28)
    ),
    make_fact_row(
        "m28",
        "A1",
        "2023-02-27",
        lat=4.0,
        lon=9.0,
        present_weather_code=" -ra  +RA RA - --sn ß",
    ),
    *(
        make_fact_row(f"s{index}", f"S{index}", "2023-01-05", lat=-20.0, lon=30.0)
        for index in range(6)
    ),
    *(
        make_fact_row(f"c{lat}", f"C{lat}", "2023-01-05", lat=lat, lon=30.0)
        for lat in (-19.8, -19.59, -19.37)
    ),
    make_fact_row(
        "c9", "C9", "2023-01-05", lat=-19.2, lon=30.0, sea_level_pressure=1000.0
    ),
    *(
        make_fact_row(f"d{lon}", f"D{lon}", "2022-12-31 23:59", lat=60.0, lon=lon)
        for lon in (179.9, -179.8, 200.0)
    ),
    *(
        make_fact_row(f"p{lon}", f"P{lon}", "2023-01-01", lat=89.95, lon=lon)
        for lon in (0.0, 170.0)
    ),
    make_fact_row("alone", "A1", "2021-05-01"),
]

REVISIONS = [
    make_revision(1, 9, "alone", "A1", "2021-06-01", air_temperature=1.0),
    make_revision(2, 1, "alone", "A1", "2023-01-01", air_temperature=2.0),
    *[make_revision(2, 2, "alone", "A9", "2023-02-01")] * 2,
    make_revision(3, 3, "new", "A1", "2024-01-01"),
]

EDGE_CASE_ROWS = {
    "station_catalogs": CATALOGS,
    "feed_responses": RESPONSES,
    "landing_files": LANDING_FILES,
    "raw_files": RAW_FILES,
    "raw_observations": RAW_REPORTS,
    "bronze_observations": BRONZE_REPORTS,
    "silver_observations": FACT_ROWS,
    "observation_revisions": REVISIONS,
}


def write_with_edge_cases(source_dir: str, target_dir: str) -> None:
    """Copy each dataset to ``target_dir`` with its edge-case rows appended."""
    for name, rows in EDGE_CASE_ROWS.items():
        edge_cases = make_arrow_table(name, rows)
        source_table = pq.read_table(
            dataset_path(source_dir, name), columns=edge_cases.column_names
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), dataset_path(target_dir, name)
        )
