"""Tests for raw download storage, workbook parsing and export, and other file formats."""

import io
import math
import re
import zipfile
from datetime import date, datetime
from pathlib import Path

import pytest

from stationlake.landing import queries as landing
from stationlake.landing.downloads import migrate_keys, raw_file_landing
from stationlake.landing.export import export_workbooks
from stationlake.landing.zone import meta_path
from stationlake.parameters import POLLUTANTS, WEATHER
from stationlake.plans.backfill import Schedule, planned_extracts
from stationlake.session import settings
from stationlake.sources import queries as sources
from stationlake.sources.downloads import read_stored_downloads
from stationlake.sources.exports import load_exports, read_export_lines
from stationlake.sources.tables import Dataset, readings_scan
from stationlake.sources.workbooks import load_workbooks, workbook_check
from stationlake.sources.xlsx import read_sheet
from tests import build
from tests.build import at, catalog, download, reading, collect_sorted, table
from tests.compare import view

HEADER = ["Fecha", *WEATHER]


def read_stored_files(root):
    return {name: Path(root, name).read_bytes() for name in build.data_files(root)}


def workbook(rows):
    return build.workbook(build.sheet_xml(rows))


def test_latest_valid_download_overwrites_landing_key(spark, root):
    # Placeholder contents are enough because this test never parses the files.
    downloads = [
        download(2, b"\x00\xffnew"),
        download(1, b"old"),
        download(3, None),
        download(4, b"", family="contaminante"),
        download(5, b"x", family=".."),
        download(6, b"x", station="東京"),
    ]
    Path(root, "2024/3/METEO").mkdir(parents=True)
    Path(root, "2024/3/METEO/Plaza_Mayor.xlsx").write_bytes(b"from an earlier run")
    Path(root, "2024/3/METEO/Other.xlsx").write_bytes(b"left alone")
    for _ in range(2):
        landed_df = raw_file_landing(table(spark, "raw_files", downloads), root)
        assert collect_sorted(landed_df, "seq", "n_bytes") == [(2, 5), (4, 0)]
        assert read_stored_files(root) == {
            "2024/3/METEO/Plaza_Mayor.xlsx": b"\x00\xffnew",
            "2024/3/METEO/Other.xlsx": b"left alone",
            "2024/3/CONTAMINANTE/Plaza_Mayor.xlsx": b"",
        }
    quarantine_df = spark.read.parquet(meta_path(root, "quarantine/downloads"))
    assert collect_sorted(quarantine_df, "seq", "reason") == [
        (3, "no_content"),
        (5, "bad_family"),
        (6, "unusable_slug"),
    ]


def test_family_is_limited_to_max_directory_name_length(spark, root):
    downloads = [
        download(length, b"x", family="f" * length) for length in (201, 255, 256)
    ]
    landed_df = raw_file_landing(table(spark, "raw_files", downloads), root)
    assert collect_sorted(landed_df, "seq") == [(201,), (255,)]
    quarantine_df = spark.read.parquet(meta_path(root, "quarantine/downloads"))
    assert collect_sorted(quarantine_df, "seq", "reason") == [(256, "family_too_long")]


def test_migrate_keys_uses_canonical_station_and_family(spark, root):
    downloads = [
        download(1, b"a"),
        download(2, b"b", station="mayor", family="contaminantes"),
        download(3, b"c", family="CONTAMINANTE"),
        download(4, b"d", station="Norte"),
    ]
    stations = catalog(spark, "Plaza Mayor")
    mapping_df = migrate_keys(table(spark, "raw_files", downloads), stations, root)
    actions = [action for _, action in collect_sorted(mapping_df, "seq", "action")]
    assert actions == ["superseded", "moved", "kept", "unresolved"]
    assert read_stored_files(root) == {
        "2024/3/METEO/Plaza_Mayor.xlsx": b"b",
        "2024/3/CONTAMINANTE/Plaza_Mayor.xlsx": b"c",
    }


def test_workbook_check_reports_status_for_each_failure_mode(spark):
    valid = workbook(
        {1: HEADER, 2: ["2024-03-31 23:59", 1], 3: [], 7: ["2024-03-01 00:00"]}
    )
    # The corrupt files are synthetic.
    cases = [
        (dict(content=valid), "ok", 2),
        (dict(content=valid, family=None, date_from=None, date_to=None), "ok", 2),
        (dict(content=None), "empty", None),
        (dict(content=b""), "empty", None),
        (dict(content=b"<html>busy</html>"), "unreadable", None),
        (dict(content=valid[:-30]), "unreadable", None),
        (dict(content=valid[:-420] + bytes(20) + valid[-400:]), "unreadable", None),
        (dict(content=build.workbook("<row><c>")), "unreadable", None),
        (
            dict(content=build.workbook('<row r="99999999999"><c/></row>')),
            "unreadable",
            None,
        ),
        (dict(content=valid, family="contaminante"), "wrong_columns", 2),
        (dict(content=workbook({1: [*HEADER, "X"]})), "wrong_columns", 0),
        (dict(content=workbook({2: HEADER})), "wrong_columns", 1),
        (dict(content=workbook({1: HEADER})), "no_rows", 0),
        (dict(content=valid, date_to=date(2024, 3, 30)), "wrong_period", 2),
        (dict(content=workbook({1: HEADER, 2: [None, 1]})), "wrong_period", 1),
        (
            dict(content=workbook({1: HEADER, 2: ["2024-03-01 24:00"]})),
            "wrong_period",
            1,
        ),
    ]
    downloads = [download(seq, **fields) for seq, (fields, *_) in enumerate(cases)]
    assert collect_sorted(workbook_check(table(spark, "raw_files", downloads))) == [
        (seq, *expected) for seq, (_, *expected) in enumerate(cases)
    ]


def test_load_workbooks_preserves_cell_positions_and_quarantines_unreadable_files(
    spark, root
):
    sparse = workbook(
        {1: ["Fecha", "R", None, " x "], 4: ["2024-03-31 02:30", "n/d", 5, -999, 6]}
    )
    no_cell_refs = build.workbook(
        '<row><c/><c t="s"><v>1</v></c></row><row><c t="s"><v>0</v></c><c><v>1E2</v></c></row>',
        shared_strings=("yesterday", "NO2"),
    )
    downloads = [
        download(1, sparse),
        download(2, no_cell_refs, None),
        download(3, b"PK"),
    ]
    assert collect_sorted(
        load_workbooks(table(spark, "raw_files", downloads), root)
    ) == [
        (1, 4, 2, "Plaza Mayor", at("2024-03-31 02:30"), "R", None),
        (1, 4, 4, "Plaza Mayor", at("2024-03-31 02:30"), " x ", -999.0),
        (2, 2, 2, None, None, "NO2", 100.0),
    ]
    assert collect_sorted(
        spark.read.parquet(f"{root}/quarantine"), "seq", "reason"
    ) == [(3, "unreadable")]


def test_workbook_check_handles_corruption_for_all_compression_methods(spark):
    xml = build.sheet_xml({1: HEADER, 2: ["2024-03-01 00:00", 1]})
    downloads = []
    # Simulate corruption by inverting a different byte in each copy of the file.
    for method in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        original = build.workbook(xml, method=method)
        for offset in range(len(original)):
            corrupt = (
                original[:offset]
                + bytes([original[offset] ^ 0xFF])
                + original[offset + 1 :]
            )
            downloads.append(download(len(downloads), corrupt))
    statuses = dict(
        collect_sorted(
            workbook_check(table(spark, "raw_files", downloads)), "seq", "status"
        )
    )
    assert len(statuses) == len(downloads)
    assert set(statuses.values()) == {"ok", "unreadable"}


def test_numeric_headers_are_read_as_strings(spark, root):
    downloads = [
        download(1, workbook({1: ["Fecha", 10, 2.5], 2: ["2024-03-01 00:00", 10]}))
    ]
    values_df = load_workbooks(table(spark, "raw_files", downloads), root)
    assert collect_sorted(values_df, "parameter", "value") == [
        ("10", 10.0),
        ("2.5", None),
    ]


def parse_sheet_with_regex(content):
    """Return the first sheet's header and rows. Relies on the sample downloads' uniform XML."""
    xml = zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet1.xml").decode()
    rows = {}
    for col_letter, row_no, tag, text in re.findall(
        r'<c r="(\w)(\d+)".*?<([tv])>(.*?)</', xml
    ):
        rows.setdefault(int(row_no), {})[ord(col_letter) - 64] = (
            float(text) if tag == "v" else text
        )
    return rows.pop(1), rows


def test_workbook_queries_match_reference_parser(spark, small_tables):
    statuses, values = [], []
    for file in Dataset(spark, small_tables).table("raw_files").collect():
        try:
            header, rows = parse_sheet_with_regex(file.content)
        except zipfile.BadZipFile:
            statuses.append((file.seq, "unreadable" if file.content else "empty", None))
            continue
        codes = POLLUTANTS if (file.family or "").upper() == "CONTAMINANTE" else WEATHER
        dates = [at(row[1]).date() for row in rows.values()]
        if list(header.values()) != ["Fecha", *codes]:
            status = "wrong_columns"
        elif not rows:
            status = "no_rows"
        elif min(dates) < (file.date_from or date.min) or max(dates) > (
            file.date_to or date.max
        ):
            status = "wrong_period"
        else:
            status = "ok"
        statuses.append((file.seq, status, len(rows)))
        for row_no, row in rows.items():
            for column_no, code in list(header.items())[1:]:
                value = (
                    row.get(column_no)
                    if isinstance(row.get(column_no), float)
                    else None
                )
                values.append(
                    (file.seq, row_no, column_no, file.station, at(row[1]), code, value)
                )

    assert collect_sorted(sources.workbook_check(spark, small_tables)) == sorted(
        statuses
    )
    assert collect_sorted(sources.workbook_values(spark, small_tables)) == sorted(
        values
    )


def test_export_splits_rows_across_sheets_without_data_loss(spark, root):
    rows = [
        reading(9, "A", "2024-03-31 02:30", r=0.1 + 0.2, hr=-999.0),
        reading(4, "A", "2024-03-31 02:30", dd=1e-7),
        reading(4, "A", "2024-03-31 02:30", dd=1e-7),
        reading(1, "A", "2024-03-31 23:59:30.25", vv=math.inf, tmp=math.nan),
        reading(2, "A", "2024-03-01 00:00"),
    ]
    extracts = planned_extracts(
        catalog(spark, "A", "B"), Schedule("2024-03", "2024-03")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        summary_df = export_workbooks(
            table(spark, "readings", rows), extracts, root, rows_per_sheet=2
        )

    files = read_stored_files(root)
    assert dict(collect_sorted(summary_df, "landing_key", "n_bytes")) == {
        k: len(files[k]) for k in files
    }
    assert collect_sorted(summary_df, "landing_key", "n_readings", "n_values") == [
        ("2024/3/CONTAMINANTE/A.xlsx", 5, 0),
        ("2024/3/CONTAMINANTE/B.xlsx", 0, 0),
        ("2024/3/METEO/A.xlsx", 5, 6),
        ("2024/3/METEO/B.xlsx", 0, 0),
    ]
    header = dict(enumerate(HEADER, 1))
    duplicate_row = {1: "2024-03-31 02:30", 3: 1e-7}
    weather_file = io.BytesIO(files["2024/3/METEO/A.xlsx"])
    assert zipfile.ZipFile(weather_file).testzip() is None
    assert [read_sheet(weather_file, sheet_no) for sheet_no in (1, 2, 3)] == [
        {1: header, 2: {1: "2024-03-01 00:00"}, 3: duplicate_row},
        {
            1: header,
            2: duplicate_row,
            3: {1: "2024-03-31 02:30", 2: 0.1 + 0.2, 7: -999.0},
        },
        {1: header, 2: {1: "2024-03-31 23:59:30.25", 4: "Infinity", 5: "NaN"}},
    ]
    status_df = workbook_check(read_stored_downloads(spark, root))
    assert (
        collect_sorted(status_df, "status", "n_rows")
        == [("no_rows", 0)] * 2 + [("ok", 2)] * 2
    )


def test_full_export_counts_match_full_backfill(spark, awkward_tables):
    columns = ["landing_key", "n_readings", "n_values"]
    expected = view("extracts", awkward_tables)[columns].itertuples(
        index=False, name=None
    )
    assert collect_sorted(
        landing.workbook_export(spark, awkward_tables), *columns
    ) == sorted(expected)


def test_every_export_line_is_loaded_or_quarantined(spark, tmp_path, root):
    empty_fields = ";" * 12
    # The malformed lines are synthetic.
    lines = {
        f"A;2024-03-01 10:00:00;1.5{empty_fields}": None,
        f"station;ts;PM10{empty_fields}": "bad_time",
        "": "blank_line",
        "A;2024-03-01 10:00:00;1": "wrong_field_count",
        f";2024-03-01 10:00:00;1{empty_fields}": "no_station",
        f"A;2024-03-01 10:00:00;1,5{empty_fields}": "bad_number",
    }
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    loaded_df = load_exports(
        read_export_lines(spark, str(tmp_path / "export.csv")), root
    )
    assert collect_sorted(loaded_df, "file_name", "ts", "pm10", "hr") == [
        ("export.csv", datetime(2024, 3, 1, 10), 1.5, None)
    ]
    quarantine_df = spark.read.parquet(f"{root}/lines/table=quarantine")
    quarantined_lines = dict(collect_sorted(quarantine_df, "line_text", "reason"))
    assert quarantined_lines == {
        line: reason for line, reason in lines.items() if reason
    }

    (tmp_path / "export.csv").write_text("nothing but a bad line")
    assert load_exports(
        read_export_lines(spark, str(tmp_path / "export.csv")), root
    ).isEmpty()


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_readings_round_trip_in_every_format(spark, root, fmt):
    rows = [
        reading(1, "Río, Sur", "2024-03-30 02:30:00.25", no2=1.5),
        reading(2, None, None),
    ]
    readings = table(spark, "readings", rows)
    readings.write.format(fmt).save(root)
    assert collect_sorted(readings_scan(spark, root, fmt)) == collect_sorted(readings)
