"""Builders for small test input tables. Columns omitted from a row default to null."""

import io
import zipfile
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake import schemas

SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def at(text: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(text) if isinstance(text, str) else text


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schemas.TABLES[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), schemas.TABLES[name])


def catalog(spark: SparkSession, *labels: str) -> DataFrame:
    rows = [
        {"station_id": station_id, "station": label}
        for station_id, label in enumerate(labels, 1)
    ]
    return table(spark, "stations", rows)


def reading(reading_id, station, ts, received_at=None, **values) -> dict:
    timestamps = {"ts": at(ts), "received_at": at(received_at or ts or "2024-01-01")}
    return dict(reading_id=reading_id, station=station, **timestamps, **values)


def request(
    request_id, station, family, date_from, date_to, time_from=None, time_to=None
) -> dict:
    return dict(
        request_id=request_id,
        station=station,
        family=family,
        date_from=date_from,
        date_to=date_to,
        time_from=time_from,
        time_to=time_to,
    )


def correction(
    correction_id, reading_id, code, new_value, issued_at="2024-06-01"
) -> dict:
    return dict(
        correction_id=correction_id,
        reading_id=reading_id,
        code=code,
        new_value=new_value,
        issued_at=at(issued_at),
    )


def download(seq, content, station="Plaza Mayor", family="METEO", **dates) -> dict:
    dates = {"date_from": date(2024, 3, 1), "date_to": date(2024, 3, 31), **dates}
    return dict(seq=seq, station=station, family=family, content=content, **dates)


def sheet_xml(rows: dict[int, list]) -> str:
    """Render rows keyed by row number as XML. Cells are strings, numbers or None (omitted)."""

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t>{value}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_row(row_num: int, values: list) -> str:
        cells = (
            render_cell(f"{column}{row_num}", value)
            for column, value in zip("ABCDEFGHIJ", values)
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>'

    return "".join(render_row(row_num, values) for row_num, values in rows.items())


def workbook(
    rows_xml: str,
    shared_strings: tuple[str, ...] = (),
    method: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    """Build an XLSX workbook without using the library's own writer."""
    strings_xml = "".join(f"<si><t>{text}</t></si>" for text in shared_strings)
    parts = {
        "[Content_Types].xml": "<Types/>",
        "xl/workbook.xml": (
            f'<workbook xmlns="{SHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
            '<sheets><sheet name="A" sheetId="1" r:id="s"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            "<Relationships>"
            f'<Relationship Id="s" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/data.xml"/>'
            f'<Relationship Id="t" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NS}">{strings_xml}</sst>',
        "xl/worksheets/data.xml": (
            f'<worksheet xmlns="{SHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as sorted tuples, with nulls last."""
    rows = [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def data_files(root: str) -> dict[str, int]:
    """Map the relative path of each non-hidden file under `root` to its modification time."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*") if path.is_file())
    visible_paths = (
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    )
    return {str(path): (root / path).stat().st_mtime_ns for path in visible_paths}


def corrupt_files(root: str, pattern: str) -> dict[str, int]:
    """Corrupt the matching files so that any job reading them fails."""
    paths = list(Path(root).glob(pattern))
    assert paths
    for path in paths:
        path.write_bytes(b"made up for the test, and no longer Parquet")
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in paths}
