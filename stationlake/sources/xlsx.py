"""Minimal streaming reader and writer for the XLSX format (ECMA-376)."""

import io
import posixpath
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

from stationlake.session import register_module_by_value

register_module_by_value(__name__)

MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Namespaces and content types defined by the file format.
_SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_PART_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

_CHUNK_BYTES = 1 << 20
_ROW, _CELL, _VALUE, _TEXT = (f"{{{_SHEET_NS}}}{tag}" for tag in ("row", "c", "v", "t"))

# A row's cells keyed by column number. Sheets, rows and columns are 1-based; a blank cell is "".
Cells = dict[int, float | str]


def read_sheet(file: IO[bytes], sheet_no: int = 1) -> dict[int, Cells]:
    """Read all rows with at least one cell, keyed by row number. Row 1 is returned as raw text."""
    with _open_sheet(file, sheet_no) as (stream, shared):
        return dict(_iter_rows(stream, shared))


def count_rows_and_cells(file: IO[bytes], sheet_no: int) -> tuple[int, int]:
    """Count the rows and cells, excluding the header, in a sheet written by :func:`pack_sheet`.

    Checks that the XML is well-formed and counts closing tags, which is much faster than parsing
    cell values.
    """
    parser = expat.ParserCreate()
    n_rows = -1
    n_cells = 0
    remainder = b""
    with _open_sheet(file, sheet_no) as (stream, _):
        while chunk := stream.read(_CHUNK_BYTES):
            parser.Parse(chunk)
            *rows, remainder = (remainder + chunk).split(b"</row>")
            n_cells += b"".join(rows[1:] if n_rows < 0 else rows).count(b"</c>")
            n_rows += len(rows)
    parser.Parse(b"", True)
    return n_rows, n_cells


@contextmanager
def _open_sheet(
    file: IO[bytes], sheet_no: int
) -> Iterator[tuple[IO[bytes], list[str]]]:
    """Yield a sheet's XML stream and the workbook's shared strings."""
    with zipfile.ZipFile(file) as archive:
        archive.getinfo("[Content_Types].xml")
        parts, shared = {}, []
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared = [
                    _extract_text(item)
                    for item in ElementTree.fromstring(archive.read(part))
                ]
        sheets = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
            "{*}sheets/*"
        )
        with archive.open(
            parts[sheets[sheet_no - 1].attrib[f"{{{_DOCUMENT_NS}}}id"]]
        ) as stream:
            yield stream, shared


def _iter_rows(stream: IO[bytes], shared: list[str]) -> Iterator[tuple[int, Cells]]:
    row_no = 0
    for _, element in ElementTree.iterparse(stream):
        if element.tag != _ROW:
            continue
        row_no = int(element.get("r", row_no + 1))
        column_no = 0
        cells = {}
        for cell in element.findall(_CELL):
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            if not (0 < row_no <= MAX_ROWS and 0 < column_no <= MAX_COLUMNS):
                raise ValueError("a cell lies outside the sheet")
            cells[column_no] = _parse_cell_value(cell, shared, heading=row_no == 1)
        element.clear()
        if cells:
            yield row_no, cells


def _column_number(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = 26 * column_no + ord(letter) - ord("A") + 1
    return column_no


def _parse_cell_value(
    cell: ElementTree.Element, shared: list[str], heading: bool
) -> float | str:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(_VALUE)
    if not raw_value:
        return _extract_text(cell)
    if cell_type == "n" and not heading:
        return float(raw_value)
    return shared[int(raw_value)] if cell_type == "s" else raw_value


def _extract_text(element: ElementTree.Element) -> str:
    return "".join(node.text or "" for node in element.iter(_TEXT))


def pack_sheet(sheet_no: int, fragments: Iterable[str]) -> bytes:
    """Compress ``<row>`` XML fragments into a ZIP archive containing a single sheet."""
    buffer = io.BytesIO()
    with (
        zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive,
        archive.open(f"xl/worksheets/sheet{sheet_no}.xml", "w") as part,
    ):
        part.write(f'<worksheet xmlns="{_SHEET_NS}"><sheetData>'.encode())
        for fragment in fragments:
            part.write(fragment.encode())
        part.write(b"</sheetData></worksheet>")
    return buffer.getvalue()


def write_workbook(file: IO[bytes], packed_sheets: Iterable[bytes]) -> None:
    """Combine :func:`pack_sheet` archives, in order, into a workbook without decompressing them."""
    entries = []
    for packed_sheet in packed_sheets:
        with zipfile.ZipFile(io.BytesIO(packed_sheet)) as sheet_archive:
            entries += sheet_archive.filelist
            entries[-1].header_offset = file.tell()
            file.write(packed_sheet[: sheet_archive.start_dir])
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.filelist += entries
        for name, part_xml in _build_package_metadata(
            range(1, len(entries) + 1)
        ).items():
            with archive.open(name, "w") as part:
                part.write(part_xml.encode())


def _build_package_metadata(sheet_ids: range) -> dict[str, str]:
    def build_relationships(rel_type: str, targets: list[str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{n}" Type="{_DOCUMENT_NS}/{rel_type}" Target="{target}"/>'
            for n, target in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{entries}</Relationships>'

    parts = [f"worksheets/sheet{n}.xml" for n in sheet_ids]
    part_types = {"workbook.xml": "sheet.main", **dict.fromkeys(parts, "worksheet")}
    types_xml = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_PART_CONTENT_TYPE.format(part_type)}"/>'
        for part, part_type in part_types.items()
    )
    sheets_xml = "".join(
        f'<sheet name="Datos {n}" sheetId="{n}" r:id="rId{n}"/>' for n in sheet_ids
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>{types_xml}</Types>'
        ),
        "_rels/.rels": build_relationships("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SHEET_NS}" xmlns:r="{_DOCUMENT_NS}">'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships("worksheet", parts),
    }
