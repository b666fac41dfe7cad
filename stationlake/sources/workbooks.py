"""Parse downloaded workbooks into tables. Python only extracts cells; Spark interprets them."""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    array_size,
    coalesce,
    col,
    exists,
    get,
    inline,
    lit,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stationlake.functions.clock import day_of, parse_timestamp
from stationlake.functions.naming import resolve_family
from stationlake.functions.rules import first_matching_rule
from stationlake.operators.layout import spread
from stationlake.parameters import POLLUTANT_FAMILY, POLLUTANTS, WEATHER
from stationlake.session import register_module_by_value
from stationlake.sources.xlsx import read_sheet
from stationlake.storage.scratch import cached
from stationlake.storage.tables import save

register_module_by_value(__name__)

# Header of the timestamp column in the portal's workbooks.
TIME_HEADING = "Fecha"

_SHEET_SCHEMA = (
    "problem string, detail string, header array<string>, "
    "rows array<struct<row_no: int, first_cell: string, numbers: array<double>>>"
)
_WORKBOOKS_PER_BATCH = 32


def _parse_first_sheet(content: bytes | None) -> dict:
    if not content:
        return {"problem": "empty"}
    try:
        rows = read_sheet(io.BytesIO(content))
    except Exception as error:
        # Catch broadly: the bytes are in memory, so any failure means a malformed file, and each
        # codec raises its own exception types.
        return {"problem": "unreadable", "detail": ascii(error)}
    header = rows.pop(1, {})
    columns = range(
        1, max((n for n, cell in header.items() if cell != ""), default=0) + 1
    )

    def get_numbers(cells: dict) -> list[float | None]:
        return [
            cell if isinstance(cell, float) else None
            for cell in map(cells.get, columns)
        ]

    return {
        "header": [str(header.get(column_no, "")) for column_no in columns],
        "rows": [
            (row_no, str(row.get(1, "")), get_numbers(row))
            for row_no, row in rows.items()
        ],
    }


def parse_workbooks(downloads_df: DataFrame) -> DataFrame:
    """Replace each download's ``content`` with its first sheet's ``header`` and data ``rows``.

    Unreadable files do not fail the job; they get a ``problem`` code and an optional ``detail``.
    """
    sheet_type = StructType.fromDDL(_SHEET_SCHEMA)
    arrow_type = to_arrow_type(sheet_type)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _WORKBOOKS_PER_BATCH):
                chunk = batch.slice(start, _WORKBOOKS_PER_BATCH)
                sheets = pa.array(
                    list(map(_parse_first_sheet, chunk["content"].to_pylist())),
                    arrow_type,
                )
                yield chunk.drop_columns("content").append_column("sheet", sheets)

    metadata_df = downloads_df.drop("content")
    schema = metadata_df.withColumn("sheet", lit(None).cast(sheet_type)).schema
    return (
        spread(downloads_df)
        .mapInArrow(parse, schema)
        .select(*metadata_df.columns, "sheet.*")
    )


def expected_header(family_col: str) -> Column:
    """Return the expected workbook header for the family in ``family_col``."""
    pollutant_codes = when(
        resolve_family(family_col) == POLLUTANT_FAMILY, lit(list(POLLUTANTS))
    )
    return array_prepend(pollutant_codes.otherwise(lit(list(WEATHER))), TIME_HEADING)


def workbook_check(downloads_df: DataFrame) -> DataFrame:
    """Check that each download is a readable workbook for the requested family and period."""

    def is_outside_period(row: Column) -> Column:
        day = day_of(parse_timestamp(row["first_cell"], seconds=False))
        return day.isNull() | (day < col("date_from")) | (day > col("date_to"))

    status = first_matching_rule(
        {
            "wrong_columns": col("header") != expected_header("family"),
            "no_rows": array_size("rows") == 0,
            "wrong_period": exists("rows", is_outside_period),
        },
        otherwise="ok",
    )
    sheets_df = parse_workbooks(
        downloads_df.select("seq", "family", "date_from", "date_to", "content")
    )
    return sheets_df.select(
        "seq",
        coalesce("problem", status).alias("status"),
        array_size("rows").cast("bigint").alias("n_rows"),
    )


def sheet_values(sheets_df: DataFrame) -> DataFrame:
    """Unpivot sheets to one row per data cell, skipping column A and columns with no header.

    Missing cells and text cells have a null ``value``.
    """
    rows_df = sheets_df.select("seq", "station", "header", inline("rows"))
    timestamped_df = rows_df.withColumn(
        "ts", parse_timestamp("first_cell", seconds=False)
    )
    cells_df = timestamped_df.select(
        "*", posexplode("header").alias("position", "parameter")
    )
    return cells_df.where((col("position") > 0) & (col("parameter") != "")).select(
        "seq",
        "row_no",
        (col("position") + 1).alias("column_no"),
        "station",
        "ts",
        "parameter",
        get("numbers", "position").alias("value"),
    )


def load_workbooks(downloads_df: DataFrame, root: str) -> DataFrame:
    """Write cell values to ``root/values`` and record unreadable downloads in ``root/quarantine``.

    Returns the saved values table.
    """
    with cached(
        parse_workbooks(downloads_df.select("seq", "station", "content"))
    ) as sheets_df:
        failed_df = sheets_df.where(col("problem").isNotNull())
        errors_df = failed_df.select(
            "seq", "station", col("problem").alias("reason"), "detail"
        )
        save(errors_df, f"{root}/quarantine")
        return save(sheet_values(sheets_df), f"{root}/values")
