"""Export extracts as XLSX workbooks at their storage keys.

The unit of parallelism is the sheet, which XLSX limits to about a million rows. Sheets are
sorted, rendered, compressed and read back in parallel, so the single task that writes a large
workbook only has to copy their compressed bytes.
"""

from collections.abc import Iterator
from itertools import chain, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    when,
)

from stationlake.operators.extraction import match_readings, with_extract_stats
from stationlake.operators.layout import repartition_by_key
from stationlake.operators.sequences import with_positions
from stationlake.parameters import POLLUTANT_FAMILY, POLLUTANTS, WEATHER
from stationlake.session import register_module_by_value
from stationlake.sources.workbooks import TIME_HEADING
from stationlake.sources.xlsx import (
    MAX_ROWS,
    count_rows_and_cells,
    pack_sheet,
    write_workbook,
)
from stationlake.storage.objects import open_store
from stationlake.storage.scratch import write_checkpoint

register_module_by_value(__name__)

_SHEET_KEY = ["landing_key", "sheet"]
_ROW_ORDER = ["ts", "reading_id"]
_COLUMN_LETTERS = "ABCDEFGH"
_TEXT_START = '" t="inlineStr"><is><t>'
_TEXT_END = "</t></is></c>"


def export_workbooks(
    readings: DataFrame,
    extracts: DataFrame,
    root: str,
    rows_per_sheet: int = MAX_ROWS - 1,
) -> DataFrame:
    """Write one workbook per extract, overwriting any existing file, and read back its statistics.

    Rows are ordered by timestamp, then reading ID, and overflow onto additional sheets, each with
    a header. An extract with no readings produces a header-only workbook.
    """
    extracts = write_checkpoint(extracts)
    extract_stats = with_extract_stats(extracts, match_readings(readings, extracts))
    n_sheets = greatest(ceil(col("n_readings") / rows_per_sheet), lit(1))
    workbooks = write_checkpoint(extract_stats.withColumn("n_sheets", n_sheets))
    _write_workbooks(
        _compress_sheets(_assign_sheets(readings, workbooks, rows_per_sheet)), root
    )
    return _read_workbook_stats(workbooks, root)


def _assign_sheets(
    readings: DataFrame, workbooks: DataFrame, rows_per_sheet: int
) -> DataFrame:
    """Assign each reading a ``sheet`` number. Empty workbooks get one placeholder row of nulls."""
    is_multi_sheet = col("n_sheets") > 1
    empty_workbooks = workbooks.filter(col("n_readings") == 0).select(
        "landing_key", "family"
    )
    single_sheet_rows = (
        match_readings(readings, workbooks.filter(~is_multi_sheet))
        .unionByName(empty_workbooks, allowMissingColumns=True)
        .withColumn("sheet", lit(1).cast("bigint"))
    )
    if workbooks.filter(is_multi_sheet).isEmpty():
        return single_sheet_rows
    multi_sheet_rows = match_readings(readings, workbooks.filter(is_multi_sheet))
    numbered = with_positions(multi_sheet_rows, ["landing_key"], _ROW_ORDER)
    sheet = floor(col("position") / rows_per_sheet) + 1
    return single_sheet_rows.unionByName(
        numbered.withColumn("sheet", sheet).drop("position")
    )


def _compress_sheets(df: DataFrame) -> DataFrame:
    """Return one row of ``packed`` bytes per sheet. Spark renders the XML; Python compresses it."""
    row_no = row_number().over(Window.partitionBy(_SHEET_KEY).orderBy(_ROW_ORDER)) + 1
    is_first_row = col("row_no") == "2"
    header = when(col("family") == POLLUTANT_FAMILY, _render_header_row(POLLUTANTS))
    markup = concat_ws(
        "",
        when(is_first_row, header.otherwise(_render_header_row(WEATHER))),
        _render_data_row(),
    )
    rendered = (
        repartition_by_key(df, _SHEET_KEY)
        .withColumn("row_no", row_no.cast("string"))
        .select(*_SHEET_KEY, is_first_row.alias("opens_sheet"), markup.alias("markup"))
    )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(_concat_markup_by_sheet, batches))
        for (key, sheet), sheet_chunks in groupby(chunks, itemgetter(*_SHEET_KEY)):
            compressed = pack_sheet(sheet, map(itemgetter("markup"), sheet_chunks))
            yield pa.record_batch(
                {"landing_key": [key], "sheet": [sheet], "packed": [compressed]}
            )

    return rendered.mapInArrow(
        compress_partition, "landing_key string, sheet bigint, packed binary"
    )


def _concat_markup_by_sheet(batch: pa.RecordBatch) -> list[dict]:
    """Concatenate the markup of consecutive rows in a batch into one chunk per sheet."""
    offsets = np.union1d(
        [0], np.flatnonzero(batch["opens_sheet"].to_numpy(zero_copy_only=False))
    )
    markup_by_sheet = pa.ListArray.from_arrays(
        np.append(offsets, batch.num_rows), batch["markup"]
    )
    sheet_keys = batch.select(_SHEET_KEY).take(offsets)
    return sheet_keys.append_column(
        "markup", pc.binary_join(markup_by_sheet, "")
    ).to_pylist()


def _write_workbooks(sheets: DataFrame, root: str) -> None:
    store = open_store(sheets.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_sheets = chain.from_iterable(batch.to_pylist() for batch in batches)
        for key, workbook_sheets in groupby(sorted_sheets, itemgetter("landing_key")):
            with store.replace(key) as stream:
                write_workbook(stream, map(itemgetter("packed"), workbook_sheets))
            yield pa.record_batch({"landing_key": [key]})

    by_workbook = repartition_by_key(sheets, ["landing_key"]).sortWithinPartitions(
        _SHEET_KEY
    )
    by_workbook.mapInArrow(write_partition, "landing_key string").write.format(
        "noop"
    ).mode("append").save()


def _read_workbook_stats(workbooks: DataFrame, root: str) -> DataFrame:
    store = open_store(workbooks.sparkSession, root)

    def read_sheet_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sheets = batch.to_pylist()
            for sheet in sheets:
                with store.open(sheet["landing_key"]) as file:
                    sheet["n_rows"], sheet["n_cells"] = count_rows_and_cells(
                        file, sheet.pop("sheet")
                    )
                    sheet["n_bytes"] = file.size()
            yield pa.RecordBatch.from_pylist(sheets)

    sheet_numbers = explode(sequence(lit(1), "n_sheets")).alias("sheet")
    sheet_stats = repartition_by_key(
        workbooks.select("landing_key", sheet_numbers), _SHEET_KEY
    ).mapInArrow(
        read_sheet_stats,
        "landing_key string, n_rows bigint, n_cells bigint, n_bytes bigint",
    )
    return sheet_stats.groupBy("landing_key").agg(
        F.sum("n_rows").alias("n_readings"),
        F.sum(col("n_cells") - col("n_rows")).alias("n_values"),
        F.max("n_bytes").alias("n_bytes"),
    )


def _render_header_row(codes: tuple[str, ...]) -> str:
    cells = "".join(
        f'<c r="{letter}1{_TEXT_START}{text}{_TEXT_END}'
        for letter, text in zip(_COLUMN_LETTERS, (TIME_HEADING, *codes))
    )
    return f'<row r="1">{cells}</row>'


def _render_data_row() -> Column:
    def render_cell(letter: str, prefix: str, content: str, suffix: str) -> str:
        return (
            f"""concat('<c r="{letter}', row_no, '{prefix}', {content}, '{suffix}')"""
        )

    def render_value_cell(index: int, letter: str) -> str:
        value = f"get(values, {index})"
        numeric_cell = render_cell(letter, '"><v>', f"string({value})", "</v></c>")
        # XLSX has no numeric representation for NaN or infinity, so write them as text.
        text_cell = render_cell(letter, _TEXT_START, f"string({value})", _TEXT_END)
        return f"if(abs({value}) < double('inf'), {numeric_cell}, {text_cell})"

    # Omit zero seconds to match the portal's format; other timestamps keep their seconds.
    time_cell = render_cell(
        "A", _TEXT_START, "regexp_replace(string(ts), ':00$', '')", _TEXT_END
    )
    value_cells = ", ".join(starmap(render_value_cell, enumerate(_COLUMN_LETTERS[1:])))
    cells = f"{time_cell}, concat_ws('', {value_cells})"
    return expr(f"""concat('<row r="', row_no, '">', {cells}, '</row>')""")
