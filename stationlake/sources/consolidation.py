"""Consolidate downloaded workbooks into a validated table keyed by station and timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, struct, when

from stationlake.functions.clock import day_of, parse_timestamp
from stationlake.functions.naming import resolve_family
from stationlake.functions.rules import first_matching_rule
from stationlake.operators.catalog import resolve_stations
from stationlake.operators.cleaning import Limits, valid_value_sql
from stationlake.parameters import FAMILIES, value_columns
from stationlake.sources.workbooks import expected_header, parse_workbooks
from stationlake.storage.scratch import cached
from stationlake.storage.tables import save


def consolidate_workbooks(
    downloads_df: DataFrame, stations: DataFrame, limits: Limits, root: str
) -> DataFrame:
    """Overwrite ``root/readings`` with a wide table of both families and return the saved table.

    Each family is deduplicated by station and timestamp, keeping the last row of the latest
    download. Missing and out-of-range values in that row are null, not backfilled from older rows.
    Rejected files and rows are written to ``root/quarantine``; files have a null ``row_no``.
    """
    file_error = first_matching_rule(
        {
            "unknown_station": col("n_hits") == 0,
            "ambiguous_station": col("n_hits") > 1,
            "wrong_columns": col("header") != expected_header("family"),
        }
    )
    day = day_of("ts")
    row_error = first_matching_rule(
        {
            "bad_time": day.isNull(),
            "outside_period": (day < col("date_from")) | (day > col("date_to")),
        }
    )
    is_valid = col("reason").isNull()
    parsed_df = parse_workbooks(resolve_stations(downloads_df, stations))
    with cached(
        parsed_df.withColumn("reason", coalesce("problem", file_error))
    ) as sheets_df:
        rows_df = (
            sheets_df.filter(is_valid)
            .select("seq", "station", "family", "date_from", "date_to", inline("rows"))
            .withColumn("ts", parse_timestamp("first_cell", seconds=False))
            .withColumn("reason", row_error)
        )
        rejected_rows_df = rows_df.filter(~is_valid).select("seq", "row_no", "reason")
        rejected_files_df = sheets_df.filter(~is_valid).select("seq", "reason")
        save(
            rejected_rows_df.unionByName(rejected_files_df, True), f"{root}/quarantine"
        )
        return save(
            _select_latest_rows(rows_df.filter(is_valid), limits), f"{root}/readings"
        )


def _select_latest_rows(rows_df: DataFrame, limits: Limits) -> DataFrame:
    def get_latest_row(family: str) -> Column:
        record = when(
            resolve_family("family") == family, struct("seq", "row_no", "numbers")
        )
        return F.max(record).alias(family)

    raw_value_cols = {
        name: col(f"{family}.numbers")[position]
        for family, codes in FAMILIES.items()
        for position, name in enumerate(value_columns(codes), 1)
    }
    value_exprs = (
        f"{valid_value_sql(name, limits)} AS {name}" for name in value_columns()
    )
    seq_exprs = (f"{family}.seq AS {family.lower()}_seq" for family in FAMILIES)
    latest_df = rows_df.groupBy("station", "ts").agg(*map(get_latest_row, FAMILIES))
    return latest_df.withColumns(raw_value_cols).selectExpr(
        "station", "ts", *value_exprs, *seq_exprs
    )
