"""Reader for semicolon-delimited exports with a station, a timestamp and 13 values per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    size,
    split,
    trim,
    when,
)

from stationlake.functions.clock import parse_timestamp
from stationlake.functions.rules import first_matching_rule
from stationlake.parameters import CODES, value_columns
from stationlake.session import settings
from stationlake.storage.tables import save

_LEADING_FIELDS = 2
_PLAIN_VALUES_PATTERN = (
    rf"\A[^;]*+;[^;]*+(?:;(?:-?[0-9]++(?:\.[0-9]++)?)?){{{len(CODES)}}}\z"
)
# Allow more concurrent writers than output partitions so tasks skip sorting by partition column.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as one row per line. A ``line_id`` is unique within one read."""
    return spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )


def parse_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add a rejection ``reason`` (null for valid lines).

    Fields are not unquoted or trimmed, and values must be empty or plain decimals. Lines are split
    manually because Spark's CSV reader is more lenient (it accepts exponents and ``NaN``).
    """
    fields = col("fields")
    value_cols = {
        name: get(fields, position).try_cast("double")
        for position, name in enumerate(value_columns(), _LEADING_FIELDS)
    }
    reason = first_matching_rule(
        {
            "blank_line": coalesce(trim("line_text"), lit("")) == "",
            "wrong_field_count": size(fields) != _LEADING_FIELDS + len(CODES),
            "no_station": col("station") == "",
            "bad_time": col("ts").isNull(),
            "bad_number": ~col("line_text").rlike(_PLAIN_VALUES_PATTERN),
        }
    )
    ts = parse_timestamp(get(fields, 1), seconds=True)
    return (
        lines_df.withColumn("fields", split("line_text", ";"))
        .withColumns({"station": get(fields, 0), "ts": ts, **value_cols})
        .withColumn("reason", reason)
        .drop("fields")
    )


def load_exports(lines_df: DataFrame, root: str) -> DataFrame:
    """Parse and write the lines in a single pass, and return the saved table of valid rows.

    Valid rows are written to ``root/lines/table=readings`` and invalid rows to
    ``root/lines/table=quarantine``. Only invalid rows retain ``line_text``.
    """
    is_invalid = col("reason").isNotNull()
    routed_df = parse_export_lines(lines_df).withColumns(
        {
            "line_text": when(is_invalid, col("line_text")),
            "table": when(is_invalid, "quarantine").otherwise("readings"),
        }
    )
    with settings(lines_df.sparkSession, _UNSORTED_WRITE_SETTINGS):
        saved_df = save(routed_df, f"{root}/lines", partition_by="table")
    return saved_df.filter(col("table") == "readings").drop(
        "line_text", "reason", "table"
    )
