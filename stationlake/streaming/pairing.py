"""Join a stream of corrections to the stream of readings they revise.

Either side may arrive first, with unbounded delay. A stream-stream join would therefore retain
every reading in the state store indefinitely, with all of its duplicates in one task. Instead,
both sides are appended to tables, and each batch is joined against the other side's history.
The tables are partitioned by ``reading_id`` range, so a batch reads only the ranges it contains.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from stationlake.operators.reshape import render_value_expressions
from stationlake.parameters import CODES
from stationlake.storage.tables import StoredTable, by_folder
from stationlake.streaming.feed import Batch, for_each_batch

IDS_PER_PARTITION = 1 << 22

# Covers a trillion consecutive IDs. Further ranges wrap around, which bounds partition listing.
_MAX_PARTITIONS = 1 << 18
_PAIRS_SCHEMA = (
    "correction_id bigint, reading_id bigint, station string, ts timestamp_ntz, "
    "parameter string, old_value double, new_value double, issued_at timestamp_ntz"
)


def correction_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of :func:`pair_corrections`, including the ``batch`` that wrote each row."""
    return _table(spark, f"{root}/pairs", _PAIRS_SCHEMA).read().drop("id_range")


def pair_corrections(
    readings: DataFrame,
    corrections: DataFrame,
    root: str,
    checkpoint: str,
    every: str | None = None,
    ids_per_folder: int = IDS_PER_PARTITION,
) -> StreamingQuery:
    """Append each correction exactly once, together with the original value it revises.

    ``ids_per_folder`` must not change once data has been written under ``root``.
    """
    id_range = expr(f"pmod(reading_id div {ids_per_folder:d}, {_MAX_PARTITIONS})")

    def process_batch(batch: Batch) -> None:
        def write_batch(table: StoredTable, df: DataFrame) -> None:
            batch_df = df.withColumns(
                {"id_range": id_range, "batch": lit(batch.number)}
            )
            table.overwrite(by_folder(batch_df, ["id_range"]))

        def read_history(table: StoredTable, id_ranges: set[Row]) -> DataFrame:
            df = table.read_folders(id_ranges).filter(col("batch") < batch.number)
            return df.drop(*table.partition_by)

        is_reading = col("correction_id").isNull()
        new_readings = batch.rows.filter(is_reading).select(readings.columns)
        new_corrections = (
            batch.rows.filter(~is_reading).select(corrections.columns).distinct()
        )
        reading_ranges, correction_ranges = (
            set(df.select(id_range).distinct().collect())
            for df in (new_readings, new_corrections)
        )
        readings_table = _table(
            batch.spark, f"{root}/readings", new_readings.schema.toDDL()
        )
        corrections_table = _table(
            batch.spark, f"{root}/corrections", new_corrections.schema.toDDL()
        )
        pairs_table = _table(batch.spark, f"{root}/pairs", _PAIRS_SCHEMA)
        write_batch(readings_table, new_readings)
        write_batch(corrections_table, new_corrections)

        new_reading_matches = new_readings.join(
            new_corrections.union(read_history(corrections_table, reading_ranges)),
            "reading_id",
        )
        old_reading_matches = read_history(readings_table, correction_ranges).join(
            new_corrections, "reading_id"
        )
        pairs = _to_correction_pairs(new_reading_matches.union(old_reading_matches))
        write_batch(
            pairs_table,
            pairs.join(
                read_history(pairs_table, reading_ranges | correction_ranges),
                "correction_id",
                "left_anti",
            ),
        )

    valid_corrections = corrections.filter(col("code").isin(*CODES))
    combined_stream = readings.unionByName(valid_corrections, allowMissingColumns=True)
    return for_each_batch(combined_stream, process_batch, checkpoint, every)


def _table(spark: SparkSession, path: str, schema: str) -> StoredTable:
    partition_by = ("id_range", "batch")
    return StoredTable(
        spark, path, f"{schema}, id_range bigint, batch bigint", partition_by
    )


def _to_correction_pairs(joined: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        render_value_expressions(joined, "WHEN upper('{0}') THEN {0}")
    )
    pairs = joined.selectExpr(
        "correction_id",
        "reading_id",
        "station",
        "ts",
        "code AS parameter",
        f"CASE code {when_clauses} END AS old_value",
        "new_value",
        "issued_at",
    )
    return pairs.dropDuplicates(["correction_id"])
