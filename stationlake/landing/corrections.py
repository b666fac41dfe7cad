"""Merge reviewed corrections into the landing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, pmod, when, xxhash64

from stationlake.landing.zone import LandingZone, quarantine
from stationlake.operators.cleaning import get_latest_records
from stationlake.operators.extraction import PARTITION_COLUMNS
from stationlake.operators.layout import (
    ROWS_PER_TASK,
    scaled_shuffle_partitions,
    broadcast_if_small,
    repartition_by_key,
)
from stationlake.parameters import CODES, FIRST_CODES, POLLUTANTS, WEATHER
from stationlake.session import settings
from stationlake.storage.scratch import write_checkpoint

_VALUE_KEY = ["reading_id", "parameter"]
# Avoid another shuffle when both sides are co-partitioned on a subset of the join keys.
_COPARTITION_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def apply_corrections(zone: LandingZone, corrections: DataFrame) -> None:
    """Apply the latest correction for each value to every copy of the reading.

    The operation is idempotent and rewrites only the affected partitions. Corrections that match
    no landed row are quarantined.
    """
    spark = zone.table.spark
    zone.table.recover()
    corrections = corrections.withColumn("parameter", col("code"))
    with scaled_shuffle_partitions(spark, max(zone.size(), corrections.count())):
        matched = write_checkpoint(
            _resolve_correction_partitions(corrections, zone.read())
        )

    reason = when(col("code").isin(*CODES), "reading_not_landed").otherwise(
        "unknown_code"
    )
    unmatched = corrections.join(matched, _VALUE_KEY, "left_anti").drop("parameter")
    quarantine(unmatched.withColumn("reason", reason), zone.root, "corrections")

    affected = zone.read_extracts(
        write_checkpoint(matched.select(*PARTITION_COLUMNS).distinct())
    )
    row_counts = write_checkpoint(affected.groupBy(*PARTITION_COLUMNS).count())
    n_rows = row_counts.agg(F.sum("count")).first()[0] or 0
    with scaled_shuffle_partitions(spark, n_rows), settings(
        spark, _COPARTITION_JOIN_SETTINGS
    ):
        zone.table.replace(
            _merge_corrected_values(affected, matched, broadcast_if_small(row_counts))
        )


def _merge_corrected_values(
    landed: DataFrame, updates: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Merge corrected values into the landed rows, using one shuffle for both join and write.

    Each partition is salted into a number of buckets based on its ``count`` in ``row_counts``.
    """
    salted_key = [*PARTITION_COLUMNS, "part"]
    salt = pmod(xxhash64("reading_id"), ceil(col("count") / ROWS_PER_TASK))

    def repartition_with_salt(df: DataFrame) -> DataFrame:
        with_counts = df.join(row_counts, list(PARTITION_COLUMNS))
        return repartition_by_key(
            with_counts.withColumn("part", salt).drop("count"), salted_key
        )

    updates = repartition_with_salt(updates).hint("shuffle_hash")
    value = when(col("corrected"), col("new_value")).otherwise(col("value"))
    return (
        repartition_with_salt(landed)
        .join(updates, [*salted_key, *_VALUE_KEY], "left")
        .withColumn("value", value)
    )


def _resolve_correction_partitions(
    corrections: DataFrame, landed: DataFrame
) -> DataFrame:
    """Match the latest correction for each landed value to every partition containing that value.

    A partition contains all of a family's parameters for each reading, so the lookup only needs
    the rows for the family's first parameter.
    """
    latest = get_latest_records(corrections, _VALUE_KEY, ["issued_at", "correction_id"])
    code = col("parameter")
    first_family_code = when(code.isin(*POLLUTANTS), POLLUTANTS[0]).when(
        code.isin(*WEATHER), WEATHER[0]
    )
    reading_partitions = landed.filter(code.isin(*FIRST_CODES)).select(
        "reading_id", code.alias("first_of_family"), *PARTITION_COLUMNS
    )
    return (
        latest.withColumn("first_of_family", first_family_code)
        .hint("shuffle_hash")
        .join(reading_partitions, ["reading_id", "first_of_family"])
        .select(
            *_VALUE_KEY, *PARTITION_COLUMNS, "new_value", lit(True).alias("corrected")
        )
        .distinct()
    )
