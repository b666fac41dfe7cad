"""Audit trail of values changed by re-sent readings or corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from stationlake.functions.clock import epoch_hour
from stationlake.operators.cleaning import get_latest_records
from stationlake.operators.layout import broadcast_if_small
from stationlake.parameters import CODES
from stationlake.storage.scratch import write_checkpoint

_READING_KEY = ["ts", "station"]
_VALUE_KEY = [*_READING_KEY, "parameter"]

MAX_EVENTS_PER_SORT = 100_000


def value_history(
    readings: DataFrame,
    corrections: DataFrame,
    max_events_per_sort: int = MAX_EVENTS_PER_SORT,
) -> DataFrame:
    """Build the SCD Type 2 history of every value that has at least two versions.

    A reading sets all values for its station and timestamp as of ``received_at``. A correction
    sets one value as of ``issued_at``. Events that leave a value unchanged create no new version.

    A station with a stuck clock re-sends the same timestamp indefinitely, causing skew. Keys with
    more than ``max_events_per_sort`` events are therefore processed in hourly partitions.
    """
    readings = readings.dropna(subset=_READING_KEY)
    corrections = corrections.filter(col("code").isin(*CODES))
    revised_keys = write_checkpoint(_find_revised_keys(readings, corrections))
    is_skewed = col("n_events") > max_events_per_sort

    versions = _build_versions(
        _build_change_events(readings, corrections, revised_keys.filter(~is_skewed))
    )
    if not revised_keys.filter(is_skewed).isEmpty():
        skewed_versions = _build_versions_by_hour(
            _build_change_events(readings, corrections, revised_keys.filter(is_skewed))
        )
        versions = versions.unionByName(skewed_versions.select(versions.columns))

    origin = when(col("corrected"), "correction").otherwise("reading").alias("origin")
    return versions.filter((col("version") > 1) | col("valid_to").isNotNull()).select(
        "station",
        "ts",
        "parameter",
        "version",
        "value",
        origin,
        "valid_from",
        "valid_to",
    )


def _find_revised_keys(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Find the few reading keys that were re-sent or corrected. ``n_events`` is an upper bound."""
    correction_counts = corrections.groupBy("reading_id").agg(
        count("*").alias("n_corrections")
    )
    n_corrections = coalesce(F.sum("n_corrections"), lit(0))
    is_revised = (F.min("reading_id") < F.max("reading_id")) | (n_corrections > 0)
    return (
        readings.join(
            broadcast_if_small(write_checkpoint(correction_counts)),
            "reading_id",
            "left",
        )
        .groupBy(_READING_KEY)
        .agg(
            (count("*") + n_corrections).alias("n_events"), is_revised.alias("eventful")
        )
        .filter("eventful")
    )


def _build_change_events(
    readings: DataFrame, corrections: DataFrame, revised_keys: DataFrame
) -> DataFrame:
    """Build one event per value key and ``valid_from``, preferring corrections, then higher ids."""
    matched = readings.join(
        broadcast_if_small(revised_keys.select(_READING_KEY)), _READING_KEY, "left_semi"
    )
    revised_readings = write_checkpoint(
        matched.dropDuplicates(["reading_id", *_READING_KEY])
    )
    reading_events = revised_readings.unpivot(
        [
            *_READING_KEY,
            col("received_at").alias("valid_from"),
            col("reading_id").alias("id"),
        ],
        [col(code.lower()).alias(code) for code in CODES],
        "parameter",
        "value",
    ).withColumn("corrected", lit(False))
    correction_events = corrections.join(revised_readings, "reading_id").select(
        *_READING_KEY,
        col("issued_at").alias("valid_from"),
        col("correction_id").alias("id"),
        col("code").alias("parameter"),
        col("new_value").alias("value"),
        lit(True).alias("corrected"),
    )
    return get_latest_records(
        reading_events.unionByName(correction_events),
        [*_VALUE_KEY, "valid_from"],
        ["corrected", "id"],
    ).drop("id")


def _build_versions(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop no-op events, assign version numbers, and set ``valid_to`` from the next change."""
    window = Window.partitionBy(*_VALUE_KEY, *within).orderBy("valid_from")
    is_unchanged = lag(struct("value")).over(window).eqNullSafe(struct("value"))
    changes = (
        events.withColumn("repeats", is_unchanged).filter("NOT repeats").drop("repeats")
    )
    return changes.withColumns(
        {
            "version": row_number().over(window),
            "valid_to": lead("valid_from").over(window),
        }
    )


def _build_versions_by_hour(events: DataFrame) -> DataFrame:
    """Run :func:`_build_versions` per hour, then merge the results using hourly summaries."""
    hourly = _build_versions(
        events.withColumn("hour", epoch_hour("valid_from")), within=["hour"]
    )
    local_versions = write_checkpoint(hourly.withColumnRenamed("version", "step"))
    hourly_summaries = local_versions.groupBy(*_VALUE_KEY, "hour").agg(
        count("*").alias("n_steps"),
        F.min("valid_from").alias("first_at"),
        F.min("valid_to").alias("second_at"),
        min_by("value", "step").alias("first_value"),
        max_by("value", "step").alias("last_value"),
    )

    key_window = Window.partitionBy(*_VALUE_KEY)
    hour_window = key_window.orderBy("hour")
    lookahead_window = key_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # An hour's first row is not a new version if it repeats the previous hour's last value.
    is_carryover = lag("hour").over(hour_window).isNotNull() & col(
        "first_value"
    ).eqNullSafe(lag("last_value").over(hour_window))
    n_new_versions = col("n_steps") - col("n_carried")
    first_change = when(col("n_carried") == 0, col("first_at")).otherwise(
        col("second_at")
    )
    hourly_offsets = hourly_summaries.withColumn(
        "n_carried", is_carryover.cast("int")
    ).withColumns(
        {
            "offset": F.sum(n_new_versions).over(hour_window) - col("n_steps"),
            "next_change": F.min(first_change).over(lookahead_window),
        }
    )
    return (
        local_versions.join(hourly_offsets, [*_VALUE_KEY, "hour"])
        .filter(col("step") > col("n_carried"))
        .withColumn("version", (col("offset") + col("step")).cast("int"))
        .withColumn("valid_to", coalesce("valid_to", "next_change"))
    )
