"""Streaming jobs that maintain rolling means, alerts, uptime sessions and latest values.

Each job expects readings with a non-null station and timestamp, such as the output of
``catalog_readings`` on a stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions import clock
from stationlake.operators import cleaning
from stationlake.operators.cleaning import Limits
from stationlake.operators.days import (
    STATION_DAY,
    StationDays,
    distinct_station_days,
    expand_to_adjacent_days,
)
from stationlake.operators.reshape import summarize_parameters
from stationlake.operators.sequences import merge_spans
from stationlake.parameters import value_columns
from stationlake.reports.pollution import limit_alerts
from stationlake.reports.summaries import rolling_means
from stationlake.session import settings
from stationlake.storage.scratch import write_checkpoint
from stationlake.storage.tables import StoredTable, by_folder
from stationlake.streaming.feed import Batch, for_each_batch
from stationlake.streaming.journal import Journal

PARTICLES = ("PM10", "PM25")
MAX_UPTIME_GAP_MINUTES = 90
SILENT_AFTER_HOURS = 24

# Each state store partition writes files in every batch; one row per station needs few partitions.
_LATEST_VALUES_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def window_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the output table of :func:`keep_rolling_means`.

    Windows without a valid value have an ``n_values`` of 0.
    """
    schema = (
        "station string, parameter string, window_start timestamp_ntz, window_end timestamp_ntz, "
        "n_values bigint, mean_value double, day date"
    )
    return StoredTable(spark, f"{root}/windows", schema, ("day",))


def keep_rolling_means(
    readings: DataFrame,
    limits: Limits,
    root: str,
    checkpoint: str,
    codes: Sequence[str] = PARTICLES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain means over 24-hour windows that slide by one hour.

    A re-sent reading must retract its previous version from 24 windows, which a windowed aggregate
    cannot do. Instead, windows that start on an affected day or the day before are recomputed.
    """

    def process_batch(batch: Batch) -> None:
        journal = Journal(batch, f"{root}/journal")
        journal.add(batch.rows)
        start_days = StationDays(
            expand_to_adjacent_days(
                distinct_station_days(batch.rows), before=1
            ).distinct()
        )
        input_days = StationDays(
            expand_to_adjacent_days(start_days.rows, after=1).distinct()
        )
        means = rolling_means(
            cleaning.clean_values(journal.read(input_days), limits, codes)
        )
        means_with_day = means.withColumn("day", clock.day_of("window_start"))
        recomputed = means_with_day.join(start_days.rows, STATION_DAY, "left_semi")

        def merge_windows(existing: DataFrame) -> DataFrame:
            unaffected = existing.join(start_days.rows, STATION_DAY, "left_anti")
            return by_folder(unaffected.unionByName(recomputed), ["day"])

        window_table(batch.spark, root).update(
            merge_windows, within=zip(start_days.dates)
        )

    return for_each_batch(
        _select_reading_columns(readings, codes), process_batch, checkpoint, every
    )


def alert_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the output table of :func:`keep_limit_alerts`."""
    schema = (
        "station string, parameter string, first_hour timestamp_ntz, last_hour timestamp_ntz, "
        "peak double"
    )
    return StoredTable(spark, f"{root}/alerts", schema)


def keep_limit_alerts(
    readings: DataFrame,
    limits: Limits,
    root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each run of three or more consecutive hours above an hourly limit.

    Late and re-sent readings can extend, merge, split or retract alerts. Alerts within one day of
    an affected day are recomputed; the existing alerts determine which additional days to read.
    """
    codes = cleaning.codes_with_limits(limits)

    def explode_days(alerts: DataFrame) -> DataFrame:
        days = sequence(clock.day_of("first_hour"), clock.day_of("last_hour"))
        return alerts.withColumn("day", explode(days))

    def process_batch(batch: Batch) -> None:
        journal = Journal(batch, f"{root}/journal")
        journal.add(batch.rows)
        affected_days = write_checkpoint(
            expand_to_adjacent_days(
                distinct_station_days(batch.rows), before=1, after=1
            ).distinct()
        )

        def filter_affected(alerts: DataFrame) -> DataFrame:
            return (
                explode_days(alerts)
                .join(affected_days, STATION_DAY, "left_semi")
                .drop("day")
                .distinct()
            )

        def merge_alerts(existing: DataFrame) -> DataFrame:
            stale = filter_affected(existing)
            input_days = StationDays(
                affected_days.union(explode_days(stale).select(STATION_DAY))
            )
            cleaned = cleaning.clean_values(journal.read(input_days), limits, codes)
            recomputed = filter_affected(
                limit_alerts(cleaning.hourly_values(cleaned), limits)
            )
            unaffected = existing.join(
                stale, ["station", "parameter", "first_hour"], "left_anti"
            )
            return unaffected.unionByName(recomputed)

        alert_table(batch.spark, root).update(merge_alerts)

    return for_each_batch(
        _select_reading_columns(readings, codes), process_batch, checkpoint, every
    )


def uptime_session_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the output table of :func:`keep_uptime_spells`."""
    schema = "station string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_readings bigint"
    return StoredTable(spark, f"{root}/spells", schema)


def keep_uptime_spells(
    readings: DataFrame, root: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's uptime sessions. A gap of more than 90 minutes ends a session.

    Sessions can only grow or merge, so each batch's new readings are aggregated to one interval
    per clock hour and merged with the existing sessions.
    """

    def process_batch(batch: Batch) -> None:
        journal = Journal(batch, f"{root}/journal")
        new_readings = journal.read(journal.add_unseen(batch.rows)).filter(
            col("batch") == batch.number
        )
        hourly_spans = new_readings.groupBy("station", clock.epoch_hour("ts")).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_readings"),
        )

        def merge_sessions(existing: DataFrame) -> DataFrame:
            spans = existing.union(hourly_spans.select(existing.columns))
            spans = spans.withColumnsRenamed({"first_ts": "start", "last_ts": "end"})
            max_gap = clock.minutes(MAX_UPTIME_GAP_MINUTES)
            sessions = merge_spans(
                spans, ["station"], max_gap, n_readings=F.sum("n_readings")
            )
            return sessions.toDF(*existing.columns)

        uptime_session_table(batch.spark, root).update(merge_sessions, once=batch.name)

    return for_each_batch(
        readings.select("reading_id", "station", "ts"), process_batch, checkpoint, every
    )


def latest_values_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the output table of :func:`keep_latest_values`."""
    schema = (
        "station string, parameter string, ts timestamp_ntz, reading_id bigint, value double, "
        "silent boolean"
    )
    return StoredTable(spark, f"{root}/board", schema)


def keep_latest_values(
    readings: DataFrame,
    limits: Limits,
    root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest valid value of each sensor, using one state row per station.

    A sensor is ``silent`` if that value is more than a day older than the latest in the table.
    """

    def latest_valid_sql(column: str) -> str:
        struct_sql = f"struct(ts, received_at, reading_id, {column} AS value)"
        return f"max(if({cleaning.valid_value_sql(column, limits)} IS NULL, NULL, {struct_sql}))"

    def process_batch(batch: Batch) -> None:
        snapshot = write_checkpoint(batch.rows)
        age = snapshot.select(F.max("ts")).scalar() - col("ts")
        is_silent = age > clock.hours(SILENT_AFTER_HOURS)
        latest_values_table(batch.spark, root).overwrite(
            snapshot.withColumn("silent", is_silent)
        )

    sensors = summarize_parameters(readings, ["station"], latest=latest_valid_sql)
    latest_values = sensors.filter(col("latest").isNotNull()).select(
        "station", "parameter", "latest.*"
    )
    with settings(readings.sparkSession, _LATEST_VALUES_SETTINGS):
        return for_each_batch(
            latest_values, process_batch, checkpoint, every, mode="complete"
        )


def _select_reading_columns(readings: DataFrame, codes: Sequence[str]) -> DataFrame:
    # Column pruning does not cross foreachBatch, so apply the projection to the stream itself.
    return readings.select(
        *cleaning.READING_KEY, *cleaning.READING_VERSION, *value_columns(codes)
    )
