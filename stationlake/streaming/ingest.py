"""Streaming ingestion jobs for the landing zone, raw downloads and deduplicated readings."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stationlake import schemas
from stationlake.landing.downloads import upsert_latest_downloads
from stationlake.landing.zone import LandingZone, meta_path
from stationlake.operators.catalog import with_rejection_reason
from stationlake.operators.days import StationDays, distinct_station_days
from stationlake.plans.backfill import FULL_SCHEDULE, Schedule, planned_extracts
from stationlake.storage.scratch import write_checkpoint
from stationlake.storage.tables import StoredTable
from stationlake.streaming.feed import Batch, for_each_batch
from stationlake.streaming.journal import Journal


def incremental_landing(
    readings: DataFrame,
    stations: DataFrame,
    root: str,
    checkpoint: str,
    schedule: Schedule = FULL_SCHEDULE,
    every: str | None = None,
) -> StreamingQuery:
    """Append each batch to the affected landing zone partitions, then update the ledger.

    Existing files are not rewritten, so a late reading adds one small file instead of rewriting
    its month. Readings already landed by a backfill or a stream with another checkpoint are skipped.
    """
    extracts = write_checkpoint(planned_extracts(stations, schedule))

    def process_batch(batch: Batch) -> None:
        batch_keys = batch.rows.select("reading_id", "station", "ts").filter(
            schedule.covers(col("ts"))
        )
        # Journal lookups are by station and day, so the timestamp does not need to be stored.
        journal_batch = replace(batch, rows=batch_keys.drop("ts"))
        journal = Journal(journal_batch, meta_path(root, f"streams/{batch.stream}"))
        journal.add(batch_keys)

        def read_previous_keys() -> DataFrame:
            days = StationDays(distinct_station_days(batch_keys))
            return journal.read(days).filter(col("batch") < batch.number)

        zone = LandingZone(batch.spark, root)
        zone.extend(
            batch.rows, extracts, batch.stream, batch.number, read_previous_keys
        )

    return for_each_batch(readings, process_batch, checkpoint, every)


def land_downloads(
    downloads: DataFrame, root: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming downloads by object key. An older download never overwrites a newer one."""

    def process_batch(batch: Batch) -> None:
        quarantine = partial(
            batch.append, path=meta_path(root, "quarantine/download_feed")
        )
        upsert_latest_downloads(batch.rows, root, quarantine, batch.name)

    return for_each_batch(downloads, process_batch, checkpoint, every)


def unique_readings(spark: SparkSession, root: str) -> DataFrame:
    """Read the output table of :func:`deduplicate`."""
    return StoredTable(spark, f"{root}/readings", schemas.READINGS).read()


def deduplicate(
    readings: DataFrame,
    stations: DataFrame,
    root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each valid reading once, however late its duplicates are; quarantine invalid rows."""

    def process_batch(batch: Batch) -> None:
        validated = with_rejection_reason(batch.rows, stations)
        is_valid = col("reason").isNull()
        batch.append(validated.filter(~is_valid), f"{root}/quarantine")
        Journal(batch, f"{root}/readings").add_unseen(validated.filter(is_valid))

    return for_each_batch(readings, process_batch, checkpoint, every)
