"""End-to-end landing jobs over a data directory, each writing to a new run directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stationlake.landing import (
    archive,
    backfill,
    configured,
    downloads,
    export,
    extracts,
)
from stationlake.landing.corrections import apply_corrections
from stationlake.landing.current import CurrentReadings
from stationlake.landing.ledger import Ledger
from stationlake.landing.zone import LandingZone
from stationlake.operators.extraction import (
    PARTITION_COLUMNS,
    match_readings,
    with_extract_stats,
)
from stationlake.operators.selection import split_by_arrival
from stationlake.parameters import WEATHER_FAMILY
from stationlake.plans.backfill import Schedule, planned_extracts
from stationlake.sources.tables import Dataset
from stationlake.storage.scratch import write_checkpoint, unique_run_path

CONFIGURED_STATION = "Avda. Río Zarván (Glorieta)"

_LEDGER_COLUMNS = ("landing_key", "station", "family", "date_from", "n_rows")


def _build_full_landing(data: Dataset, name: str) -> LandingZone:
    zone = LandingZone(data.spark, unique_run_path(data.spark, name))
    zone.land(data.readings, planned_extracts(data.stations))
    return zone


def station_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the configured station's weather data for September 2025 and read it back."""
    data = Dataset(spark, data_dir)
    root = unique_run_path(spark, "station_extract")
    extract = extracts.Extract(
        CONFIGURED_STATION, WEATHER_FAMILY, "2025-09-01", "2025-09-30"
    )
    return extracts.land_extract(data.readings, data.stations, root, extract)


def station_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all months for the configured station, weather first, and summarize each extract."""
    root = unique_run_path(spark, "station_backfill")
    return backfill.station_backfill(
        Dataset(spark, data_dir).readings, root, CONFIGURED_STATION
    )


def configured_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every station named in the requests, rejecting unsafe names."""
    data = Dataset(spark, data_dir)
    root = unique_run_path(spark, "configured_backfills")
    requests = data.table("requests")
    return configured.backfill_configured(requests, data.readings, data.stations, root)


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all stations, months and families, and return the landed table."""
    data = Dataset(spark, data_dir)
    root = unique_run_path(spark, "monthly_backfill")
    return backfill.monthly_backfill(data.readings, data.stations, root).read()


def backfill_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on incomplete scheduled runs, stopping and resuming once, and return the ledger."""
    data = Dataset(spark, data_dir)
    root = unique_run_path(spark, "backfill_catchup")
    task_runs = data.table("task_runs")
    backfill.catch_up(data.readings, data.stations, root, task_runs, max_steps=1)
    backfill.catch_up(data.readings, data.stations, root, task_runs)
    return LandingZone(spark, root).ledger.read().select(*_LEDGER_COLUMNS)


def request_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest user-entered request for each key and return the ledger."""
    data = Dataset(spark, data_dir)
    root = unique_run_path(spark, "request_landing")
    zone = extracts.land_requests(
        data.table("requests"), data.readings, data.stations, root
    )
    return zone.ledger.read().drop("family", "date_from", "date_to", "complete")


def partitioned_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, overwrite 2025 weather with each month's first day, and return partition stats."""
    data = Dataset(spark, data_dir)
    zone = _build_full_landing(data, "partitioned_landing")
    first_day_extracts = (
        planned_extracts(data.stations, Schedule(first_month="2025-01"))
        .filter(col("family") == WEATHER_FAMILY)
        .withColumn("date_to", col("date_from"))
    )
    zone.land(data.readings, first_day_extracts)
    by_partition = zone.read().groupBy(*PARTITION_COLUMNS)
    return by_partition.agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def corrected_relanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill, merge the corrections, and return the landed table."""
    data = Dataset(spark, data_dir)
    zone = _build_full_landing(data, "corrected_relanding")
    apply_corrections(zone, data.table("corrections"))
    return zone.read()


def landed_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill, then pivot weather and pollutant values to one row per reading."""
    return _build_full_landing(Dataset(spark, data_dir), "landed_to_wide").read_wide()


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill, compact it into an archive, and summarize the archive."""
    zone = _build_full_landing(Dataset(spark, data_dir), "landing_compaction")
    archived = archive.compact(
        zone, f"{unique_run_path(spark, 'landing_compaction')}/archive"
    )
    return archived.groupBy("year", "family", "station").agg(
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def landing_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record backfill row counts in two batches that overlap by a month, and return the ledger."""
    data = Dataset(spark, data_dir)
    planned = write_checkpoint(planned_extracts(data.stations))
    stats = write_checkpoint(
        with_extract_stats(planned, match_readings(data.readings, planned))
    )
    ledger = Ledger(spark, f"{unique_run_path(spark, 'landing_ledger')}/ledger")
    ledger.record(stats.filter(col("date_from") <= "2024-12-01"))
    ledger.record(stats.filter(col("date_from") >= "2024-12-01"))
    return ledger.read().select(*_LEDGER_COLUMNS)


def current_readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current readings table from an initial load and two incremental upserts."""
    data = Dataset(spark, data_dir)
    table = CurrentReadings(spark, unique_run_path(spark, "current_readings_upsert"))
    for batch_id, batch in enumerate(
        split_by_arrival(data.readings, "2025-01-01", "2025-07-01")
    ):
        table.merge(batch, data.stations, name=str(batch_id))
    return table.read()


def raw_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest download for each key unparsed, and return each file's size and digest."""
    root = unique_run_path(spark, "raw_file_landing")
    return downloads.raw_file_landing(Dataset(spark, data_dir).table("raw_files"), root)


def legacy_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the downloads to a single key per station, family and month."""
    data = Dataset(spark, data_dir)
    root = unique_run_path(spark, "legacy_key_migration")
    return downloads.migrate_keys(data.table("raw_files"), data.stations, root)


def workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a full backfill as one workbook per station, month and family."""
    data = Dataset(spark, data_dir)
    root = unique_run_path(spark, "workbook_export")
    return export.export_workbooks(data.readings, planned_extracts(data.stations), root)
