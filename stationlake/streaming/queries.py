"""Queries that replay a dataset through each streaming job, with restarts, in a new directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.clock import timestamp_ntz_literal
from stationlake.landing.backfill import catch_up, monthly_backfill
from stationlake.landing.downloads import get_download_index
from stationlake.landing.zone import LandingZone
from stationlake.operators.catalog import catalog_readings
from stationlake.operators.extraction import PARTITION_COLUMNS
from stationlake.operators.selection import split_by_arrival
from stationlake.plans.backfill import Schedule, planned_extracts
from stationlake.sources.tables import Dataset
from stationlake.storage.folders import Folder
from stationlake.storage.objects import with_digests
from stationlake.storage.scratch import write_checkpoint, unique_run_path
from stationlake.streaming import ingest, monitors, pairing
from stationlake.streaming.feed import Job, replay

# The stream stops at this cutoff; data received later is processed after the restart.
_RESTART_DATE = "2025-07-01"


def _run_replay(
    data: Dataset, name: str, job: Job, **deliveries: list[DataFrame]
) -> str:
    """Replay deliveries through a job in a new run directory and return its output root."""
    run_dir = unique_run_path(data.spark, name)
    root = f"{run_dir}/output"
    resumable_job = partial(job, root=root, checkpoint=f"{run_dir}/progress")
    with Folder(data.spark, run_dir).staging_area() as source_dir:
        replay(resumable_job, f"{run_dir}/{source_dir}", deliveries)
    return root


def _replay_monitor(data: Dataset, name: str, monitor: Job) -> str:
    def start_monitor(stream: DataFrame, **paths: str) -> StreamingQuery:
        return monitor(catalog_readings(stream, data.stations), **paths)

    return _run_replay(
        data,
        name,
        start_monitor,
        readings=split_by_arrival(data.readings, _RESTART_DATE),
    )


def incremental_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the readings in three incremental loads and return the landed table."""
    data = Dataset(spark, data_dir)
    job = partial(ingest.incremental_landing, stations=data.stations)
    deliveries = split_by_arrival(data.readings, "2025-01-01", _RESTART_DATE)
    root = _run_replay(data, "incremental_landing", job, readings=deliveries)
    return LandingZone(spark, root).read()


def landing_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per extract after a 2025 backfill, an overlapping stream and a catch-up load."""
    data = Dataset(spark, data_dir)
    run_dir = unique_run_path(spark, "landing_handover")
    zone = LandingZone(spark, f"{run_dir}/output")
    counts = {}

    def record_counts(name: str) -> None:
        partitions = zone.read().groupBy(*PARTITION_COLUMNS)
        counts[name] = write_checkpoint(partitions.agg(count("*").alias(name)))

    history = data.readings.filter(
        col("received_at") < timestamp_ntz_literal("2025-09-30")
    )
    monthly_backfill(history, data.stations, zone.root, Schedule(first_month="2025-01"))
    record_counts("n_after_backfill")

    live_readings = data.readings.filter(
        col("received_at") >= timestamp_ntz_literal("2025-01-01 12:00")
    )
    paths = {"root": zone.root, "checkpoint": f"{run_dir}/progress"}
    job = partial(ingest.incremental_landing, stations=data.stations, **paths)
    with Folder(spark, run_dir).staging_area() as source_dir:
        replay(
            job,
            f"{run_dir}/{source_dir}",
            {"readings": split_by_arrival(live_readings, _RESTART_DATE)},
        )
    record_counts("n_after_stream")

    catch_up(data.readings, data.stations, zone.root)
    record_counts("n_after_catchup")

    summary = planned_extracts(data.stations).withColumnRenamed(
        "date_from", "month_start"
    )
    for step_counts in counts.values():
        summary = summary.join(step_counts, list(PARTITION_COLUMNS), "left")
    return summary.select("station", "family", "month_start", *counts).fillna(0)


def stream_raw_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloads out of order and return the index with a digest of each stored file."""
    data = Dataset(spark, data_dir)
    downloads = data.table("raw_files")
    arrives_first = xxhash64("seq") < 0
    deliveries = [downloads.filter(arrives_first), downloads.filter(~arrives_first)]
    root = _run_replay(
        data, "stream_raw_file_landing", ingest.land_downloads, raw_files=deliveries
    )
    return with_digests(get_download_index(spark, root).read(), root)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the readings stream and return the resulting table."""
    data = Dataset(spark, data_dir)
    job = partial(ingest.deduplicate, stations=data.stations)
    root = _run_replay(
        data,
        "stream_deduplicate",
        job,
        readings=split_by_arrival(data.readings, _RESTART_DATE),
    )
    return ingest.unique_readings(spark, root)


def stream_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming corrections to the readings they revise."""
    data = Dataset(spark, data_dir)
    root = _run_replay(
        data,
        "stream_corrections",
        pairing.pair_corrections,
        readings=split_by_arrival(data.readings, _RESTART_DATE),
        corrections=split_by_arrival(
            data.table("corrections"), _RESTART_DATE, column="issued_at"
        ),
    )
    return pairing.correction_pairs(spark, root).drop("batch")


def stream_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain 24-hour rolling means of particulate matter and return the final windows."""
    data = Dataset(spark, data_dir)
    monitor = partial(monitors.keep_rolling_means, limits=data.limits)
    windows = monitors.window_table(
        spark, _replay_monitor(data, "stream_rolling_means", monitor)
    ).read()
    return windows.filter(col("n_values") > 0).drop("day")


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three or more consecutive hours above a limit and return the final alerts."""
    data = Dataset(spark, data_dir)
    monitor = partial(monitors.keep_limit_alerts, limits=data.limits)
    return monitors.alert_table(
        spark, _replay_monitor(data, "stream_limit_alerts", monitor)
    ).read()


def stream_uptime_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's readings and return the final uptime sessions."""
    data = Dataset(spark, data_dir)
    root = _replay_monitor(data, "stream_uptime_sessions", monitors.keep_uptime_spells)
    return monitors.uptime_session_table(spark, root).read()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's latest valid value and return the final snapshot."""
    data = Dataset(spark, data_dir)
    monitor = partial(monitors.keep_latest_values, limits=data.limits)
    return monitors.latest_values_table(
        spark, _replay_monitor(data, "stream_latest_values", monitor)
    ).read()
