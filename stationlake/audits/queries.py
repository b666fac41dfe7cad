"""Predefined audit queries over a data directory. Tables are written to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.audits import arrivals, files, history, names, restatement, runs
from stationlake.plans.backfill import backfill_plan
from stationlake.sources.tables import Dataset
from stationlake.storage.scratch import unique_run_path
from stationlake.storage.tables import save


def monthly_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each station's monthly run."""
    return runs.monthly_run_status(Dataset(spark, data_dir).table("task_runs"))


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, run durations and the most frequent error per station and family."""
    return runs.task_reliability(Dataset(spark, data_dir).table("task_runs"))


def stale_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale extracts that need to be landed again."""
    data = Dataset(spark, data_dir)
    return runs.stale_landings(data.table("task_runs"), data.readings)


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays to determine when a month is ready to land."""
    return arrivals.arrival_delays(Dataset(spark, data_dir).catalog_readings())


def unlanded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings skipped by a full backfill."""
    data = Dataset(spark, data_dir)
    return arrivals.unlanded_readings(data.readings, data.stations)


def approx_reporting_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a HyperLogLog sketch per arrival month and estimate distinct station-minutes."""
    summaries = arrivals.minute_summaries(Dataset(spark, data_dir).catalog_readings())
    return arrivals.estimate_reporting_minutes(
        save(summaries, unique_run_path(spark, "minute_summaries"))
    )


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost, unrecorded and unexpected extracts."""
    data = Dataset(spark, data_dir)
    plan = backfill_plan(data.stations)
    return files.landing_reconciliation(
        plan, data.table("task_runs"), data.table("raw_files")
    )


def overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overwritten keys and flag those that lost date coverage."""
    return files.overwrite_audit(Dataset(spark, data_dir).table("raw_files"))


def duplicate_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical files under different keys."""
    return files.duplicate_downloads(Dataset(spark, data_dir).table("raw_files"))


def station_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog station for each unknown name in readings and requests."""
    data = Dataset(spark, data_dir)
    station_names = data.readings.select("station").union(
        data.table("requests").select("station")
    )
    return names.station_suggestions(station_names, data.stations)


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station names that would overwrite each other's files or produce an empty slug."""
    data = Dataset(spark, data_dir)
    return names.slug_collisions(
        data.stations, data.table("requests"), data.table("raw_files")
    )


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the version history of every changed value and return the saved table."""
    data = Dataset(spark, data_dir)
    versions = history.value_history(data.readings, data.table("corrections"))
    return save(versions, unique_run_path(spark, "value_history"))


def daily_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published daily means that later readings and corrections have changed."""
    data = Dataset(spark, data_dir)
    corrections = data.table("corrections")
    return restatement.daily_restatement(
        data.catalog_readings(), corrections, data.limits
    )
