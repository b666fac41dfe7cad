"""Predefined planning and request validation queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.plans import backfill, requests
from stationlake.sources.tables import Dataset


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every request of a full backfill."""
    return backfill.backfill_plan(Dataset(spark, data_dir).stations)


def backfill_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the planned requests that the scheduler has not completed."""
    data = Dataset(spark, data_dir)
    return backfill.backfill_pending(
        backfill.backfill_plan(data.stations), data.table("task_runs")
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manual requests and flag those whose extracts would be misfiled."""
    data = Dataset(spark, data_dir)
    return requests.request_validation(data.table("requests"), data.stations)


def request_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and values that each valid request selects."""
    data = Dataset(spark, data_dir)
    valid_df = requests.valid_requests(data.table("requests"), data.stations)
    return requests.request_row_counts(valid_df, data.readings)


def requested_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping requests so that nothing is fetched twice."""
    data = Dataset(spark, data_dir)
    return requests.requested_spans(
        requests.valid_requests(data.table("requests"), data.stations)
    )
