"""Queries that run the selection operators on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import extraction, selection
from stationlake.operators.catalog import stations_with_valid_slugs
from stationlake.plans.backfill import backfill_plan
from stationlake.schemas import MONTH_PARTITION_COLUMN
from stationlake.sources.tables import Dataset


def time_range_filter(
    spark: SparkSession,
    data_dir: str,
    date_from: str = "2024-02-29",
    date_to: str = "2025-09-30",
    time_from: str = "06:30",
    time_to: str = "18:59",
) -> DataFrame:
    """Filter the readings of all stations to one continuous time range."""
    readings = Dataset(spark, data_dir).readings
    filtered_df = selection.time_range_filter(
        readings, date_from, date_to, time_from, time_to
    )
    return filtered_df.drop(MONTH_PARTITION_COLUMN)


def station_filter(
    spark: SparkSession, data_dir: str, station: str = "QUELMOR"
) -> DataFrame:
    """Filter the readings to the single station that matches a full or partial name."""
    dataset = Dataset(spark, data_dir)
    return selection.station_filter(dataset.readings, dataset.stations, station).drop(
        MONTH_PARTITION_COLUMN
    )


def parameter_family_select(
    spark: SparkSession, data_dir: str, family: str = "contaminante"
) -> DataFrame:
    """Select the columns of one parameter family from all readings."""
    return selection.parameter_family_select(Dataset(spark, data_dir).readings, family)


def backfill_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the output rows of a full backfill without writing them."""
    dataset = Dataset(spark, data_dir)
    plan = backfill_plan(stations_with_valid_slugs(dataset.stations))
    return extraction.backfill_extract(dataset.readings, plan)
