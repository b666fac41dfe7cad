"""Predefined data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.parameters import CODES, POLLUTANTS
from stationlake.quality import coverage, drift, faults, sampling
from stationlake.sources.tables import Dataset


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, out-of-range and valid values per station, month and parameter."""
    data = Dataset(spark, data_dir)
    return coverage.value_profile(data.catalog_readings(), data.limits)


def data_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of hours with a valid value for every month of the backfill."""
    data = Dataset(spark, data_dir)
    return coverage.data_capture(
        data.hourly(CODES), data.stations, data.table("parameter_limits")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's outages of more than two hours."""
    return coverage.reporting_gaps(Dataset(spark, data_dir).catalog_readings())


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps of up to three hours in the hourly pollutant series."""
    return coverage.gap_interpolation(Dataset(spark, data_dir).hourly(POLLUTANTS))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pollutant sensors that repeated one value for six hours or more."""
    return faults.stuck_sensor_runs(Dataset(spark, data_dir).clean(POLLUTANTS))


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pollutant values that spike above both adjacent readings."""
    return faults.value_spikes(Dataset(spark, data_dir).clean(POLLUTANTS))


def network_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant sensor's monthly bias against the network median."""
    return drift.network_bias(Dataset(spark, data_dir).hourly(POLLUTANTS))


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pollutant sensor's strongest change point relative to the network median."""
    return drift.level_shifts(Dataset(spark, data_dir).clean(POLLUTANTS))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of up to 20 readings per station and month."""
    return sampling.review_sample(Dataset(spark, data_dir).catalog_readings())
