"""Queries that run the models on a data directory. Model artifacts go to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.models import (
    anomalies,
    calibration,
    factors,
    groups,
    neighbours,
    predictions,
)
from stationlake.models import profiles as shapes
from stationlake.operators.cleaning import codes_with_limits
from stationlake.parameters import POLLUTANTS
from stationlake.sources.tables import Dataset
from stationlake.storage.scratch import unique_run_path


def no2_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a day-ahead model of hourly NO2 and forecast every hour from 2025 on."""
    hourly = Dataset(spark, data_dir).hourly(["NO2"])
    return predictions.no2_forecast(hourly, unique_run_path(spark, "no2_forecast"))


def exceedance_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for exceedances within three hours and return probabilities from 2025 on."""
    dataset = Dataset(spark, data_dir)
    hourly = dataset.hourly(sorted({*codes_with_limits(dataset.limits), "VV"}))
    root = unique_run_path(spark, "exceedance_warning")
    return predictions.exceedance_warning(hourly, dataset.limits, root)


def weather_adjusted_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model NO2 from weather and calendar, and return expected and observed values from 2025 on."""
    hourly = Dataset(spark, data_dir).hourly(["NO2", "VV", "TMP"])
    return predictions.weather_adjusted_no2(
        hourly, unique_run_path(spark, "weather_adjusted_no2")
    )


def pm25_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute PM25 for hours where it is missing and for held-out days."""
    hourly = Dataset(spark, data_dir).hourly(["PM10", "PM25", "NO2", "VV", "HR"])
    return predictions.pm25_imputation(
        hourly, unique_run_path(spark, "pm25_imputation")
    )


def robust_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each pollutant sensor's gain and offset against the network."""
    return calibration.fit_robust_calibration(
        Dataset(spark, data_dir).hourly(POLLUTANTS)
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each hour relative to its station."""
    hourly = Dataset(spark, data_dir).hourly(anomalies.COMPONENTS)
    return anomalies.anomaly_scores(hourly, unique_run_path(spark, "anomaly_scores"))


def similar_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations whose NO2 series are similar enough to be interchangeable."""
    dataset = Dataset(spark, data_dir)
    return groups.similar_station_groups(dataset.hourly(["NO2"]), dataset.stations)


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five earlier station-days with the most similar daily NO2 profile."""
    return neighbours.similar_days(
        shapes.day_profiles(Dataset(spark, data_dir).hourly(["NO2"]))
    )


def day_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station-days into six clusters by their normalized daily NO2 profile."""
    profiles = shapes.day_profiles(Dataset(spark, data_dir).hourly(["NO2"]))
    return shapes.day_profile_clusters(
        profiles, unique_run_path(spark, "day_profile_clusters")
    )


def source_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station's hourly pollution into traffic, dust and regional background."""
    hourly = Dataset(spark, data_dir).hourly(POLLUTANTS)
    return factors.source_factors(hourly, unique_run_path(spark, "source_factors"))
