"""Queries that apply the naming and date functions to the raw requests in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions import clock, naming
from stationlake.sources.tables import Dataset


def station_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the path-safe station slug for each request."""
    requests = Dataset(spark, data_dir).table("requests")
    return requests.select("request_id", naming.station_slug("station").alias("slug"))


def landing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage key for each request."""
    key = naming.landing_key(clock.parse_date("date_from"), "family", "station")
    return (
        Dataset(spark, data_dir)
        .table("requests")
        .select("request_id", key.alias("landing_key"))
    )


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-month period beginning on each request's start date."""
    bounds = clock.month_bounds(clock.parse_date("date_from"))
    requests = Dataset(spark, data_dir).table("requests")
    return requests.withColumn("bounds", bounds).select("request_id", "bounds.*")
