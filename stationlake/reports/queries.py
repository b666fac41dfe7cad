"""Predefined report queries over a data directory. Tables are written to a new run directory."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.cleaning import codes_with_limits
from stationlake.parameters import LINEAR_WEATHER_CODES, POLLUTANTS
from stationlake.reports import pollution, summaries, weather
from stationlake.sources.tables import Dataset
from stationlake.storage.scratch import unique_run_path
from stationlake.storage.tables import save


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly means of all cleaned readings to a table and read it back."""
    means = summaries.hourly_means(Dataset(spark, data_dir).clean())
    return save(means, unique_run_path(spark, "hourly_means"))


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily mean, minimum and maximum, excluding wind direction."""
    return summaries.daily_statistics(
        Dataset(spark, data_dir).hourly(POLLUTANTS + LINEAR_WEATHER_CODES)
    )


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's typical weekly profile."""
    return summaries.weekly_profile(Dataset(spark, data_dir).hourly(POLLUTANTS))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pollutants by month, year and overall, per station and for the network."""
    return summaries.period_rollup(Dataset(spark, data_dir).hourly(POLLUTANTS))


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pollutant's seasonally adjusted change per year."""
    return summaries.trend_slopes(Dataset(spark, data_dir).hourly(POLLUTANTS))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of the individual pollutant values."""
    return summaries.approx_value_quantiles(Dataset(spark, data_dir).clean(POLLUTANTS))


def ozone_8h_maximum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily maximum of the rolling eight-hour ozone mean."""
    return pollution.ozone_8h_maximum(Dataset(spark, data_dir).hourly(["O3"]))


def limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly exceedances for the parameters that have a limit."""
    data = Dataset(spark, data_dir)
    return pollution.limit_exceedances(
        data.hourly(codes_with_limits(data.limits)), data.limits
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find town-wide episodes above an hourly limit."""
    data = Dataset(spark, data_dir)
    return pollution.pollution_episodes(
        data.hourly(codes_with_limits(data.limits)), data.limits
    )


def air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the air-quality index per station and hour."""
    data = Dataset(spark, data_dir)
    return pollution.air_quality_index(
        data.hourly(codes_with_limits(data.limits)), data.limits
    )


def worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's ten most polluted station-days per pollutant."""
    data = Dataset(spark, data_dir)
    return pollution.worst_days(data.hourly(POLLUTANTS), data.stations)


def pollution_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pollutant levels by wind direction."""
    return weather.pollution_rose(
        Dataset(spark, data_dir).clean([*POLLUTANTS, "DD", "VV"])
    )


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each pollutant and each weather parameter."""
    return weather.weather_correlation(
        Dataset(spark, data_dir).hourly(POLLUTANTS + LINEAR_WEATHER_CODES)
    )
