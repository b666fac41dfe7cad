"""Reports relating pollutant levels to weather conditions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, struct, when

from stationlake.functions.rules import MIN_SPREAD
from stationlake.operators.reshape import unpivot_parameters, summarize_parameters
from stationlake.parameters import LINEAR_WEATHER_CODES, value_columns

CALM_BELOW_SPEED = 0.5
CALM_SECTOR = -1
SECTORS = 16
MIN_SHARED_HOURS = 24


def pollution_rose(clean_df: DataFrame) -> DataFrame:
    """Compute each pollutant's mean and share of values by wind sector (0 is north, -1 is calm)."""
    sector_width = 360 / SECTORS
    sector_idx = pmod(
        floor((col("dd") + sector_width / 2) / sector_width), lit(SECTORS)
    )
    sector = (
        when(col("vv") < CALM_BELOW_SPEED, CALM_SECTOR)
        .otherwise(sector_idx)
        .cast("int")
    )
    binned_df = (
        clean_df.dropna(subset=["dd", "vv"])
        .withColumn("sector", sector)
        .drop("dd", "vv")
    )
    sector_stats_df = summarize_parameters(
        binned_df, ["station", "sector"], n_values="count({0})", mean_value="avg({0})"
    )
    share = col("n_values") / F.sum("n_values").over(
        Window.partitionBy("station", "parameter")
    )
    return sector_stats_df.filter(col("n_values") > 0).select(
        "station", "parameter", "sector", "n_values", "mean_value", share.alias("share")
    )


def weather_correlation(hourly_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pollutant with each weather parameter, per station.

    Each pair uses only hours in which both were measured and requires at least 24 such hours. The
    correlation is null if either series is constant.
    """
    weather_cols = value_columns(LINEAR_WEATHER_CODES)
    nested_df = hourly_df.withColumn("weather", struct(weather_cols)).drop(
        *weather_cols
    )
    pollutants_df = unpivot_parameters(nested_df, ["station", "weather.*"])
    pollutant_sql = "if({0} IS NULL, NULL, value)"
    spread_sql = (
        f"least(max({{0}}) - min({{0}}), max({pollutant_sql}) - min({pollutant_sql}))"
    )
    corr_sql = (
        "regr_sxy(value, {0}) / sqrt(regr_sxx(value, {0}) * regr_syy(value, {0}))"
    )
    correlations_df = summarize_parameters(
        pollutants_df.withColumnRenamed("parameter", "pollutant"),
        ["station", "pollutant"],
        n_hours="count({0})",
        correlation=f"if({spread_sql} >= {MIN_SPREAD}, greatest(-1, least(1, {corr_sql})), NULL)",
    )
    eligible_df = correlations_df.filter(col("n_hours") >= MIN_SHARED_HOURS)
    return eligible_df.withColumnRenamed("parameter", "weather")
