"""Detect sensor drift against the network median, which is robust to a few faulty stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, max_by, struct, try_divide

from stationlake.functions import clock
from stationlake.functions.rules import comparable
from stationlake.operators.cleaning import mean_values
from stationlake.operators.reshape import unpivot_parameters, render_value_expressions

MIN_NETWORK_STATIONS = 5
MIN_DAYS_PER_SIDE = 5


def with_network_median(means: DataFrame, period: str) -> DataFrame:
    """Pair each station's ``value`` with the ``network`` median for its ``period`` and parameter.

    ``means`` has one row per station and period, so each window is bounded by the catalog size.
    Periods in which fewer than five stations measured the parameter are excluded.
    """
    count_sql = f"count({{0}}) OVER (PARTITION BY {period}) AS {{0}}_count"
    median_sql = f"median({{0}}) OVER (PARTITION BY {period}) AS {{0}}_median"
    paired = unpivot_parameters(
        means.selectExpr("*", *render_value_expressions(means, count_sql, median_sql)),
        ["station", period],
        network=f"if({{0}}_count >= {MIN_NETWORK_STATIONS}, {{0}}_median, NULL)",
    )
    return paired.filter("network IS NOT NULL")


def network_bias(hourly: DataFrame) -> DataFrame:
    """Compute each sensor's monthly mean and its ratio to the network's over the same hours."""
    month = clock.month_start(clock.epoch_hour_to_date("hour")).alias("month_start")
    return (
        with_network_median(hourly, "hour")
        .groupBy("station", "parameter", month)
        .agg(
            count("*").alias("n_hours"),
            avg("value").alias("station_mean"),
            avg("network").alias("network_mean"),
        )
        .withColumn("ratio", try_divide("station_mean", "network_mean"))
    )


def level_shifts(clean_df: DataFrame) -> DataFrame:
    """Find the strongest change point in each sensor's daily ratio to the network median.

    Each day is scored as a least-squares split of the series into two levels, using running
    sums. Ties resolve to the earliest day.
    """
    daily = mean_values(clean_df, clock.day_of("ts").alias("day"))
    ratios = (
        with_network_median(daily, "day")
        .filter(col("network") > 0)
        .withColumn("ratio", col("value") / col("network"))
    )
    sensor_window = Window.partitionBy("station", "parameter").orderBy("day")
    preceding = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = sensor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = ratios.select(
        "station",
        "parameter",
        col("day").alias("shift_day"),
        count("*").over(full_window).alias("n_days"),
        count("*").over(preceding).alias("n_before"),
        F.sum("ratio").over(full_window).alias("total"),
        F.sum("ratio").over(preceding).alias("total_before"),
    )
    m = col("n_before")
    n = col("n_days") - col("n_before")
    avg_before = col("total_before") / m
    avg_after = (col("total") - col("total_before")) / n
    gain = comparable(m * n / (m + n) * (avg_after - avg_before) ** 2)
    split = struct(
        "shift_day", avg_before.alias("ratio_before"), avg_after.alias("ratio_after")
    )
    return (
        splits.filter(least(m, n) >= MIN_DAYS_PER_SIDE)
        .groupBy("station", "parameter", "n_days")
        .agg(max_by(split, struct(gain, n)).alias("best"))
        .select("station", "parameter", "n_days", "best.*")
    )
