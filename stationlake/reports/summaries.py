"""Means, percentiles and trends over hours, days, weeks, months and years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    format_string,
    lit,
    median,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from stationlake.functions import clock
from stationlake.operators.reshape import render_value_expressions, summarize_parameters
from stationlake.parameters import WIND_DIRECTION

MIN_HOURS_PER_DAY = 18
QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}

# Below this resultant length, the wind unit vectors cancel out and the mean direction is undefined.
_MIN_RESULTANT = 1e-6


def hourly_means(clean_df: DataFrame) -> DataFrame:
    """Compute the mean per station, clock hour and parameter, omitting groups with no values.

    Wind direction uses the circular mean, so 350 and 10 average to 0, and 360 is normalized to 0.
    """

    def build_mean_sql(name: str) -> str:
        if name.upper() != WIND_DIRECTION:
            return f"avg({name})"
        resultant = f"sum(sin(radians({name}))), sum(cos(radians({name})))"
        direction = f"round(pmod(degrees(atan2({resultant})), 360), 3) % 360"
        return f"if(hypot({resultant}) >= {_MIN_RESULTANT}, {direction}, NULL)"

    with_hour_df = clean_df.withColumn(
        "hour_start", clock.hour_start(clock.epoch_hour("ts"))
    )
    means_df = summarize_parameters(
        with_hour_df,
        ["station", "hour_start"],
        n_values="count({0})",
        mean_value=build_mean_sql,
    )
    return means_df.filter(col("n_values") > 0)


def rolling_means(clean_df: DataFrame, hours: int = 24) -> DataFrame:
    """Compute the mean of individual readings over sliding windows that start on every hour.

    Values are pre-aggregated per clock hour, so only hourly totals are exploded into windows. A
    window that has readings but no valid values has ``n_values`` 0.
    """
    aggs = render_value_expressions(
        clean_df, "sum({0}) AS {0}", "count({0}) AS {0}_count"
    )
    sums_df = clean_df.groupBy("station", clock.epoch_hour("ts").alias("hour")).agg(
        *map(expr, aggs)
    )
    hour = col("hour")
    window_starts = explode(sequence(hour - (hours - 1), hour))
    windows_df = summarize_parameters(
        sums_df.repartition("station").withColumn("start", window_starts),
        ["station", "start"],
        n_values="sum({0}_count)",
        total="sum({0})",
    )
    return windows_df.select(
        "station",
        "parameter",
        clock.hour_start("start").alias("window_start"),
        clock.hour_start(col("start") + hours).alias("window_end"),
        "n_values",
        try_divide("total", "n_values").alias("mean_value"),
    )


def daily_statistics(hourly_df: DataFrame) -> DataFrame:
    """Compute the daily mean, min and max of hourly means. A ``complete`` day has 18+ hours."""
    daily_df = summarize_parameters(
        hourly_df.withColumn("day", clock.epoch_hour_to_date("hour")),
        ["station", "day"],
        n_hours="count({0})",
        mean_value="avg({0})",
        min_value="min({0})",
        max_value="max({0})",
    )
    n_hours = col("n_hours")
    return daily_df.filter(n_hours > 0).withColumn(
        "complete", n_hours >= MIN_HOURS_PER_DAY
    )


def weekly_profile(hourly_df: DataFrame) -> DataFrame:
    """Compute the mean and median for each hour of the week, with Monday as weekday 1.

    Each group contains at most one value per week.
    """
    time_keys = {
        "weekday": weekday(clock.epoch_hour_to_date("hour")) + 1,
        "hour_of_day": clock.hour_of_day("hour"),
    }
    aggs = {
        "n_hours": "count({0})",
        "mean_value": "avg({0})",
        "median_value": "median({0})",
    }
    profile_df = summarize_parameters(
        hourly_df.withColumns(time_keys), ["station", *time_keys], **aggs
    )
    return profile_df.filter(col("n_hours") > 0).select(
        "station", "parameter", *time_keys, *aggs
    )


def period_rollup(hourly_df: DataFrame) -> DataFrame:
    """Roll up station and network means by month, year and overall, with the prior-year mean."""
    scopes = (["station"], [])
    periods = (["year", "month"], ["year"], [])
    grouping_sets = [
        ["parameter", *scope, *period] for scope in scopes for period in periods
    ]
    rollup_df = (
        _aggregate_monthly(hourly_df)
        .groupingSets(grouping_sets, "parameter", "station", "year", "month")
        .agg(
            F.sum("n_hours").alias("n_hours"),
            (F.sum("total") / F.sum("n_hours")).alias("mean_value"),
            F.max("highest").alias("max_value"),
        )
    )
    year, month = col("year"), col("month")
    period = (
        when(year.isNull(), "all")
        .when(month.isNull(), format_string("%04d", year))
        .otherwise(format_string("%04d-%02d", year, month))
    )
    year_window = Window.partitionBy("parameter", "station", month).orderBy(year)
    prior_year_mean = F.max("mean_value").over(year_window.rangeBetween(-1, -1))
    return rollup_df.withColumn("mean_year_before", prior_year_mean).select(
        "parameter",
        when(col("station").isNull(), "network").otherwise("station").alias("scope"),
        coalesce("station", lit("all")).alias("station"),
        period.alias("period"),
        "n_hours",
        "mean_value",
        "max_value",
        when(year.isNotNull(), col("mean_year_before")).alias("mean_year_before"),
    )


def trend_slopes(hourly_df: DataFrame) -> DataFrame:
    """Compute the seasonal Sen slope: the median annual change between matching calendar months.

    Only monthly means are paired, each with at most one mean from every earlier year.
    """
    point = struct("year", (col("total") / col("n_hours")).alias("mean"))
    window = Window.partitionBy("station", "parameter", "month").orderBy("year")
    prior_points = collect_list(point).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_point = col("then")
    slope = (point["mean"] - prior_point["mean"]) / (
        point["year"] - prior_point["year"]
    )
    return (
        _aggregate_monthly(hourly_df)
        .withColumn("earlier", prior_points)
        .withColumn("then", explode("earlier"))
        .groupBy("station", "parameter")
        .agg(count("*").alias("n_pairs"), median(slope).alias("slope_per_year"))
    )


def approx_value_quantiles(clean_df: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate yearly percentiles of individual readings using mergeable quantile sketches.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    probabilities = ", ".join(map(str, QUANTILES.values()))
    accuracy = round(1 / rank_error)
    yearly_df = summarize_parameters(
        clean_df.withColumn("year", F.year("ts")),
        ["station", "year"],
        n_values="count({0})",
        estimates=f"percentile_approx({{0}}, array({probabilities}), {accuracy})",
    )
    estimates = {
        name: col("estimates")[position] for position, name in enumerate(QUANTILES)
    }
    return (
        yearly_df.filter(col("n_values") > 0).withColumns(estimates).drop("estimates")
    )


def _aggregate_monthly(hourly_df: DataFrame) -> DataFrame:
    day = clock.epoch_hour_to_date("hour")
    monthly_df = summarize_parameters(
        hourly_df.withColumns({"year": F.year(day), "month": F.month(day)}),
        ["station", "year", "month"],
        n_hours="count({0})",
        total="sum({0})",
        highest="max({0})",
    )
    return monthly_df.filter(col("n_hours") > 0)
