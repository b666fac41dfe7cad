"""Pollution reports: exceedances, episodes, air-quality index, ozone peaks and worst days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
    year,
)

from stationlake.functions import clock
from stationlake.functions.rules import comparable, exceeds, sql_double_literal
from stationlake.operators.cleaning import (
    Limits,
    hourly_exceedances,
    limit_for_parameter,
    limits_for,
)
from stationlake.operators.reshape import summarize_parameters, get_value_columns
from stationlake.operators.sequences import merge_spans
from stationlake.reports.summaries import MIN_HOURS_PER_DAY, daily_statistics

OZONE_WINDOW_HOURS = 8
MIN_OZONE_HOURS = 6
MIN_EPISODE_STATIONS = 3


def ozone_8h_maximum(hourly: DataFrame) -> DataFrame:
    """Compute each station's daily maximum of the rolling eight-hour ozone mean.

    A window ends at every clock hour, even one without data. Each window requires six hourly
    means and is assigned to the day of its last hour. The hourly means are shuffled once, before
    each is exploded into its eight windows.
    """
    hour = col("hour")
    window_end = explode(sequence(hour, hour + (OZONE_WINDOW_HOURS - 1)))
    rolling_means = (
        hourly.filter(col("o3").isNotNull())
        .repartition("station")
        .select("station", window_end.alias("closing"), "o3")
        .groupBy("station", "closing")
        .agg(avg("o3").alias("mean"), count("*").alias("n_hours"))
        .filter(col("n_hours") >= MIN_OZONE_HOURS)
    )
    return (
        rolling_means.groupBy(
            "station", clock.epoch_hour_to_date("closing").alias("day")
        )
        .agg(count("*").alias("n_windows"), F.max("mean").alias("max_8h"))
        .withColumn("complete", col("n_windows") >= MIN_HOURS_PER_DAY)
    )


def limit_exceedances(hourly: DataFrame, limits: Limits) -> DataFrame:
    """Report each year's hourly and daily exceedance counts, mean and 98th percentile.

    A count is null if the parameter has no corresponding limit. The percentile can be computed
    exactly because a sensor has at most 8,784 hourly means per year.
    """
    hourly_limit = limit_for_parameter(limits, "hourly")
    daily_limit = limit_for_parameter(limits, "daily")
    daily = summarize_parameters(
        hourly.withColumn("day", clock.epoch_hour_to_date("hour")),
        ["day", "station"],
        n_hours="count({0})",
        total="sum({0})",
        means="collect_list({0})",
    ).filter((col("n_hours") > 0) & coalesce(hourly_limit, daily_limit).isNotNull())

    n_hours = col("n_hours")
    mean = col("total") / n_hours
    is_complete = n_hours >= MIN_HOURS_PER_DAY
    yearly = daily.groupBy("station", year("day").alias("year"), "parameter").agg(
        F.sum(n_hours).alias("n_hours"),
        F.sum("total").alias("total"),
        count_if(is_complete).alias("n_days"),
        count_if(is_complete & exceeds(mean, daily_limit)).alias("n_days_over"),
        sort_array(flatten(collect_list("means"))).alias("means"),
    )
    hours_over = size(F.filter("means", lambda value: exceeds(value, col("limit"))))
    return yearly.withColumn("limit", hourly_limit).select(
        "station",
        "year",
        "parameter",
        n_hours,
        when(hourly_limit.isNotNull(), hours_over.cast("bigint")).alias("n_hours_over"),
        "n_days",
        when(daily_limit.isNotNull(), col("n_days_over")).alias("n_days_over"),
        mean.alias("annual_mean"),
        element_at("means", ceil(98 * n_hours / 100).cast("int")).alias("p98"),
    )


def pollution_episodes(hourly: DataFrame, limits: Limits) -> DataFrame:
    """Find runs of consecutive hours in which at least three stations exceeded an hourly limit."""
    episode_hours = (
        hourly_exceedances(hourly, limits)
        .groupBy("parameter", "hour")
        .agg(collect_list("station").alias("stations"), F.max("value").alias("peak"))
        .filter(size("stations") >= MIN_EPISODE_STATIONS)
    )
    # Gaps and islands: hour minus row number is constant within a run of consecutive hours.
    row_number = F.row_number().over(Window.partitionBy("parameter").orderBy("hour"))
    first_hour = F.min("hour")
    last_hour = F.max("hour")
    return (
        episode_hours.withColumn("episode", col("hour") - row_number)
        .withColumn("station", explode("stations"))
        .groupBy("parameter", "episode")
        .agg(
            clock.hour_start(first_hour).alias("first_hour"),
            clock.hour_start(last_hour).alias("last_hour"),
            (last_hour - first_hour + 1).alias("n_hours"),
            count_distinct("station").alias("n_stations"),
            F.max("peak").alias("peak"),
        )
        .drop("episode")
    )


def limit_alerts(hourly: DataFrame, limits: Limits, min_hours: int = 3) -> DataFrame:
    """Find each station's runs of ``min_hours`` or more consecutive hourly limit exceedances."""
    spans = hourly_exceedances(hourly, limits).selectExpr(
        "*", "hour AS start", "hour AS end"
    )
    runs = merge_spans(spans, ["station", "parameter"], gap=lit(1), peak=F.max("value"))
    return runs.filter(col("end") - col("start") + 1 >= min_hours).select(
        "station",
        "parameter",
        clock.hour_start("start").alias("first_hour"),
        clock.hour_start("end").alias("last_hour"),
        "peak",
    )


def air_quality_index(hourly: DataFrame, limits: Limits) -> DataFrame:
    """Return the highest sub-index and its parameter for each station and hour.

    A sub-index is the hourly mean as a percentage of its hourly limit. Ties between parameters
    are broken alphabetically.
    """

    def sub_index_sql(name: str) -> str:
        limit = sql_double_literal(limits_for(limits, "hourly").get(name.upper()))
        return f"if({limit} > 0, 100 * {name} / {limit}, NULL)"

    value_cols = sorted(get_value_columns(hourly))
    sub_indices = col("figures")
    aqi = col("index_value")
    max_pos = array_position(transform(sub_indices, comparable), comparable(aqi)).cast(
        "int"
    )
    return (
        hourly.withColumn(
            "figures", expr(f"array({', '.join(map(sub_index_sql, value_cols))})")
        )
        .withColumn("index_value", array_max(sub_indices))
        .filter(aqi.isNotNull())
        .select(
            "station",
            clock.hour_start("hour").alias("hour_start"),
            aqi,
            element_at(lit([name.upper() for name in value_cols]), max_pos).alias(
                "parameter"
            ),
            size(array_compact(sub_indices)).cast("bigint").alias("n_parameters"),
        )
    )


def worst_days(hourly: DataFrame, stations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` complete station-days with the highest mean per year and parameter.

    Ties resolve to the earlier day.
    """
    rank_window = Window.partitionBy("year", "parameter").orderBy(
        comparable("mean_value").desc(), "day", "station_id"
    )
    return (
        daily_statistics(hourly)
        .filter("complete")
        .join(stations, "station")
        .withColumn("year", year("day"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("year", "parameter", "rank", "station", "day", "mean_value")
    )
