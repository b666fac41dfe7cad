"""Data completeness checks and interpolation of short gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, explode, lag, last_day, lit, sequence

from stationlake.functions import clock
from stationlake.operators.cleaning import Limits, valid_value_sql
from stationlake.operators.reshape import (
    Template,
    unpivot_parameters,
    render_value_expressions,
    summarize_parameters,
)
from stationlake.plans.backfill import FULL_SCHEDULE, Schedule

OUTAGE_HOURS = 2
MAX_FILLED_HOURS = 3


def value_profile(readings: DataFrame, limits: Limits) -> DataFrame:
    """Count the null, out-of-range and valid raw values per station, month and parameter."""
    deduplicated = readings.withColumn(
        "month_start", clock.month_start("ts")
    ).dropDuplicates(["reading_id", "station", "month_start"])

    def bind_valid_sql(template: str) -> Template:
        return lambda name: template.format(name, valid=valid_value_sql(name, limits))

    profile = summarize_parameters(
        deduplicated,
        ["station", "month_start"],
        n_null="count(*) - count({0})",
        n_valid=bind_valid_sql("count({valid})"),
        n_outside=bind_valid_sql("count({0}) - count({valid})"),
        min_value=bind_valid_sql("min({valid})"),
        max_value=bind_valid_sql("max({valid})"),
        mean_value=bind_valid_sql("avg({valid})"),
    )
    return profile.filter(col("parameter").isin(list(limits)))


def data_capture(
    hourly: DataFrame,
    stations: DataFrame,
    parameter_limits: DataFrame,
    schedule: Schedule = FULL_SCHEDULE,
) -> DataFrame:
    """Compute the fraction of hours with a valid value per station, month and listed parameter."""
    month = explode(schedule.months()).alias("month_start")
    # Build every expected combination so that sensors with no readings also appear.
    expected = stations.select("station", month).join(
        parameter_limits.select(col("code").alias("parameter"), month), "month_start"
    )
    measured = summarize_parameters(
        hourly.withColumn(
            "month_start", clock.month_start(clock.epoch_hour_to_date("hour"))
        ),
        ["station", "month_start"],
        n_hours="count({0})",
    )
    return (
        expected.join(measured, ["station", "month_start", "parameter"], "left")
        .fillna({"n_hours": 0})
        .withColumn("capture", col("n_hours") / (24 * day(last_day("month_start"))))
    )


def reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find station outages: gaps of more than two hours between consecutive readings.

    An outage cannot fit within a clock hour, so only each hour's first and last timestamps are
    compared.
    """
    hour_bounds = readings.groupBy("station", clock.epoch_hour("ts")).agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts")
    )
    prev_ts = lag("last_ts").over(Window.partitionBy("station").orderBy("gap_end"))
    duration = col("gap_end") - col("gap_start")
    return (
        hour_bounds.select("station", prev_ts.alias("gap_start"), "gap_end")
        .filter(duration > clock.hours(OUTAGE_HOURS))
        .withColumn("gap_hours", clock.interval_to_seconds(duration) / 3600)
    )


def gap_interpolation(
    hourly: DataFrame, max_hours: int = MAX_FILLED_HOURS
) -> DataFrame:
    """Return linearly interpolated hourly means for gaps of up to ``max_hours``."""
    window = "PARTITION BY station ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    last_measured = render_value_expressions(
        hourly,
        f"last({{0}}) IGNORE NULLS OVER ({window}) AS {{0}}_before",
        f"max(if({{0}} IS NULL, NULL, hour)) OVER ({window}) AS {{0}}_hour",
    )
    gaps = unpivot_parameters(
        hourly.selectExpr("*", *last_measured),
        ["station"],
        before="{0}_before",
        last_hour="{0}_hour",
        gap_hours="int(hour - {0}_hour - 1)",
    )
    gap_hours = col("gap_hours")
    prev_value = col("before")
    step = col("step")
    return (
        gaps.filter(gap_hours.between(1, max_hours))
        .withColumn("step", explode(sequence(lit(1), gap_hours)))
        .select(
            "station",
            "parameter",
            clock.hour_start(col("last_hour") + step).alias("hour_start"),
            gap_hours,
            (prev_value + (col("value") - prev_value) * step / (gap_hours + 1)).alias(
                "value"
            ),
        )
    )
