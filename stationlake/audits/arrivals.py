"""Audits of arrival latency, completeness and readings that are never landed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from stationlake.functions import clock
from stationlake.functions.rules import first_matching_rule
from stationlake.operators.catalog import with_slugs
from stationlake.operators.layout import broadcast_if_small
from stationlake.operators.sequences import TIME_TOLERANCE, bracket, values_at_ranks
from stationlake.plans.backfill import FULL_SCHEDULE, Schedule

COMPLETE_PERCENT = 99

# 2**15 registers give a standard error of 0.6 percent in 32 kB.
_SKETCH_PRECISION = 15


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute arrival delays and the time of 99% completeness per station and month."""
    keys = ["station", "month_start"]
    received_at = col("received_at")
    arrivals = readings.select(
        "reading_id",
        "station",
        "ts",
        received_at,
        clock.month_start("ts").alias("month_start"),
    )
    delay = received_at - col("ts")
    next_month = clock.midnight(add_months("month_start", 1))
    monthly_stats = (
        arrivals.distinct()
        .groupBy(keys)
        .agg(
            count("*").alias("n"),
            count_if(delay > clock.hours(1)).alias("n_over_hour"),
            count_if(received_at >= next_month).alias("n_after_month"),
            clock.interval_to_seconds(F.max(delay)).alias("max_delay_seconds"),
            bracket("received_at", COMPLETE_PERCENT / 100, TIME_TOLERANCE).alias(
                "bracket"
            ),
        )
    )
    rank = ceil(col("n") * COMPLETE_PERCENT / 100)
    delays = values_at_ranks(
        arrivals,
        monthly_stats,
        keys,
        "received_at",
        count_distinct("reading_id"),
        complete_at=rank,
    )
    return delays.withColumnRenamed("n", "n_readings")


def unlanded_readings(
    readings: DataFrame, stations: DataFrame, schedule: Schedule = FULL_SCHEDULE
) -> DataFrame:
    """Return the distinct readings skipped by a backfill of all stations, with the reason."""
    catalog = broadcast_if_small(with_slugs(stations))
    reason = first_matching_rule(
        {
            "no_station": col("station").isNull(),
            "unknown_station": col("station_id").isNull(),
            "unusable_slug": col("slug_problem").isNotNull(),
            "no_time": col("ts").isNull(),
            "outside_span": ~schedule.covers(col("ts")),
        }
    )
    return (
        readings.join(catalog, "station", "left")
        .select("reading_id", "station", "ts", reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .distinct()
    )


def minute_summaries(readings: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of station-minutes per arrival month."""
    station_minute = xxhash64("station", clock.epoch_minute("ts"))
    return readings.groupBy(clock.month_start("received_at").alias("month_start")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(station_minute, _SKETCH_PRECISION).alias("sketch"),
    )


def estimate_reporting_minutes(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct station-minutes from :func:`minute_summaries`."""
    # An unpartitioned window is safe here: the input has only one row per calendar month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return summaries.select(
        "month_start",
        "n_rows",
        hll_sketch_estimate("sketch").alias("minutes_in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("minutes_so_far"),
    )
