"""Detect stuck sensors and spikes in sequences of individual readings.

A sensor can have too many values for one task. Each check therefore runs within clock hours
first and passes only the boundary rows (at most two per hour) to the sensor-wide window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lag,
    lead,
    least,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from stationlake.functions import clock
from stationlake.operators.reshape import unpivot_parameters

MAX_NEIGHBOUR_HOURS = 2
MIN_STUCK_HOURS = 6
SPIKE_FACTOR = 2

_SENSOR_KEY = ("station", "parameter")


def stuck_sensor_runs(clean_df: DataFrame) -> DataFrame:
    """Find runs of identical values lasting at least six hours with no gap over two hours."""
    value = col("value")
    window = Window.partitionBy(*_SENSOR_KEY).orderBy("first_ts")
    extends_run = (
        col("starts_hour")
        & (value == lag(value).over(window))
        & _within_max_gap(lag("last_ts").over(window), col("first_ts"))
    )
    flags = {
        "opens": ~extends_run.eqNullSafe(True),
        "recurs": value == lead(value).over(window),
    }
    return (
        _runs_at_hour_boundaries(clean_df)
        .withColumns(flags)
        .filter("recurs OR NOT opens")
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*_SENSOR_KEY, "run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.min(value).alias("value"),
            F.sum("n_values").alias("n_values"),
        )
        .filter(col("last_ts") - col("first_ts") >= clock.hours(MIN_STUCK_HOURS))
        .drop("run")
    )


def _runs_at_hour_boundaries(clean_df: DataFrame) -> DataFrame:
    """Return the first and last run of identical values for each sensor and hour."""
    value = col("value")
    hour_window = Window.partitionBy("hour", *_SENSOR_KEY).orderBy("ts")
    # "changed" is null on the first row of an hour and "changes" is null on the last.
    flags = {
        "changed": value != lag(value).over(hour_window),
        "changes": value != lead(value).over(hour_window),
    }
    return (
        _values_by_hour(clean_df)
        .withColumns(flags)
        .filter("(changed AND changes) IS NOT TRUE")
        .withColumn("piece", count_if("changed").over(hour_window))
        .groupBy("hour", *_SENSOR_KEY, "piece", value)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_values"),
            bool_or(isnull("changed")).alias("starts_hour"),
            bool_or(isnull("changes")).alias("ends_hour"),
        )
        .filter("starts_hour OR ends_hour")
    )


def value_spikes(clean_df: DataFrame) -> DataFrame:
    """Find values more than twice both neighbours, which must be positive and within two hours."""
    point = struct("ts", "value")
    prev_point = col("before")
    next_point = col("after")
    is_spike = (
        (least(prev_point.value, next_point.value) > 0)
        & (col("value") > SPIKE_FACTOR * greatest(prev_point.value, next_point.value))
        & _within_max_gap(prev_point.ts, col("ts"))
        & _within_max_gap(col("ts"), next_point.ts)
    )

    def get_neighbours(window: WindowSpec) -> dict[str, Column]:
        return {"before": lag(point).over(window), "after": lead(point).over(window)}

    has_both_neighbours = prev_point.isNotNull() & next_point.isNotNull()
    candidates = (
        _values_by_hour(clean_df)
        .withColumns(
            get_neighbours(Window.partitionBy("hour", *_SENSOR_KEY).orderBy("ts"))
        )
        .filter(~has_both_neighbours | is_spike)
        .withColumn("settled_in", when(has_both_neighbours, col("hour")))
    )
    # Spikes confirmed within an hour have both neighbours, so they skip the sensor-wide partition.
    across_hours = get_neighbours(
        Window.partitionBy(*_SENSOR_KEY, "settled_in").orderBy("ts")
    )
    return (
        candidates.withColumns(
            {
                name: coalesce(name, neighbour)
                for name, neighbour in across_hours.items()
            }
        )
        .filter(is_spike)
        .select(
            *_SENSOR_KEY,
            "ts",
            "reading_id",
            "value",
            prev_point.value.alias("previous_value"),
            next_point.value.alias("next_value"),
        )
    )


def _values_by_hour(clean_df: DataFrame) -> DataFrame:
    # Repartition before the unpivot to shuffle only one row per reading. The hourly windows reuse
    # this partitioning.
    partitioned = clean_df.withColumn("hour", clock.epoch_hour("ts")).repartition(
        "hour", "station"
    )
    return unpivot_parameters(partitioned, ["hour", "station", "ts", "reading_id"])


def _within_max_gap(earlier_ts: Column, later_ts: Column) -> Column:
    return later_ts - earlier_ts <= clock.hours(MAX_NEIGHBOUR_HOURS)
