"""Order-dependent operators that avoid sorting an entire group of raw rows in one task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from stationlake.operators.layout import broadcast_if_small
from stationlake.storage.scratch import write_checkpoint

# Exceeds the rounding error of any timestamp or duration stored as microseconds in a double.
TIME_TOLERANCE = timedelta(milliseconds=1)

_SKETCH_ACCURACY = 10_000


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: Column, **aggs: Column
) -> DataFrame:
    """Merge each key's spans (``start`` to ``end``) that are at most ``gap`` apart.

    ``aggs`` are aggregates over the merged spans. All spans of a key are sorted in one task, so
    pre-aggregate raw rows to one span per hour, or merge within months and then across months.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = when(
        prev_end.isNull() | (col("start") > prev_end + gap), col("start")
    )
    return (
        spans.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*keys, "start")
        .agg(
            F.max("end").alias("end"), *(agg.alias(name) for name, agg in aggs.items())
        )
    )


def with_positions(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its key, using a distributed sort."""
    sorted_df = write_checkpoint(
        rows.orderBy(*keys, *order_by).withColumns(
            {"task": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    stats = sorted_df.groupBy(*keys, "task").agg(
        count("*").alias("n"), F.min("position").alias("first")
    )
    n_prior = F.sum("n").over(Window.partitionBy(*keys).orderBy("task")) - col("n")
    offsets = write_checkpoint(
        stats.select(*keys, "task", (n_prior - col("first")).alias("shift"))
    )
    return (
        sorted_df.join(broadcast_if_small(offsets), [*keys, "task"])
        .withColumn("position", col("position") + col("shift"))
        .select(*rows.columns, "position")
    )


def bracket(value: str, quantile: float, tolerance: timedelta | int = 0) -> Column:
    """Build an aggregate that returns guaranteed lower and upper bounds for ``quantile``.

    The sketch stores doubles. For values that lose precision as doubles, set ``tolerance`` to the
    maximum rounding error.
    """
    margin = 3 / _SKETCH_ACCURACY
    quantiles = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
    bounds = percentile_approx(value, quantiles, _SKETCH_ACCURACY)
    return array(bounds[0] - lit(tolerance), bounds[1] + lit(tolerance))


def values_at_ranks(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    value: str,
    count_expr: Column,
    **ranks: Column,
) -> DataFrame:
    """Add exact order statistics to ``groups``, regardless of group size.

    ``groups`` must contain the ``keys``, the value count ``n`` and the :func:`bracket` bounds.
    ``ranks`` are one-based positions in terms of ``n``, at the bracket's quantile. ``count_expr``
    must count rows the same way as ``n``. Only the distinct values within the bounds (at most
    0.1% of the values) are sorted.
    """
    keys = list(keys)
    groups = write_checkpoint(groups)
    candidate, (low, high) = col(value), (col("bracket")[i] for i in (0, 1))
    desc_window = Window.partitionBy(keys).orderBy(candidate.desc())
    n_below = col("below")
    order_stats = (
        rows.join(broadcast_if_small(groups.select(*keys, "n", "bracket")), keys)
        .filter(candidate >= low)
        .groupBy(*keys, "n", when(candidate <= high, candidate))
        .agg(F.min(candidate).alias(value), count_expr.alias("copies"))
        .withColumn("below", col("n") - F.sum("copies").over(desc_window))
        .groupBy(keys)
        .agg(
            *(
                F.max(when(n_below < rank, candidate)).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
    return groups.drop("bracket").join(order_stats, keys, "left")
