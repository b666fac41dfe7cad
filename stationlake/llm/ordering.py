"""Range-partitioned ordering helpers that avoid a window over an entire table or group."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, xxhash64

from stationlake.llm.columns import count_at_most
from stationlake.operators.layout import get_shuffle_partitions

RANGES_PER_TASK = 8
_NUMBER_TYPES = {int: "long", float: "double"}


def get_range_count(spark: SparkSession) -> int:
    """Return a range count large enough to balance tasks when ranges are hash-partitioned."""
    return RANGES_PER_TASK * get_shuffle_partitions(spark)


def draw(df: DataFrame, digest: Column, sample_size: int, total_rows: int) -> list[Row]:
    """Collect up to ``sample_size`` rows with the lowest values of the 64-bit hash ``digest``.

    Each task would otherwise send ``sample_size`` candidates, so the ``total_rows`` input rows
    are first filtered down to about twice the sample size.
    """
    hash_span = min(2**64 * 2 * (sample_size + 50) // max(total_rows, 1), 2**64 - 1)
    return df.filter(digest <= hash_span - 2**63).orderBy(digest).take(sample_size)


def compute_range_bounds(df: DataFrame, key: Column) -> list:
    """Return sorted key values that split the rows into about :func:`get_range_count` ranges.

    Bounds are sampled by hash, so a retried task assigns every row to the same range. Equal keys
    share a range; to split them, use a numeric struct whose last field is a tie-breaker.
    """
    keys_df = df.select(key.alias("key")).dropna()
    sampled_rows = draw(
        keys_df, xxhash64("key"), get_range_count(df.sparkSession), keys_df.count()
    )
    return sorted({row.key for row in sampled_rows})


def range_index(key: Column, bounds: Sequence) -> Column:
    """Return the key's range index, given inclusive lower ``bounds``. Null keys map to range 0."""
    return count_at_most(_array_literal(bounds), key, len(bounds)) if bounds else lit(0)


def _array_literal(values: Sequence) -> Column:
    """Build a constant array column.

    Structs have no literal form, so they are encoded as constant JSON, which Spark parses once.
    """
    if not isinstance(values[0], Row):
        return lit(list(values))
    records = [value.asDict() for value in values]
    fields = ", ".join(
        f"{name} {_NUMBER_TYPES[type(value)]}" for name, value in records[0].items()
    )
    return from_json(lit(json.dumps(records)), f"array<struct<{fields}>>")


def with_exclusive_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    up_to: int | None = None,
) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over preceding rows in each group, and drop ``range``.

    Groups are ordered by the ``range`` column, then by ``order_cols``. The group-level window sees
    only one subtotal per range, so groups can be of any size. Group columns must not be null.
    If ``up_to`` is set, only rows whose inclusive running total is at most ``up_to`` are returned.
    """
    range_cols = [*group_cols, "range"]

    def exclusive_sum(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    offsets_df = (
        df.groupBy(*range_cols)
        .agg(F.sum(amount).alias("range_total"))
        .select(
            *range_cols,
            exclusive_sum(col("range_total"), group_cols, ["range"]).alias(
                "range_start"
            ),
        )
    )
    if up_to is not None:
        offsets_df = offsets_df.filter(col("range_start") <= up_to)
    totals_df = (
        df.join(offsets_df, range_cols)
        .withColumn(
            name, col("range_start") + exclusive_sum(amount, range_cols, order_cols)
        )
        .drop("range", "range_start")
    )
    return totals_df if up_to is None else totals_df.filter(col(name) + amount <= up_to)
