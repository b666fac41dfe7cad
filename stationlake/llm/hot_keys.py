"""Join rows to their group aggregates when the join key may be skewed.

Adaptive query execution splits a skewed partition only if both sides of the join read directly
from a shuffle. An aggregation on the join key prevents this, so such joins must be salted.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stationlake.llm.columns import unused_column_prefix
from stationlake.operators.layout import get_shuffle_partitions

_SALT_BUCKETS_PER_TASK = 4
_SAMPLES_PER_SALT_BUCKET = 25


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Compute ``left_df.join(right_df, keys, how)``, salting hot keys to spread them over tasks.

    Left rows with a hot key are salted by row hash, so task retries assign the same buckets.
    Matching right rows are replicated to every bucket. Detecting hot keys scans ``left_df``, so
    it should be materialized.
    """
    unsalted_df = left_df.join(right_df, list(keys), how)
    key_digest = xxhash64(*keys)
    if not (hot_digests := _find_hot_key_digests(left_df, key_digest)):
        return unsalted_df
    num_buckets = coalesce(
        *(when(key_digest.isin(hot_digests[count]), count) for count in hot_digests),
        lit(1),
    )
    salt_col = unused_column_prefix(unsalted_df, "salt")
    salted_df = left_df.withColumn(salt_col, pmod(xxhash64("*"), num_buckets))
    replicated_df = right_df.withColumn(
        salt_col, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def _find_hot_key_digests(df: DataFrame, key_digest: Column) -> dict[int, list[int]]:
    """Return hot key digests, grouped by the number of salt buckets they need (a power of two).

    Detection uses a fixed-size sample, which limits the result to a few keys per shuffle task.
    Sampling affects only partitioning, never the join result.
    """
    sample_size = (
        get_shuffle_partitions(df.sparkSession)
        * _SALT_BUCKETS_PER_TASK
        * _SAMPLES_PER_SALT_BUCKET
    )
    sample_df = df.sample(sample_size / max(df.count(), sample_size), seed=0)
    num_buckets = col("count") / _SAMPLES_PER_SALT_BUCKET
    hot_keys_df = (
        sample_df.groupBy(key_digest.alias("digest")).count().filter(num_buckets > 1)
    )
    tiers_df = hot_keys_df.groupBy(ceil(log2(num_buckets))).agg(collect_list("digest"))
    return {2**exponent: digests for exponent, digests in tiers_df.collect()}
