"""Helpers for partitioning, shuffle sizing and broadcast joins."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from stationlake.session import settings

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Compressed rows expand tenfold or more in memory when a task sorts or groups them.
BYTES_PER_TASK = 16 * 1024 * 1024
ROWS_PER_TASK = 500_000

_SMALL_INPUT_ROWS = 20_000


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's estimated size is at most ``max_bytes``.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys.
    Estimating the size evaluates the DataFrame an extra time, so pass a stored table or checkpoint.
    """
    size_bytes = rows.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(rows) if (size_bytes or 0) <= max_bytes else rows


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small stored table so that expensive work runs on every core.

    A small table is often a single row group, which only one task can read. Larger tables are
    returned unchanged.
    """
    is_small = rows.offset(_SMALL_INPUT_ROWS).isEmpty()
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if is_small
        else rows
    )


def repartition_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key before expensive work, with a fixed count to prevent AQE coalescing."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def scaled_shuffle_partitions(
    spark: SparkSession, n_rows: int = 0
) -> AbstractContextManager[None]:
    """Return a context manager in which task count, rather than task size, grows with the input.

    Spark cannot split an aggregation's partitions after the shuffle, so pass the number of rows
    it will shuffle as ``n_rows``.
    """
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": BYTES_PER_TASK // 128,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK,
        "spark.sql.shuffle.partitions": max(
            configured_partitions, n_rows // ROWS_PER_TASK
        ),
    }
    return settings(spark, {key: str(value) for key, value in conf_overrides.items()})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured_partitions, spark.sparkContext.defaultParallelism)
