"""Pack document chunks into training sequences with little padding.

Only a length histogram is collected to the driver. ``cutting_stock`` turns it into packing
patterns, and each chunk is assigned a slot by its rank within its length bucket.
"""

from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stationlake.llm.cutting_stock import plan_bins
from stationlake.llm.ordering import get_range_count, with_exclusive_running_total
from stationlake.llm.tokens import ID_TYPE
from stationlake.storage.scratch import stored

SEQUENCE_LENGTH = 2048
LENGTH_CLASSES = 256


def pack_pieces(
    chunks_df: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    num_buckets: int = LENGTH_CLASSES,
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, packing sequences contiguously from 0.

    ``chunks_df`` needs a ``doc_id``, a ``start`` and a ``length`` from 1 to ``sequence_length``, as
    produced by ``tokenize_and_chunk``; other lengths raise ``ValueError``. Chunks are never split,
    and duplicate rows each get a slot. Lengths are rounded up into at most ``num_buckets`` buckets,
    which adds about half a bucket width of padding per chunk. Sequence ids may have gaps.
    """
    bucket_width = ceil(sequence_length / num_buckets)
    capacity = sequence_length // bucket_width
    # Materialize the row ids before anything depends on them, so a retry cannot change them.
    indexed_df = chunks_df.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("n")
    )
    indexed_df = stored(indexed_df, "pieces")

    length = col("length")
    size = least(F.ceil(length / bucket_width), lit(capacity))
    metadata_df = indexed_df.select(
        "n", "row.doc_id", "row.start", "row.length"
    ).withColumns(
        {
            "size": when(length.between(1, sequence_length), size),
            "range": pmod(
                xxhash64("doc_id", "start"),
                lit(get_range_count(chunks_df.sparkSession)),
            ),
        }
    )
    histogram = Counter(dict(metadata_df.groupBy("size").count().collect()))
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {sequence_length} ids long"
        )
    demand = np.array([histogram[size] for size in range(1, capacity + 1)])

    order_cols = ["doc_id", "start", "length", "n"]
    ranked_df = with_exclusive_running_total(
        metadata_df, "rank", lit(1), order_cols, ["size"]
    )
    sequence_id = col("first_sequence") + expr("(rank - first_rank) div per_sequence")
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    assignments_df = (
        ranked_df.join(broadcast(_plan_slots(chunks_df.sparkSession, demand)), "size")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .withColumn("sequence_id", sequence_id)
        .select(
            "n",
            "sequence_id",
            (F.sum(length).over(sequence_window) - length).alias("offset"),
        )
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    row = row.withField("offset", col("offset"))
    return indexed_df.join(assignments_df, "n").select(row.alias("row")).select("row.*")


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate each sequence's ``ids``, padding them unless ``n_tokens`` is a power of two."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids"))).getField("ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    pad_bytes = lit(np.array(pad_id, ID_TYPE).tobytes())
    n_bytes = (padded_length * ID_TYPE.itemsize).cast("int")
    return sequences_df.withColumn("ids", rpad("ids", n_bytes, pad_bytes))


def _plan_slots(spark: SparkSession, demand: np.ndarray) -> DataFrame:
    """Return each pattern's rank range per size. The number of sizes bounds the row count."""
    rows, next_rank, next_sequence = [], Counter(), 0
    for num_sequences, pattern in plan_bins(demand):
        for size, per_sequence in pattern.items():
            first_rank = next_rank[size]
            next_rank[size] += num_sequences * per_sequence
            rows.append(
                (size, first_rank, next_rank[size] - 1, next_sequence, per_sequence)
            )
        next_sequence += num_sequences
    column_names = ["size", "first_rank", "last_rank", "first_sequence", "per_sequence"]
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
