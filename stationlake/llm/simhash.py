"""Near-duplicate document detection using SimHash and multi-index hashing.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    shiftrightunsigned,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from stationlake.llm.columns import (
    KEY,
    document_key,
    alias_columns,
    unused_column_prefix,
    text_or_empty,
    join_results,
)
from stationlake.llm.components import find_connected_components
from stationlake.llm.hot_keys import salted_join
from stationlake.operators.layout import spread
from stationlake.storage.scratch import stored, temporary_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 512
_SEED = 42
_SEGMENT_BITS = 32


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Only A-Z is lowercased, and every occurrence of a shingle counts. A text with too few words is
    treated as one shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_fingerprint(text.as_py() or b"") for text in texts), pa.int64()
        )

    return arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, key, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    lowest ``doc_id`` in the connected component, and is null only if all its ids are null. Texts
    without words form one group. ``first`` flags the row with the group's lowest id, with ties
    broken by text hash. Exact duplicates of that row are also flagged.
    """
    texts = spread(docs.select("doc_id", text_or_empty()))
    fingerprints = texts.select(
        "doc_id",
        *alias_columns(document_key()),
        simhash(col("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = stored(fingerprints, "simhashes")
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key_digest")
    with temporary_tables(docs.sparkSession) as materialize:
        vertices = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("best"))
        )
        components = find_connected_components(
            find_hamming_edges(vertices.select("fingerprint"), max_distance)
        )
        members = vertices.join(
            components.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        members = materialize(
            members.withColumn("root", coalesce("root", "fingerprint"))
        )
        representatives = members.groupBy("root").agg(F.min("best").alias("leader"))
        groups = stored(
            salted_join(members.drop("best"), representatives, ["root"]).drop("root"),
            "groups",
        )
    return salted_join(fingerprints, groups, ["fingerprint"]).select(
        *fingerprints.columns,
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one ``first`` row from each group found by :func:`group_near_duplicates`."""
    first_rows = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "first"
    )
    count_col = unused_column_prefix(docs, "copies")
    first_rows = stored(
        first_rows.groupBy(*KEY).agg(count("*").alias(count_col)), "firsts"
    )
    unique_keys = first_rows.filter(col(count_col) == 1)
    duplicate_keys = first_rows.filter(col(count_col) > 1)
    unique_docs = join_results(
        docs, unique_keys.drop(count_col), document_key(), "inner"
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    keyed_docs = docs.select(*alias_columns(document_key()), struct("*").alias("row"))
    return unique_docs.union(
        keyed_docs.dropDuplicates(list(KEY))
        .join(duplicate_keys, list(KEY))
        .select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return edges that connect any two distinct fingerprints within ``max_distance`` bits.

    Each half of a fingerprint is the key of one hash table. If two fingerprints differ in at most
    r bits, their low halves differ in at most r // 2 or their high halves in at most (r - 1) // 2.
    Each fingerprint probes those Hamming balls and checks the full distance to each candidate.
    This is quadratic in bucket size, so for buckets with more than ``hot_bucket_threshold``
    entries, the entries and probing fingerprints go through :func:`_find_hamming_ball_edges`
    instead, which yields the same connected components.
    """
    radii = [
        radius for radius in (max_distance // 2, (max_distance - 1) // 2) if radius >= 0
    ]
    entries = _probe_buckets(fingerprints, [0] * len(radii))
    probes = _probe_buckets(fingerprints, radii)
    hot_buckets = (
        entries.groupBy("slot")
        .count()
        .filter(col("count") > hot_bucket_threshold)
        .select("slot")
    )
    hot_buckets = stored(hot_buckets, "crowded-slots")

    def find_neighbors(index: DataFrame) -> DataFrame:
        distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
        candidates = probes.join(
            index.withColumnRenamed("fingerprint", "other"), "slot"
        )
        is_edge = (col("other") < col("fingerprint")) & (distance <= max_distance)
        return candidates.filter(is_edge).select("fingerprint", "other")

    if hot_buckets.isEmpty():
        return find_neighbors(entries)
    hot_fingerprints = (
        probes.join(hot_buckets, "slot", "left_semi").select("fingerprint").distinct()
    )
    regular_entries = entries.join(hot_buckets, "slot", "left_anti")
    return find_neighbors(regular_entries).union(
        _find_hamming_ball_edges(hot_fingerprints, max_distance)
    )


def _bit_flip_masks(num_bits: int, radius: int) -> Column:
    """Return all masks with at most ``radius`` of the lowest ``num_bits`` bits set."""
    bit_sets = (
        c for size in range(radius + 1) for c in combinations(range(num_bits), size)
    )
    masks = np.array(
        [sum(1 << bit for bit in bit_set) for bit_set in bit_sets], np.uint64
    )
    return lit(masks.view(np.int64))


def _probe_buckets(fingerprints: DataFrame, radii: list[int]) -> DataFrame:
    """Return one row per bucket within the given Hamming radius of each fingerprint segment.

    The bucket key, ``slot``, includes the segment index.
    """

    def hamming_ball(segment: int, radius: int) -> Column:
        shifted = shiftrightunsigned("fingerprint", segment * _SEGMENT_BITS)
        centre = shifted.bitwiseAND((1 << _SEGMENT_BITS) - 1) + (
            segment << _SEGMENT_BITS
        )
        return transform(
            _bit_flip_masks(_SEGMENT_BITS, radius), lambda mask: centre.bitwiseXOR(mask)
        )

    bucket_keys = concat(
        *(hamming_ball(segment, radius) for segment, radius in enumerate(radii))
    )
    return fingerprints.select("fingerprint", explode(bucket_keys).alias("slot"))


def _find_hamming_ball_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect nearby fingerprints by joining on a midpoint, using one row per Hamming ball point."""

    def explode_hamming_ball(radius: int) -> DataFrame:
        with_masks = fingerprints.select(
            "fingerprint", explode(_bit_flip_masks(64, radius)).alias("flip")
        )
        return with_masks.withColumn(
            "point", col("fingerprint").bitwiseXOR(col("flip"))
        )

    min_per_point = (
        explode_hamming_ball(max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("other"))
    )
    edges = explode_hamming_ball(max_distance - max_distance // 2).join(
        min_per_point, "point"
    )
    return edges.filter(col("fingerprint") != col("other")).select(
        "fingerprint", "other"
    )
