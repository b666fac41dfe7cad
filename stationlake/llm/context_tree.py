"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is eight binary decisions, and each decision, given the bits before it, has a tree over the
preceding bytes. Every node mixes its Krichevsky-Trofimov estimate with its children's, in
proportion to the likelihood each assigns to the training counts.

An *n-gram* is a byte and its context packed into a little-endian integer. A *node* at depth d is a
decision (1 to 255) followed by d context bytes, most recent first, so dropping a node's last byte
gives its parent. The subtrees rooted at depth 2 are weighted in parallel; the alphabet size bounds
both the subtrees and the 65,535 nodes above them.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright

from stationlake.llm.batches import align_batches_to_groups
from stationlake.operators.layout import repartition_by_key

SPLIT_DEPTH = 2
MAX_DEPTH = 4


class _Level(NamedTuple):
    """Sorted nodes at one depth, with their bit counts and the log probability of those counts."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


def with_log10_probability(counts: DataFrame, depth: int) -> DataFrame:
    """Add the ``log10`` probability of each n-gram's last byte given its context.

    ``counts`` has one row per n-gram (``unit``) and its training count (``learned``), possibly 0.
    """
    if not SPLIT_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be {SPLIT_DEPTH} to {MAX_DEPTH}")
    subtree_key = shiftright("unit", 8 * (depth - SPLIT_DEPTH)) % 256**SPLIT_DEPTH
    subtrees = repartition_by_key(
        counts.withColumn("subtree", subtree_key), ["subtree"]
    )
    subtrees = subtrees.sortWithinPartitions("subtree")
    roots = subtrees.mapInArrow(
        partial(_compute_subtree_roots, depth=depth),
        "nodes long, zeros double, ones double, log_weighted double",
    )
    parents = roots.groupBy(shiftright("nodes", 8).alias("nodes")).sum(
        *_Level._fields[1:]
    )
    columns = parents.toArrow().sort_by("nodes").columns
    top_levels = _weigh_top_levels(_Level(*(column.to_numpy() for column in columns)))
    schema = counts.withColumn("log10", lit(0.0)).schema
    return subtrees.mapInArrow(partial(_predict, depth=depth, crown=top_levels), schema)


def _compute_subtree_roots(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "subtree"):
        for leaves, bits in _iter_bit_decisions(batch["unit"].to_numpy(), depth):
            roots, _ = _weigh_subtrees(leaves, bits, batch["learned"].to_numpy(), depth)
            yield pa.record_batch(roots._asdict())


def _predict(
    batches: Iterable[pa.RecordBatch], depth: int, crown: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "subtree"):
        log10 = np.zeros(len(batch))
        for leaves, bits in _iter_bit_decisions(batch["unit"].to_numpy(), depth):
            _, subtree_prob = _weigh_subtrees(
                leaves, bits, batch["learned"].to_numpy(), depth
            )
            top_contribution, subtree_weight = crown[:, leaves >> 8 * (depth - 1)]
            prob_one = top_contribution + subtree_weight * subtree_prob
            log10 += np.log10(np.where(bits, prob_one, 1 - prob_one))
        yield batch.drop_columns("subtree").append_column("log10", pa.array(log10))


def _iter_bit_decisions(
    ngrams: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the predicting leaves and values for each target bit, most significant first."""
    marked_bytes = 256 + (ngrams >> 8 * depth)
    contexts = ngrams % 256**depth
    for shift in range(8, 0, -1):
        yield (marked_bytes >> shift << 8 * depth) | contexts, (
            marked_bytes >> shift - 1
        ) & 1


def _weigh_subtrees(
    leaves: np.ndarray, bits: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[_Level, np.ndarray]:
    """Return the subtree roots and, for each leaf, its subtree's probability of a 1 bit."""
    nodes, node_idx = np.unique_inverse(leaves)
    zeros = np.bincount(node_idx, counts * (1 - bits))
    ones = np.bincount(node_idx, counts * bits)
    level = _Level(nodes, zeros, ones, _kt_log_probability(zeros, ones))
    prob_one = _kt_probability_of_one(level)[node_idx]
    for _ in range(depth - SPLIT_DEPTH):
        children, parent_idx = _sum_children(level)
        level, node_weight = _mix_estimates(children)
        node_idx = parent_idx[node_idx]
        prob_one += node_weight[node_idx] * (
            _kt_probability_of_one(level)[node_idx] - prob_one
        )
    return level, prob_one


def _weigh_top_levels(children: _Level) -> np.ndarray:
    """Return, per depth-1 node, the P(1) contribution of depths 0-1 and the remaining weight."""
    level, node_weight = _mix_estimates(children)
    root_children, _ = _sum_children(level)
    root, root_weight = _mix_estimates(root_children)
    # A node without counts estimates 0.5 and weights that estimate equally with its children's.
    weight, estimate, top_weight, top_estimate = np.full((4, 256 * 256), 0.5)
    weight[level.nodes], estimate[level.nodes] = node_weight, _kt_probability_of_one(
        level
    )
    top_weight.reshape(256, 256)[root.nodes] = root_weight[:, None]
    top_estimate.reshape(256, 256)[root.nodes] = _kt_probability_of_one(root)[:, None]
    top_contribution = top_weight * top_estimate + (1 - top_weight) * weight * estimate
    return np.stack([top_contribution, (1 - top_weight) * (1 - weight)])


def _sum_children(level: _Level) -> tuple[_Level, np.ndarray]:
    nodes, parent_idx = np.unique_inverse(level.nodes >> 8)
    return (
        _Level(nodes, *(np.bincount(parent_idx, values) for values in level[1:])),
        parent_idx,
    )


def _mix_estimates(children: _Level) -> tuple[_Level, np.ndarray]:
    """Mix each node's estimate with its children's; also return the node's posterior weight."""
    log_kt = _kt_log_probability(children.zeros, children.ones)
    log_total = np.logaddexp(log_kt, children.log_weighted)
    return children._replace(log_weighted=log_total - math.log(2)), np.exp(
        log_kt - log_total
    )


def _kt_probability_of_one(level: _Level) -> np.ndarray:
    return (level.ones + 0.5) / (level.zeros + level.ones + 1)


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of any sequence with these counts."""
    values, inverse_idx = np.unique_inverse(
        np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1])
    )
    log_gamma = np.fromiter(map(math.lgamma, values), float)[inverse_idx]
    return log_gamma[0] + log_gamma[1] - log_gamma[2] - math.log(math.pi)
