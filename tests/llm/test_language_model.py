import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stationlake.llm.language_model import score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lower, generate_text, words


def bits_with_context(text, depth):
    """Yield (bit prefix, preceding bytes in reverse, bit) for each bit of the normalized text."""
    data = b"\n" * depth + " ".join(words(lower(text))).encode() + b"\n"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], data[offset - depth : offset][::-1], int(bit)


def context_tree_scorer(texts, depth):
    """Build a reference context tree weighting (CTW) scorer.

    A bit's probability is the ratio of the root's weighted probability with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in texts:
        for tree, context, bit in bits_with_context(text, depth):
            for length in range(depth + 1):
                counts[tree, context[:length]][bit] += 1
                children[tree, context[:length]].add(context[: length + 1])

    @cache
    def weighted_log_prob(tree, node, context=None, bit=None):
        zeros, ones = (n + (value == bit) for value, n in enumerate(counts[tree, node]))
        kt_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        kt_log_prob -= math.log(math.pi)
        if len(node) == depth:
            return kt_log_prob
        on_path = {context[: len(node) + 1]} if context else set()
        children_log_prob = sum(
            weighted_log_prob(tree, child) for child in children[tree, node] - on_path
        )
        children_log_prob += sum(
            weighted_log_prob(tree, child, context, bit) for child in on_path
        )
        return np.logaddexp(kt_log_prob, children_log_prob) - math.log(2)

    return lambda text: sum(
        weighted_log_prob(tree, b"", context, bit) - weighted_log_prob(tree, b"")
        for tree, context, bit in bits_with_context(text, depth)
    ) / math.log(10)


@pytest.mark.parametrize("depth, max_broadcast_units", [(4, 300), (2, 10**6)])
def test_scores_match_brute_force(spark, depth, max_broadcast_units):
    rows = [(n, generate_text(n, 60)) for n in range(12)] + EDGE_CASE_ROWS
    rows += [(30, "kalo " * 5000 + "z" * 100), (33, "qwx zzyq " * 20)]
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]
    token_counts = Counter(
        token for text in train_texts for token in [*words(lower(text)), None]
    )
    reference_scorer = context_tree_scorer(train_texts, depth)

    docs = documents(spark, rows, clashing=True)
    scored = score_documents(
        docs, col("doc_id") % 3 > 0, depth, max_broadcast_units
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        freqs = [token_counts[token] for token in [*words(lower(row.text)), None]]
        unigram_score = sum(
            math.log10((n + 1) / (token_counts.total() + len(token_counts) + 1))
            for n in freqs
        )
        assert (row.n_tokens, row.n_known) == (len(freqs), np.count_nonzero(freqs))
        assert (row.train_tokens, row.key_id) == (token_counts.total(), "mine")
        assert row.base_score == pytest.approx(unigram_score, rel=1e-8)
        assert row.score == pytest.approx(reference_scorer(row.text), rel=1e-8)
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored}
    assert (
        max(bits_per_byte[held_out_id] for held_out_id in (0, 3, 6, 9))
        < 3
        < bits_per_byte[33]
    )


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    scored = score_documents(documents(spark, EDGE_CASE_ROWS), lit(False)).collect()
    assert [row.bits_per_byte for row in scored] == pytest.approx(
        [8] * len(EDGE_CASE_ROWS)
    )
    assert {(row.n_known, row.train_tokens, row.base_score) for row in scored} == {
        (0, 0, 0)
    }


def test_empty_input(spark):
    assert score_documents(documents(spark, []), lit(True)).collect() == []
