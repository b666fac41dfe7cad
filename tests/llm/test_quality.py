import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, split

from stationlake.llm import queries
from stationlake.llm.columns import in_fold
from stationlake.llm.decision_list import learn_decision_list
from stationlake.llm.quality_rules import apply_rules, fit_rules
from stationlake.llm.site_quality import score_quality
from stationlake.llm.statistics import compute_document_statistics, text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(text):
    tokens, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force_without_python_udf(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "a\n", "\n", "😀#", " \r\n", "<$> "]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(150)]
    rows += [
        (200, "a " * 5),
        (201, "a " * 6),
        (202, generate_text(0, 20_000) + generate_text(0, 9)),
        *EDGE_CASE_ROWS,
    ]
    stats_df = documents(spark, rows).select("text", text_statistics(col("text")))
    assert not uses_python_udf(stats_df)
    for text, statistics in stats_df.collect():
        assert statistics[:5] == brute_force(text)


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in ("x", "y", "z", "noise")}
    true_labels = (features["x"] > 0.8) | (features["y"] <= 0.3) & (features["z"] > 0.6)
    model = learn_decision_list(
        features, true_labels ^ (rng.random(4000) < 0.02), np.ones(4000)
    )
    learned_rules = [
        {(c.feature, c.above, round(c.threshold, 1)) for c in rule}
        for rule in model.rules
    ]
    assert learned_rules[:2] == [
        {("x", True, 0.8)},
        {("y", False, 0.3), ("z", True, 0.6)},
    ]
    assert len(learned_rules) <= 4


def test_learned_rules_generalize_to_held_out_labels(spark, small_tables):
    stats_df = compute_document_statistics(queries.read_table(spark, small_tables))
    labels = queries.read_table(spark, small_tables, "labels")
    rules = fit_rules(stats_df, labels.filter(~in_fold(3, 0)))
    predictions = (
        apply_rules(stats_df, rules)
        .join(labels.filter(in_fold(3, 0)), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in predictions]) > 0.96
    assert {row.rule for row in predictions} - {None} <= set(rules.describe())


@pytest.mark.parametrize(
    "rows", [[], [(1, generate_text(1, 9)), (2, generate_text(2, 10)), *EDGE_CASE_ROWS]]
)
def test_falls_back_to_base_rules_and_uniform_prior_without_labels(spark, rows):
    docs = documents(spark, rows, clashing=True)
    labels = spark.createDataFrame([(1, None), (None, 1)], LABELS_SCHEMA)
    stats_df = compute_document_statistics(docs)
    predictions = apply_rules(stats_df, fit_rules(stats_df, labels)).collect()
    assert len(predictions) == len(rows)
    assert all(row.kept == (row.doc_id == 2) != row.base_failed for row in predictions)
    scores = score_quality(docs, labels, col("source"), lit(None)).collect()
    assert [row.score for row in scores] == [0.5] * len(rows)


def test_sparse_site_scores_shrink_toward_parent_prior(spark):
    # Each entry is (host/path, good label count, bad label count). All texts are identical.
    sites = [("good/a", 95, 5), ("bad/a", 5, 95), ("sparse/a", 1, 0), ("new/a", 0, 0)]
    sites += [("good/new", 0, 0), ("mixed/news", 45, 5), ("mixed/ads", 5, 45)]
    rows = [
        (site, y)
        for site, n_good, n_bad in sites
        for y in [None] + [1] * n_good + [0] * n_bad
    ]
    docs = documents(
        spark, [(n, "some text", site) for n, (site, _) in enumerate(rows)]
    )
    labels = spark.createDataFrame(
        [(n, y) for n, (_, y) in enumerate(rows)], LABELS_SCHEMA
    )
    host, path = (split("source", "/")[i] for i in (0, 1))
    scored = score_quality(docs, labels, host, path).collect()
    scores = {rows[row.doc_id]: row.score for row in scored}
    unlabeled = {
        site: score for (site, label), score in scores.items() if label is None
    }

    assert (
        unlabeled["bad/a"] < 0.1
        and unlabeled["good/a"] > 0.9
        and unlabeled["good/new"] > 0.9
    )
    assert unlabeled["mixed/ads"] < 0.2 and unlabeled["mixed/news"] > 0.8
    assert unlabeled["new/a"] == pytest.approx(0.5, abs=0.01)
    assert unlabeled["new/a"] < unlabeled["sparse/a"] < unlabeled["good/a"]
    assert scores["sparse/a", 1] == pytest.approx(unlabeled["new/a"])


def test_classifier_generalizes_to_held_out_labels(spark, small_tables):
    labels = queries.read_table(spark, small_tables, "labels")
    predictions = (
        queries.quality_scores(spark, small_tables)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert np.mean([row.kept == row.quality for row in predictions.collect()]) > 0.95
