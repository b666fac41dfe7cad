"""Site-aware document quality classification using hierarchical empirical Bayes.

The rate of good documents is a beta-binomial posterior at each level: a host's rate shrinks toward
the corpus rate, and a path's toward its host's. The shrinkage strength is estimated from the
between-site variance at that level. A logistic regression on the text supplies the likelihood ratio.
"""

from collections.abc import Sequence
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    sqrt,
)

from stationlake.llm.columns import alias_columns
from stationlake.llm.hot_keys import salted_join
from stationlake.llm.labels import get_binary_labels, sample_per_label
from stationlake.llm.statistics import compute_document_statistics, quality_features
from stationlake.storage.scratch import stored

MAX_TRAINING_ROWS = 40_000
_MAX_PRIOR_STRENGTH = 1e6
_RIDGE_PENALTY = 0.3


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each document's ``score``, the probability that its ``quality`` is 1.

    ``kept`` is true for scores of at least 0.5. ``host`` and ``path`` identify the site and its
    section, with null treated as an empty string. ``text_score``, ``host_rate`` and ``path_rate``
    are the components of the score. A document's own label is excluded from its rates, and a site
    without labels inherits its parent's rate. The regression is fitted on at most ``max_rows``
    labelled rows, while the rates use all labels. If there are no labels, all scores are 0.5.
    """
    site_cols = {"host": host, "path": path}
    doc_stats = compute_document_statistics(
        docs, [coalesce(site_cols[name], lit("")).alias(name) for name in site_cols]
    )
    joined = stored(
        doc_stats.join(get_binary_labels(labels, "quality"), "doc_id", "left"),
        "labelled",
    )
    labelled = joined.filter(col("label").isNotNull())

    host_count_cols = ("host_good", "host_all")
    path_count_cols = ("good", "all")
    paths = joined.groupBy(*site_cols).agg(count_if(col("label") == 1), count("label"))
    paths = stored(paths.toDF(*site_cols, *path_count_cols), "paths")
    hosts = paths.groupBy("host").sum(*path_count_cols).toDF("host", *host_count_cols)
    sites = stored(salted_join(paths, hosts, ["host"]), "sites")
    positives, total = (
        value or 0 for value in paths.agg(F.sum("good"), F.sum("all")).first()
    )
    base_rate = (positives + 1) / (total + 2)

    host_strength = _estimate_prior_strength(
        hosts, host_count_cols, lit(base_rate), lit(total)
    )
    host_mean = col("host_good") / col("host_all")
    host_total = col("host_all")
    path_strength = _estimate_prior_strength(
        sites, path_count_cols, host_mean, host_total
    )

    text_logit = _fit_text_logit(labelled, max_rows, base_rate)
    log_likelihood_ratio = text_logit - log(base_rate / (1 - base_rate))
    path_rate = col("path_rate")
    return (
        salted_join(joined, sites, list(site_cols))
        .withColumn(
            "host_rate",
            _leave_one_out_posterior(host_count_cols, lit(base_rate), host_strength),
        )
        .withColumn(
            "path_rate",
            _leave_one_out_posterior(path_count_cols, col("host_rate"), path_strength),
        )
        .withColumn("text_score", _sigmoid(text_logit))
        .withColumn(
            "score",
            _sigmoid(log_likelihood_ratio + F.log(path_rate) - log1p(-path_rate)),
        )
        .withColumn("kept", col("score") >= 0.5)
        .select(
            "doc_id",
            "score",
            "kept",
            *site_cols,
            "text_score",
            "host_rate",
            "path_rate",
        )
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _leave_one_out_posterior(
    count_cols: Sequence[str], parent_rate: Column, prior_strength: float
) -> Column:
    """Return the posterior mean of the site's positive rate, excluding the document's own label."""
    positives, total = (coalesce(name, lit(0)) for name in count_cols)
    positives -= coalesce("label", lit(0))
    total -= col("label").isNotNull().cast("int")
    rate = (positives + prior_strength * parent_rate) / (total + prior_strength)
    return least(greatest(rate, lit(1e-9)), lit(1 - 1e-9))


def _estimate_prior_strength(
    sites: DataFrame,
    count_cols: Sequence[str],
    parent_rate: Column,
    parent_total: Column,
) -> float:
    """Estimate the weight of the parent's rate, as a pseudo-count, by the method of moments.

    With intra-site correlation rho, a site's positive count has variance
    n p (1 - p) (1 + (n - 1) rho), reduced by the site's own share of the parent. The beta prior
    with that correlation has a pseudo-count of 1 / rho - 1.
    """
    positives, total = (col(name).cast("double") for name in count_cols)
    binomial_var = total * parent_rate * (1 - parent_rate) * (1 - total / parent_total)
    sums = F.sum((positives - total * parent_rate) ** 2 - binomial_var), F.sum(
        binomial_var * (total - 1)
    )
    excess_var, scale = sites.filter(total > 0).agg(*sums).first()
    if not scale or excess_var <= 0:
        return _MAX_PRIOR_STRENGTH
    return min(max(scale / excess_var - 1, 1.0), _MAX_PRIOR_STRENGTH)


def _fit_text_logit(labelled: DataFrame, max_rows: int, base_rate: float) -> Column:
    """Fit a ridge logistic regression on the text statistics using Newton's method.

    Return an expression for the log odds that a document is good.
    """
    features = {name: log1p(value) for name, value in quality_features().items()}
    features["brevity"] = 1 / sqrt(1 + col("n_words"))
    sample = sample_per_label(
        labelled.select("key_digest", "label", *alias_columns(features)), max_rows
    )
    if len(set(sample["label"])) < 2:
        return lit(log(base_rate / (1 - base_rate)))

    values = np.column_stack([sample[name] for name in features])
    mean = values.mean(axis=0)
    std = np.maximum(values.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(values)), (values - mean) / std])
    weights = np.zeros(design.shape[1])
    step = np.ones(1)
    while np.abs(step).max() > 1e-6:
        predicted = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = (
            design.T @ (sample["weight"] * (predicted - sample["label"]))
            + _RIDGE_PENALTY * weights
        )
        hessian = (design.T * (sample["weight"] * predicted * (1 - predicted))) @ design
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        # Damp the step so that the logistic loss always decreases, even far from the optimum.
        max_logit_change = max(np.abs(design @ step).max(), 1e-12)
        weights -= step * np.log1p(max_logit_change) / max_logit_change

    coefficients = weights[1:] / std
    terms = (
        float(coefficient) * value
        for coefficient, value in zip(coefficients, features.values())
    )
    return sum(terms, lit(float(weights[0] - coefficients @ mean)))
