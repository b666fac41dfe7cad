"""Filter documents with two fixed rules and a decision list learned from quality labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stationlake.llm.columns import alias_columns
from stationlake.llm.decision_list import DecisionList, learn_decision_list
from stationlake.llm.labels import get_binary_labels, sample_per_label
from stationlake.llm.statistics import quality_features

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_TRAINING_ROWS = 40_000


def fit_rules(
    stats_df: DataFrame, labels_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Learn rules to reject documents that pass the fixed rules but have a ``quality`` of 0.

    ``stats_df`` comes from ``statistics.compute_document_statistics``. Training uses the numeric
    features of at most ``max_rows`` labelled rows. Unless both labels are present, the decision
    list is empty and rejects nothing.
    """
    features = quality_features()
    candidates_df = stats_df.filter(~_fails_fixed_rules())
    labelled_df = candidates_df.join(get_binary_labels(labels_df, "quality"), "doc_id")
    sample = sample_per_label(
        labelled_df.select("key_digest", "label", *alias_columns(features)), max_rows
    )
    feature_arrays = {name: sample[name] for name in features}
    return learn_decision_list(feature_arrays, sample["label"] == 0, sample["weight"])


def apply_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, the first learned ``rule`` that rejects a document, and ``kept``.

    A document is kept if no fixed or learned rule rejects it. Null and empty texts fail the
    minimum word count.
    """
    matched_rule = rules.first_match(quality_features())
    evaluated_df = stats_df.withColumns(
        {"base_failed": _fails_fixed_rules(), "rule": matched_rule}
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _fails_fixed_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
