"""Prepare labels and size-limited samples of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stationlake.llm.ordering import draw
from stationlake.storage.scratch import cached


def get_binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id``, ignoring values other than 0 and 1."""
    label = col(label_col).cast("int")
    valid_df = labels_df.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max(label).alias("label"))


def sample_per_label(labelled_df: DataFrame, max_rows: int) -> dict[str, np.ndarray]:
    """Collect a stratified sample as column arrays, with up to ``max_rows // 2`` rows per label.

    Rows are sampled and sorted by ``key_digest``, so the result is deterministic. The added
    ``weight`` restores the class proportions, and is 1 for the label with the higher sampling rate.
    """
    with cached(labelled_df):
        label_counts = dict(labelled_df.groupBy("label").count().collect())
        digest = col("key_digest")
        label_samples = [
            draw(
                labelled_df.filter(col("label") == label), digest, max_rows // 2, count
            )
            for label, count in label_counts.items()
        ]
    inverse_rates = {
        label: label_counts[label] / len(rows)
        for label, rows in zip(label_counts, label_samples)
    }
    rows = sorted(
        (row for rows in label_samples for row in rows), key=lambda row: row.key_digest
    )
    sample = {
        name: np.array([row[i] for row in rows])
        for i, name in enumerate(labelled_df.columns)
    }
    sample["weight"] = np.array(
        [inverse_rates[row.label] / min(inverse_rates.values()) for row in rows]
    )
    return sample
