"""Score documents for toxicity with a subword classifier trained on labelled examples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    octet_length,
    struct,
    xxhash64,
)

from stationlake.llm.columns import text_or_empty
from stationlake.llm.labels import get_binary_labels, sample_per_label
from stationlake.llm.subword_bag import SubwordModel, train
from stationlake.operators.layout import spread

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 12 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> SubwordModel:
    """Train on deduplicated, untruncated texts with a ``toxic`` label, sampled by text hash.

    The sample is capped at ``max_rows`` texts and ``max_bytes``, with half of each limit per label.
    If either label has no examples, the model scores every text 0.5.
    """
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "key_digest", xxhash64("text")
    )
    labelled = (
        texts.select("doc_id", "key_digest", octet_length("text").alias("bytes"))
        .join(get_binary_labels(labels, "toxic"), "doc_id")
        .groupBy("key_digest", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    sample = sample_per_label(labelled, max_rows)
    within_budget = _within_byte_budget(
        sample["label"], sample["bytes"], max_bytes // 2
    )
    selected = {
        name: sample[name][within_budget].astype(np.int64) for name in labelled.columns
    }
    selected = broadcast(docs.sparkSession.createDataFrame(pa.table(selected)))
    examples = texts.join(selected, ["doc_id", "key_digest"]).distinct()
    examples = examples.toArrow().sort_by("key_digest")
    return train(examples["text"].combine_chunks(), examples["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on the text. Null text is treated as empty."""
    score_udf = arrow_udf(lambda texts: pa.array(model.probabilities(texts)), "double")
    return spread(docs).withColumn("score", score_udf(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _within_byte_budget(
    labels: np.ndarray, sizes: np.ndarray, bytes_per_label: int
) -> np.ndarray:
    remaining_bytes = [bytes_per_label, bytes_per_label]
    mask = np.zeros(len(labels), bool)
    for row, (label, size) in enumerate(zip(labels, sizes)):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            mask[row] = True
    return mask
