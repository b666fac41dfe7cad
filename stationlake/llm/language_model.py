"""Score documents with a byte-level context-tree model and a unigram baseline.

Both models are tables with one row per *unit* of the corpus: a word, or a byte with its context.
Neither model is pruned. Frequent units are broadcast; the rest use a distributed join.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log10,
    octet_length,
    rint,
)

from stationlake.llm.batches import (
    lengths_to_offsets,
    split_batches_by_bytes,
    split_words,
)
from stationlake.llm.columns import (
    KEY,
    KEY_SCHEMA,
    document_key,
    alias_columns,
    text_or_empty,
    join_results,
)
from stationlake.llm.context_tree import MAX_DEPTH, with_log10_probability
from stationlake.operators.layout import spread
from stationlake.storage.scratch import Materializer, stored, temporary_tables

MAX_BROADCAST_UNITS = 1 << 22
_MAX_BROADCAST_UNIT_BYTES = 24
_WORD_BATCH_BYTES = 8 << 20
_GRAM_BATCH_BYTES = 2 << 20
_END_MARKER = b"\n"
# Multiples of this step sum exactly, so scores do not depend on summation order.
_QUANTIZATION_STEP = 2.0**-32


def score_documents(
    docs_df: DataFrame,
    learn_from: Column,
    depth: int = MAX_DEPTH,
    max_broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Train on the documents where ``learn_from`` is true, then score all documents.

    Text is tokenized into ASCII-lowercased words followed by an end marker; null or empty text
    yields only the marker. Duplicate rows each count in training. The added columns are:

    - ``score``: the log10 probability of the tokens, joined by single spaces with a trailing
      newline, under context-tree weighting with ``depth`` bytes of context. ``n_bytes`` and
      ``bits_per_byte`` express it as a code length. Without training data, each byte costs 8 bits.
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing, along
      with ``n_tokens``, ``n_known`` (tokens seen in training) and the ``train_tokens`` count.
    """
    is_training = coalesce(learn_from, lit(False)).alias("learn")
    texts_df = spread(
        docs_df.select(*alias_columns(document_key()), text_or_empty(), is_training)
    )
    extract_ngrams = partial(_extract_byte_ngrams, depth=depth)
    words = _Tokenization(
        texts_df, split_words, "binary", _WORD_BATCH_BYTES, max_broadcast_units
    )
    ngrams = _Tokenization(
        texts_df, extract_ngrams, "long", _GRAM_BATCH_BYTES, max_broadcast_units
    )
    with temporary_tables(docs_df.sparkSession) as materialize:
        scores_df = _score_with_unigrams(words, materialize).join(
            _score_with_context_tree(ngrams, depth, materialize), list(KEY)
        )
        scores_df = stored(scores_df, "scores")
    return join_results(docs_df, scores_df, document_key())


@dataclass(frozen=True)
class _Tokenization:
    """A tokenization of ``texts``. ``split`` returns a batch's units and their row indices."""

    texts: DataFrame
    split: Callable[[pa.Array], tuple[pa.DictionaryArray, np.ndarray]]
    sql_type: str
    batch_bytes: int
    max_broadcast: int

    def count(self) -> DataFrame:
        """Count each ``unit`` in all texts (``seen``) and in training texts (``learned``)."""
        count_units = partial(
            _count_units, split=self.split, batch_bytes=self.batch_bytes
        )
        return (
            self.texts.mapInArrow(
                count_units, f"unit {self.sql_type}, seen long, learned long"
            )
            .groupBy("unit")
            .agg(F.sum("seen").alias("seen"), F.sum("learned").alias("learned"))
        )

    def add_up(self, model_df: DataFrame, total_occurrences: int) -> DataFrame:
        """Aggregate the ``units`` count, ``known`` count and ``log10`` sum per document key.

        A unit is broadcast if it is short and accounts for at least ``1 / max_broadcast`` of all
        occurrences. This caps the broadcast at ``max_broadcast`` units and keeps hot keys out of
        the join.
        """
        model_df = model_df.withColumns(
            {
                "known": (col("learned") > 0).cast("double"),
                "log10": rint(col("log10") / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
            }
        )
        is_short = octet_length(col("unit").cast("string")) <= _MAX_BROADCAST_UNIT_BYTES
        should_broadcast = is_short & (
            col("seen") >= total_occurrences / self.max_broadcast
        )
        lookup_table = (
            model_df.where(should_broadcast).select("unit", "known", "log10").toArrow()
        )
        broadcast_table = self.texts.sparkSession.sparkContext.broadcast(lookup_table)
        look_up = partial(
            _look_up_units,
            shared=broadcast_table,
            split=self.split,
            batch_bytes=self.batch_bytes,
        )
        partials_df = self.texts.mapInArrow(
            look_up,
            f"{KEY_SCHEMA}, unit {self.sql_type}, units long, known double, log10 double",
        )

        rare_df = model_df.where(~should_broadcast).select("unit", "known", "log10")
        # Pre-aggregated rows have a null unit; give them evenly distributed keys to avoid skew.
        join_key = coalesce(
            partials_df.unit, col("key_digest").cast("string").cast(self.sql_type)
        )
        joined_df = partials_df.join(rare_df, join_key == rare_df.unit, "left")

        def sum_per_copy(value: Column) -> Column:
            return F.sum(value) / F.count(partials_df.log10)

        return joined_df.groupBy(*KEY).agg(
            sum_per_copy(partials_df.units).cast("long").alias("units"),
            sum_per_copy(coalesce(partials_df.known, partials_df.units * rare_df.known))
            .cast("long")
            .alias("known"),
            sum_per_copy(
                coalesce(partials_df.log10, partials_df.units * rare_df.log10)
            ).alias("log10"),
        )


def _score_with_unigrams(words: _Tokenization, materialize: Materializer) -> DataFrame:
    counts_df = materialize(words.count())
    totals = counts_df.agg(
        F.sum("seen"), F.sum("learned"), count_if(col("learned") > 0)
    ).first()
    total_occurrences, num_train_words, vocab_size = (value or 0 for value in totals)
    num_end_markers = words.texts.where("learn").count()
    end_marker_known = int(num_end_markers > 0)

    def log10_prob(count: Column) -> Column:
        return log10(
            (count + 1)
            / (num_train_words + num_end_markers + vocab_size + end_marker_known + 1)
        )

    return words.add_up(
        counts_df.withColumn("log10", log10_prob(col("learned"))), total_occurrences
    ).select(
        *KEY,
        (col("units") + 1).alias("n_tokens"),
        (col("known") + end_marker_known).alias("n_known"),
        lit(num_train_words + num_end_markers).cast("long").alias("train_tokens"),
        (col("log10") + log10_prob(lit(num_end_markers))).alias("base_score"),
    )


def _score_with_context_tree(
    ngrams: _Tokenization, depth: int, materialize: Materializer
) -> DataFrame:
    model_df = materialize(with_log10_probability(materialize(ngrams.count()), depth))
    return ngrams.add_up(model_df, model_df.agg(F.sum("seen")).first()[0] or 0).select(
        *KEY,
        col("log10").alias("score"),
        col("units").alias("n_bytes"),
        (-col("log10") / np.log10(2) / col("units")).alias("bits_per_byte"),
    )


def _extract_byte_ngrams(
    texts: pa.Array, depth: int
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return each byte of the normalized texts with its context, left-padded with newlines."""
    normalized = [
        b" ".join(text.lower().split()) for text in texts.cast(pa.binary()).to_pylist()
    ]
    data = b"".join(_END_MARKER * depth + text + _END_MARKER for text in normalized)
    ngrams = np.ndarray(len(data), "<i8", data + bytes(8), strides=(1,)) & (
        256 ** (depth + 1) - 1
    )
    lengths = np.array([len(text) + 1 for text in normalized])
    boundary_indices = lengths_to_offsets(lengths + depth)[1:, None] - np.arange(
        1, depth + 1
    )
    ngrams = pa.array(np.delete(ngrams, boundary_indices.ravel())).dictionary_encode()
    return ngrams, np.repeat(np.arange(len(normalized)), lengths)


def _count_units(
    batches: Iterable[pa.RecordBatch], split: Callable, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, batch_bytes):
        units, row_indices = split(batch["text"])
        codes = units.indices.to_numpy()
        is_training = batch["learn"].to_numpy(zero_copy_only=False)
        total_counts = np.bincount(codes)
        train_counts = np.bincount(
            codes[is_training[row_indices]], minlength=len(total_counts)
        )
        yield pa.record_batch(
            {"unit": units.dictionary, "seen": total_counts, "learned": train_counts}
        )


def _look_up_units(
    batches: Iterable[pa.RecordBatch],
    shared: Broadcast,
    split: Callable,
    batch_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """For each text, emit one row aggregating its broadcast units and one per remaining unit."""
    unit_index = pd.Index(shared.value["unit"].to_numpy())
    lookup_columns = {
        name: np.append(shared.value[name], 0.0) for name in ("known", "log10")
    }
    for batch in split_batches_by_bytes(batches, batch_bytes):
        units, row_indices = split(batch["text"])
        codes = units.indices.to_numpy()
        distinct_units = units.dictionary
        lookup_indices = unit_index.get_indexer(
            distinct_units.to_numpy(zero_copy_only=False)
        )[codes]
        is_rare = lookup_indices < 0
        sums = {
            name: pa.array(
                np.bincount(row_indices, column[lookup_indices], len(batch)),
                pa.float64(),
            )
            for name, column in lookup_columns.items()
        }
        yield pa.record_batch(
            {
                **{name: batch[name] for name in KEY},
                "unit": pa.nulls(len(batch), distinct_units.type),
                "units": np.bincount(row_indices[~is_rare], minlength=len(batch)),
                **sums,
            }
        )
        row_unit_pairs, pair_counts = np.unique_counts(
            row_indices[is_rare] << 32 | codes[is_rare]
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_unit_pairs >> 32) for name in KEY},
                "unit": distinct_units.take(row_unit_pairs & 0xFFFFFFFF),
                "units": pair_counts,
                **{
                    name: pa.nulls(len(row_unit_pairs), pa.float64())
                    for name in lookup_columns
                },
            }
        )
