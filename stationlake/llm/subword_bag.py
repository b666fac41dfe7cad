"""A bag-of-subwords text classifier, based on Joulin et al., "Bag of tricks" (2016).

A word's embedding is the sum of its character n-gram embeddings. These are averaged over the text
and passed to a linear softmax classifier. An out-of-vocabulary misspelling still shares most of
its n-grams with the correct word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from stationlake.llm.batches import (
    lengths_to_offsets,
    split_words,
    slice_texts_by_bytes,
)

GRAM_LENGTHS = (3, 4, 5, 6)
MAX_SUBWORDS = 20_000
DIMENSIONS = 8
EPOCHS = 200

_BATCH_BYTES = 2 << 20
_MIN_RATIO = 1.5
_GAIN = 100.0
_LEARNING_RATE = 0.2
_PENALTY = 0.1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordMatrix:
    """A sparse text-by-subword matrix of counts, normalized by each text's word count."""

    shape: tuple[int, int]
    texts: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray

    def average(self, subword_values: np.ndarray) -> np.ndarray:
        return self._product(self.texts, self.subwords, subword_values, self.shape[0])

    def spread_back(self, text_values: np.ndarray) -> np.ndarray:
        return self._product(self.subwords, self.texts, text_values, self.shape[1])

    def _product(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, size: int
    ) -> np.ndarray:
        return np.column_stack(
            [np.bincount(rows, self.shares * v[columns], size) for v in values.T]
        )


@dataclass(frozen=True)
class SubwordModel:
    """A trained bag-of-subwords classifier.

    ``subwords`` holds the hashes that have ``embeddings``. All others map to the zero vector.
    """

    subwords: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. Texts without words use only the bias."""
        subword_logits = self.embeddings @ self.output
        matrices = (
            _vectorize_texts(texts[rows], self.subwords)
            for rows in slice_texts_by_bytes(texts, _BATCH_BYTES)
        )
        logits = np.concatenate([matrix.average(subword_logits) for matrix in matrices])
        return _softmax(logits + self.bias)[:, 1]


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> SubwordModel:
    """Jointly fit the embeddings, output layer and bias with Adam, using balanced class weights.

    If either class has no examples, return a model that predicts 0.5 for every text.
    """
    if len(set(labels)) < 2:
        empty_vocabulary = np.zeros(0, np.uint64), np.zeros((0, DIMENSIONS))
        return SubwordModel(*empty_vocabulary, np.zeros((DIMENSIONS, 2)), np.zeros(2))
    subwords, scores = _select_discriminative_subwords(texts, labels)
    features = _vectorize_texts(texts, subwords)
    rng = np.random.default_rng(seed)
    # Scale each vector by its subword's score, so less discriminative subwords are regularized more.
    scales = _GAIN * scores[:, None]
    vectors = np.zeros((len(subwords), DIMENSIONS))
    output = rng.normal(0, 0.3, (DIMENSIONS, 2))
    bias = np.zeros(2)
    sample_weights = (0.5 / np.bincount(labels))[labels, None]
    penalty = _PENALTY / len(labels)

    optimizer = _Adam([vectors, output, bias])
    for _ in range(EPOCHS):
        predicted = _softmax(features.average((scales * vectors) @ output) + bias)
        errors = sample_weights * (predicted - np.eye(2)[labels])
        subword_gradients = scales * features.spread_back(errors)
        optimizer.step(
            subword_gradients @ output.T + penalty * vectors,
            vectors.T @ subword_gradients + penalty * output,
            errors.sum(axis=0),
        )
    return SubwordModel(subwords, scales * vectors, output, bias)


class _Adam:
    """An in-place Adam optimizer with one step size per array, so small gradients stay small."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros(())) for param in parameters
        ]
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        learning_rate = (
            _LEARNING_RATE * np.sqrt(1 - 0.95**self._steps) / (1 - 0.9**self._steps)
        )
        learning_rate *= 1 - self._steps / (EPOCHS + 1)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (np.square(gradient).max(initial=0) - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-12)


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def _hash_subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hashes of all character n-grams, one n-gram length at a time.

    Words are padded with a space on both sides as a boundary marker.
    """
    padded_text = (
        b" ".join([b"", *words.to_pylist(), b""]).decode(errors="replace").lower()
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_ids = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
    hashes = code_points
    for length in range(2, max(GRAM_LENGTHS) + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
        if length in GRAM_LENGTHS:
            start_word_ids = word_ids[: len(hashes)]
            within_word = start_word_ids == word_ids[length - 2 :][: len(hashes)]
            yield start_word_ids[within_word], hashes[within_word]


def _select_discriminative_subwords(
    texts: pa.Array, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords that are clearly more frequent under label 1, with scaled log ratios.

    Each word is counted once per text. The frequency ratio is a lower confidence bound, two
    standard errors below the estimate.
    """
    subword_counts, totals = None, np.ones(2)
    for rows in slice_texts_by_bytes(texts, _BATCH_BYTES):
        words, text_ids = split_words(texts[rows])
        pairs = np.unique_counts(text_ids << 32 | words.indices.to_numpy()).values
        doc_frequencies = np.zeros((len(words.dictionary), 2), np.int32)
        np.add.at(doc_frequencies, (pairs % (1 << 32), labels[rows][pairs >> 32]), 1)
        totals += doc_frequencies.sum(axis=0)
        batch_counts = (
            pd.DataFrame(doc_frequencies[word_ids], hashes)
            .groupby(level=0, sort=False)
            .sum()
            for word_ids, hashes in _hash_subwords(words.dictionary)
        )
        subword_counts = (
            pd.concat([subword_counts, *batch_counts])
            .groupby(level=0, sort=False)
            .sum()
        )

    sqrt_negatives, sqrt_positives = np.sqrt(subword_counts.to_numpy(float)).T
    ratio = (
        (np.maximum(sqrt_positives - 1, 0) / (sqrt_negatives + 1)) ** 2
        * totals[0]
        / totals[1]
    )
    top_indices = np.argsort(-ratio, kind="stable")[
        : min(MAX_SUBWORDS, np.sum(ratio > _MIN_RATIO))
    ]
    scores = np.log(ratio[top_indices])
    return subword_counts.index.to_numpy(np.uint64)[top_indices], scores / scores.max(
        initial=1
    )


def _vectorize_texts(texts: pa.Array, subwords: np.ndarray) -> SubwordMatrix:
    vocabulary, chunks = pd.Index(subwords), []
    for rows in slice_texts_by_bytes(texts, _BATCH_BYTES):
        words, text_ids = split_words(texts[rows])
        subword_ids = _look_up_subwords(words.dictionary, vocabulary).take(
            words.indices
        )
        cells = (
            text_ids[subword_ids.value_parent_indices()] << 32
            | subword_ids.flatten().to_numpy()
        )
        cells, counts = np.unique_counts(cells)
        row_indices, col_indices = np.divmod(cells, 1 << 32)
        chunks.append(
            (
                rows.start + row_indices,
                col_indices,
                counts / np.bincount(text_ids)[row_indices],
            )
        )
    return SubwordMatrix(
        (len(texts), len(subwords)), *map(np.concatenate, zip(*chunks))
    )


def _look_up_subwords(words: pa.Array, vocabulary: pd.Index) -> pa.LargeListArray:
    """Return the vocabulary indices of each word's subwords, skipping out-of-vocabulary ones."""
    pairs = []
    for word_ids, hashes in _hash_subwords(words):
        subword_ids = vocabulary.get_indexer(hashes)
        pairs.append((word_ids[subword_ids >= 0], subword_ids[subword_ids >= 0]))
    word_ids, subword_ids = map(np.concatenate, zip(*pairs))
    offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(words)))
    return pa.LargeListArray.from_arrays(offsets, subword_ids[np.argsort(word_ids)])
