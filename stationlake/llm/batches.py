"""Helpers for the Arrow batches that Spark passes to Python tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts up to ``max_bytes`` in total. Longer texts get their own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(start + 1, max_stop)
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``text`` to bound the size of arrays derived from it."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric column so that no group spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        group_keys = batch[column].to_numpy()
        last_group_start = int(np.searchsorted(group_keys, group_keys[-1]))
        if last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def texts_to_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def buffer_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`texts_to_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words as ASCII-lowercased bytes, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    non_empty = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(non_empty)
    return words.filter(non_empty).dictionary_encode(), text_indices.to_numpy()
