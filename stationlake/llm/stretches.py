"""The two per-partition steps of substring deduplication: finding and matching stretches.

A *window* is a substring of the minimum repeat length. Its *anchor* is the start of its minimizer,
the shorter substring with the lowest hash. The anchor depends only on the window's bytes, so equal
windows have it at the same offset. A *stretch* is a run of consecutive windows that share an
anchor. Only suffixes that start at an anchor need to be sorted.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from stationlake.llm.batches import (
    texts_to_buffer,
    split_batches_by_bytes,
    align_batches_to_groups,
)
from stationlake.llm.columns import KEY, KEY_SCHEMA
from stationlake.llm.suffix_sort import PrefixHashes, Suffixes, hash_base

# start: offset of the first window in the document. anchor: offset relative to start.
# core: hash of bytes common to all windows in the stretch.
# echoes: number of windows directly after the stretch that are periodic repeats of it.
STRETCH_SCHEMA = (
    f"{KEY_SCHEMA}, start long, windows long, anchor long, core long, echoes long"
)
OUTCOME_SCHEMA = f"{STRETCH_SCHEMA}, text binary"

_BYTES_IN_CACHE = 1 << 16
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def count_anchor_offsets(window: int) -> int:
    """Return the number of possible anchor offsets in a window."""
    return max(1, window * 2 // 3)


def find_stretches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into stretches. Texts must be at least ``window`` bytes long."""
    base = hash_base(0)
    for batch in split_batches_by_bytes(batches, _BYTES_IN_CACHE):
        data, offsets = texts_to_buffer(batch["text"])
        # Only a batch consisting of a single long text needs more than one chunk.
        for chunk_start in range(0, len(data) - window + 1, _BYTES_IN_CACHE):
            chunk = data[chunk_start : chunk_start + _BYTES_IN_CACHE + window - 1]
            text_ids, columns = _compute_stretches(
                chunk, np.minimum(offsets, len(chunk)), window, base
            )
            columns["start"] += chunk_start
            yield pa.record_batch(
                {**{name: batch[name].take(text_ids) for name in KEY}, **columns}
            )


def _compute_stretches(
    data: np.ndarray, offsets: np.ndarray, window: int, base: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the text index and the non-key columns of each stretch."""
    hashes = PrefixHashes(data, base)
    core_hashes = hashes.of_all(window - count_anchor_offsets(window) + 1)
    anchors = _sliding_argmin(
        core_hashes ^ np.uint64(base), count_anchor_offsets(window)
    )

    past_last_window = offsets[1:] - window + 1
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    boundaries = np.unique(
        np.concatenate([anchor_changes, offsets[:-1], past_last_window])
    )
    text_ids = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < past_last_window[text_ids]
    starts = boundaries[:-1][in_bounds]
    window_counts = np.diff(boundaries)[in_bounds]
    text_ids = text_ids[in_bounds]

    periodic_counts, keep_mask = _collapse_periodic_stretches(
        data, hashes, starts, window_counts, window
    )
    starts = starts[keep_mask]
    text_ids = text_ids[keep_mask]
    return text_ids, {
        "start": starts - offsets[text_ids],
        "windows": window_counts[keep_mask],
        "anchor": anchors[starts] - starts,
        "core": core_hashes[anchors[starts]].view(np.int64),
        "echoes": periodic_counts[keep_mask],
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties go to the first position.
    """
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).view(np.int64)


def _collapse_periodic_stretches(
    data: np.ndarray,
    hashes: PrefixHashes,
    starts: np.ndarray,
    window_counts: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of identical adjacent stretches into its first stretch.

    Periodic text such as ``la la la`` produces one identical stretch per period. Return the number
    of windows collapsed into each stretch and a mask of the stretches to keep.
    """
    content_hashes = hashes.of(starts, window_counts + window - 1)
    adjacent = (starts[1:] == starts[:-1] + window_counts[:-1]) & (
        window_counts[1:] == window_counts[:-1]
    )
    periodic_counts = np.zeros(len(starts), np.int64)
    keep_mask = np.ones(len(starts), bool)
    _, run_starts, run_lengths = _find_runs(
        (adjacent & (content_hashes[1:] == content_hashes[:-1]))[None, :]
    )
    for first, length in zip(run_starts, run_lengths):
        period = window_counts[first]
        text = data[starts[first] : starts[first + length] + period + window - 1]
        if np.array_equal(text[period:], text[:-period]):
            periodic_counts[first] = period * length
            keep_mask[first + 1 : first + 1 + length] = False
    return periodic_counts, keep_mask


def _find_runs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start column and length of each run of equal non-zero cells in a matrix."""
    padded = np.pad(labels, ((0, 0), (1, 1)))
    cells = padded.ravel()
    changes = np.flatnonzero(cells[1:] != cells[:-1])
    run_indices = np.flatnonzero(cells[changes + 1])
    return (
        *np.divmod(changes[run_indices], padded.shape[1]),
        changes[run_indices + 1] - changes[run_indices],
    )


def match_stretches(
    batches: Iterable[pa.RecordBatch], window: int, next_width: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows within each ``bucket`` and emit them as rows with a null ``text``.

    A ``partial`` bucket may miss duplicates in other buckets, so it also emits one copy of each
    distinct window for the next round, in rows with a non-null ``text``. These are stretches of at
    most ``next_width`` windows, whose cores are longer and therefore more selective.
    """
    for batch in align_batches_to_groups(batches, "bucket"):
        data, offsets = texts_to_buffer(batch["text"])
        is_duplicate, is_first = _compare_windows(batch, data, offsets, window)
        window_counts = batch["windows"].to_numpy()
        periodic_counts = batch["echoes"].to_numpy()
        periodic = np.flatnonzero(periodic_counts)
        yield _build_outcome_batch(
            batch,
            periodic,
            np.zeros_like(periodic),
            (window_counts + periodic_counts)[periodic],
        )
        yield _build_outcome_batch(batch, *_find_runs(is_duplicate))

        is_first &= batch["partial"].to_numpy(zero_copy_only=False)[:, None]
        if is_first.any():
            anchors = batch["anchor"].to_numpy()
            bands = (anchors[:, None] - np.arange(is_first.shape[1])) // next_width
            rows, run_starts, run_lengths = _find_runs((bands + 1) * is_first)
            min_anchor = bands[rows, run_starts] * next_width
            max_anchor = (
                np.minimum(min_anchor + next_width, count_anchor_offsets(window)) - 1
            )
            core_hashes = PrefixHashes(data, hash_base(seed)).of(
                offsets[rows] + anchors[rows] - min_anchor,
                window - (max_anchor - min_anchor),
            )
            byte_ranges = zip(offsets[rows] + run_starts, run_lengths + window - 1)
            texts = [
                data[start : start + length].tobytes() for start, length in byte_ranges
            ]
            yield _build_outcome_batch(
                batch, rows, run_starts, run_lengths, core_hashes.view(np.int64), texts
            )


def _compare_windows(
    batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return duplicate and first-occurrence masks for the windows of each stretch.

    Builds two suffix arrays: one for the text starting at each anchor, and one for the reversed
    text before it. Two windows are equal if, in both arrays, they lie in the same interval of
    sufficiently large longest common prefix (LCP) values.
    """
    anchors, window_counts, buckets = (
        batch[name].to_numpy() for name in ("anchor", "windows", "bucket")
    )
    anchor_positions = offsets[:-1] + anchors
    order, forward_lcp = Suffixes(
        data, anchor_positions, offsets[1:] - anchor_positions, buckets
    ).sort()
    backward_order, backward_lcp = Suffixes(
        data[::-1].copy(), len(data) - anchor_positions, anchors, buckets
    ).sort()
    backward_rank = np.argsort(backward_order)[order]
    max_anchor = anchors[order]
    min_anchor = (anchors - window_counts + 1)[order]

    is_duplicate, is_first = np.zeros((2, len(order), window_counts.max()), bool)
    for anchor_offset in range(min_anchor.min(), max_anchor.max() + 1):
        active = np.flatnonzero(
            (min_anchor <= anchor_offset) & (anchor_offset <= max_anchor)
        )
        forward_interval = np.cumsum(forward_lcp < window - anchor_offset)[active]
        backward_interval = np.cumsum(backward_lcp < anchor_offset)[
            backward_rank[active]
        ]
        groups = np.unique_all(forward_interval * (len(order) + 1) + backward_interval)
        rows = order[active]
        columns = max_anchor[active] - anchor_offset
        is_duplicate[rows, columns] = groups.counts[groups.inverse_indices] > 1
        is_first[rows[groups.indices], columns[groups.indices]] = True
    return is_duplicate, is_first


def _build_outcome_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    run_starts: np.ndarray,
    run_lengths: np.ndarray,
    core_hashes: np.ndarray | None = None,
    texts: list[bytes] | None = None,
) -> pa.RecordBatch:
    """Build a batch of window runs that begin ``run_starts`` windows into the given stretches."""
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in KEY},
            "start": batch["start"].to_numpy()[rows] + run_starts,
            "windows": run_lengths,
            "anchor": batch["anchor"].to_numpy()[rows] - run_starts,
            "core": np.zeros_like(rows) if core_hashes is None else core_hashes,
            "echoes": np.zeros_like(rows),
            "text": pa.array(texts or [None] * len(rows), pa.binary()),
        }
    )
