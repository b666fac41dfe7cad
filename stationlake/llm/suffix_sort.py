"""Suffix sorting for the buckets of one task, using hash comparisons instead of byte comparisons."""

from dataclasses import dataclass
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def hash_base(seed: int) -> int:
    """Return a random 64-bit hash base congruent to 5 mod 8, which gives the maximum period."""
    return int(np.random.default_rng(seed).integers(1 << 61)) * 8 + 5


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64, for hashing any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers(base, len(data) + 1)[1:], out=self._sums[1:])
        self._unshift = self._powers(pow(base, -1, 1 << 64), len(data) + 1)

    @staticmethod
    def _powers(base: int, max_exponent: int) -> np.ndarray:
        return np.cumprod(np.full(max_exponent, base, np.uint64))

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of every substring of the given length."""
        return (self._sums[length:] - self._sums[:-length]) * self._unshift[:-length]

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Binary search for the longest common extension of each position pair, up to ``limits``."""
        mismatches = np.flatnonzero(self.of(a, limits) != self.of(b, limits))
        a = a[mismatches]
        b = b[mismatches]
        high = limits[mismatches]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high) >> 1
            is_equal = self.of(a, mid) == self.of(b, mid)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid)
        lengths = limits.copy()
        lengths[mismatches] = low
        return lengths


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of ``data``, truncated to ``lengths``. ``buckets`` must be in ascending order."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    buckets: np.ndarray

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and longest common prefix (LCP) array of each bucket.

        The first entry in a bucket has an LCP of -1. The order is verified against the bytes and
        recomputed with a new base if a hash collision corrupted it, so both arrays are exact.
        """
        for attempt in count():
            order = self._mergesort(PrefixHashes(self.data, hash_base(attempt)))
            successors = np.flatnonzero(self.buckets[1:] == self.buckets[:-1]) + 1
            a, b = order[successors - 1], order[successors]
            lcp = np.full(len(order), -1)
            lcp[successors] = self._compare_bytes(a, b)
            if self._in_order(a, b, lcp[successors]).all():
                return order, lcp

    def _mergesort(self, hashes: PrefixHashes) -> np.ndarray:
        """Merge sort bottom-up, placing each right-run suffix by binary search in the left run."""
        order = np.arange(len(self.starts))
        bucket_offsets = order - np.searchsorted(self.buckets, self.buckets)
        for level in range(int(bucket_offsets.max(initial=0)).bit_length()):
            run_length = 1 << level
            in_right_run = (bucket_offsets & run_length) > 0
            right = order[in_right_run]
            run_offsets = bucket_offsets[in_right_run] % run_length
            insertion_points = np.flatnonzero(in_right_run) - run_offsets - run_length
            for step in [*(1 << bit for bit in reversed(range(level))), 1]:
                left = order[insertion_points + step - 1]
                limits = np.minimum(self.lengths[left], self.lengths[right])
                lcp = hashes.common_extension(
                    self.starts[left], self.starts[right], limits
                )
                insertion_points += step * self._in_order(left, right, lcp)
            # The running maximum is a no-op unless a hash collision put insertion points out of order.
            from_right = np.zeros(len(order), bool)
            from_right[np.maximum.accumulate(insertion_points) + run_offsets] = True
            order[~from_right], order[from_right] = order[~in_right_run], right
        return order

    def _in_order(self, a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Return whether suffix ``a`` <= suffix ``b``, given their LCP length ``shared``."""
        byte_a, byte_b = (
            self.data.take(self.starts[x] + shared, mode="clip") for x in (a, b)
        )
        return (shared == self.lengths[a]) | (
            (shared < self.lengths[b]) & (byte_a < byte_b)
        )

    def _compare_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        width = int(self.lengths.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        mismatches = windows[self.starts[a]] != windows[self.starts[b]]
        mismatches[np.arange(len(a)), np.minimum(self.lengths[a], self.lengths[b])] = (
            True
        )
        return mismatches.argmax(axis=1)
