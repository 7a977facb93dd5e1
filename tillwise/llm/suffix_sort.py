"""Suffix sorting by mergesort, with logarithmic-time comparisons.

Prefix sums of a polynomial hash give the hash of any substring in constant time (Karp and Rabin,
1987). A binary search then finds the longest common prefix (LCP) of two suffixes, and the next byte
determines their order. Hashes can collide, so the result is verified byte by byte, and the sort is
retried with a different base if verification fails.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.functions.arrays import (
    RaggedArray,
    concat_aranges,
    concat_ranges,
    splitmix64,
)

_VERIFY_BATCH_BYTES = 1 << 19


def hash_base(attempt: int) -> int:
    """Return an odd, pseudorandom base for the polynomial hash, different for each attempt."""
    return int(splitmix64(np.array([attempt + 1], np.uint64))[0]) | 1


class PrefixHashes:
    """Polynomial hashes, modulo 2^64, of all substrings of a byte array."""

    def __init__(self, data: np.ndarray, base: int) -> None:
        def compute_powers(factor: int) -> np.ndarray:
            return np.full(len(data), factor, np.uint64).cumprod()

        self.data = data
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * compute_powers(base), out=self._sums[1:])
        self._unshift = compute_powers(pow(base, -1, 2**64))

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the substrings with the given starts and lengths."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hashes of all substrings of the given length, indexed by start position."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._unshift[: len(sums)]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the LCP length of each pair of suffixes, capped at ``depth`` bytes."""
        lcp = np.full(len(left), depth)
        unequal = np.flatnonzero(self.at(left, depth) != self.at(right, depth))
        left = left[unequal]
        right = right[unequal]
        matched = np.zeros(len(unequal), np.int64)
        for bit in reversed(range(depth.bit_length() if len(unequal) else 0)):
            candidate = np.minimum(matched + (1 << bit), depth)
            matched = np.where(
                self.at(left, candidate) == self.at(right, candidate),
                candidate,
                matched,
            )
        lcp[unequal] = matched
        return lcp

    def follows(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each left suffix sorts after the right one, comparing ``depth`` bytes."""
        offsets = np.minimum(self.common_extension(left, right, depth), depth - 1)
        return self.data[left + offsets] > self.data[right + offsets]


def sort_suffixes(
    hashes: PrefixHashes, buckets: RaggedArray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each bucket by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the sorted positions and a mask of
    the suffixes that tie with their predecessor.
    """
    successors = concat_ranges(buckets.starts + 1, np.maximum(buckets.lengths - 1, 0))
    for attempt in count():
        order = _mergesort(hashes, buckets, depth)
        diffs = _compare_bytes(
            hashes.data, order[successors - 1], order[successors], depth
        )
        if (diffs <= 0).all():
            break
        hashes = PrefixHashes(hashes.data, hash_base(attempt))
    ties = np.zeros(len(order), bool)
    ties[successors] = diffs == 0
    return order, ties


def _mergesort(hashes: PrefixHashes, buckets: RaggedArray, depth: int) -> np.ndarray:
    """Run a bottom-up mergesort on all buckets at once, skipping runs that are already in order."""
    order = buckets.values.copy()
    starts = buckets.starts
    sizes = buckets.lengths
    width = 1
    while (is_active := sizes > width).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        merge_counts = (sizes + width - 1) // (2 * width)
        midpoints = np.repeat(
            starts + width, merge_counts
        ) + 2 * width * concat_aranges(merge_counts)
        ends = np.minimum(midpoints + width, np.repeat(starts + sizes, merge_counts))
        needs_merge = hashes.follows(order[midpoints - 1], order[midpoints], depth)
        if needs_merge.any():
            _merge(
                hashes, order, midpoints[needs_merge], ends[needs_merge], width, depth
            )
        width *= 2
    return order


def _merge(
    hashes: PrefixHashes,
    order: np.ndarray,
    midpoints: np.ndarray,
    ends: np.ndarray,
    width: int,
    depth: int,
) -> None:
    """Merge each pair of sorted runs ``[mid - width, mid)`` and ``[mid, end)`` in place."""
    starts = midpoints - width
    right_lengths = ends - midpoints
    right_indices = concat_ranges(midpoints, right_lengths)
    left = order[concat_ranges(starts, midpoints - starts)]
    right = order[right_indices]
    # For each right suffix, binary search for the number of left suffixes that sort after it.
    mid = np.repeat(midpoints, right_lengths)
    shifts = np.zeros(len(right_indices), np.int64)
    for bit in reversed(range(width.bit_length())):
        candidate = np.minimum(shifts + (1 << bit), width)
        shifts = np.where(
            hashes.follows(order[mid - candidate], right, depth), candidate, shifts
        )
    targets = right_indices - shifts
    if (np.diff(targets) <= 0).any():
        return  # A hash collision broke the search. Verification will detect the unsorted runs.
    is_free = np.ones(len(order), bool)
    is_free[targets] = False
    slots = concat_ranges(starts, ends - starts)
    order[slots[is_free[slots]]] = left
    order[targets] = right


def _compare_bytes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the exact difference at each suffix pair's first mismatched byte, or 0 if none."""
    diffs = np.zeros(len(left), np.int16)
    batch_size = max(_VERIFY_BATCH_BYTES // depth, 1)
    for start in range(0, len(left), batch_size):
        prefixes = sliding_window_view(data, depth)
        batch = slice(start, start + batch_size)
        mismatch = (prefixes[left[batch]] != prefixes[right[batch]]).argmax(axis=1)
        diffs[batch] = (
            data[left[batch] + mismatch].astype(np.int16)
            - data[right[batch] + mismatch]
        )
    return diffs
