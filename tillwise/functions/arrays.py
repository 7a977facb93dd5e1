"""Flat NumPy representations of string and list batches, for vectorized processing in tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(length)`` for each length."""
    return concat_ranges(np.zeros(len(lengths), np.int64), lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into consecutive slices whose size, excluding the last row, is under ``limit``."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // limit)
    return [slice(start, stop) for start, stop in pairwise(boundaries.tolist())]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, a well-mixed bijection."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        data = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, value_buffer = data.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, len(data) + 1, 8 * data.offset)
        values = np.frombuffer(value_buffer or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow array of numeric lists. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def joined(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate consecutive rows into the groups delimited by ``row_offsets``."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row as float64."""
        row_indices = np.repeat(np.arange(len(self)), self.lengths)
        return np.bincount(row_indices, self.values, len(self)).astype(np.float64)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)
