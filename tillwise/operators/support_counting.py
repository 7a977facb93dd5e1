"""Itemset support counting per block of baskets: the executor-side part of mining.

A block is a single row that packs many baskets from one ``group``. Item IDs are assigned in
ascending order of global frequency (``seen``), so all blocks order an itemset's items the same way.
Each block only counts the itemsets that occur in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, batched
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.functions.arrays import (
    RaggedArray,
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
)
from tillwise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Candidate budget that limits the search depth per prefix family. Most families need only one pass.
LOOKAHEAD_SETS = 4_096

BATCHES_PER_BLOCK = 16

_MAX_VALUES_PER_CHUNK = 1 << 20

_RAREST_FIRST = [("seen", "ascending"), ("item", "ascending")]

# Equal-size itemsets as rows of item IDs, their support counts, and whether they can be extended.
SupportCounts = tuple[np.ndarray, np.ndarray, bool]


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack basket rows into blocks. Rows have ``group`` and ``held``, a ``(seen, item)`` list."""
    for chunk in batched(batches, BATCHES_PER_BLOCK):
        rows = pa.concat_batches(chunk)
        for group in rows["group"].unique():
            baskets = rows.filter(pc.equal(rows["group"], group))
            entries = baskets["held"].flatten()
            sizes = baskets["held"].value_lengths().to_numpy()
            codes = entries.field("item").dictionary_encode().indices.to_numpy()
            items = entries.take(np.unique(codes, return_index=True)[1])
            sort_order = pc.sort_indices(items, _RAREST_FIRST).to_numpy()
            basket_ids = np.repeat(np.arange(len(sizes)), sizes)
            packed_ids = np.sort(basket_ids << 32 | np.argsort(sort_order)[codes])
            yield pa.record_batch(
                {
                    "group": baskets["group"][:1],
                    "legend": pa.ListArray.from_arrays(
                        [0, len(items)], items.take(sort_order)
                    ),
                    "sizes": [sizes.astype(np.int32).tobytes()],
                    "members": [packed_ids.astype(np.int32).tobytes()],
                }
            )


def count_pairs(
    needed: Mapping[Any, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's support counts for single items and pairs."""
    for batch in batches:
        for row in batch.to_struct_array():
            block = _BasketBlock(row)
            yield from block.report(
                block.singles_and_pairs(needed[row["group"].as_py()])
            )


def count_families(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's support counts for the candidate ``families`` joined to it.

    A family is a shared prefix with two or more suffix items (``endings``).
    """
    for batch in batches:
        for row in batch.to_struct_array():
            block = _BasketBlock(row)
            yield from block.report(block.extensions(row["families"].as_py()))


class _BasketBlock:
    """A decoded block: each basket's items and an inverted index from items to baskets."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.group = row["group"]
        self.legend = row["legend"].values
        sizes, item_ids = (
            np.frombuffer(row[key].as_py(), np.int32) for key in ("sizes", "members")
        )
        self.baskets = RaggedArray(item_ids, lengths_to_offsets(sizes))
        self.places = RaggedArray(
            np.argsort(item_ids, kind="stable"),
            lengths_to_offsets(np.bincount(item_ids)),
        )
        basket_ids = np.repeat(np.arange(len(sizes)), sizes)
        self.holders = list(
            RaggedArray(basket_ids[self.places.values], self.places.offsets)
        )

    def singles_and_pairs(self, needed: int) -> Iterator[SupportCounts]:
        """Count items and pairs, pruning pairs whose global support cannot reach ``needed``."""
        yield np.arange(len(self.legend))[:, None], self.places.lengths, False
        other_block_counts = self.legend.field("seen").to_numpy() - self.places.lengths
        for item, (positions, basket_ids) in enumerate(zip(self.places, self.holders)):
            suffix_positions = concat_ranges(
                positions + 1, self.baskets.offsets[basket_ids + 1] - positions - 1
            )
            suffixes, counts = np.unique(
                self.baskets.values[suffix_positions], return_counts=True
            )
            is_candidate = counts + other_block_counts[item] >= needed
            yield _prepend_prefix([item], suffixes[is_candidate, None]), counts[
                is_candidate
            ], True

    def extensions(
        self, families: Iterable[Mapping[str, list]]
    ) -> Iterator[SupportCounts]:
        """Count the itemsets that extend each family's prefix by two or more suffix items."""
        item_to_id = {
            name: i for i, name in enumerate(self.legend.field("item").to_pylist())
        }
        for family in families:
            prefix = [item_to_id.get(name) for name in family["prefix"]]
            suffixes = np.sort(
                [item_to_id[name] for name in family["endings"] if name in item_to_id]
            )
            if None in prefix or len(suffixes) < 2:
                continue
            basket_ids = self.holders[prefix[0]]
            for item in prefix[1:]:
                basket_ids = basket_ids[self._hold(basket_ids, item)]
            bitmaps = np.array(
                [np.packbits(self._hold(basket_ids, item)) for item in suffixes]
            )
            # Derive the depth from the full family so that it is the same in every block.
            n_suffixes = len(family["endings"])
            depth = _extension_depth(n_suffixes)
            for indices, counts in _extend_itemsets(
                np.arange(len(suffixes))[:, None], bitmaps, bitmaps, depth
            ):
                yield _prepend_prefix(prefix, suffixes[indices]), counts, indices.shape[
                    1
                ] == depth < n_suffixes

    def report(self, results: Iterable[SupportCounts]) -> Iterator[pa.RecordBatch]:
        """Yield bounded-size record batches of ``group``, ``items``, ``open`` and ``count``."""
        buffer, size = [], 0
        for result in results:
            buffer.append(result)
            size += result[0].size
            if size >= _MAX_VALUES_PER_CHUNK:
                yield self._rows(buffer)
                buffer, size = [], 0
        if size:
            yield self._rows(buffer)

    def _hold(self, basket_ids: np.ndarray, item: int) -> np.ndarray:
        posting_list = self.holders[item]
        return (
            posting_list.take(posting_list.searchsorted(basket_ids), mode="clip")
            == basket_ids
        )

    def _rows(self, results: list[SupportCounts]) -> pa.RecordBatch:
        itemsets, counts, is_extendable = zip(*results)
        row_counts = [len(chunk) for chunk in itemsets]
        offsets = lengths_to_offsets(
            np.repeat([chunk.shape[1] for chunk in itemsets], row_counts)
        )
        names = self.legend.field("item").take(np.concatenate(itemsets, axis=None))
        return pa.record_batch(
            {
                "group": pa.repeat(self.group, sum(row_counts)),
                "items": pa.ListArray.from_arrays(offsets, names),
                "open": np.repeat(is_extendable, row_counts),
                "count": np.concatenate(counts),
            }
        )


def _extension_depth(n_suffixes: int) -> int:
    """Return the maximum number of suffix items to combine in one pass (at least two)."""
    totals = accumulate(
        math.comb(n_suffixes, size) for size in range(2, n_suffixes + 1)
    )
    sizes_over_limit = (
        size for size, total in enumerate(totals, start=2) if total > LOOKAHEAD_SETS
    )
    return max(next(sizes_over_limit, n_suffixes + 1) - 1, 2)


def _extend_itemsets(
    itemsets: np.ndarray, held: np.ndarray, bitmaps: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively extend ``itemsets`` with each subsequent suffix item, up to ``depth`` items.

    Support is counted by intersecting each itemset's basket bitmap (``held``) with the new item's.
    """
    starts = itemsets[:, -1] + 1
    n_remaining = len(bitmaps) - starts
    for rows in bounded_slices(
        n_remaining * (bitmaps.shape[1] + depth), _MAX_VALUES_PER_CHUNK
    ):
        parents = np.repeat(np.arange(rows.start, rows.stop), n_remaining[rows])
        new_items = concat_ranges(starts[rows], n_remaining[rows])
        intersections = held[parents] & bitmaps[new_items]
        counts = np.bitwise_count(intersections).sum(axis=1, dtype=np.int64)
        has_support = counts > 0
        extended = np.column_stack(
            (itemsets[parents[has_support]], new_items[has_support])
        )
        yield extended, counts[has_support]
        if extended.shape[1] < depth and len(extended):
            yield from _extend_itemsets(
                extended, intersections[has_support], bitmaps, depth
            )


def _prepend_prefix(prefix: list[int], suffixes: np.ndarray) -> np.ndarray:
    return np.hstack((np.broadcast_to(prefix, (len(suffixes), len(prefix))), suffixes))
