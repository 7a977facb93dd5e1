"""Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Two fingerprints within the distance are then within the
threshold in at least one partition (Qin et al., 2018). Any such allocation finds every match, so
each fingerprint uses the one with the lowest estimated cost: it skips partitions where its value is
common, and compensates by probing neighboring values in partitions where its value is rare.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import splitmix64
from tillwise.llm.batches import ColumnBatch, map_chunks, column_to_numpy
from tillwise.llm.buckets import (
    ENTRY_SCHEMA,
    map_tiles,
    filter_candidate_buckets,
    iter_tile_pairs,
)
from tillwise.llm.components import EDGE_SCHEMA, to_star_edges

FINGERPRINT_BITS = 64

# Entries are narrow and cheap to replicate, so even moderately sized buckets are split over tasks.
MAX_UNSPLIT_ROWS = 16

# Candidate counts are estimated from histograms over at most this many bits each.
_HISTOGRAM_BITS = 11

# Each probe shuffles one row, which costs as much as verifying this many candidates in memory.
_PROBE_COST = 16

_PAIRS_PER_BATCH = 1 << 18


def find_hamming_edges(
    prints: DataFrame, distance: int, unsplit_rows: int = MAX_UNSPLIT_ROWS
) -> DataFrame:
    """Return edges that connect exactly the ids linked transitively by matches within ``distance``.

    ``prints`` is a materialized DataFrame of ``id`` and distinct ``fingerprint``. Only fixed-size
    bit statistics are collected to the driver.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1}")
    count = max(prints.count(), 1)
    # Use as many partitions as possible while keeping each wide enough to be selective.
    num_partitions = min(max(FINGERPRINT_BITS // count.bit_length(), 2), distance + 1)
    cooccurrence = _aggregate_cell_counts(
        prints, _count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    partitions = group_correlated_bits(cooccurrence / count, num_partitions)
    num_cells = (
        sum(len(_split_into_sections(bits)) for bits in partitions) << _HISTOGRAM_BITS
    )
    histograms = _aggregate_cell_counts(
        prints, partial(_section_histograms, partitions), num_cells
    )
    plan = ProbePlan.fit(partitions, histograms / count, count, distance)
    entries = map_chunks(prints, plan.entries, f"{ENTRY_SCHEMA}, fingerprint long")
    return map_tiles(
        filter_candidate_buckets(entries, unsplit_rows),
        partial(_verify_candidates, distance),
        EDGE_SCHEMA,
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Build partitions of near-equal width by greedily adding the most correlated remaining bit.

    ``cooccurrence[i, j]`` is the fraction of fingerprints with bits ``i`` and ``j`` both set.
    Concentrating the skew in a few partitions lets a fingerprint avoid it by skipping only those.
    """
    mean = np.diag(cooccurrence)
    std = np.sqrt(mean * (1 - mean)) + 1e-9
    correlation = np.abs(cooccurrence - np.outer(mean, mean)) / np.outer(std, std)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, num_partitions)):
        selected: list[int] = []
        while len(selected) < width:
            scores = correlation[np.ix_(unassigned, selected or unassigned)].sum(axis=1)
            selected.append(unassigned.pop(int(scores.argmax())))
        partitions.append(np.array(selected))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and fingerprint by dynamic programming.

    ``costs[p, t + 1, f]`` is the cost to fingerprint ``f`` of threshold ``t`` in partition ``p``,
    for ``t`` from -1 to the distance. The values ``t + 1`` must sum to the distance plus one.
    """
    num_partitions, num_levels, count = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: total + 1] + min_costs[total::-1] for total in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.zeros((num_partitions, count), np.int64)
    allocation[0] = num_levels - 1
    for partition_id in range(num_partitions - 1, 0, -1):
        allocation[partition_id] = choices[partition_id - 1][
            allocation[0], np.arange(count)
        ]
        allocation[0] -= allocation[partition_id]
    return allocation - 1


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the statistics used to choose each fingerprint's thresholds.

    ``nearby[p][s][d, v]`` is the fraction of fingerprints at Hamming distance ``d`` from value
    ``v`` in section ``s`` of partition ``p``.
    """

    partitions: Sequence[np.ndarray]
    nearby: Sequence[Sequence[np.ndarray]]
    count: int
    distance: int

    @classmethod
    def fit(
        cls,
        partitions: Sequence[np.ndarray],
        frequencies: np.ndarray,
        count: int,
        distance: int,
    ) -> ProbePlan:
        """Build a plan for ``count`` fingerprints from their normalized per-section histograms."""
        histograms = iter(frequencies.reshape(-1, 1 << _HISTOGRAM_BITS))

        def build_distance_table(width: int) -> np.ndarray:
            histogram = next(histograms)
            values = np.arange(1 << width, dtype=np.uint64)[:, None]
            neighbors_by_radius = (
                values ^ _flip_masks(width, radius) for radius in range(distance + 1)
            )
            return np.array(
                [histogram[neighbors].sum(axis=1) for neighbors in neighbors_by_radius],
                np.float32,
            )

        nearby = [
            [
                build_distance_table(len(section))
                for section in _split_into_sections(bits)
            ]
            for bits in partitions
        ]
        return cls(partitions, nearby, count, distance)

    def thresholds(self, prints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's threshold in each partition."""
        costs = [
            self._costs(partition_id, prints)
            for partition_id in range(len(self.partitions))
        ]
        return allocate_thresholds(np.array(costs))

    def entries(self, piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
        """Yield bucket entries that index each fingerprint per partition and probe for matches."""
        ids = column_to_numpy(piece, "id")
        prints = column_to_numpy(piece, "fingerprint")
        for partition_id, (bits, thresholds) in enumerate(
            zip(self.partitions, self.thresholds(prints))
        ):
            values = _extract_bits(prints, bits)
            for radius in range(max(thresholds.max(), 0) + 1):
                rows = np.flatnonzero((thresholds >= radius) | (radius == 0))
                masks = _flip_masks(len(bits), radius)
                probe_values = (values[rows, None] ^ masks).ravel()
                rows = np.repeat(rows, len(masks))
                yield {
                    "bucket": (splitmix64(probe_values) + np.uint64(partition_id)).view(
                        np.int64
                    ),
                    "id": ids[rows],
                    "fingerprint": prints[rows],
                    "listed": np.full(len(rows), radius == 0),
                    "asks": thresholds[rows] >= 0,
                }

    def _costs(self, partition_id: int, prints: np.ndarray) -> np.ndarray:
        """Estimate the candidate and probe cost per threshold, assuming independent sections."""
        bits = self.partitions[partition_id]
        radii = range(self.distance + 1)

        def convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return np.array(
                [(left[: total + 1] * right[total::-1]).sum(0) for total in radii]
            )

        tables = zip(self.nearby[partition_id], _split_into_sections(bits))
        distance_pmf = reduce(
            convolve,
            (table[:, _extract_bits(prints, section)] for table, section in tables),
        )
        probe_counts = np.array(
            [[float(math.comb(len(bits), radius))] for radius in radii]
        )
        cumulative_costs = np.cumsum(
            self.count * distance_pmf + _PROBE_COST * probe_counts, axis=0
        )
        return np.vstack((np.zeros(len(prints)), cumulative_costs))


def _verify_candidates(distance: int, piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
    ids = column_to_numpy(piece, "id")
    prints = column_to_numpy(piece, "fingerprint").view(np.uint64)
    for left, right in iter_tile_pairs(piece, _PAIRS_PER_BATCH):
        is_match = np.bitwise_count(prints[left] ^ prints[right]) <= distance
        yield to_star_edges(ids[left[is_match]], ids[right[is_match]])


def _extract_bits(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into one integer."""
    unsigned = prints.view(np.uint64)
    return sum(
        ((unsigned >> bit) & 1) << position
        for position, bit in enumerate(bits.tolist())
    )


def _flip_masks(width: int, radius: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``radius`` bits set."""
    masks = combinations([1 << bit for bit in range(width)], radius)
    return np.array(list(map(sum, masks)), np.uint64)


def _split_into_sections(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))


def _count_bit_pairs(prints: np.ndarray) -> np.ndarray:
    bits = ((prints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1).astype(np.float64)
    return (bits.T @ bits).ravel().astype(np.int64)


def _section_histograms(
    partitions: Sequence[np.ndarray], prints: np.ndarray
) -> np.ndarray:
    values = (
        _extract_bits(prints, section)
        for bits in partitions
        for section in _split_into_sections(bits)
    )
    num_cells = 1 << _HISTOGRAM_BITS
    return np.concatenate(
        [np.bincount(value.view(np.int64), minlength=num_cells) for value in values]
    )


def _aggregate_cell_counts(
    prints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], num_cells: int
) -> np.ndarray:
    """Sum the fixed-length count arrays returned by ``count_fn`` over all fingerprints."""

    def count_chunk(piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
        counts = count_fn(column_to_numpy(piece, "fingerprint"))
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_chunks(
        prints.select("fingerprint"), count_chunk, "cell long, count long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["count"].to_numpy(), num_cells)
