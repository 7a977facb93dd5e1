"""Exact substring deduplication using a distributed suffix sort.

A suffix's *window* is its first ``min_bytes`` bytes. The suffix starts a duplicate substring if its
window equals that of an adjacent suffix in sorted order (Lee et al., 2022). This needs no global
sort, only that equal windows are co-located. Suffixes are therefore bucketed by their window's
*anchor* (minimizer): the short substring in it with the smallest hash. Consecutive suffixes usually
share an anchor and are shuffled together as one byte *range*. A range whose anchor occurs nowhere
else is dropped before its bytes are shuffled.

A bucket too large for one task is split and sorted in parts. Each part emits one suffix per
distinct window. These are bucketed by the whole window and sorted again, until no bucket is split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.arrays import (
    RaggedArray,
    bounded_slices,
    concat_aranges,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    find_true_runs,
)
from tillwise.llm.batches import (
    MAX_CHUNK_BYTES,
    ColumnBatch,
    map_groups,
    map_chunks,
    column_to_numpy,
    take_columns,
)
from tillwise.llm.frames import (
    TEXT_KEY,
    shuffle_hash_join,
    doc_id,
    join_salted,
    with_text_keys,
    salt_column,
    collect_salts,
    store,
)
from tillwise.llm.suffix_sort import PrefixHashes, hash_base, sort_suffixes
from tillwise.runtime import union_all

BUCKET_BYTES = 256 * 1024

# A passage is a slice of a text: the bytes in ``data``, starting at byte offset ``origin``.
_PASSAGE_KEY = (*TEXT_KEY, "origin")
_PASSAGE_SCHEMA = "doc long, variant int, origin int"

_SUFFIXES_PER_RANGE = 1024

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    A byte of a text's UTF-8 encoding is removed if it lies in a substring of ``min_bytes`` that
    also starts elsewhere, in the same text or another. All occurrences are removed, and they may
    overlap. ``spans`` lists the maximal removed ranges as ``start`` and exclusive ``end``. ``kept``
    holds the remaining bytes, and is binary because a span boundary may fall inside a character.

    A null text is treated as empty, ids may be null or non-unique, and identical rows count as
    duplicates of each other. Empty input returns no rows.
    """
    if not 1 <= min_bytes <= bucket_bytes // 4:
        raise ValueError("min_bytes must be from 1 to a quarter of bucket_bytes")
    encoded = documents.select(doc_id(), col("text").cast("binary"))
    texts = with_text_keys(encoded).select("row.*", *TEXT_KEY)
    passages = _split_into_passages(texts, min_bytes)
    duplicate_dfs = []
    for iteration in count():
        anchor_bytes = min_bytes if iteration else min_bytes // 3 + 1
        sorter = _SuffixSorter(min_bytes, anchor_bytes, hash_base(iteration))
        result = store(_sort_passages(passages, sorter, bucket_bytes))
        duplicate_dfs.append(result.where(col("end").isNotNull()))
        passages = result.where(col("end").isNull()).drop("end")
        if passages.isEmpty():
            break
    span = array("origin", "end")
    spans = (
        union_all(duplicate_dfs)
        .groupBy(*TEXT_KEY)
        .agg(flatten(collect_set(span)).alias("cuts"))
    )
    texts_with_spans = shuffle_hash_join(texts, spans, TEXT_KEY, "left").drop(*TEXT_KEY)
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_chunks(texts_with_spans, _remove_spans, schema)


def _split_into_passages(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded passages that overlap so each window lies in exactly one."""
    last_start = length("text") - window
    origins = when(last_start >= 0, sequence(lit(0), last_start, lit(MAX_CHUNK_BYTES)))

    def build_passage(origin: Column) -> Column:
        data = substring("text", origin + 1, lit(MAX_CHUNK_BYTES + window - 1))
        return struct(origin.alias("origin"), data.alias("data"))

    return texts.select(*TEXT_KEY, inline(transform(origins, build_passage)))


def _sort_passages(
    passages: DataFrame, sorter: _SuffixSorter, bucket_bytes: int
) -> DataFrame:
    """Run one sort pass, returning duplicate spans and the passages that need another pass.

    Duplicate spans run from ``origin`` to ``end``. Passages to sort again have a null ``end``.
    """
    schema = f"anchor long, {_PASSAGE_SCHEMA}, start int, size int, places int"
    ranges = store(map_chunks(passages, sorter.find_stretches, schema))
    ranges = ranges.select("*", salt_column("doc", "origin", "start"))
    anchors = ranges.groupBy("anchor").agg(
        F.sum("places").alias("places"),
        ceil(F.sum("size") / bucket_bytes).alias("parts"),
        collect_salts(),
    )
    repeated_anchors = store(anchors.where(col("places") > 1).drop("places"))
    part_index = pmod(F.hash("doc", "origin", "start"), col("parts"))
    request = struct(
        xxhash64("anchor", part_index).alias("bucket"),
        (col("parts") > 1).alias("split"),
        "start",
        "size",
    )
    ranges_by_passage = join_salted(ranges, repeated_anchors, ["anchor"]).groupBy(
        *_PASSAGE_KEY
    )
    requests = store(ranges_by_passage.agg(collect_set(request).alias("orders")))
    requested_passages = shuffle_hash_join(passages, requests, _PASSAGE_KEY, "inner")
    extracted = map_chunks(
        requested_passages,
        _extract_requested_ranges,
        f"bucket long, split boolean, {_PASSAGE_SCHEMA}, data binary",
    )
    schema = f"{_PASSAGE_SCHEMA}, end int, data binary"
    return map_groups(
        extracted, "bucket", sorter.sort_buckets, schema, 4 * MAX_CHUNK_BYTES
    )


@dataclass(frozen=True)
class _SuffixSorter:
    """Executor-side logic for one sort pass."""

    window: int
    anchor_bytes: int
    base: int

    def find_stretches(self, piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
        """Yield the ranges of consecutive suffixes that share an anchor.

        ``places`` is the number of distinct anchor positions in the range, capped at 2.
        """
        data = RaggedArray.of_bytes(piece["data"])
        suffixes = self._suffixes(data)
        anchors, anchor_positions = self._anchors(
            PrefixHashes(data.values, self.base), suffixes
        )
        rows = np.repeat(np.arange(len(data)), data.lengths - self.window + 1)
        runs = run_offsets(anchors, rows)
        # Only periodic text produces long runs of one anchor; split them to bound the range size.
        range_counts = (np.diff(runs) - 1) // _SUFFIXES_PER_RANGE + 1
        first_idx = (
            np.repeat(runs[:-1], range_counts)
            + concat_aranges(range_counts) * _SUFFIXES_PER_RANGE
        )
        last_idx = np.append(first_idx[1:], len(suffixes)) - 1
        yield {
            "anchor": anchors[first_idx].view(np.int64),
            **take_columns(piece, _PASSAGE_KEY, rows[first_idx]),
            "start": suffixes[first_idx] - data.starts[rows[first_idx]],
            "size": last_idx - first_idx + self.window,
            "places": 1 + (anchor_positions[first_idx] != anchor_positions[last_idx]),
        }

    def sort_buckets(self, piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
        """Sort the suffixes of a batch's distinct ranges and yield the duplicate spans.

        For split buckets, also yield passages covering each distinct window for the next pass.
        """
        encoded = piece["data"].dictionary_encode()
        data = RaggedArray.of_bytes(encoded.dictionary)
        dict_indices = encoded.indices.to_numpy()
        hashes = PrefixHashes(data.values, self.base)
        suffixes = self._suffixes(data)
        anchors, anchor_positions = self._anchors(hashes, suffixes)
        # Equal windows have the same anchor at the same offset from their start.
        keys = anchors + (anchor_positions - suffixes).view(np.uint64)
        key_order = np.argsort(keys)
        buckets = RaggedArray(suffixes[key_order], run_offsets(keys[key_order]))
        order, ties = sort_suffixes(hashes, buckets, self.window)

        _, first_rows, counts = np.unique(
            dict_indices, return_index=True, return_counts=True
        )
        is_duplicate, is_representative = np.zeros((2, len(data.values)), bool)
        is_duplicate[suffixes] = np.repeat(counts > 1, data.lengths - self.window + 1)
        is_duplicate[order[ties | np.roll(ties, -1)]] = True
        is_representative[order[~ties]] = True

        key_columns, _, sizes = self._runs(
            piece, data, dict_indices, is_duplicate, np.arange(len(piece))
        )
        yield {**key_columns, "end": key_columns["origin"] + sizes}
        split_rows = first_rows[column_to_numpy(piece, "split")[first_rows]]
        key_columns, starts, sizes = self._runs(
            piece, data, dict_indices, is_representative, split_rows
        )
        yield {**key_columns, "data": _copy_byte_ranges(data, starts, sizes)}

    def _suffixes(self, data: RaggedArray) -> np.ndarray:
        """Return the positions at which a full window fits within its row."""
        return concat_ranges(data.starts, data.lengths - self.window + 1)

    def _anchors(
        self, hashes: PrefixHashes, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and position of each window's anchor, taking the leftmost on ties."""
        ngram_hashes = splitmix64(hashes.sliding(self.anchor_bytes))
        minima = (ngram_hashes & ~_LOW_32_BITS_MASK) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered = 1
        n_candidates = self.window - self.anchor_bytes + 1
        while step := min(covered, n_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        positions = (minima[suffixes] & _LOW_32_BITS_MASK).view(np.int64)
        return ngram_hashes[positions], positions

    def _runs(
        self,
        piece: pa.RecordBatch,
        data: RaggedArray,
        dict_indices: np.ndarray,
        flags: np.ndarray,
        rows: np.ndarray,
    ) -> tuple[ColumnBatch, np.ndarray, np.ndarray]:
        """Return the passage key, start in ``data`` and size of each flagged run in ``rows``."""
        flagged = np.flatnonzero(flags)
        offsets = run_offsets(flagged - np.arange(len(flagged)), data.row_at(flagged))
        starts = flagged[offsets[:-1]]
        sizes = np.diff(offsets) + self.window - 1
        runs_by_entry = RaggedArray(
            np.arange(len(starts)), np.searchsorted(starts, data.offsets)
        )
        runs = runs_by_entry.take(dict_indices[rows])
        rows = np.repeat(rows, runs.lengths)
        starts = starts[runs.values]
        origins = (
            column_to_numpy(piece, "origin")[rows]
            + starts
            - data.starts[dict_indices[rows]]
        )
        return (
            {**take_columns(piece, TEXT_KEY, rows), "origin": origins},
            starts,
            sizes[runs.values],
        )


def _copy_byte_ranges(
    data: RaggedArray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return RaggedArray(
        data.values[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    ).to_binary()


def _extract_requested_ranges(piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
    """Yield the byte ranges requested from each passage in its ``orders`` column."""
    data = RaggedArray.of_bytes(piece["data"])
    requests = piece["orders"].flatten()
    parent_rows = np.repeat(np.arange(len(piece)), piece["orders"].value_lengths())
    for batch_slice in bounded_slices(
        requests.field("size").to_numpy(), 4 * MAX_CHUNK_BYTES
    ):
        request_batch = pa.RecordBatch.from_struct_array(requests[batch_slice])
        rows = parent_rows[batch_slice]
        starts = column_to_numpy(request_batch, "start")
        yield {
            "bucket": request_batch["bucket"],
            "split": request_batch["split"],
            **take_columns(piece, TEXT_KEY, rows),
            "origin": column_to_numpy(piece, "origin")[rows] + starts,
            "data": _copy_byte_ranges(
                data, data.starts[rows] + starts, column_to_numpy(request_batch, "size")
            ),
        }


def _remove_spans(piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
    data = RaggedArray.of_bytes(piece["text"])
    spans = []
    deduplicated = []
    for text, span_bounds in zip(data, RaggedArray.of_lists(piece["cuts"])):
        is_removed = np.zeros(len(text), bool)
        for start, end in span_bounds.reshape(-1, 2).tolist():
            is_removed[start:end] = True
        spans.append(list(zip(*find_true_runs(is_removed))) if len(span_bounds) else [])
        deduplicated.append(text[~is_removed].tobytes())
    yield {
        "doc_id": piece["doc_id"],
        "n_bytes": data.lengths,
        "spans": spans,
        "kept": deduplicated,
    }
