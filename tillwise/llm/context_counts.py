"""Exact context counts for a corpus, stored in a table that scales with the corpus size.

Each predictor's events are hash-partitioned by context into *shards* of bounded size. A row stores
one shard's events as a packed array, so Spark shuffles a few bytes per event instead of a full row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first

from tillwise.functions.arrays import RaggedArray, run_offsets, splitmix64
from tillwise.llm.batches import (
    MAX_CHUNK_BYTES,
    ColumnBatch,
    map_chunks,
    map_partition_chunks,
    column_to_numpy,
)
from tillwise.llm.context_mixing import (
    NUM_CONTEXTS,
    ORDERS,
    ContextHasher,
    EventCounts,
    ForecastCache,
    ForecastTable,
    ForecastLookup,
    OrderCache,
    extract_contexts,
    each_order,
)
from tillwise.llm.frames import store
from tillwise.runtime import fixed_partitions, materialize_by_key

REQUEST_SCHEMA = "bundle long, context int, shard long, events binary"

_SHARD_KEY = ("context", "shard")
_SHARD_SCHEMA = "context int, shard long, events binary, times binary"

# Bytes of input text per shard, and shards per lookup task.
_SHARD_TEXT_BYTES = 32 * MAX_CHUNK_BYTES
_SHARDS_PER_TASK = 4

# Per-task event buffer size. Partial counts are flushed whenever the buffer fills up.
_HELD_BYTES = 1 << 26

_LEVELS_PER_DOUBLING = 4


class ContextCounts:
    """Counts of the symbols that follow each context in the ``text`` column of ``texts_df``.

    ``spell`` encodes the texts, and ``total_bytes`` is their approximate size. ``vocabulary_df``
    holds the ``count`` of each encoded ``word`` in the same texts.
    """

    def __init__(
        self,
        texts_df: DataFrame,
        vocabulary_df: DataFrame,
        spell: Callable[[pa.Array], RaggedArray],
        hasher: ContextHasher,
        total_bytes: int,
    ) -> None:
        self._hasher = hasher
        self.shards = total_bytes // _SHARD_TEXT_BYTES + 2
        self._tasks = max(
            self.shards // _SHARDS_PER_TASK, fixed_partitions(texts_df.sparkSession)
        )
        count_orders = partial(_count_order_events, spell, hasher, self.shards)
        count_words = partial(_count_word_events, hasher, self.shards)
        partials_df = map_partition_chunks(
            texts_df, count_orders, _SHARD_SCHEMA, 4 * MAX_CHUNK_BYTES
        )
        partials_df = partials_df.union(
            map_chunks(vocabulary_df, count_words, _SHARD_SCHEMA, 4 * MAX_CHUNK_BYTES)
        )
        self._table = store(
            partials_df.groupBy(*_SHARD_KEY).applyInArrow(
                _merge_partial_counts, _SHARD_SCHEMA
            )
        )

    def frequent(
        self, left_out: int = 0
    ) -> tuple[list[ForecastCache | OrderCache], list[EventCounts] | None]:
        """Build a cache of the most frequent events for each predictor.

        Returns the caches and the full counts, or ``None`` for the counts if not all events fit.
        """
        levels_df = map_chunks(
            self._table, _count_levels, "context int, level long, events long"
        )
        histogram = levels_df.groupBy("level", "context").agg(F.sum("events")).collect()
        totals = [0] * NUM_CONTEXTS
        min_levels = [0] * NUM_CONTEXTS
        for level, context, num_events in sorted(histogram, reverse=True):
            totals[context] += num_events
            if totals[context] > self._hasher.slots:
                min_levels[context] = max(min_levels[context], level + 1)

        def filter_frequent(piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
            for row in piece.to_pylist():
                counts = _deserialize_counts(row)
                top_counts = _filter_counts(
                    counts, _frequency_levels(counts) >= min_levels[row["context"]]
                )
                forecasts = [_pack(counts.forecasts(top_counts.events, left_out))]
                yield {
                    **_serialize_counts(row["context"], row["shard"], top_counts),
                    "forecasts": forecasts,
                }

        caches = []
        full_counts = None if any(min_levels) else []
        rows_by_context = _collect_by_context(
            map_chunks(
                self._table, filter_frequent, f"{_SHARD_SCHEMA}, forecasts binary"
            )
        )
        for rows, num_slots in zip(
            rows_by_context, map(self._hasher.slots_for, totals)
        ):
            shard_data = (
                (_deserialize_counts(row), _unpack(row["forecasts"])) for row in rows
            )
            if len(caches) == len(ORDERS) - 1:
                caches.append(OrderCache.of(shard_data, num_slots, caches))
            else:
                caches.append(ForecastCache.of(shard_data, num_slots))
            if full_counts is not None:
                full_counts.append(
                    EventCounts.total(list(map(_deserialize_counts, rows)))
                )
        return caches, full_counts

    def answers(self, requests_df: DataFrame, left_out: int = 0) -> DataFrame:
        """Return one response per ``REQUEST_SCHEMA`` row, for :func:`lookup_from_responses`.

        Only the requests are shuffled. Each shard's counts are sorted before its requests, so the
        requests can be streamed against them.
        """
        combined_df = requests_df.repartition(self._tasks, *_SHARD_KEY)
        combined_df = combined_df.unionByName(
            self._table_by_shard, allowMissingColumns=True
        )
        # Spark skips this shuffle unless the session is set not to preserve partitioning in unions.
        combined_df = combined_df.repartition(self._tasks, *_SHARD_KEY)
        combined_df = combined_df.sortWithinPartitions(
            *_SHARD_KEY, asc_nulls_first("bundle")
        )
        schema = "bundle long, context int, shard long, events binary, forecasts binary"
        return map_partition_chunks(
            combined_df, partial(_serve_lookup_requests, left_out), schema
        )

    @cached_property
    def _table_by_shard(self) -> DataFrame:
        return materialize_by_key(self._table, self._tasks, *_SHARD_KEY)


def build_lookup_requests(
    bundle_id: int, events: Sequence[np.ndarray], shards: int
) -> ColumnBatch:
    """Build a bundle's forecast requests (``REQUEST_SCHEMA``) from each predictor's sorted events."""
    rows = [
        (bundle_id, context, shard, _pack_deltas(context_events[indices]))
        for context, context_events in enumerate(events)
        for shard, indices in _split_by_shard(context_events, shards)
    ]
    column_names = ("bundle", *_SHARD_KEY, "events")
    return {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }


def lookup_from_responses(responses: Sequence[dict]) -> ForecastLookup:
    """Build a forecast lookup function for the requested events from their response rows."""
    tables = []
    for context in range(NUM_CONTEXTS):
        rows = [row for row in responses if row["context"] == context]
        events = _concat_uint64([_unpack(row["events"]).cumsum() for row in rows])
        tables.append(
            ForecastTable(
                events, _concat_uint64([_unpack(row["forecasts"]) for row in rows])
            )
        )
    return lambda context, events: tables[context].find(events)[0]


def _count_order_events(
    spell: Callable[[pa.Array], RaggedArray],
    hasher: ContextHasher,
    shards: int,
    pieces: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Yield partial counts for every context order, deriving the lower orders from the highest."""
    events = (
        batch
        for piece in pieces
        for batch in hasher.highest_order(spell(piece["text"]))
    )
    buffer = np.empty(_HELD_BYTES, np.uint8).view(np.uint32)
    for counts_by_order in map(each_order, EventCounts.in_portions(events, buffer)):
        for context in range(len(ORDERS)):
            yield _rows(context, counts_by_order.pop(0), shards)


def _count_word_events(
    hasher: ContextHasher, shards: int, piece: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Yield partial counts for the word predictor from one chunk of the vocabulary."""
    counts = hasher.count_words(
        RaggedArray.of_bytes(piece["word"]), column_to_numpy(piece, "count")
    )
    yield _rows(NUM_CONTEXTS - 1, counts, shards)


def _merge_partial_counts(group: pa.Table) -> pa.Table:
    total = EventCounts.total(list(map(_deserialize_counts, group.to_pylist())))
    merged = group.select(_SHARD_KEY)[:1].append_column(
        "events", [[_pack_deltas(total.events)]]
    )
    return merged.append_column("times", [[_pack(total.times)]])


def _count_levels(piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
    for row in piece.to_pylist():
        levels, num_events = np.unique(
            _frequency_levels(_deserialize_counts(row)), return_counts=True
        )
        yield {
            "context": [row["context"]] * len(levels),
            "level": levels,
            "events": num_events,
        }


def _serve_lookup_requests(
    left_out: int, pieces: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    shard_lookups = {}
    empty_lookup = EventCounts.total([]).tabulated(left_out)
    for piece in pieces:
        forecasts = []
        for row in piece.to_pylist():
            key = row["context"], row["shard"]
            if row["bundle"] is None:
                shard_lookups = {key: _deserialize_counts(row).tabulated(left_out)}
            else:
                events = _unpack(row["events"]).cumsum()
                forecasts.append(_pack(shard_lookups.get(key, empty_lookup)(events)))
        requests = piece.filter(piece["bundle"].is_valid())
        request_columns = {
            name: requests[name] for name in ("bundle", *_SHARD_KEY, "events")
        }
        yield {**request_columns, "forecasts": forecasts}


def _assign_shards(contexts: np.ndarray, shards: int) -> np.ndarray:
    return (splitmix64(contexts) % shards).astype(np.min_scalar_type(shards))


def _split_by_shard(
    events: np.ndarray, shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each non-empty shard and the indices of its events, in input order."""
    shard_ids = _assign_shards(extract_contexts(events), shards)
    order = np.argsort(shard_ids, kind="stable")
    for start, stop in pairwise(run_offsets(shard_ids[order]).tolist()):
        yield int(shard_ids[order[start]]), order[start:stop]


def _collect_by_context(rows: DataFrame) -> list[list[dict]]:
    collected = rows.toArrow().to_pylist()
    return [
        [row for row in collected if row["context"] == context]
        for context in range(NUM_CONTEXTS)
    ]


def _frequency_levels(counts: EventCounts) -> np.ndarray:
    return (_LEVELS_PER_DOUBLING * np.log2(counts.times)).astype(np.int64)


def _filter_counts(counts: EventCounts, mask: np.ndarray) -> EventCounts:
    return EventCounts(counts.events[mask], counts.times[mask])


def _concat_uint64(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *arrays])


def _serialize_counts(context: int, shard: int, counts: EventCounts) -> ColumnBatch:
    packed_events = _pack_deltas(counts.events)
    packed_counts = _pack(counts.times)
    return {
        "context": [context],
        "shard": [shard],
        "events": [packed_events],
        "times": [packed_counts],
    }


def _rows(context: int, counts: EventCounts, shards: int) -> ColumnBatch:
    indices_by_shard = dict(_split_by_shard(counts.events, shards))
    return {
        "context": [context] * len(indices_by_shard),
        "shard": list(indices_by_shard),
        "events": [
            _pack_deltas(counts.events[indices])
            for indices in indices_by_shard.values()
        ],
        "times": [
            _pack(counts.times[indices]) for indices in indices_by_shard.values()
        ],
    }


def _deserialize_counts(row: dict) -> EventCounts:
    return EventCounts(
        _unpack(row["events"]).cumsum(), _unpack(row["times"]).view(np.int64)
    )


def _pack_deltas(events: np.ndarray) -> bytes:
    deltas = events.copy()
    deltas[1:] -= events[:-1]
    return _pack(deltas)


def _pack(values: np.ndarray) -> bytes:
    """Downcast to the smallest dtype that fits, compress, and prefix the dtype character code."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return downcast.dtype.char.encode() + zstandard.compress(
        byte_planes.copy().tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    dtype = np.dtype(chr(packed[0]))
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    padded = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(byte_planes):
        padded[:, byte_idx] = plane
    return padded.ravel().view(np.uint64)
