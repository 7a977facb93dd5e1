"""Online logistic context mixing (after Mahoney, 2005) to estimate a text's encoded size in bits.

A text is encoded as four-bit *symbols*, and each bit is predicted from the preceding ones:

1. Several predictors each look up a context and output the log-odds of the bit. Four use counts
   from the training corpus; the fifth matches the context's last occurrence in the text itself.
2. A mixer computes a weighted sum of the log-odds. A *gate* selects the weight set based on each
   predictor's confidence at the current position.
3. A final stage calibrates the result with a gain that depends on its confidence.

Weights and gains are updated online after every block of symbols. Each text updates its own copy,
so its cost is independent of other texts, and many texts can be scored in one vectorized batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import product

import numpy as np

from tillwise.functions.arrays import (
    RaggedArray,
    bounded_slices,
    concat_aranges,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Context lengths, in symbols, of the fixed-order predictors. One more predictor uses the current
# word prefix. The lowest order has so few contexts that it is always treated as confident.
ORDERS = (3, 5, 7)
NUM_CONTEXTS = len(ORDERS) + 1

_SYMBOL_BITS = 4
_ALPHABET_SIZE = 1 << _SYMBOL_BITS
_MAX_HISTORY = 15
_SUFFIX_MASKS = np.array(
    [(1 << (_SYMBOL_BITS * count)) - 1 for count in range(_MAX_HISTORY + 1)], np.uint64
)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_NARROW_SPREAD = np.uint32(0x9E3779B1)

# Event bit masks, indexed by context length. Highest-order events take exactly 32 bits.
_EVENT_MASKS = _SUFFIX_MASKS << _SYMBOL_BITS | _SUFFIX_MASKS[1]
_ORDER_MASKS = _EVENT_MASKS[list(ORDERS)].astype(np.uint32)

# Cache size limit: at most 2 ** _MAX_ROW_BITS rows of eight slots each.
_MAX_ROW_BITS, _SLOT_BITS = 24, 3

# Number of bytes with a one-symbol code. Two other symbols prefix the two-symbol codes of 32 more
# bytes, and the last symbol is an escape for any byte.
_SHORT_CODES = 13

# Each byte's code is padded to four cells. The last symbol of the space has an end-of-word flag.
_ENDS_WORD, _UNUSED = 0x10, 0xFF

# Context length for a match, in symbols, and the longer length that gives it higher confidence.
_RECALL, _LONG_RECALL = 8, 15

# Log-odds are quantized to one byte, in steps of 1/12.
_LOG_ODDS_SCALE = 12

# A match gives positive log-odds up to the first wrong bit, negative for that bit, and zero after.
_SYMBOL_MISMATCHES = np.arange(_ALPHABET_SIZE)[:, None] >> np.arange(_SYMBOL_BITS)
_MATCH_VOTES = np.select(
    [_SYMBOL_MISMATCHES == 0, _SYMBOL_MISMATCHES == 1],
    [2 * _LOG_ODDS_SCALE, -2 * _LOG_ODDS_SCALE],
)
_MATCH_VOTES = _MATCH_VOTES.astype(np.int8).view(np.uint32).ravel()

# Confidence levels of a context: unseen, seen, or seen at least _SURE_TIMES times.
_TRUST_LEVELS, _SURE_TIMES = 3, 24
_GATES = _TRUST_LEVELS**NUM_CONTEXTS
_ORDER_GATES = _TRUST_LEVELS ** (len(ORDERS) - 1)
_ORDER_GATE_BITS = _ORDER_GATES.bit_length()
_NUM_GAINS = 8

# Number of symbols between online updates.
_BLOCK_SIZE = 128

# Longer texts are processed in chunks of this size, which bounds memory without affecting results.
_STRETCH_BYTES = 1 << 18

_WEIGHT_RATE = 0.2
_GAIN_RATE = 0.0003
_DAMPING = 48.0

# The initial weights are trained in mini-batches of _FITTING_BLOCK symbols. Training sets smaller
# than _FITTING_BYTES get multiple passes, up to _FITTING_PASSES.
_FITTING_BLOCK = 1 << 12
_FITTING_BYTES = 1 << 22
_FITTING_PASSES = 6

# Batch sizes chosen so that the working arrays fit in the CPU cache.
_BYTES_AT_ONCE = 1 << 15
_EVENTS_AT_ONCE = 1 << 14
_LANES_AT_ONCE = 80

# Maps a predictor index and events to their forecasts. A *forecast* packs one byte of log-odds for
# each of the symbol's four bits, with the context's confidence level in the higher bits.
ForecastLookup = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ContextHasher:
    """Encodes texts as symbols, with shorter codes for frequent bytes, and packs them into events.

    An *event* is a full context plus the next symbol, packed into 64 bits, so contexts never share
    counts. Hashing only selects an event's slot in a cache of at most ``2 ** row_bits`` rows.
    """

    spellings: np.ndarray
    row_bits: int

    @classmethod
    def fit(cls, byte_counts: np.ndarray, row_bits: int) -> ContextHasher:
        """Build a hasher with ``2 ** row_bits`` cache rows from approximate byte frequencies."""
        if row_bits > _MAX_ROW_BITS:
            raise ValueError(f"row_bits must not exceed {_MAX_ROW_BITS}")
        prefixes = range(_SHORT_CODES, _ALPHABET_SIZE - 1)
        short_codes = [[symbol] for symbol in range(_SHORT_CODES)]
        short_codes += [
            [prefix, symbol] for prefix in prefixes for symbol in range(_ALPHABET_SIZE)
        ]
        codes = [
            [_ALPHABET_SIZE - 1, *divmod(byte, _ALPHABET_SIZE)] for byte in range(256)
        ]
        for byte, code in zip(np.argsort(-byte_counts, kind="stable"), short_codes):
            codes[byte] = code
        codes[ord(" ")][-1] += _ENDS_WORD
        padded = [code + [_UNUSED] * (4 - len(code)) for code in codes]
        return cls(np.array(padded, np.uint8).view(np.uint32).ravel(), row_bits)

    @property
    def slots(self) -> int:
        """Maximum number of events in a predictor's cache."""
        return 1 << self.row_bits + _SLOT_BITS

    def slots_for(self, events: int) -> int:
        """Return the cache size for the given number of events."""
        return min(1 << events.bit_length() + _SLOT_BITS, self.slots)

    def count(self, texts: RaggedArray) -> list[EventCounts]:
        """Count the events in the texts for each predictor."""
        word_counts = self.count_words(texts, np.ones(len(texts), np.int64))
        return [*each_order(EventCounts.of(*self.highest_order(texts))), word_counts]

    def highest_order(self, texts: RaggedArray) -> Iterator[np.ndarray]:
        """Yield batches of highest-order events. :func:`each_order` derives the lower orders."""
        for _, batch, skip in self._parts(texts):
            yield _pack_windows(self.symbols(batch)[0], np.uint32)[skip:]

    def count_words(self, texts: RaggedArray, text_counts: np.ndarray) -> EventCounts:
        """Count the word predictor's events, weighting each text by ``text_counts``.

        Word contexts end at spaces, so a corpus's word counts give the same result as the corpus.
        """
        events, counts = [], []
        for rows, batch, skip in self._parts(texts):
            symbols, _, batch_events = self.contexts(batch)
            events.append(batch_events[-1][skip:])
            counts.append(np.repeat(text_counts[rows], symbols.lengths)[skip:])
        return EventCounts.summed(np.concatenate(events), np.concatenate(counts))

    def distinct(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct highest-order events and word predictor events of the texts.

        A word's prefix of up to ``_MAX_HISTORY`` symbols determines all events within it, so those
        events are generated once per distinct prefix rather than once per occurrence.
        """
        highest, prefixes, word_events = [], [], []
        for _, batch, skip in self._parts(texts):
            symbols, ends_word = self.symbols(batch)
            windows = _pack_windows(symbols, np.uint64)
            starts_word = np.append(True, ends_word)
            starts_word[symbols.offsets] = True
            bounds = np.flatnonzero(starts_word)
            ends = np.minimum(bounds[1:], bounds[:-1] + _MAX_HISTORY)
            sizes = (ends - bounds[:-1]).view(np.uint64)
            # Left-align the symbols, with the size in the low bits, so similar prefixes sort together.
            packed = windows.take(ends - 1) << 64 - _SYMBOL_BITS * sizes | sizes
            long_words = np.flatnonzero(ends < bounds[1:])
            tail_idx = concat_ranges(
                ends[long_words], bounds[1:][long_words] - ends[long_words]
            )
            highest.append(windows[skip:].astype(np.uint32))
            prefixes.append(packed[ends.searchsorted(skip, side="right") :])
            word_events.append(windows[tail_idx[tail_idx >= skip]])
        prefixes = _merge_distinct(prefixes)
        word_events = [_merge_distinct(word_events)]
        for position in range(_MAX_HISTORY):
            prefixes = prefixes.compress(prefixes & _SUFFIX_MASKS[1] > position)
            truncated = prefixes >> _SYMBOL_BITS * (_MAX_HISTORY - position)
            word_events.append(_dedup_sorted(truncated) | self._spaces[position])
        return _merge_distinct(highest), np.concatenate(word_events)

    def read(self, texts: RaggedArray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield windows and events for batches of short texts, then for chunks of long texts."""
        for _, batch, skip in self._parts(texts):
            _, windows, events = self.contexts(batch)
            yield windows[skip:], [
                predictor_events[skip:] for predictor_events in events
            ]

    def symbols(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Encode the texts and return their symbols with an end-of-word mask."""
        cells = self.spellings.take(texts.values, mode="wrap").view(np.uint8)
        flagged = RaggedArray(cells, 4 * texts.offsets).where(cells != _UNUSED)
        symbols = RaggedArray(flagged.values & (_ALPHABET_SIZE - 1), flagged.offsets)
        return symbols, flagged.values >= _ENDS_WORD

    def contexts(
        self, texts: RaggedArray
    ) -> tuple[RaggedArray, np.ndarray, list[np.ndarray]]:
        """Return the symbols of the texts, followed by the results of :meth:`events`."""
        symbols, ends_word = self.symbols(texts)
        return symbols, *self.events(symbols, ends_word)

    def events(
        self, symbols: RaggedArray, ends_word: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each symbol's *window* (packed history plus symbol) and its event per predictor."""
        windows = _pack_windows(symbols, np.uint64)
        positions = _positions_in_word(symbols, ends_word)
        # Replace the history before a word with spaces. No word starts with one, so this is unambiguous.
        word_events = _EVENT_MASKS.take(positions, mode="clip")
        word_events &= windows
        word_events |= self._spaces.take(positions, mode="clip")
        highest = windows.astype(np.uint32)
        return windows, [
            *(highest & mask for mask in _ORDER_MASKS[:-1]),
            highest,
            word_events,
        ]

    def _parts(
        self, texts: RaggedArray
    ) -> Iterator[tuple[np.ndarray, RaggedArray, int]]:
        """Yield size-bounded batches as (row indices, bytes, number of leading symbols to skip).

        Each chunk of a long text overlaps the end of the previous one to preserve its context.
        """
        short_texts, long_texts = _split_by_length(texts)
        rows = np.flatnonzero(texts.lengths <= _STRETCH_BYTES)
        for batch in (
            batch_texts(short_texts, _BYTES_AT_ONCE) if len(texts) else [texts]
        ):
            yield rows[: len(batch)], batch, 0
            rows = rows[len(batch) :]
        for row, text in long_texts.items():
            for start in range(0, len(text), _STRETCH_BYTES):
                overlap_start = max(start - _MAX_HISTORY - 1, 0)
                skip = np.count_nonzero(
                    self.spellings[text[overlap_start:start]].view(np.uint8) != _UNUSED
                )
                yield np.array([row]), _single_row_array(
                    text[overlap_start : start + _STRETCH_BYTES]
                ), skip

    @cached_property
    def _spaces(self) -> np.ndarray:
        """Space padding for each position in a word, shifted left to make room for its symbols."""
        cells = self.spellings[[ord(" ")]].view(np.uint8)
        latest_first = np.resize(
            cells[cells != _UNUSED][::-1] & (_ALPHABET_SIZE - 1), _MAX_HISTORY + 1
        )
        shifts = _SYMBOL_BITS * np.arange(_MAX_HISTORY + 1, dtype=np.uint64)
        return (latest_first << shifts).sum() << shifts << _SYMBOL_BITS


@dataclass(frozen=True)
class EventCounts:
    """Sorted distinct events of one predictor and their occurrence counts."""

    events: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, *batches: np.ndarray) -> EventCounts:
        """Count the events in unsorted arrays."""
        return cls._sorting(np.concatenate(batches))

    @classmethod
    def in_portions(
        cls, batches: Iterable[np.ndarray], buffer: np.ndarray
    ) -> Iterator[EventCounts]:
        """Yield counts for one ``buffer`` of events at a time, without copying them elsewhere."""
        filled = 0
        for events in batches:
            while len(events):
                num_to_copy = min(len(events), len(buffer) - filled)
                buffer[filled : filled + num_to_copy] = events[:num_to_copy]
                events = events[num_to_copy:]
                filled = (filled + num_to_copy) % len(buffer)
                if not filled:
                    yield cls._sorting(buffer)
        if filled:
            yield cls._sorting(buffer[:filled])

    @classmethod
    def _sorting(cls, events: np.ndarray) -> EventCounts:
        """Count the events, sorting the input array in place."""
        events.sort()
        run_starts = np.flatnonzero(_differs_from_previous(events))
        return cls(
            events.take(run_starts).astype(np.uint64),
            np.diff(run_starts, append=len(events)),
        )

    @classmethod
    def total(cls, partials: Sequence[EventCounts]) -> EventCounts:
        """Merge zero or more partial counts."""
        events = np.concatenate(
            [np.zeros(0, np.uint64), *(partial.events for partial in partials)]
        )
        counts = np.concatenate(
            [np.zeros(0, np.int64), *(partial.times for partial in partials)]
        )
        return cls.summed(events, counts)

    @classmethod
    def summed(cls, events: np.ndarray, counts: np.ndarray) -> EventCounts:
        """Sum ``counts`` by event. The events need not be sorted."""
        if max(events.max(initial=0), counts.view(np.uint64).max(initial=0)) < 2**32:
            # Sorting packed pairs is several times faster than argsort.
            pairs = events << 32
            pairs |= counts.view(np.uint64)
            pairs.sort()
            events = pairs >> 32
            counts = pairs.astype(np.uint32)
        else:
            order = np.argsort(events)
            events, counts = events[order], counts[order]
        runs = run_offsets(events)
        return cls(events[runs[:-1]], np.diff(lengths_to_offsets(counts)[runs]))

    def tabulated(self, left_out: int = 0) -> Callable[[np.ndarray], np.ndarray]:
        """Return a version of :meth:`forecasts` that computes those of counted events only once."""
        get_table = lru_cache(
            lambda: ForecastTable(self.events, self.forecasts(self.events, left_out))
        )

        def lookup_forecasts(events: np.ndarray) -> np.ndarray:
            result, misses = get_table().find(events)
            result[misses] = self.forecasts(events[misses], left_out)
            return result

        return lookup_forecasts

    def forecasts(self, events: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Compute the forecast for each event, including unseen ones. Sorted input is fastest.

        Up to ``left_out`` of an event's own occurrences are excluded from its forecast.
        """
        result = np.empty(len(events), np.uint64)
        for start in range(0, len(events), _EVENTS_AT_ONCE):
            batch = events[start : start + _EVENTS_AT_ONCE]
            runs = run_offsets(extract_contexts(batch))
            symbol_counts, totals = self._followers(batch[runs[:-1]])
            rows = np.repeat(np.arange(len(totals)), np.diff(runs))
            flat_idx = rows * _ALPHABET_SIZE + (batch & _SUFFIX_MASKS[1]).view(np.int64)
            held_out = np.minimum(symbol_counts[flat_idx], left_out)
            support = totals[rows] - held_out
            confidence = (support > 0).astype(np.uint64) + (support >= _SURE_TIMES)
            result[start : start + len(batch)] = confidence << 32 | _bit_log_odds(
                symbol_counts, flat_idx, held_out
            )
        return result

    def _followers(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the next-symbol counts and their total for each event's context."""
        starts = np.searchsorted(self.events, events & ~_SUFFIX_MASKS[1])
        lengths = (
            np.searchsorted(self.events, events | _SUFFIX_MASKS[1], side="right")
            - starts
        )
        idx = concat_ranges(starts, lengths)
        rows = np.repeat(np.arange(len(events)), lengths)
        symbol_counts = np.zeros(len(events) * _ALPHABET_SIZE, np.float32)
        symbol_counts[
            rows * _ALPHABET_SIZE + (self.events[idx] & _SUFFIX_MASKS[1]).view(np.int64)
        ] = self.times[idx]
        return symbol_counts, np.bincount(rows, self.times[idx], len(events))


class ForecastTable:
    """Hash table from distinct events, in any order, to forecasts. Unlike a cache, it never evicts."""

    def __init__(self, events: np.ndarray, forecasts: np.ndarray) -> None:
        # The hash index resolves most events; those displaced by a collision need a binary search.
        self._rows = np.stack([events, forecasts], axis=1)
        self._index = np.zeros(4 << len(events).bit_length(), np.uint32)
        slot_idx = _hash_to_slots(events, len(self._index))
        row_ids = np.arange(len(events), dtype=np.uint32)
        self._index[slot_idx] = row_ids
        overflow = np.flatnonzero(self._index.take(slot_idx) != row_ids)
        overflow = overflow[np.argsort(events[overflow])]
        self._lost_events = events[overflow]
        self._lost_forecasts = forecasts[overflow]

    def find(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the events' forecasts and the indices of events missing from the table."""
        if not len(self._rows):
            return np.zeros(len(events), np.uint64), np.arange(len(events))
        idx = self._index.take(_hash_to_slots(events, len(self._index)), mode="wrap")
        stored_events, forecasts = self._rows.take(idx, axis=0, mode="wrap").T
        misses = np.flatnonzero(stored_events != events)
        if len(misses) and len(self._lost_events):
            missed_events = events[misses]
            idx = self._lost_events.searchsorted(missed_events)
            forecasts[misses] = self._lost_forecasts.take(idx, mode="clip")
            misses = misses[self._lost_events.take(idx, mode="clip") != missed_events]
        return forecasts, misses


@dataclass(frozen=True)
class ForecastCache:
    """Direct-mapped cache of forecasts for frequent events. Collisions never cause a false hit."""

    slots: np.ndarray

    @classmethod
    def of(
        cls, batches: Iterable[tuple[EventCounts, np.ndarray]], size: int
    ) -> ForecastCache:
        """Build a cache in which each slot holds the most frequent event that hashes to it.

        Batches of counts and forecasts are streamed, so only one is in memory at a time.
        """
        cache = cls(np.zeros((size, 2), np.uint64))
        max_counts = np.zeros(size, np.float32)
        # An empty slot must hold an event that hashes elsewhere, and event 0 hashes to slot 0.
        cache.slots[0, 0] = 1
        for counts, forecasts in batches:
            rows = np.stack([counts.events, forecasts], axis=1)
            _insert_most_frequent(
                cache.slots,
                max_counts,
                _hash_to_slots(counts.events, size),
                rows,
                counts.times,
            )
        return cache

    def find(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the events' forecasts and the indices of cache misses for the caller to fill in."""
        slot_idx = _hash_to_slots(events, len(self.slots))
        stored_events, forecasts = self.slots.take(slot_idx, axis=0, mode="wrap").T
        return forecasts, np.flatnonzero(stored_events != events)


@dataclass(frozen=True)
class OrderCache:
    """Cache of frequent highest-order events that returns every order's forecast in one lookup.

    A slot holds each order's log-odds, then a tag (the remaining hash bits) and the orders' combined
    confidence. The hash is bijective and its top bits select the slot, so there are no false hits.
    """

    slots: np.ndarray

    @classmethod
    def of(
        cls,
        batches: Iterable[tuple[EventCounts, np.ndarray]],
        size: int,
        lower_caches: Sequence[ForecastCache],
    ) -> OrderCache:
        """Like :meth:`ForecastCache.of`, but keep only events found in every lower-order cache."""
        size = max(size, 1 << _ORDER_GATE_BITS)
        # Mark empty slots with an out-of-range confidence value.
        cache = cls(np.full((size, len(ORDERS) + 1), _ORDER_GATES, np.uint32))
        max_counts = np.zeros(size, np.float32)
        for counts, forecasts in batches:
            lower_events = (counts.events & mask for mask in _ORDER_MASKS)
            lower_forecasts, misses = zip(
                *map(ForecastCache.find, lower_caches, lower_events)
            )
            rows, (slot_idx, tags) = cls.rows(
                [*lower_forecasts, forecasts]
            ), cache._hash(counts.events)
            rows[:, -1] |= tags
            hits = np.delete(np.arange(len(rows)), np.concatenate(misses))
            _insert_most_frequent(
                cache.slots,
                max_counts,
                slot_idx[hits],
                rows.take(hits, axis=0),
                counts.times[hits],
            )
        return cache

    @staticmethod
    def rows(forecasts: Sequence[np.ndarray]) -> np.ndarray:
        """Build one row per event: each order's log-odds, followed by their combined confidence."""
        rows = np.zeros((len(forecasts[0]), len(ORDERS) + 1), np.uint32)
        for order, forecast in enumerate(forecasts):
            rows[:, order] = forecast
            if order:
                rows[:, -1] = rows[:, -1] * _TRUST_LEVELS + (forecast >> 32)
        return rows

    def find(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the events' :meth:`rows` and the indices of cache misses for the caller to fill in."""
        slot_idx, tags = self._hash(events)
        rows = self.slots.take(slot_idx, axis=0, mode="wrap")
        tags ^= rows[:, -1]
        rows[:, -1] = tags
        return rows, np.flatnonzero(tags >= _ORDER_GATES)

    def _hash(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = events.astype(np.uint32, copy=False) * _NARROW_SPREAD
        return hashes >> 33 - len(self.slots).bit_length(), hashes << _ORDER_GATE_BITS


@dataclass(frozen=True)
class MixingModel:
    """The predictors' caches and the initial mixer weights, indexed by predictor and gate.

    The full ``counts`` are included if they are small enough. Otherwise, forecasts for a text's
    :meth:`uncached` events must be fetched from wherever the counts are stored. ``left_out`` is as
    in :meth:`EventCounts.forecasts`; cached and fetched forecasts must use the same value.
    """

    hasher: ContextHasher
    weights: np.ndarray
    caches: Sequence[ForecastCache | OrderCache]
    counts: Sequence[EventCounts] | None
    left_out: int = 0

    def uncached(self, texts: RaggedArray) -> list[np.ndarray]:
        """Return each predictor's sorted, distinct cache misses for the texts."""
        highest, word_events = map(
            _find_cache_misses, self.caches[-2:], self.hasher.distinct(texts)
        )
        lower_events = (highest & mask for mask in _ORDER_MASKS[:-1])
        return [
            *map(_find_cache_misses, self.caches, lower_events),
            highest,
            word_events,
        ]

    def bits(
        self, texts: RaggedArray, external_lookup: ForecastLookup | None = None
    ) -> np.ndarray:
        """Return the cost of each text in bits (its negative log2 probability)."""
        lookup = self._look_up(external_lookup)
        (short_texts, long_texts), bits = _split_by_length(texts), np.empty(len(texts))
        bits[texts.lengths <= _STRETCH_BYTES] = _run_mixer(
            *self._predict(short_texts, lookup), self.weights
        )
        for row, text in long_texts.items():
            bits[row] = self._long_bits(text, lookup)
        return bits

    def fit_weights(
        self,
        texts: RaggedArray,
        text_counts: np.ndarray,
        held_bytes: int,
        external_lookup: ForecastLookup | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on every symbol of the texts and return the weights and per-gate usage counts.

        Texts are weighted by ``text_counts``. The result is averaged over all gradient steps, with
        more weight on the later, better-converged ones (after Polyak and Juditsky, 1992).
        """
        passes = min(
            max(_FITTING_BYTES // max(len(texts.values), 1), 1), _FITTING_PASSES
        )
        weights = _init_mixer_state(self.weights, 1)[0]
        avg_weights = self.weights.astype(np.float64)
        gate_counts, steps = np.zeros(_GATES), 0
        examples = self._examples(
            texts, text_counts.astype(np.float32), held_bytes, external_lookup
        )
        for inputs, gates, sample_weights in examples:
            for epoch, start in product(
                range(passes), range(0, len(gates), _FITTING_BLOCK)
            ):
                block = slice(start, start + _FITTING_BLOCK)
                set_idx = gates[block].astype(np.int64)
                log_odds, logits = _forward_pass(inputs[block], weights, set_idx)
                inv_error = np.exp(logits.clip(-15, 15, out=logits), out=logits)
                inv_error += 1
                errors = np.divide(1, inv_error, out=inv_error)
                block_counts = _update_weights(
                    weights, set_idx, log_odds, errors, sample_weights[block]
                )
                if not epoch:
                    # float32 counts are only exact up to 2**24.
                    gate_counts += (
                        block_counts
                        if block_counts.max() < 2**24
                        else np.bincount(set_idx, sample_weights[block], _GATES)
                    )
                steps += 1
                avg_weights += (weights - avg_weights) * (2 / (steps + 1))
            # Free this batch before the next one is built.
            del inputs, gates, sample_weights
        return avg_weights, gate_counts

    def _examples(
        self,
        texts: RaggedArray,
        text_counts: np.ndarray,
        held_bytes: int,
        external_lookup: ForecastLookup | None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield every symbol's inputs, gate and sample weight in size-bounded batches."""
        (short_texts, long_texts), lookup = _split_by_length(texts), self._look_up(
            external_lookup
        )
        for row, text in long_texts.items():
            for inputs, gates in self._stretch_inputs(text, lookup):
                yield inputs, gates, np.full(len(gates), text_counts[row])
        remaining = text_counts[texts.lengths <= _STRETCH_BYTES]
        for batch in batch_texts(short_texts, held_bytes):
            inputs, gates = self._predict(batch, lookup)
            sample_weights = np.repeat(remaining[: len(batch)], gates.lengths)
            remaining = remaining[len(batch) :]
            yield inputs[: len(sample_weights)], gates.values[
                : len(sample_weights)
            ], sample_weights
            del inputs, gates, sample_weights

    def _look_up(self, external_lookup: ForecastLookup | None) -> ForecastLookup:
        """Return the forecast lookup to use on cache misses."""
        if external_lookup is not None:
            return external_lookup
        if self.counts is None:
            raise ValueError("This model needs the forecasts for the uncached events")
        return lambda predictor, events: self.counts[predictor].forecasts(
            events, self.left_out
        )

    def _forecasts(
        self, predictor: int, events: np.ndarray, lookup: ForecastLookup
    ) -> np.ndarray:
        forecasts, misses = self.caches[predictor].find(events)
        if len(misses):
            forecasts[misses] = lookup(predictor, events[misses])
        return forecasts

    def _fill_inputs(
        self,
        inputs: np.ndarray,
        events: Sequence[np.ndarray],
        matches: tuple[np.ndarray, np.ndarray],
        lookup: ForecastLookup,
    ) -> np.ndarray:
        """Fill ``inputs`` with each predictor's log-odds for the actual bits, and return the gates."""
        highest_idx, (match_log_odds, match_confidence) = len(ORDERS) - 1, matches
        order_rows, misses = self.caches[highest_idx].find(events[highest_idx])
        missed_events = events[highest_idx][misses].astype(np.uint64)
        lower_forecasts = [
            self._forecasts(n, missed_events & _ORDER_MASKS[n], lookup)
            for n in range(highest_idx)
        ]
        _as_row_view(order_rows)[misses] = _as_row_view(
            OrderCache.rows([*lower_forecasts, lookup(highest_idx, missed_events)])
        )
        word_forecasts = self._forecasts(NUM_CONTEXTS - 1, events[-1], lookup)

        for predictor, log_odds in enumerate(
            [*order_rows.T[:-1], word_forecasts, match_log_odds]
        ):
            inputs[:, predictor] = log_odds
        gates = match_confidence * _ORDER_GATES + order_rows[:, -1].astype(np.uint8)
        return (
            gates * _TRUST_LEVELS
            + word_forecasts[:, None].view(np.uint8)[:, _SYMBOL_BITS]
        )

    def _predict(
        self, texts: RaggedArray, lookup: ForecastLookup
    ) -> tuple[np.ndarray, RaggedArray]:
        """Compute the mixer inputs and gates for whole texts.

        Both are padded with a block of zeros, so a full block can be read starting at any symbol.
        """
        batches = list(
            map(self.hasher.symbols, batch_texts(texts, _BYTES_AT_ONCE) or [texts])
        )
        offsets = lengths_to_offsets(
            np.concatenate([symbols.lengths for symbols, _ in batches])
        )
        (inputs, gates), start = (
            _allocate_inputs(offsets[-1] + _BLOCK_SIZE, np.empty),
            0,
        )
        for symbols, ends_word in batches:
            windows, events = self.hasher.events(symbols, ends_word)
            span = slice(start, start + len(windows))
            matches = _predict_matches(windows, symbols.offsets)
            gates[span] = self._fill_inputs(inputs[span], events, matches, lookup)
            start = span.stop
        inputs[start:] = gates[start:] = 0
        return inputs, RaggedArray(gates, offsets)

    def _stretch_inputs(
        self, text: np.ndarray, lookup: ForecastLookup
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the inputs and gates for each chunk of one text, matching against earlier chunks too."""
        match_table = np.zeros(0, np.uint64)
        for windows, events in self.hasher.read(_single_row_array(text)):
            matches = _predict_matches(windows, lengths_to_offsets([len(windows)]))
            match_table = _predict_matches_from_history(match_table, windows, *matches)
            inputs, _ = _allocate_inputs(len(windows), np.empty)
            yield inputs, self._fill_inputs(inputs, events, matches, lookup)

    def _long_bits(self, text: np.ndarray, lookup: ForecastLookup) -> float:
        """Return one text's cost in bits, carrying weights, gains and match history across chunks."""
        weights, gains = _init_mixer_state(self.weights, 1)
        carryover, nats = [], 0.0
        for chunk_number, chunk in enumerate(self._stretch_inputs(text, lookup), 1):
            inputs, gates = _concat_and_pad([*carryover, chunk])
            num_ready = size = len(gates) - _BLOCK_SIZE
            if chunk_number * _STRETCH_BYTES < len(text):
                num_ready -= size % _BLOCK_SIZE
            carryover = [(inputs[num_ready:size], gates[num_ready:size])]
            lane = np.array([0]), np.array([num_ready])
            nats += _score_lanes(inputs, gates, *lane, weights, gains)[0]
        return nats / math.log(2)


def uniform_weights() -> np.ndarray:
    """Return the weights of an untrained mixer."""
    return np.full((NUM_CONTEXTS + 1, _GATES), 1 / NUM_CONTEXTS, np.float32)


def extract_contexts(events: np.ndarray) -> np.ndarray:
    """Return each event's context by dropping its last symbol."""
    return events >> _SYMBOL_BITS


def each_order(highest: EventCounts) -> list[EventCounts]:
    """Roll up the highest-order counts to every order; shorter contexts are suffixes of longer ones."""
    counts = [highest]
    for mask in _ORDER_MASKS[-2::-1]:
        counts.insert(0, EventCounts.summed(counts[0].events & mask, counts[0].times))
    return counts


def batch_texts(texts: RaggedArray, batch_bytes: int) -> list[RaggedArray]:
    """Group whole texts into consecutive batches of about ``batch_bytes`` bytes."""
    slices = bounded_slices(texts.lengths, batch_bytes)
    batch_offsets = (texts.offsets[rows.start : rows.stop + 1] for rows in slices)
    return [
        RaggedArray(texts.values[bounds[0] : bounds[-1]], bounds - bounds[0])
        for bounds in batch_offsets
    ]


def _hash_to_slots(events: np.ndarray, num_slots: int) -> np.ndarray:
    """Hash each event to a slot index. ``num_slots`` must be a power of two."""
    return (events * _SPREAD >> 65 - num_slots.bit_length()).view(np.int64)


def _split_by_length(texts: RaggedArray) -> tuple[RaggedArray, dict[int, np.ndarray]]:
    """Return the texts that fit in one chunk, and the longer texts keyed by row index."""
    is_long = texts.lengths > _STRETCH_BYTES
    if not is_long.any():
        return texts, {}
    long_texts = {row: text for row, text in enumerate(texts) if is_long[row]}
    return texts.take(np.flatnonzero(~is_long)), long_texts


def _single_row_array(values: np.ndarray) -> RaggedArray:
    return RaggedArray(values, lengths_to_offsets([len(values)]))


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def _dedup_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.compress(_differs_from_previous(sorted_values))


def _merge_distinct(arrays: list[np.ndarray]) -> np.ndarray:
    """Return the sorted distinct values of all arrays. Clears the input list to free memory."""
    values = np.concatenate(arrays)
    arrays.clear()
    values.sort()
    return _dedup_sorted(values)


def _find_cache_misses(
    cache: ForecastCache | OrderCache, events: np.ndarray
) -> np.ndarray:
    """Return the sorted distinct events that are missing from the cache."""
    batches = np.array_split(events, len(events) // _EVENTS_AT_ONCE + 1)
    return _merge_distinct([batch[cache.find(batch)[1]] for batch in batches]).astype(
        np.uint64, copy=False
    )


def _insert_most_frequent(
    slots: np.ndarray,
    max_counts: np.ndarray,
    slot_idx: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Insert rows, keeping the most frequent per slot. ``max_counts`` is updated in place."""
    counts = counts.astype(max_counts.dtype)
    np.maximum.at(max_counts, slot_idx, counts)
    selected = np.flatnonzero(max_counts.take(slot_idx) == counts)
    _as_row_view(slots)[slot_idx[selected]] = _as_row_view(rows)[selected]


def _pack_windows(symbols: RaggedArray, dtype: type[np.unsignedinteger]) -> np.ndarray:
    """Pack each symbol with as many preceding symbols from the same text as fit in ``dtype``."""
    width = np.dtype(dtype).itemsize
    windows = symbols.values.copy()
    for lag in (1, 2, 4, 8)[: width.bit_length()]:
        windows = windows.astype(f"u{lag}", copy=False)
        windows[lag:] |= windows[:-lag] * _ALPHABET_SIZE**lag
    prefix_lengths = np.minimum(symbols.lengths, 2 * width - 1)
    positions = concat_aranges(prefix_lengths)
    windows[
        np.repeat(symbols.starts, prefix_lengths) + positions
    ] &= _EVENT_MASKS.astype(dtype)[positions]
    return windows


def _positions_in_word(symbols: RaggedArray, ends_word: np.ndarray) -> np.ndarray:
    """Return each symbol's zero-based position in its word, capped at ``_MAX_HISTORY + 1``."""
    positions = np.append(False, ~ends_word).view(np.uint8)
    positions[symbols.offsets] = 0
    for lag in (1, 2, 4, 8):
        positions[lag:] += (positions[lag:] == lag).view(np.uint8) * positions[:-lag]
    return positions[:-1].astype(np.int64)


def _as_row_view(table: np.ndarray) -> np.ndarray:
    """View each row as a single item, which NumPy copies much faster than a row of a 2-D array."""
    return table.view(f"V{table.itemsize * table.shape[1]}")[:, 0]


def _allocate_inputs(
    size: int, allocator: Callable[..., np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate the input and gate arrays for ``size`` symbols."""
    return allocator((size, NUM_CONTEXTS + 1), np.uint32), allocator(size, np.uint8)


def _concat_and_pad(
    chunks: Sequence[tuple[np.ndarray, np.ndarray]],
) -> list[np.ndarray]:
    """Concatenate the chunks' inputs and gates, and pad both with a block of zeros."""
    return [
        np.concatenate(arrays)
        for arrays in zip(*chunks, _allocate_inputs(_BLOCK_SIZE, np.zeros))
    ]


def _bit_log_odds(
    symbol_counts: np.ndarray, flat_idx: np.ndarray, held_out: np.ndarray
) -> np.ndarray:
    """Return the packed log-odds of each indexed symbol's bits, each given the preceding bits."""
    log_odds = np.empty((len(flat_idx), _SYMBOL_BITS), np.int8)
    for bit in range(_SYMBOL_BITS):
        ratios = (symbol_counts[flat_idx] - held_out + 0.3) / (
            symbol_counts[flat_idx ^ 1] + 0.3
        )
        log_odds[:, bit] = np.rint(_LOG_ODDS_SCALE * np.log(ratios)).clip(-127, 127)
        symbol_counts = symbol_counts[::2] + symbol_counts[1::2]
        flat_idx = flat_idx >> 1
    return log_odds.view(np.uint32).ravel()


def _predict_matches(
    windows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return log-odds and confidence from the symbol that last followed the context in the same text."""
    keys = extract_contexts(windows)
    keys <<= 64 - _RECALL * _SYMBOL_BITS
    keys |= np.arange(len(keys), dtype=np.uint64)
    for text_keys in RaggedArray(keys, offsets):
        text_keys.sort()
    is_repeat = np.empty(len(keys) + 1, bool)
    np.less(keys[1:] ^ keys[:-1], 2**32, out=is_repeat[1:-1])
    is_repeat[offsets] = False
    repeat_idx = np.flatnonzero(is_repeat)
    previous, current = (
        (keys.take(idx) & (2**32 - 1)).view(np.int64)
        for idx in (repeat_idx - 1, repeat_idx)
    )
    differences = windows.take(previous) ^ windows.take(current)

    log_odds = np.zeros(len(keys), np.uint32)
    confidence = np.zeros(len(keys), np.uint8)
    log_odds[current] = _MATCH_VOTES.take(
        (differences & _SUFFIX_MASKS[1]).view(np.int64)
    )
    confidence[current] = (
        extract_contexts(differences) & _SUFFIX_MASKS[_LONG_RECALL] == 0
    ) + np.uint8(1)
    return log_odds, confidence


def _predict_matches_from_history(
    match_table: np.ndarray,
    windows: np.ndarray,
    log_odds: np.ndarray,
    confidence: np.ndarray,
) -> np.ndarray:
    """Add matches from earlier chunks to a chunk's :func:`_predict_matches` output, in place.

    Returns the updated ``match_table``, which is sorted. Each entry packs a context with the older
    history and next symbol of its last occurrence.
    """
    history = extract_contexts(windows)
    symbols = windows & _SUFFIX_MASKS[1]
    older_history = (history & _SUFFIX_MASKS[_LONG_RECALL]) >> 32
    entries = (
        (history & _SUFFIX_MASKS[_RECALL]) << 32
        | older_history << _SYMBOL_BITS
        | symbols
    )
    if len(match_table):
        unmatched = np.flatnonzero(confidence == 0)
        candidates = match_table.take(
            np.searchsorted(match_table, entries[unmatched] >> 32 << 32), mode="clip"
        )
        differences = candidates ^ entries[unmatched]
        unmatched = unmatched[differences < 2**32]
        differences = differences[differences < 2**32]
        log_odds[unmatched] = _MATCH_VOTES[differences & _SUFFIX_MASKS[1]]
        confidence[unmatched] = 1 + (differences < _ALPHABET_SIZE)
    contexts, latest_idx = np.unique(entries[::-1] >> 32, return_index=True)
    latest = entries[::-1][latest_idx]
    positions = np.searchsorted(match_table, contexts << 32)
    exists = (
        np.searchsorted(match_table, latest | _SUFFIX_MASKS[_RECALL], side="right")
        > positions
    )
    match_table[positions[exists]] = latest[exists]
    return np.insert(match_table, positions[~exists], latest[~exists])


def _run_mixer(
    inputs: np.ndarray, gates: RaggedArray, initial_weights: np.ndarray
) -> np.ndarray:
    """Score all texts block by block with online updates, and return each text's cost in bits.

    Each text is one *lane* of a vectorized batch and updates its own copy of ``initial_weights``.
    """
    longest_first = np.argsort(-gates.lengths, kind="stable")
    starts = gates.starts[longest_first]
    lengths = gates.lengths[longest_first]
    features = (inputs, gates.values)
    nats = np.zeros(len(gates))
    for first_lane in range(0, len(gates), _LANES_AT_ONCE):
        batch = slice(first_lane, first_lane + _LANES_AT_ONCE)
        state = _init_mixer_state(initial_weights, len(starts[batch]))
        nats[longest_first[batch]] = _score_lanes(
            *features, starts[batch], lengths[batch], *state
        )
    return nats / math.log(2)


def _init_mixer_state(
    initial_weights: np.ndarray, num_lanes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial weights and gains for ``num_lanes`` lanes."""
    # An unpickled array has its own dtype instance, which puts np.add.at on a slow path.
    return np.tile(initial_weights.view(np.float32), num_lanes), np.ones(
        num_lanes * _NUM_GAINS, np.float32
    )


def _score_lanes(
    inputs: np.ndarray,
    gates: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    gains: np.ndarray,
) -> np.ndarray:
    """Return each lane's cost in nats from per-symbol inputs and gates. Lanes must be longest first.

    Each lane's ``weights`` and ``gains`` are updated in place. A lane's last block can extend past
    its end; those symbols are masked out of the cost and the weight updates.
    """
    nats = np.zeros(len(starts))
    block_positions = np.arange(_BLOCK_SIZE)[:, None]
    num_active = 0
    for offset in range(0, lengths[0], _BLOCK_SIZE):
        if not num_active or lengths[num_active - 1] <= offset:
            num_active = np.count_nonzero(lengths > offset)
            # Interleave the lanes so that a weight update does not stall on the previous one.
            lanes = np.tile(np.arange(num_active, dtype=np.int32), _BLOCK_SIZE)
            set_offsets = (lanes * _GATES).astype(np.int64)
            gain_offsets = lanes * _NUM_GAINS
            idx = (starts[:num_active] + block_positions).ravel()
            valid_mask = np.ones(len(lanes), np.float32)
        if lengths[num_active - 1] < offset + _BLOCK_SIZE:
            valid_mask = (
                (block_positions < lengths[:num_active] - offset)
                .ravel()
                .astype(np.float32)
            )
        set_idx = set_offsets + gates[offset:].take(idx, mode="wrap")
        block = inputs[offset:].take(idx, axis=0, mode="wrap")
        costs = _train_on_block(
            block, valid_mask, weights, set_idx, gains, gain_offsets
        )
        nats[:num_active] += costs.reshape(_BLOCK_SIZE, num_active).T.copy().sum(axis=1)
    return nats


def _train_on_block(
    inputs: np.ndarray,
    valid_mask: np.ndarray,
    weights: np.ndarray,
    set_idx: np.ndarray,
    gains: np.ndarray,
    gain_offsets: np.ndarray,
) -> np.ndarray:
    """Take a gradient step on weights and gains; return valid symbols' pre-update costs in nats."""
    log_odds, logits = _forward_pass(inputs, weights, set_idx)
    gain_idx = np.abs(logits).clip(0, _NUM_GAINS - 1).astype(np.int32)
    gain_idx = np.add(gain_idx, gain_offsets, out=gain_idx).astype(np.int64)
    odds_against = np.negative(gains).take(gain_idx, mode="wrap")
    odds_against *= logits
    odds_against = np.exp(
        odds_against.clip(-15, 15, out=odds_against), out=odds_against
    )
    inv_prob = odds_against + 1
    errors = np.divide(odds_against, inv_prob, out=odds_against)

    _update_weights(weights, set_idx, log_odds, errors, valid_mask)
    errors *= logits
    errors *= _GAIN_RATE
    np.add.at(gains, gain_idx.ravel(), errors.ravel())
    return np.log(inv_prob.prod(axis=0)) * valid_mask


def _forward_pass(
    inputs: np.ndarray, weights: np.ndarray, set_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds, shaped (predictor, bit, symbol), and their weighted sum over predictors."""
    by_symbol = inputs.view(np.int8).reshape(-1, len(weights), _SYMBOL_BITS)
    log_odds = by_symbol.transpose(1, 2, 0).copy().astype(np.float32)
    logits = np.einsum(
        "pbs,ps->bs", log_odds, weights.take(set_idx, axis=1, mode="wrap")
    )
    logits *= 1 / _LOG_ODDS_SCALE
    return log_odds, logits


def _update_weights(
    weights: np.ndarray,
    set_idx: np.ndarray,
    log_odds: np.ndarray,
    errors: np.ndarray,
    sample_weights: np.ndarray,
) -> np.ndarray:
    """Apply one sample-weighted gradient step in place and return each weight set's usage count."""
    set_counts = np.zeros(weights.shape[1], np.float32)
    np.add.at(set_counts, set_idx, sample_weights)
    updates = np.einsum("pbs,bs->ps", log_odds, errors)
    updates *= (_WEIGHT_RATE / _LOG_ODDS_SCALE / (set_counts + _DAMPING)).take(
        set_idx, mode="wrap"
    ) * sample_weights
    for weight, update in zip(weights, updates):
        np.add.at(weight, set_idx, update)
    return set_counts
