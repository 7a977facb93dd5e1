"""Word-level tokenization cache, effective because a few words make up most of any corpus."""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillwise.functions.arrays import RaggedArray, lengths_to_offsets, splitmix64

PIECE_BYTES = 512 * 1024

# Punctuation that ends the preceding word. Characters used in special tokens are excluded.
WORD_END_MARKS = '.,:;!?"()*#$%&'

# The cache has 2 ** SLOT_BITS slots of 64 bytes: a word of up to 23 bytes with its length, and up
# to 9 token ids with their count. Longer words are re-encoded in every batch that contains them.
SLOT_BITS = 21
_KEY_BYTES, _ID_CELLS = 24, 10
_SLOT_DTYPE = np.dtype(
    [("key", np.uint64, _KEY_BYTES // 8), ("ids", np.int32, _ID_CELLS)]
)

_MAX_WHITESPACE_CODE_POINT = 0x3000


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _build_word_break_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that always have a word boundary between them.

    A boundary falls before a space or line feed that does not follow whitespace, and between an
    ASCII letter and a punctuation mark.
    """
    whitespace = (
        chr(code)
        for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
        if chr(code).isspace()
    )
    may_end_whitespace = _byte_mask(bytes(char.encode()[-1] for char in whitespace))
    whitespace_breaks = np.outer(~may_end_whitespace, _byte_mask(b" \n"))
    is_letter = _byte_mask(string.ascii_letters.encode())
    is_punctuation = _byte_mask(WORD_END_MARKS.encode())
    return whitespace_breaks | np.outer(is_letter, is_punctuation)


def _build_two_byte_letter_table() -> np.ndarray:
    """Build a lookup table of two-byte UTF-8 Latin, Greek and Cyrillic letters in either case."""
    is_letter = np.zeros((256, 256), bool)
    for char in map(chr, range(0xC0, 0x500)):
        is_letter[tuple(char.encode())] = char.lower().isalpha()
    return is_letter


_WORD_BREAKS = _build_word_break_table()
_SHORT_LETTERS = _build_two_byte_letter_table()


def _split_words(data: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split rows into words with :func:`split_at_breaks`, treating two-byte letters like ASCII."""
    lead_positions = np.flatnonzero(data.values >= 0xC0)
    normalized = data.values.copy()
    normalized[
        lead_positions[
            _SHORT_LETTERS[normalized[lead_positions], normalized[lead_positions + 1]]
        ]
        + 1
    ] = ord("a")
    words, text_offsets = split_at_breaks(
        RaggedArray(normalized, data.offsets), _WORD_BREAKS
    )
    return RaggedArray(data.values, words.offsets), text_offsets


def split_at_breaks(
    data: RaggedArray, breaks: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Split rows of bytes wherever ``breaks[previous_byte, next_byte]`` is true.

    Returns the segments and the offset of each input row among them.
    """
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[1:-1] = breaks.ravel().take(
        data.values[:-1].astype(np.uint16) << 8 | data.values[1:]
    )
    is_boundary[data.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return RaggedArray(data.values, offsets), np.searchsorted(offsets, data.offsets)


class WordCache:
    """Encodes texts word by word, using a fixed-size, direct-mapped cache of token ids.

    The result is exact for tokenizers that split on whitespace and punctuation themselves and add
    no prefix to a text. Broadcast the cache so that each Python worker populates its own copy and
    reuses it across tasks. ``normalize`` may remove differences that do not affect the token ids.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], RaggedArray],
        normalize: Callable[[RaggedArray], RaggedArray] = lambda texts: texts,
    ) -> None:
        self._encode_words = encode_words
        self._fold = normalize
        self._slots: np.ndarray | None = None

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text has no tokens."""
        words, text_offsets = _split_words(self._fold(RaggedArray.of_bytes(texts)))
        encoded = words.to_binary().dictionary_encode()
        ids, rows = self._look_up(encoded.dictionary)
        return ids.take(rows[encoded.indices.to_numpy()]).joined(text_offsets)

    def _look_up(self, words: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the token ids of distinct words, and each word's row index in that result.

        Caching a new word evicts the existing entry in its slot.
        """
        if self._slots is None:
            self._slots = np.zeros(1 << SLOT_BITS, _SLOT_DTYPE)
        word_bytes = RaggedArray.of_bytes(words)
        keys = _pad_rows(word_bytes, _KEY_BYTES).view(np.uint64)
        slot_indices = reduce(lambda acc, part: splitmix64(acc ^ part), keys.T, 0) >> (
            64 - SLOT_BITS
        )
        slots = self._slots.take(slot_indices.view(np.int64))
        is_hit = (slots["key"] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        new_ids = self._encode_words(words.take(misses).cast(pa.string()))
        new_entries = np.empty(len(misses), _SLOT_DTYPE)
        new_entries["key"], new_entries["ids"] = keys[misses], _pad_rows(
            new_ids, _ID_CELLS
        )
        is_cacheable = (word_bytes.lengths[misses] < _KEY_BYTES) & (
            new_ids.lengths < _ID_CELLS
        )
        self._slots[slot_indices[misses[is_cacheable]]] = new_entries[is_cacheable]

        padded_ids = slots["ids"][hits]
        cached_ids = padded_ids[np.arange(_ID_CELLS) < padded_ids[:, -1:]]
        offsets = lengths_to_offsets(
            np.concatenate((padded_ids[:, -1], new_ids.lengths))
        )
        rows = np.empty(len(words), np.int64)
        rows[np.concatenate((hits, misses))] = np.arange(len(words))
        return RaggedArray(np.concatenate((cached_ids, new_ids.values)), offsets), rows


def _pad_rows(rows: RaggedArray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to ``width``.

    The last element of each row stores its length, capped at ``width``.
    """
    lengths = np.minimum(rows.lengths, width)
    padded = sliding_window_view(np.pad(rows.values, (0, width)), width)[rows.starts]
    padded *= np.tri(width + 1, width, -1, padded.dtype)[lengths]
    padded[:, -1] = lengths
    return padded
