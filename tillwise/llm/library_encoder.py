"""Batch encoding of texts or words with the ``tokenizers`` library, adding no special tokens."""

from __future__ import annotations

import json
from codecs import charmap_decode
from collections.abc import Mapping
from itertools import batched, chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillwise.functions.arrays import RaggedArray, lengths_to_offsets
from tillwise.llm.bpe import UNICODE_TO_BYTE

# Expected JSON preprocessing config for a lower-casing tokenizer with an end-of-word suffix.
_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Matches words of Latin-1 letters, which that preprocessing only trims, lower-cases and byte-encodes.
_PLAIN_WORD_PATTERN = r"\A[ \n]*[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_BYTE_TO_UNICODE = {
    byte: char for char, byte in UNICODE_TO_BYTE.items() if byte != ord(" ")
}
_BYTE_ALPHABET = "".join(chr(_BYTE_TO_UNICODE.get(byte, byte)) for byte in range(256))

_NORMALIZATION_TABLE = bytes.maketrans(b"\n", b" ").lower()
_SPECIAL_TOKEN_PREFIX = "<|"

# Balances the tokenizer's high per-call overhead against its slowdown on long inputs.
_WORDS_PER_CALL = 32


class LibraryEncoder:
    """Wraps any tokenizer loaded from a JSON string, with truncation and padding disabled."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        has_word_suffix = _is_word_suffix_bpe(json.loads(tokenizer_json))
        self._plain_words = (
            _PlainWordEncoder(self._tokenizer) if has_word_suffix else None
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts produce no tokens."""
        ids, text_indices, batch_token_counts = [], [], []
        for batch in batched(texts.fill_null("").to_pylist(), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            text_indices += encoding.word_ids
            batch_token_counts.append(len(encoding))
        batch_starts = np.repeat(
            np.arange(0, len(texts), _WORDS_PER_CALL), batch_token_counts
        )
        lengths = np.bincount(
            batch_starts + np.array(text_indices, np.int64), minlength=len(texts)
        )
        return RaggedArray(np.array(ids, np.int32), lengths_to_offsets(lengths))

    def fold(self, texts: RaggedArray) -> RaggedArray:
        """Lower-case ASCII and replace newlines with spaces if the tokenizer ignores both.

        This reduces the number of distinct words. Special tokens are case-sensitive, so a batch
        that may contain one is returned unchanged.
        """
        data = texts.values.tobytes()
        if self._plain_words is None or _SPECIAL_TOKEN_PREFIX.encode() in data:
            return texts
        return RaggedArray(
            np.frombuffer(data.translate(_NORMALIZATION_TABLE), np.uint8), texts.offsets
        )

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Like :meth:`encode`, with a fast path that sends plain words directly to the BPE model."""
        if self._plain_words is None:
            return self.encode(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        parts = self._plain_words.encode(words.filter(is_plain)), self.encode(
            words.filter(~is_plain)
        )
        lengths = np.concatenate([part.lengths for part in parts])
        combined = RaggedArray(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )
        return combined.take(np.argsort(np.argsort(~is_plain, kind="stable")))


class _PlainWordEncoder:
    """Runs the BPE model without the library's preprocessing, which is slower than the merges."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True

    def encode(self, words: pa.Array) -> RaggedArray:
        normalized_words = pc.utf8_lower(pc.ascii_ltrim_whitespace(words))
        batch_offsets = np.append(
            np.arange(0, len(words), 4 * _WORDS_PER_CALL), len(words)
        )
        lines = pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, normalized_words), " "
        ).to_pylist()
        byte_level_lines = (
            charmap_decode(line.encode(), "strict", _BYTE_ALPHABET)[0] for line in lines
        )
        encodings = (
            self._bare.encode_batch_fast([line])[0] for line in byte_level_lines
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return RaggedArray(ids, np.flatnonzero(np.append(True, self._ends_word[ids])))


def _is_word_suffix_bpe(config: Mapping[str, Any]) -> bool:
    model = config["model"]
    return bool(
        model.get("end_of_word_suffix") == "</w>"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and (config["normalizer"] or {}).get("normalizers") == _WORD_END_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_END_PRE_TOKENIZERS
        and all(
            _SPECIAL_TOKEN_PREFIX in token["content"]
            for token in config["added_tokens"]
        )
    )
