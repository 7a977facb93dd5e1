"""Byte-level BPE encoding and decoding, with texts split at forced token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Splitting between
all such byte pairs yields short, independent fragments, which are encoded in one vectorized batch
and then concatenated. The token ids match those of the ``tokenizers`` library, of which only the
pre-tokenizer is used.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from tillwise.functions.arrays import (
    RaggedArray,
    concat_aranges,
    lengths_to_offsets,
    run_offsets,
)
from tillwise.llm.batches import make_arrow_udf, broadcast_model
from tillwise.llm.word_cache import (
    PIECE_BYTES,
    WORD_END_MARKS,
    WordCache,
    split_at_breaks,
)
from tillwise.sources import files

# Vocabulary files store these bytes as is and map the rest, in order, to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
UNICODE_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)

_NO_MERGE = np.iinfo(np.int32).max


class BytePairCodec:
    """Column functions for the byte-level BPE vocabulary in a ``tokenizers`` JSON file.

    Encoding and decoding are row-wise and need no shuffle, so duplicate rows, ties and empty tables
    require no special handling. Texts are never truncated.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        vocabulary = Vocabulary(json.loads(files.read_text(spark, path)))
        self._encoder = broadcast_model(spark, WordCache(vocabulary.encode))
        self._spellings = broadcast_model(spark, vocabulary.spellings)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, returning an empty array for null or empty input.

        No special tokens are added, but any that appear in the text are mapped to their ids.
        """
        encoder = self._encoder
        return make_arrow_udf(
            lambda texts: encoder.value.encode(texts).to_lists(),
            "array<int>",
            PIECE_BYTES,
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, including special tokens, returning an empty string if there are none.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        token_bytes = self._spellings
        return make_arrow_udf(
            lambda id_lists: _decode(token_bytes.value, id_lists), "string"
        )(ids)


class Vocabulary:
    """A tokenizer's tokens and merge rules, stored as arrays.

    ``spellings`` maps each token id to its bytes. ``forced[a, b]`` marks a forced boundary: it is
    true if no token contains byte ``a`` followed by byte ``b``.
    """

    def __init__(self, config: Mapping[str, Any]) -> None:
        _check_supported(config)
        vocab = config["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

        base_tokens = {token_id: _to_bytes(token) for token, token_id in vocab.items()}
        all_tokens = base_tokens | {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        token_bytes = [
            all_tokens.get(token_id, b"") for token_id in range(max(all_tokens) + 1)
        ]
        self.spellings = RaggedArray.of_bytes(pa.array(token_bytes, pa.binary()))
        self.forced = np.ones((256, 256), bool)
        for pair in {
            pair for token in base_tokens.values() for pair in zip(token, token[1:])
        }:
            self.forced[pair] = False
        byte_to_id = {
            token[0]: token_id
            for token_id, token in base_tokens.items()
            if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int64)

        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        rank_by_id = np.full(len(token_bytes), -1)
        rank_by_id[self._merged] = np.arange(len(keys))
        if (
            np.maximum(*rank_by_id[np.array(np.divmod(keys, 2**32))])
            >= np.arange(len(keys))
        ).any():
            raise ValueError(
                "Every merge must come after those that make its two parts"
            )
        self._ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        words, word_counts, special_ids = [], [], {}
        for text in texts.to_pylist():
            start = len(words)
            for part in self._special_pattern.split(text):
                if part in self._special:
                    special_ids[len(words)] = self._special[part]
                    words.append(
                        "!"
                    )  # Arbitrary single-byte placeholder for the special token id.
                else:
                    words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
            word_counts.append(len(words) - start)
        data = np.frombuffer(_to_bytes("".join(words)), np.uint8)
        word_bytes = RaggedArray(
            data, lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        )
        fragments, word_offsets = split_at_breaks(word_bytes, self.forced)
        ids = self._merge(fragments).joined(word_offsets)
        ids.values[ids.offsets[list(special_ids)]] = list(special_ids.values())
        return ids.joined(lengths_to_offsets(word_counts))

    def _merge(self, fragments: RaggedArray) -> RaggedArray:
        """Repeatedly merge all occurrences of the lowest-ranked pair in each fragment.

        Each token is stored at the position of its first byte. Fragments with no merges left are
        excluded from later iterations.
        """
        ids = self._byte_ids[fragments.values]
        positions = np.arange(len(ids))
        fragment_ids = np.repeat(np.arange(len(fragments)), fragments.lengths)
        ranks = self._pair_ranks(ids, positions, fragment_ids, positions)
        while len(positions):
            offsets = run_offsets(fragment_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            active = min_ranks != _NO_MERGE
            left_idx = np.flatnonzero(active & (ranks == min_ranks))
            # For overlapping matches, as in "aaaa", merge every other one, starting from the left.
            run_lengths = np.diff(run_offsets(left_idx - np.arange(len(left_idx))))
            left_idx = left_idx[concat_aranges(run_lengths) % 2 == 0]
            ids[positions[left_idx]], ids[positions[left_idx + 1]] = (
                self._merged[ranks[left_idx]],
                -1,
            )
            active[left_idx + 1] = False
            stale = np.zeros(len(positions), bool)
            stale[left_idx] = stale[left_idx - 1] = True
            positions = positions[active]
            fragment_ids = fragment_ids[active]
            ranks = ranks[active]
            stale_idx = np.flatnonzero(stale[active])
            ranks[stale_idx] = self._pair_ranks(ids, positions, fragment_ids, stale_idx)
        return RaggedArray(ids.astype(np.int32), fragments.offsets).where(ids >= 0)

    def _pair_ranks(
        self,
        ids: np.ndarray,
        positions: np.ndarray,
        fragment_ids: np.ndarray,
        left_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the rank of merging each token at ``left_idx`` with the next in its fragment."""
        right_idx = np.minimum(left_idx + 1, len(positions) - 1)
        keys = ids[positions[left_idx]] << 32 | ids[positions[right_idx]]
        key_idx = np.searchsorted(self._keys, keys)
        mergeable = (self._keys[key_idx] == keys) & (
            fragment_ids[left_idx] == fragment_ids[right_idx]
        )
        return np.where(
            mergeable & (left_idx < right_idx), self._ranks[key_idx], _NO_MERGE
        )


def _to_bytes(token: str) -> bytes:
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")


def _decode(token_bytes: RaggedArray, id_lists: pa.Array) -> pa.Array:
    ids = RaggedArray.of_lists(id_lists)
    ids = ids.where((ids.values >= 0) & (ids.values < len(token_bytes)))
    texts = token_bytes.take(ids.values.astype(np.int64)).joined(ids.offsets)
    return pa.array([str(text.data, "utf-8", "replace") for text in texts], pa.string())


def _check_supported(config: Mapping[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_unsupported_tokens = any(
        any(map(token.get, ("lstrip", "rstrip", "single_word")))
        or re.search(rf"[\s{re.escape(WORD_END_MARKS)}]", token["content"])
        for token in config["added_tokens"]
    )
    if not (is_plain_bpe and is_byte_level) or modifies_text or has_unsupported_tokens:
        raise ValueError("Only plain byte-level BPE vocabularies are supported")
