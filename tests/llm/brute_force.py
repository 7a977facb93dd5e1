"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

import xxhash


def split_words(text: str | None) -> list[bytes]:
    """Split on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def min_reachable_nodes(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def simhash(text: str | None, shingle_size: int = 3) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of a text."""
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def without_repeated_bytes(
    texts: Sequence[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Remove repeated byte windows, returning each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"\x01" * window
        spans = [match.span() for match in re.finditer(b"\x01+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def find_repeated_sentences(
    texts: Sequence[Sequence[str]],
    min_sentences: int,
    min_words: int,
    fallback_min_words: int,
) -> list[set[int]]:
    """Return, for each text in order, the indices of sentences in previously seen spans.

    A span needs ``min_words`` words to count, or ``fallback_min_words`` if it has fewer than
    ``min_sentences`` sentences.
    """
    seen, results = set(), []
    for text in texts:
        sentences = [tuple(sentence.split()) for sentence in text]
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                if sum(map(len, span)) >= (
                    min_words if len(span) >= min_sentences else fallback_min_words
                ):
                    duplicate_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        results.append(duplicate_indices)
    return results
