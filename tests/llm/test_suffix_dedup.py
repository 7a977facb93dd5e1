"""Tests that suffix sorting tolerates hash collisions and deduplication removes exactly the repeated bytes."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import without_repeated_bytes
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_texts_df
from tillwise.functions.arrays import RaggedArray
from tillwise.llm.batches import MAX_CHUNK_BYTES
from tillwise.llm.suffix_dedup import remove_repeated_bytes
from tillwise.llm.suffix_sort import PrefixHashes, hash_base, sort_suffixes


def assert_matches_brute_force(spark, rows, window_size, **options):
    result = remove_repeated_bytes(
        make_texts_df(spark, rows), window_size, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    ]
    expected = [
        (doc_id, len((text or "").encode()), *dedup_result)
        for (doc_id, text), dedup_result in zip(
            rows, without_repeated_bytes([t for _, t in rows], window_size)
        )
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


# With base 1 a hash is the sum of the bytes, so every anagram collides.
@pytest.mark.parametrize("base", [hash_base(5), 1])
@settings(max_examples=150, deadline=None, database=None)
@given(st.text("ab", min_size=20, max_size=90), st.integers(1, 12), st.integers(0, 8))
def test_sorts_buckets_and_flags_ties(base, text, depth, split_index):
    starts = np.arange(len(text) - depth + 1)
    buckets = RaggedArray(starts, np.array([0, split_index, len(starts)]))
    hashes = PrefixHashes(np.frombuffer(text.encode(), np.uint8), base)
    order, ties = sort_suffixes(hashes, buckets, depth)
    for bucket in (slice(0, split_index), slice(split_index, None)):
        windows = [text[start : start + depth] for start in order[bucket]]
        assert sorted(order[bucket]) == list(starts[bucket]) and windows == sorted(
            windows
        )
        assert list(ties[bucket]) == [
            current == previous for current, previous in zip(windows, [None, *windows])
        ]


def test_binary_search_finds_longest_common_extension():
    text = "abracadabra abracadabrx abrac" * 2
    hashes = PrefixHashes(np.frombuffer(text.encode(), np.uint8), hash_base(0))
    left, right = np.divmod(np.arange(40 * 40), 40)
    pairs = ([text[i : i + 13], text[j : j + 13]] for i, j in zip(left, right))
    expected = [len(os.path.commonprefix(pair)) for pair in pairs]
    assert hashes.common_extension(left, right, 13).tolist() == expected


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(spark):
    passage = generate_text(50, 12)
    accented = generate_text(51, 10, "cc")
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 15) for seed in range(10)),
        generate_text(3, 15),
        generate_text(4, 15).replace("th", "TH", 3),
        f"<{passage[:199]}>",
        f"[{passage[200:400]}]",
        f"{generate_text(20, 4)} {passage} {generate_text(21, 4)}",
        f"é{accented}é",
        f"©{accented}è",
        passage[:100],
        passage[100:250],
        "a" * 200,
        "b" * 201,
        "start " + "tick tock " * 900 + "stop",
    ]
    duplicate_text = generate_text(60, 8)
    unique_text = generate_text(61, 8)
    edge_case_rows = [
        (90, duplicate_text),
        (90, duplicate_text),
        (90, unique_text),
        (None, generate_text(62, 8)),
        (None, generate_text(5, 9)),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows], 200)


@pytest.mark.parametrize("size", [1, 7, 24])
def test_finds_all_duplicates_in_oversized_buckets(spark, size, uncoalesced):
    rng = random.Random(size)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 25)))

    texts = [
        f"{generate_noise()}a passage that every text shares{generate_noise()}"
        for _ in range(150)
    ]
    rows = list(enumerate([*texts, "z"]))
    assert_matches_brute_force(spark, rows, size, bucket_bytes=max(12 * size, 100))


def test_finds_duplicate_across_chunk_boundary(spark):
    long_text = generate_text(1, 7000)
    rows = [
        (1, long_text),
        (2, long_text[MAX_CHUNK_BYTES - 100 : MAX_CHUNK_BYTES + 100]),
        (3, "x" * 600_000),
    ]
    assert len(long_text) > MAX_CHUNK_BYTES + 100
    assert_matches_brute_force(spark, rows, 200)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_table_and_texts_shorter_than_window(spark, rows):
    assert_matches_brute_force(spark, rows, 200)
