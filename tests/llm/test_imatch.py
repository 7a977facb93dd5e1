"""Tests that I-Match filters terms by IDF and that its randomised lexicons tolerate small edits."""

import math
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_texts_df
from tillwise.llm.imatch import Lexicon, fingerprint_similarity
from tillwise.runtime import create_small_df

TEXTS = [f"{generate_text(seed, 25)} Everywhere." for seed in range(200)]
MIN_IDF, MAX_IDF = 1.0, 5.0


def expected_term_hashes(text):
    digests = (
        xxhash.xxh64_digest(term.encode(), 42)
        for term in re.findall(r"\w+", text.lower())
    )
    return {int.from_bytes(digest, signed=True) for digest in digests}


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon(
        make_texts_df(spark, enumerate([*TEXTS, None, ""])), MIN_IDF, MAX_IDF
    )


def compute_similarities(spark, lexicon, pairs):
    df = create_small_df(spark, pairs, "one string, other string")
    fingerprints_df = df.select(
        *(lexicon.fingerprint(name).alias(name) for name in df.columns)
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            fingerprint_similarity("one", "other")
        ).collect()
    ]


def test_lexicon_contains_only_terms_in_idf_range(lexicon):
    doc_freqs = Counter(term for text in TEXTS for term in expected_term_hashes(text))
    expected = [
        term
        for term, count in doc_freqs.items()
        if MIN_IDF <= math.log(202 / count) <= MAX_IDF
    ]
    assert 100 < len(expected) < len(doc_freqs) and lexicon.terms.tolist() == sorted(
        expected
    )


def test_signatures_hash_sorted_terms_of_each_subset(spark, lexicon):
    masks = dict(zip(lexicon.terms.tolist(), lexicon.masks.tolist()))

    def hash_terms(terms):
        return (
            xxhash.xxh3_64_hexdigest(struct.pack(f"<{len(terms)}q", *terms))
            if terms
            else ""
        )

    df = make_texts_df(spark, enumerate(TEXTS[:20]))
    for text, fingerprint in df.select("text", lexicon.fingerprint("text")).collect():
        matched_terms = sorted(expected_term_hashes(text) & masks.keys())
        subsets = (
            [term for term in matched_terms if masks[term] >> n & 1]
            for n in range(lexicon.subsets)
        )
        assert fingerprint.split("-") == [
            hash_terms(matched_terms),
            *map(hash_terms, subsets),
        ]


def test_similarity_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, lexicon
):
    text = TEXTS[0]
    variants = [
        " ".join(reversed(text.split())).upper(),
        f"{text} " * 500,
        text.replace("Everywhere", "serial0815"),
    ]
    assert compute_similarities(
        spark, lexicon, [(text, variant) for variant in variants]
    ) == [1, 1, 1]


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def mean_similarity(edit_fraction):
        edits = (
            (text, int(len(text) * edit_fraction), other)
            for text, other in zip(TEXTS, TEXTS[1:])
        )
        pairs = [
            (text, f"{text[offset:]} {other[:offset]}") for text, offset, other in edits
        ]
        return sum(compute_similarities(spark, lexicon, pairs)) / len(pairs)

    small_edit, quarter_edit, full_edit = map(mean_similarity, (0.01, 0.25, 1))
    assert small_edit > 0.6 and small_edit > quarter_edit > 0.1 and full_edit < 0.01


def test_edge_case_texts_match_only_themselves(spark, lexicon):
    assert set(
        compute_similarities(spark, lexicon, zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS))
    ) == {1}
    assert compute_similarities(
        spark, lexicon, [(None, ""), (None, "x"), ("x", "y")]
    ) == [1, 0, 0]


def test_empty_input_builds_empty_lexicon_that_still_fingerprints(spark):
    empty_lexicon = Lexicon(make_texts_df(spark, []))
    df = make_texts_df(spark, [(1, "a b"), (1, "a b"), (None, "B a"), (2, "c")])
    assert len(empty_lexicon.terms) == 0
    fingerprints_df = df.select(empty_lexicon.fingerprint("text").alias("fingerprint"))
    assert fingerprints_df.agg(F.count("*"), count_distinct("fingerprint")).first() == (
        4,
        2,
    )


def test_rejects_lexicon_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("tillwise.llm.imatch.MAX_LEXICON_TERMS", 3)
    with pytest.raises(ValueError, match="max_idf"):
        Lexicon(make_texts_df(spark, [(1, "a b c d")]), min_idf=0)
