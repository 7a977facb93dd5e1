"""Tests that hyperdimensional language profiles are built correctly and classify held-out texts."""

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillwise.llm.language import LetterVectorSpace, count_trigrams, learn_profiles
from tillwise.runtime import create_small_df

TRAINING_ROWS = [
    (generate_text(seed, 20, language), language)
    for language in SYLLABLES
    for seed in range(8)
]


def train_profiles(spark, rows, num_partitions=3):
    df = create_small_df(spark, rows, "text string, lang string").repartition(
        num_partitions
    )
    return learn_profiles(with_conflicting_columns(df))


def identify(spark, profiles, texts):
    df = make_texts_df(spark, enumerate(texts)).withColumn(
        "found", profiles.identify("text")
    )
    return [row[1:] for row in collect_sorted_rows(df.select("doc_id", "found.*"))]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_profiles(
        spark,
        [*TRAINING_ROWS, (None, "silent"), ("123", "digits"), ("unlabelled", None)],
    )


def test_trigrams_use_only_letters_and_word_boundaries():
    trigrams, counts = count_trigrams("Ab, 12 ab!")
    decoded = [
        "".join(chr(trigram >> shift & 0x1FFFFF) for shift in (42, 21, 0))
        for trigram in trigrams
    ]
    assert dict(zip(decoded, counts)) == {" ab": 2, "ab ": 2, "b a": 1}


def test_profile_is_weighted_sum_of_nearly_orthogonal_trigram_vectors():
    space = LetterVectorSpace()
    cjk_text = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0x4E30, 6000))
    )
    trigrams, counts = count_trigrams(f"abc cba bca {generate_text(0, 40)} {cjk_text}")
    vectors = 1 - 2 * np.unpackbits(space.bind(trigrams).view(np.uint8), axis=1).astype(
        np.float32
    )
    assert np.array_equal(
        space.bundle(trigrams, counts), np.rint(np.sqrt(counts)) @ vectors
    )
    cosines = vectors[:300] @ vectors[:300].T / space.dimensions
    assert np.abs(cosines - np.eye(300)).max() < 0.1


def test_identifies_held_out_sentences(spark, profiles):
    expected = [language for language in SYLLABLES for _ in range(50)]
    texts = [
        generate_text(100 + seed, 1, language) for seed, language in enumerate(expected)
    ]
    predictions = identify(spark, profiles, texts)
    assert [language for language, _ in predictions] == expected
    assert all(0.1 < score <= 1 for _, score in predictions)


def test_handles_edge_case_texts(spark, profiles):
    texts = [
        None,
        "",
        " 12 ...",
        generate_text(9, 6000, "bb"),
        "αυτό είναι ένα άλλο αλφάβητο",
    ]
    *no_letter_results, long_text_result, unseen_language_result = identify(
        spark, profiles, texts
    )
    assert no_letter_results == [("und", 0)] * 3
    assert long_text_result[0] == "bb" and long_text_result[1] > 0.9
    assert unseen_language_result[0] in SYLLABLES and unseen_language_result[1] < 0.06


def test_prototypes_use_all_labelled_text_regardless_of_partitioning(
    spark, profiles, uncoalesced
):
    assert profiles.languages == sorted(SYLLABLES)
    assert np.array_equal(
        train_profiles(spark, TRAINING_ROWS[::-1], 7).prototypes, profiles.prototypes
    )


def test_breaks_ties_alphabetically_and_counts_duplicate_rows(spark):
    text = generate_text(0, 5)
    tied_profiles = train_profiles(spark, [(text, "b"), (text, "a")] * 4)
    trigrams, counts = count_trigrams(text)
    assert np.array_equal(
        tied_profiles.prototypes[1], tied_profiles.space.bundle(trigrams, 4 * counts)
    )
    assert identify(spark, tied_profiles, [text])[0][0] == "a"


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_profiles = train_profiles(spark, [])
    assert identify(spark, empty_profiles, ["Some text"]) == [("und", 0)]
    assert identify(spark, empty_profiles, []) == []
