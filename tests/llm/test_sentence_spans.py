"""Tests that duplicate sentence spans are removed in full, keeping only the first occurrence."""

import random

import pytest

from tests.llm.brute_force import find_repeated_sentences
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_texts_df
from tests.support import collect_sorted_rows
from tillwise.llm.sentence_spans import (
    SpanRule,
    split_sentences,
    remove_duplicate_spans,
)

PASSAGE = generate_text(100, 6, words=(9, 12)) + " Short. End."


def run_sentence_dedup(spark, rows, rule=SpanRule()):
    result_df = remove_duplicate_spans(make_texts_df(spark, rows), rule)
    return collect_sorted_rows(result_df.select("row.doc_id", "text", "n_removed"))


@pytest.mark.parametrize(
    "sentences",
    [
        ["\n One. ", "Two!\n\n", "No stop\n", "Pi is 3.14, see a.b.c? ", "Last"],
        ['He said "go." ', "(Really.) ", "Wait... ", "Yes."],
        ["第一句。", "第二句！ ", "三"],
    ],
)
def test_split_sentences_preserves_whitespace(sentences):
    assert split_sentences("".join(sentences)) == sentences


def test_matches_brute_force(spark, uncoalesced):
    rng = random.Random(1)
    sentence_pool = [
        generate_text(seed, 1, words=(size, size))
        for seed, size in enumerate((1, 1, 2, 3, 5, 7, 13))
    ]
    texts = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(120)]
    expected = [
        (
            doc_id,
            " ".join(text[i] for i in range(len(text)) if i not in removed),
            len(removed),
        )
        for doc_id, (text, removed) in enumerate(
            zip(texts, find_repeated_sentences(texts, 3, 8, 12))
        )
    ]
    assert (
        run_sentence_dedup(spark, enumerate(map(" ".join, texts)), SpanRule(3, 8, 12))
        == expected
    )


def test_keeps_common_passage_only_in_first_document(spark):
    surrounding_text = {
        doc_id: (generate_text(doc_id, 3), generate_text(-doc_id, 3))
        for doc_id in range(1, 100)
    }
    rows = [
        (doc_id, f"{head} {PASSAGE}\n{tail}")
        for doc_id, (head, tail) in surrounding_text.items()
    ]
    expected = [
        (doc_id, f"{head}\n{tail}", 8)
        for doc_id, (head, tail) in surrounding_text.items()
    ]
    assert run_sentence_dedup(spark, rows) == [(*rows[0], 0), *expected[1:]]


def test_keeps_short_phrases_and_removes_duplicate_long_sentence(spark):
    phrases = "Yes. No. Thank you. Goodbye."
    sentence = generate_text(1, 1, words=(51, 51))
    rows = enumerate(
        [phrases, phrases, sentence, f"Before.\n{sentence.replace(' ', '  ')}"]
    )
    assert [text for _, text, _ in run_sentence_dedup(spark, rows)] == [
        phrases,
        phrases,
        sentence,
        "Before.",
    ]


def test_removes_duplicate_span_of_three_short_sentences(spark):
    span = "Sign in here. Read our terms. Thank you."
    rows = [(1, f"One. {span}"), (2, f"Two. {span} More.")]
    assert run_sentence_dedup(spark, rows) == [(*rows[0], 0), (2, "Two. More.", 3)]


def test_removes_duplicate_passage_starting_and_ending_mid_sentence(spark):
    rows, expected = [], []
    for seed, sizes in enumerate(
        [(20, 3, 4, 3, 4, 3, 4, 20), (12, 14, 14, 12), (26, 26), (52,)]
    ):
        sentences = [
            generate_text(10 * seed + i, 1, words=(size, size))
            for i, size in enumerate(sizes)
        ]
        passage = " ".join(" ".join(sentences).split()[1:-1])
        first = f"First {passage} here."
        second = f"Intro {seed}. Then {passage} there."
        rows += [(2 * seed, f"{first} Again {passage} too."), (2 * seed + 1, second)]
        expected += [
            (2 * seed, f"{first} Again too.", len(sizes)),
            (2 * seed + 1, f"Intro {seed}. Then there.", len(sizes)),
        ]
    assert run_sentence_dedup(spark, rows) == expected


def test_removes_duplicate_within_very_long_text(spark):
    half = generate_text(5, 8000)
    assert run_sentence_dedup(spark, [(1, f"{half}\n{half}")]) == [(1, half, 8000)]


def test_edge_case_texts_are_unchanged_except_three_sentence_duplicate(spark):
    rows = list(enumerate(EDGE_CASE_TEXTS * 2))
    expected = [(*row, 0) for row in rows]
    _, duplicate_id = (
        doc_id for doc_id, text in rows if len(split_sentences(text)) >= 3
    )
    expected[duplicate_id] = (duplicate_id, "", 3)
    assert run_sentence_dedup(spark, rows) == expected


def test_rows_with_same_id_tie_and_null_id_sorts_last(spark):
    unique_text = generate_text(7, 8)
    rows = [
        (None, PASSAGE),
        (5, PASSAGE),
        (5, PASSAGE),
        (9, PASSAGE),
        (9, PASSAGE),
        (9, unique_text),
    ]
    expected = [
        (None, "", 8),
        (5, PASSAGE, 0),
        (5, PASSAGE, 0),
        (9, "", 8),
        (9, "", 8),
        (9, unique_text, 0),
    ]
    assert run_sentence_dedup(spark, rows) == expected


def test_empty_table_returns_no_rows(spark):
    assert run_sentence_dedup(spark, []) == []
