"""Tests for the corpus jobs on the sample tables, and the pipeline on synthetic edge cases."""

import hashlib
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.brute_force import simhash, without_repeated_bytes, split_words
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, write_tables
from tillwise.llm import jobs
from tillwise.llm.frames import store
from tillwise.llm.vocabularies import BYTE_BPE, TOKENIZER_DIR_ENV_VAR, WORD_BPE
from tillwise.runtime import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def tokenize(filename, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / filename)
    )
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def sample(tiny_dir):
    return pq.read_table(f"{tiny_dir}/documents.parquet").sort_by("doc_id").to_pydict()


def test_encode_and_decode(spark, tiny_dir, sample):
    rows = zip(sample["doc_id"], tokenize(BYTE_BPE, sample["text"]), sample["text"])
    assert collect_sorted_rows(jobs.encode_and_decode(spark, tiny_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for doc_id, ids, text in rows
    ]


def test_export_token_shards(spark, tiny_dir, sample):
    ids = [
        np.array([*tokens, 1], "<u4") for tokens in tokenize(WORD_BPE, sample["text"])
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = list(zip(sample["doc_id"], offsets, map(len, ids), map(zlib.crc32, ids)))
    assert collect_sorted_rows(jobs.export_token_shards(spark, tiny_dir)) == expected


def test_dedup_repeated_bytes(spark, tiny_dir, sample):
    sizes = (len(text.encode()) for text in sample["text"])
    rows = zip(sample["doc_id"], sizes, without_repeated_bytes(sample["text"], 200))
    assert collect_sorted_rows(jobs.dedup_repeated_bytes(spark, tiny_dir)) == [
        (doc_id, size, size - len(remaining), len(removed_spans), sha256(remaining))
        for doc_id, size, (removed_spans, remaining) in rows
    ]


def test_group_near_duplicates(spark, tiny_dir, sample):
    actual = collect_sorted_rows(jobs.group_near_duplicates(spark, tiny_dir))
    assert [row[1] for row in actual] == [
        f"{simhash(text):016x}" for text in sample["text"]
    ]


def test_identify_languages(spark, tiny_dir, sample):
    actual = collect_sorted_rows(jobs.identify_languages(spark, tiny_dir))
    assert [row[1] for row in actual] == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in sample["doc_id"]
    ]
    is_correct = [
        row[2] == language for row, language in zip(actual, sample["lang"]) if row[1]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)


def test_score_documents(spark, tiny_dir, sample):
    actual = collect_sorted_rows(jobs.score_documents(spark, tiny_dir))
    held_out = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in sample["doc_id"]]
    token_counts = [len(split_words(text)) + 1 for text in sample["text"]]
    n_train_tokens = sum(
        count for count, is_held_out in zip(token_counts, held_out) if not is_held_out
    )
    assert [row[:3] for row in actual] == list(
        zip(sample["doc_id"], held_out, token_counts)
    )
    assert {row[4] for row in actual} == {n_train_tokens}
    assert all(
        n_known == count
        for _, is_held_out, count, n_known, *_ in actual
        if not is_held_out
    )


def test_pipeline_applies_each_stage(spark):
    passage = generate_text(900, 8)
    clean_texts = {
        doc_id: generate_text(doc_id, 12, "bb" if doc_id % 3 else "aa")
        for doc_id in range(60)
    }
    long_text = generate_text(901, 4000)
    edge_cases = {
        60: long_text,
        61: f"{long_text} One more.",
        62: clean_texts[1],
        63: f"{generate_text(902, 9)}\n{passage}",
        64: f"{passage}\n{generate_text(903, 9)}",
        65: passage,
        66: None,
        67: "",
        68: "12 + 34 = 46",
    }
    rows = [
        (
            n,
            text,
            "bb" if n < 60 and n % 3 else "aa",
            "web" if n % 6 else None,
            len(text or ""),
        )
        for n, text in (clean_texts | edge_cases).items()
    ]
    rows += [
        rows[5],
        (69, "αυτό είναι ένα άλλο αλφάβητο", None, "web", None),
        (70, generate_text(904, 9, "bb"), None, "web", None),
        (None, generate_text(905, 9), "aa", "web", 1),
    ]
    docs = with_conflicting_columns(
        create_small_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )
    stage_outputs = []
    expected_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = store(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    language_filtered, near_deduped, span_deduped, mixed, encoded = stage_outputs

    assert {row.doc_id for row in language_filtered} == {
        *clean_texts,
        *range(60, 66),
        70,
        None,
    }
    assert [row.lang for row in language_filtered if row.doc_id == 70] == ["bb"]
    assert sorted(row.doc_id for row in near_deduped) == [
        *clean_texts,
        60,
        63,
        64,
        65,
        70,
    ]
    expected_texts = clean_texts | {
        60: long_text,
        63: edge_cases[63],
        64: generate_text(903, 9),
        70: generate_text(904, 9, "bb"),
    }
    assert {row.doc_id: row.text for row in span_deduped} == expected_texts
    assert all(row.n_chars == len(row.text) for row in span_deduped)
    sample_counts = Counter(row.doc_id for row in mixed)
    assert sample_counts[1] > 1 >= sample_counts[60]
    assert {row[name] for row in mixed for name in CONFLICTING_COLUMN_NAMES} == {
        "other"
    }
    assert Counter(row.doc_id for row in encoded if row.lossless) == sample_counts
    assert [row.ids for row in encoded] == tokenize(
        BYTE_BPE, [expected_texts[r.doc_id] for r in encoded]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, documents=create_small_df(spark, [], DOCUMENTS_SCHEMA)
    )
    result_df = corpus_pipeline.run(spark, input_dir)
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "ids",
        "n_tokens",
        "lossless",
    ]
    assert result_df.isEmpty()
