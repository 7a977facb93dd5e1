"""Tests that wavelet matrix queries match the raw sequence and shards store the tokenizer's IDs in order."""

import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_texts_df
from tests.support import collect_sorted_rows
from tillwise.llm.library_encoder import LibraryEncoder
from tillwise.llm.token_shards import write_token_shards
from tillwise.llm.vocabularies import (
    BYTE_BPE,
    TOKENIZER_DIR_ENV_VAR,
    WORD_BPE,
    resolve_vocabulary_path,
)
from tillwise.llm.wavelet import WaveletMatrix
from tillwise.llm.word_cache import WordCache

END_TOKEN_ID = 1
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 12) for seed in range(40)),
    generate_text(0, 5000, "bb"),
]
ROWS = [(None, "No id."), (-4, "Twice."), (-4, "Twice."), *zip(range(0, 999, 7), TEXTS)]


@pytest.mark.parametrize("length", [0, 1, 63, 64, 511, 512, 513, 3000])
@pytest.mark.parametrize("largest", [0, 5, 255, 49_407, 200_000])
def test_wavelet_matrix_queries_match_raw_sequence(length, largest):
    tokens = np.minimum(np.random.default_rng(length).zipf(1.1, length) - 1, largest)
    original = WaveletMatrix.build(tokens)
    matrix = WaveletMatrix.from_bytes(
        length, original.planes.tobytes(), original.ranks.tobytes()
    )
    assert (
        matrix.tokens().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for token in (-1, 0, 1, 3, largest, 2**20):
        assert (
            matrix.positions(token).tolist() == np.flatnonzero(tokens == token).tolist()
        )
        token_slice = tokens[length // 3 : length // 2]
        assert (
            matrix.count(token, length // 3, length // 2)
            == (token_slice == token).sum()
        )


@pytest.mark.parametrize("file", [WORD_BPE, BYTE_BPE])
def test_word_cache_matches_full_text_tokenization(file):
    tokenizer_json = (Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / file).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = LibraryEncoder(tokenizer_json)
    cache = WordCache(encoder.encode_words, encoder.fold)
    characters = map(chr, [*range(0x500), *range(0x2000, 0x2130)])
    texts = [f"{c} a{c}\n{c}B, {c}{c}'s {c}." for c in characters]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in cache.encode(pa.array(texts))] == expected
    special_token_text = "A<|endoftext|>B <|ENDOFTEXT|>"
    assert (
        cache.encode(pa.array([special_token_text])).values.tolist()
        == tokenizer.encode(special_token_text).ids
    )


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / WORD_BPE)
    )
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_TOKEN_ID]
        for _, text in ROWS
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (doc_id, start, tokens) for (doc_id, _), start, tokens in zip(ROWS, starts, ids)
    ]


@pytest.fixture(scope="module", params=[True, False], ids=["by_words", "whole_texts"])
def written(spark, tmp_path_factory, request):
    output_dir = tmp_path_factory.mktemp("tokens")
    documents_df = make_texts_df(spark, ROWS)
    tokenizer_path = resolve_vocabulary_path(WORD_BPE)
    return output_dir, write_token_shards(
        documents_df, str(output_dir), tokenizer_path, END_TOKEN_ID, 2000, request.param
    )


def test_documents_round_trip_in_id_order(written, expected):
    _, shards = written
    assert collect_sorted_rows(shards.documents()) == expected
    expected_packed = [
        (doc_id, start, np.array(ids, "<u4").tobytes())
        for doc_id, start, ids in expected
    ]
    assert collect_sorted_rows(shards.packed_documents()) == expected_packed


def test_writes_one_file_per_shard(written):
    output_dir, _ = written
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (output_dir / "shards").glob("*.parquet")
    ]
    assert len(row_counts) > 3 and set(row_counts) == {1}


def test_range_count_and_occurrence_queries_span_shards(written, expected):
    _, shards = written
    token_stream = [token for *_, ids in expected for token in ids]
    (top_token, count), *_ = Counter(token_stream).most_common()
    assert (
        collect_sorted_rows(shards.tokens(1500, 4600))
        == list(enumerate(token_stream))[1500:4600]
    )
    assert (
        collect_sorted_rows(shards.tokens(len(token_stream), len(token_stream) + 5))
        == []
    )
    counts = collect_sorted_rows(shards.counts([END_TOKEN_ID, top_token, 60_000]))
    assert counts == [
        (END_TOKEN_ID, token_stream.count(END_TOKEN_ID)),
        (top_token, count),
        (60_000, 0),
    ]
    assert collect_sorted_rows(shards.occurrences(top_token)) == [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in expected
        for offset, token in enumerate(ids)
        if token == top_token
    ]


def test_start_offsets_are_contiguous_across_partitions(
    spark, tmp_path, expected, uncoalesced
):
    documents_df = make_texts_df(spark, ROWS)
    shards = write_token_shards(
        documents_df,
        str(tmp_path),
        resolve_vocabulary_path(WORD_BPE),
        END_TOKEN_ID,
        500,
    )
    assert collect_sorted_rows(shards.documents()) == expected


def test_empty_table_produces_no_shards(spark, tmp_path):
    shards = write_token_shards(
        make_texts_df(spark, []), str(tmp_path), resolve_vocabulary_path(WORD_BPE), 1
    )
    assert shards.documents().count() == shards.occurrences(1).count() == 0
