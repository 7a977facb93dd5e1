"""Tests that BPE with forced boundaries encodes and decodes like the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, generate_text, make_texts_df
from tillwise.functions.arrays import RaggedArray
from tillwise.llm.bpe import BytePairCodec, Vocabulary
from tillwise.llm.vocabularies import (
    BYTE_BPE,
    TOKENIZER_DIR_ENV_VAR,
    WORD_BPE,
    resolve_vocabulary_path,
)
from tillwise.llm.word_cache import WordCache, split_at_breaks
from tillwise.runtime import create_small_df

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\t",
        " ",
        "　",
        "\x85",
        "'s",
        "'",
        ".",
        "!",
        "a",
        "Z",
        "é",
        "7",
        "aaa",
        "<|endoftext|>",
        "-",
        "漢",
    ]
)


@pytest.fixture(scope="module")
def definition():
    return (Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / BYTE_BPE).read_text()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def vocabulary(definition):
    return Vocabulary(json.loads(definition))


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, resolve_vocabulary_path(BYTE_BPE))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=25).map("".join),
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer(vocabulary, library, texts):
    encoded = WordCache(vocabulary.encode).encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [
        library.encode(text).ids for text in texts
    ]


def test_forced_boundaries_split_words_but_not_tokens(vocabulary):
    tokens, _ = split_at_breaks(
        vocabulary.spellings.take(np.arange(50_256)), vocabulary.forced
    )
    fragments, _ = split_at_breaks(
        RaggedArray.of_bytes(pa.array(["ǂǂǂthere"])), vocabulary.forced
    )
    assert len(tokens) == 50_256
    assert len(fragments) > 1 and list(fragments)[-1].tobytes() == b"there"


def test_round_trips_edge_case_long_and_duplicate_rows(spark, codec, library):
    long_texts = [
        generate_text(1, 6000),
        "a" * 100_001,
        generate_text(2, 500).replace(" ", "").replace(".", ""),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(0, 20, language) for language in SYLLABLES),
        *long_texts,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    encoded_df = make_texts_df(spark, rows).withColumn("ids", codec.encode("text"))
    actual = encoded_df.select("text", "ids", codec.decode("ids")).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded in actual:
        assert ids == library.encode(text or "").ids
        assert decoded == (text or "")


def test_decode_of_invalid_ids_matches_reference_tokenizer(spark, codec, library):
    partial_char_ids = library.encode("🙂 ok").ids[1:]
    id_lists = [
        None,
        [],
        [50_256, 64],
        [64, 999_999, 65],
        partial_char_ids,
        [64, None, -1, 65],
    ]
    df = create_small_df(spark, ([ids] for ids in id_lists), "ids array<int>")
    for ids, text in df.select("ids", codec.decode("ids")).collect():
        valid_ids = [
            token_id for token_id in ids or [] if token_id is not None and token_id >= 0
        ]
        assert text == library.decode(valid_ids, skip_special_tokens=False)


def test_word_cache_handles_slot_collisions_and_shared_prefixes(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr("tillwise.llm.word_cache.SLOT_BITS", 3)
    cache = WordCache(vocabulary.encode)
    similar_words = [
        "a" * length + suffix
        for length in (1, 22, 23, 24, 30)
        for suffix in ("", "b", "\0")
    ]
    for text in [*(generate_text(seed, 10) for seed in range(3)), *similar_words]:
        for _ in range(2):
            assert (
                cache.encode(pa.array([text])).values.tolist()
                == library.encode(text).ids
            )


def test_empty_input_returns_no_rows(spark, codec):
    assert (
        make_texts_df(spark, []).select(codec.decode(codec.encode("text"))).collect()
        == []
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(spark, resolve_vocabulary_path(WORD_BPE))
