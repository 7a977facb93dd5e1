"""Corpus job entry points that read the ``documents`` and ``embeddings`` tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    crc32,
    expr,
    format_string,
    length,
    lit,
    sha2,
)

from tillwise.llm.bpe import BytePairCodec
from tillwise.llm.embedding_dedup import near_duplicate_vectors
from tillwise.llm.imatch import Lexicon
from tillwise.llm.language import learn_profiles
from tillwise.llm.lm_scoring import CorpusModel
from tillwise.llm.mixing import mix_by_temperature
from tillwise.llm.sentence_spans import remove_duplicate_spans
from tillwise.llm.simhash import find_near_duplicate_groups
from tillwise.llm.suffix_dedup import remove_repeated_bytes
from tillwise.llm.token_shards import write_token_shards
from tillwise.llm.vocabularies import BYTE_BPE, WORD_BPE, resolve_vocabulary_path
from tillwise.plans.common import read_table
from tillwise.runtime import new_work_dir

_HELD_OUT_FOLD = 2


def encode_and_decode(
    spark: SparkSession, data_dir: str, *, tokenizer: str = BYTE_BPE
) -> DataFrame:
    """Round-trip each text through byte-level BPE; return digests of the ids and decoded text."""
    codec = BytePairCodec(spark, resolve_vocabulary_path(tokenizer))
    encoded_df = _read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    entropy: float = 0.95,
    max_epochs: float = 4.0,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Rebalance word counts across sources with temperature sampling and return the samples."""
    return mix_by_temperature(
        _read_documents(spark, data_dir), entropy, max_epochs, budget, seed=seed
    )


def dedup_sentence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that already occurred earlier in the corpus from each text."""
    deduplicated_df = remove_duplicate_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select("row.doc_id", "text", "n_sentences", "n_removed")


def export_token_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    tokenizer: str = WORD_BPE,
    end_id: int = 1,
) -> DataFrame:
    """Write token ids as wavelet-matrix shards, then read them back and summarise each document."""
    shards = write_token_shards(
        _read_documents(spark, data_dir),
        target or new_work_dir(spark),
        resolve_vocabulary_path(tokenizer),
        end_id,
        by_words=tokenizer in (BYTE_BPE, WORD_BPE),
    )
    return shards.packed_documents().select(
        "doc_id",
        "start",
        expr("length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def dedup_repeated_bytes(
    spark: SparkSession, data_dir: str, *, min_bytes: int = 200
) -> DataFrame:
    """Remove long repeated byte sequences; return removal counts and a digest of the remainder."""
    deduplicated_df = remove_repeated_bytes(_read_documents(spark, data_dir), min_bytes)
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's I-Match fingerprint, which ignores the most and least frequent terms."""
    documents = _read_documents(spark, data_dir)
    return documents.select(
        "doc_id", Lexicon(documents).fingerprint("text").alias("fingerprint")
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each text's SimHash fingerprint and near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled documents, holding out one fold in four, and predict each text's language."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=4)
    profiles = learn_profiles(documents.where(~is_held_out))
    predictions_df = documents.select(
        "doc_id", profiles.identify("text").alias("found")
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
    )


def dedup_embeddings(
    spark: SparkSession, data_dir: str, *, min_cosine: float = 0.93
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label and flag one per cluster to keep."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine, "label"
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with context-mixing and unigram models, holding out one fold in seven."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=7)
    model = CorpusModel(documents.where(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string")) % folds
    return fold.eqNullSafe(_HELD_OUT_FOLD)
