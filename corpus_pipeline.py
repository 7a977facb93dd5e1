"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the full output of the previous one. All stages but the last preserve the
input schema, including any extra columns, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit, struct

from tillwise.llm.bpe import BytePairCodec
from tillwise.llm.frames import store
from tillwise.llm.language import learn_profiles
from tillwise.llm.mixing import mix_by_temperature
from tillwise.llm.sentence_spans import remove_duplicate_spans
from tillwise.llm.simhash import find_near_duplicate_groups
from tillwise.llm.vocabularies import BYTE_BPE, resolve_vocabulary_path
from tillwise.plans.common import read_table

# About 10x the cosine similarity expected by chance. A few words in a language suffice to reach it.
MIN_LANGUAGE_SCORE = 0.15


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a language in the labelled data, and fill in missing labels.

    Texts that are null or contain no letters are dropped. If no document is labelled, this is
    the only filter applied.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored_df = docs.select(
        struct("*").alias("row"), profiles.identify("text").alias("found")
    )
    matched_df = scored_df.where(col("found.score") >= MIN_LANGUAGE_SCORE)
    labelled_row = col("row").withField("lang", coalesce("row.lang", "found.lang"))
    return matched_df.select(labelled_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate group.

    Null and empty texts form a single group. Rows are also deduplicated on ``doc_id``, and rows
    with a null ``doc_id`` are dropped.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    min_ids_df = groups_df.where(col("doc_id") == col("component_id")).select("doc_id")
    canonical_df = docs.join(min_ids_df.hint("shuffle_hash"), "doc_id", "left_semi")
    return canonical_df.dropDuplicates(["doc_id"]).to(docs.schema)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sentence spans and passages, and drop documents that become empty.

    ``n_chars`` is recomputed from the new text. Texts that were already null or empty are kept.
    """
    cleaned_df = remove_duplicate_spans(docs)
    retained_df = cleaned_df.where((col("n_removed") == 0) | (col("text") != ""))
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return retained_df.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance word share across sources, emitting a document once per time it is sampled.

    Documents with a null source count as one source, and duplicate rows are sampled together.
    """
    sampled_keys_df = mix_by_temperature(docs).select(
        struct("doc_id", "source").alias("key")
    )
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), "source")
    keyed_df = docs.select(struct("*").alias("row"), join_key.alias("key"))
    return keyed_df.join(sampled_keys_df.hint("shuffle_hash"), "key").select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``lang``, ``source``, BPE ``ids`` and ``n_tokens``.

    Null text is treated as empty. ``lossless`` flags whether decoding the ids reproduces the text.
    """
    codec = BytePairCodec(spark, resolve_vocabulary_path(BYTE_BPE))
    encoded_df = docs.select(
        "doc_id", "lang", "source", "text", codec.encode("text").alias("ids")
    )
    metric_columns = {
        "n_tokens": array_size("ids").cast("long"),
        "lossless": codec.decode("ids") == coalesce("text", lit("")),
    }
    return encoded_df.withColumns(metric_columns).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
