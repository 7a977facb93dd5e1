"""Small synthetic corpora, plus edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.runtime import create_small_df

SYLLABLES = {
    "aa": ("th", "er", "ing", "ou", "st", "he", "wh", "ly", "ed", "at"),
    "bb": ("sch", "ung", "ei", "keit", "zu", "pf", "ü", "ge", "ver", "ß"),
    "cc": ("eau", "oi", "é", "ment", "que", "ç", "ai", "è", "elle", "vi"),
    "dd": ("да", "ны", "ко", "ств", "ро", "ли", "че", "жи", "по", "ая"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two words",
    "12345 ... !!!",
    "  Leading,  doubled and trailing  \n\n",
    "no break em\x85next\x1cfile\x00nul",
    "İSTANBUL ΟΔΟΣ Straße é 日本語のテキスト。次の文！ 🙂👍🏽",
    "it's WE'LL<|endoftext|>after <|startoftext|> <|endoftext|",
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "doc",
    "variant",
    "salt",
    "salts",
    "key",
    "hash",
    "words",
    "word",
    "count",
    "id",
    "ids",
    "fingerprint",
    "component_id",
    "n_tokens",
    "cuts",
    "found",
    "score",
    "weight",
    "start",
    "term",
    "shard",
    "vector",
    "copies",
    "kept",
    "n_removed",
    "odd name.with`marks",
)


def generate_text(
    seed: int, n_sentences: int, language: str = "aa", words: Sequence[int] = (4, 14)
) -> str:
    """Generate random sentences in one of the synthetic languages."""
    rng = random.Random(f"{seed}/{language}")

    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))

    def generate_sentence() -> str:
        return (
            " ".join(generate_word() for _ in range(rng.randint(*words))).capitalize()
            + "."
        )

    return " ".join(generate_sentence() for _ in range(n_sentences))


def make_texts_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned ``(doc_id, text)`` DataFrame with the conflicting columns added."""
    df = create_small_df(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df.repartition(num_partitions))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
