"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts differ in few bits."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

from tillwise.functions.arrays import RaggedArray
from tillwise.llm.batches import make_arrow_udf
from tillwise.llm.components import connected_components
from tillwise.llm.frames import (
    shuffle_hash_join,
    doc_id,
    join_salted,
    salt_column,
    collect_salts,
    store,
)
from tillwise.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_edges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each document's full text.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is 1 if it is set
    in the XXH64 (seed 42) of more than half the shingles, including duplicates, so a tie gives 0.
    A text with fewer than ``shingle_words`` words forms a single shingle. A null text, or one
    without words, has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = documents.select(
        doc_id(), regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words")
    )

    def hash_shingle(start: Column) -> Column:
        words = (get("words", start + offset) for offset in range(shingle_words))
        return xxhash64(concat_ws(" ", *words))

    word_count = array_size("words")
    shingle_starts = sequence(lit(0), greatest(word_count - shingle_words, lit(0)))
    hashes = when(word_count > 0, transform(shingle_starts, hash_shingle))
    majority_bits_udf = make_arrow_udf(_majority_bits, "long")
    return tokenized.select("doc_id", majority_bits_udf(hashes).alias("fingerprint"))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Fingerprints are connected
    when their Hamming distance is at most ``max_distance``, and the search finds every such pair.
    Fingerprints are deduplicated first, so a group of exact duplicates costs as much as one
    document. Null and empty texts have fingerprint zero and are matched like any other.

    Duplicate rows are preserved in the result, and rows that share an id form a single node. A row
    with a null id has no edges and a null component. Empty input returns no rows.
    """
    fingerprints = store(compute_fingerprints(documents, shingle_words))
    salted = fingerprints.where(col("doc_id").isNotNull()).select(
        "*", salt_column("doc_id")
    )
    distinct = store(
        salted.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), collect_salts())
    )
    edges = store(find_hamming_edges(distinct.drop("salts"), max_distance))
    components = shuffle_hash_join(
        distinct, connected_components(edges), ["id"], "left"
    )
    labeled = join_salted(salted, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", coalesce("component_id", "id").alias("component_id")
    )
    return labeled.unionByName(
        fingerprints.where(col("doc_id").isNull()), allowMissingColumns=True
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    bits = np.zeros((len(hashes), FINGERPRINT_BITS), bool)
    for row, values in enumerate(RaggedArray.of_lists(hashes)):
        bit_counts = (
            np.unpackbits(values.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[row] = bit_counts > len(values) // 2
    return pa.array(np.packbits(bits).view(np.int64))
