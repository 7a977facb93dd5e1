"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random vector of +1 and -1. A trigram's vector *binds* its letter vectors
by rotating each according to its position and multiplying them element-wise. A text's profile
*bundles* (sums) its trigram vectors, and a language's prototype does the same over all its training
text. The predicted language is the one whose prototype has the highest cosine similarity. Trigrams
are weighted by the square root of their count so that repeated phrases and function words do not
dominate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.functions.arrays import run_offsets, splitmix64
from tillwise.llm.batches import (
    MAX_CHUNK_BYTES,
    ColumnBatch,
    make_arrow_udf,
    map_chunks,
    column_to_numpy,
    broadcast_model,
)
from tillwise.llm.frames import store

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"

# Prototypes are collected and broadcast at 8 bytes per element, so their total size is capped.
MAX_PROTOTYPE_ELEMENTS = 8 * 1024 * 1024

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_WORD_BITS = 64
_NGRAMS_PER_BATCH = 4096

# Maximum number of bits that can be summed without overflowing a uint8.
_ROWS_PER_SUM = 255


@dataclass(frozen=True)
class LetterVectorSpace:
    """Random letter vectors, derived deterministically from code points."""

    dimensions: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % _WORD_BITS or self.dimensions < _NGRAM_SIZE * _WORD_BITS:
            raise ValueError("dimensions must be a multiple of 64, and at least 192")

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return bit-packed trigram vectors. A set bit represents -1, so XOR is multiplication."""
        shifts = np.arange(_NGRAM_SIZE)[:, None] * _LETTER_BITS
        code_points = trigrams >> shifts & (2**_LETTER_BITS - 1)
        letters, letter_indices = np.unique(code_points, return_inverse=True)
        letter_seeds = splitmix64(
            (letters + (self.seed << _LETTER_BITS)).astype(np.uint64)
        )
        word_indices = np.arange(self.dimensions // _WORD_BITS, dtype=np.uint64)
        letter_vectors = splitmix64(letter_seeds[:, None] + word_indices)
        trigram_vectors = letter_vectors[letter_indices[0]]
        for position in range(1, _NGRAM_SIZE):
            trigram_vectors ^= np.roll(letter_vectors, position, axis=1)[
                letter_indices[position]
            ]
        return trigram_vectors

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum distinct trigrams into a count-weighted profile. Integer weights keep it exact."""
        order = np.argsort(counts)
        trigrams = trigrams[order]
        weights = np.rint(np.sqrt(counts[order]))
        profile = np.full(self.dimensions, weights.sum())
        for batch_start in range(0, len(trigrams), _NGRAMS_PER_BATCH):
            batch = slice(batch_start, batch_start + _NGRAMS_PER_BATCH)
            trigram_vectors = self.bind(trigrams[batch]).view(np.uint8)
            offsets = run_offsets(
                weights[batch], np.arange(len(trigram_vectors)) // _ROWS_PER_SUM
            )
            negative_counts = [
                np.add.reduce(
                    np.unpackbits(trigram_vectors[start:stop], axis=1), dtype=np.uint8
                )
                for start, stop in pairwise(offsets.tolist())
            ]
            profile -= (
                2 * weights[batch][offsets[:-1]] @ np.array(negative_counts, np.float64)
            )
        return profile


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages in alphabetical order, with one prototype each."""

    space: LetterVectorSpace
    languages: Sequence[str]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Classify the full text and return a struct of ``lang`` and ``score``.

        The score is the cosine similarity to the best prototype, with negatives clipped to 0;
        chance level is about ``dimensions ** -0.5``. Ties are broken alphabetically. Returns
        ``und`` and 0 if the text is null or has no letters, or if no languages were learned.
        """
        broadcast_profiles = broadcast_model(SparkSession.active(), self)
        return_type = "struct<lang: string, score: double>"
        return make_arrow_udf(
            lambda texts: broadcast_profiles.value._classify(texts), return_type
        )(text)

    def _classify(self, texts: pa.Array) -> pa.Array:
        labels = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        prototype_norms = np.linalg.norm(self.prototypes, axis=1)
        for row, text in enumerate(texts.to_pylist()):
            trigrams, counts = count_trigrams(text)
            if len(trigrams) and self.languages:
                profile = self.space.bundle(trigrams, counts)
                similarities = (
                    self.prototypes
                    @ profile
                    / (prototype_norms * np.linalg.norm(profile))
                )
                labels[row], scores[row] = (
                    self.languages[similarities.argmax()],
                    similarities.max(),
                )
        columns = [pa.array(labels, pa.string()), pa.array(scores.clip(0, 1))]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])


def learn_profiles(
    documents: DataFrame, space: LetterVectorSpace = LetterVectorSpace()
) -> LanguageProfiles:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    Texts with no letters contribute nothing, and empty input produces no languages.
    """
    labelled_df = documents.where(col("lang").isNotNull())
    labelled_df = labelled_df.select(col("lang").cast("string"), "text")
    schema = "lang string, gram long, count long"
    partial_counts_df = map_chunks(
        labelled_df, _count_by_language, schema, 4 * MAX_CHUNK_BYTES
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    schema = "lang string, dimension int, value long"
    partial_prototypes_df = map_chunks(
        counts_df, partial(_bundle_by_language, space), schema
    )
    prototypes_df = store(
        partial_prototypes_df.groupBy("lang", "dimension").agg(
            F.sum("value").alias("value")
        )
    )
    if prototypes_df.count() > MAX_PROTOTYPE_ELEMENTS:
        raise ValueError("There are too many languages for this number of dimensions")
    table = prototypes_df.toArrow().sort_by(
        [("lang", "ascending"), ("dimension", "ascending")]
    )
    prototypes = (
        table["value"].to_numpy().reshape(-1, space.dimensions).astype(np.float64)
    )
    return LanguageProfiles(space, table["lang"].unique().to_pylist(), prototypes)


def count_trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct trigrams, as packed code points, and their counts.

    The text is lower-cased and padded with spaces, and each run of non-letters becomes one space.
    """
    code_points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.concatenate(([True], is_letter[:-1]))
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask].astype(np.int64)
    trigrams = (
        code_points[:-2] << (2 * _LETTER_BITS)
        | code_points[1:-1] << _LETTER_BITS
        | code_points[2:]
    )
    return np.unique(trigrams, return_counts=True)


def _group_by_language(
    piece: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for language in piece["lang"].unique():
        yield language, piece.filter(pc.equal(piece["lang"], language))


def _count_by_language(piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
    for language, group in _group_by_language(piece):
        per_text_counts = [count_trigrams(text) for text in group["text"].to_pylist()]
        counts_table = pa.table(
            list(map(np.concatenate, zip(*per_text_counts))), ["gram", "count"]
        )
        totals = counts_table.group_by("gram", use_threads=False).aggregate(
            [("count", "sum")]
        )
        trigrams = totals["gram"].to_numpy()
        counts = totals["count_sum"].to_numpy()
        yield {
            "lang": pa.repeat(language, len(trigrams)),
            "gram": trigrams,
            "count": counts,
        }


def _bundle_by_language(
    space: LetterVectorSpace, piece: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    for language, group in _group_by_language(piece):
        yield {
            "lang": pa.repeat(language, space.dimensions),
            "dimension": np.arange(space.dimensions),
            "value": space.bundle(
                column_to_numpy(group, "gram"), column_to_numpy(group, "count")
            ).astype(np.int64),
        }
