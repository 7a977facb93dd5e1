"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

Very common terms are uninformative, and very rare ones tend to be typos, dates and serial numbers.
The *lexicon* holds the terms in the IDF range between them, and a text's first signature is the
hash of its sorted distinct lexicon terms. Changing a single term changes that hash, so each
additional signature uses a random subset of the lexicon. The subsets are progressively sparser:
the more similar two texts are, the denser the subsets on which their signatures still match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    concat,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillwise.functions.arrays import RaggedArray, splitmix64
from tillwise.llm.batches import make_arrow_udf, broadcast_model
from tillwise.llm.frames import store

# Caps the broadcast at 128 MB: each term takes 8 bytes for its hash and 8 for its subset bitmask.
MAX_LEXICON_TERMS = 8_000_000

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SEPARATOR = "-"
_MAX_SUBSETS = 64


def term_hashes(text: Column | str) -> Column:
    """Return the sorted distinct hashes of a text's terms (lower-cased alphanumeric runs)."""
    terms = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return sort_array(array_distinct(transform(terms, lambda term: xxhash64(term))))


class Lexicon:
    """The terms whose IDF, ``ln(documents / document frequency)``, is in ``[min_idf, max_idf]``.

    Frequencies are computed over all rows, including duplicate, null and empty texts. A lexicon
    term occurs in at least a fraction ``exp(-max_idf)`` of the texts, so regardless of corpus size
    the lexicon holds at most ``exp(max_idf)`` times the mean number of distinct terms per text. Its
    size is checked before it is broadcast. The sampling rates of the ``subsets`` decrease
    geometrically to ``min_sample_rate``. Empty input produces an empty lexicon.
    """

    def __init__(
        self,
        documents: DataFrame,
        min_idf: float = 2.5,
        max_idf: float = 8.0,
        subsets: int = 24,
        min_sample_rate: float = 1 / 256,
        seed: int = 0,
    ) -> None:
        if not (
            0 <= subsets <= _MAX_SUBSETS
            and 0 < min_sample_rate < 1
            and min_idf <= max_idf
        ):
            raise ValueError(
                f"Give a band, at most {_MAX_SUBSETS} subsets and a share below 1"
            )
        postings_df = documents.select(explode(term_hashes("text")).alias("term"))
        idf = log(documents.count() / col("count"))
        lexicon_df = (
            postings_df.groupBy("term").count().where(idf.between(min_idf, max_idf))
        )
        lexicon_df = store(lexicon_df.select("term"))
        if (num_terms := lexicon_df.count()) > MAX_LEXICON_TERMS:
            raise ValueError(
                f"The band holds {num_terms} terms, too many to broadcast; lower max_idf"
            )
        terms = np.sort(lexicon_df.toArrow()["term"].to_numpy())
        masks = np.zeros(len(terms), np.uint64)
        salts = np.random.default_rng(seed).integers(
            2**64, size=subsets, dtype=np.uint64
        )
        for subset, salt in enumerate(salts):
            uniform_draws = splitmix64(terms.view(np.uint64) + salt) / 2.0**64
            masks[
                uniform_draws < min_sample_rate ** ((subset + 1) / subsets)
            ] |= np.uint64(1 << subset)
        self.terms = terms
        self.masks = masks
        self.subsets = subsets
        self._shared = broadcast_model(documents.sparkSession, (terms, masks, subsets))

    def fingerprint(self, text: Column | str) -> Column:
        """Return the hexadecimal signatures of the full text, joined by hyphens.

        A subset containing none of the text's terms produces an empty signature. If a text has no
        lexicon terms, its first signature hashes all its terms so that such texts do not all
        collide. Null and empty texts are treated as having no terms. Identical texts have identical
        fingerprints.
        """
        broadcast_lexicon = self._shared
        signature_udf = make_arrow_udf(
            lambda hashes: _compute_signatures(hashes, *broadcast_lexicon.value),
            "string",
        )
        return signature_udf(term_hashes(text))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring positions that are empty in both."""
    comparisons = zip_with(
        split(left, _SEPARATOR),
        split(right, _SEPARATOR),
        lambda left_sig, right_sig: when(
            concat(left_sig, right_sig) != "", left_sig == right_sig
        ),
    )
    matches = F.filter(comparisons, lambda is_match: is_match)
    return array_size(matches) / array_size(array_compact(comparisons))


def _compute_signatures(
    hashes: pa.Array, lexicon: np.ndarray, masks: np.ndarray, subsets: int
) -> pa.Array:
    terms = RaggedArray.of_lists(hashes)
    indices = np.searchsorted(lexicon, terms.values)
    in_lexicon = indices < len(lexicon)
    in_lexicon[in_lexicon] = lexicon[indices[in_lexicon]] == terms.values[in_lexicon]
    lexicon_terms = terms.where(in_lexicon)
    subset_masks = masks[indices[in_lexicon]]

    def to_bytes(rows: RaggedArray) -> np.ndarray:
        return rows.to_binary().to_numpy(zero_copy_only=False)

    digest = xxhash.xxh3_64_hexdigest
    signatures = [
        [
            digest(filtered or unfiltered)
            for filtered, unfiltered in zip(to_bytes(lexicon_terms), to_bytes(terms))
        ]
    ]
    for subset in range(subsets):
        subset_terms = to_bytes(lexicon_terms.where(subset_masks >> subset & 1 == 1))
        signatures.append(
            [digest(term_bytes) if term_bytes else "" for term_bytes in subset_terms]
        )
    return pa.array(map(_SEPARATOR.join, zip(*signatures)), pa.string())
