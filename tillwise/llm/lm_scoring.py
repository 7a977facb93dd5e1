"""Score documents with language models trained on the corpus itself.

The primary score comes from :mod:`tillwise.llm.context_mixing`. A word unigram model with add-one
smoothing provides a baseline. Both models split a text into words on ASCII whitespace, lowercase
A-Z, and append one end token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.arrays import RaggedArray
from tillwise.llm.batches import (
    MAX_CHUNK_BYTES,
    ColumnBatch,
    map_chunks,
    column_to_numpy,
    broadcast_model,
)
from tillwise.llm.context_counts import (
    REQUEST_SCHEMA,
    ContextCounts,
    lookup_from_responses,
    build_lookup_requests,
)
from tillwise.llm.context_mixing import (
    ContextHasher,
    ForecastLookup,
    MixingModel,
    uniform_weights,
    batch_texts,
)
from tillwise.llm.frames import shuffle_hash_join, doc_id, store
from tillwise.runtime import materialize, union_all

# The end token is encoded as a line feed, which cannot occur inside a word.
_SPACE, _END = b" \n"

_WORD_PIECE_BYTES = 20 * MAX_CHUNK_BYTES
_MODEL_PIECE_BYTES = 4 * MAX_CHUNK_BYTES

# Target bundle size and number of sequential waves for joining texts to their rare contexts.
_BUNDLE_BYTES, _WAVES = 16 * MAX_CHUNK_BYTES, 3

# A row is hot if its duplicates exceed this fraction of a bundle. At most _HOT_ROWS are collected.
_HOT_SHARE, _HOT_ROWS = 0.25, 10_000

_SCORE_SCHEMA = (
    "doc_id long, copies long, n_tokens long, n_known long, log_counts double, bits double, "
    "n_bytes long, rare array<binary>"
)

# Maps the broadcast models, a chunk of texts and any fetched forecasts to output batches.
TextProcessor = Callable[
    [Broadcast, pa.RecordBatch, ForecastLookup | None], Iterable[ColumnBatch]
]


@dataclass(frozen=True)
class ModelLimits:
    """Limits on memory use and broadcast size. All text is counted regardless of these limits.

    Counts for at most ``frequent_words`` words are broadcast; the remaining rare words are joined,
    so the join has no hot keys. Similarly, each predictor broadcasts a cache of at most
    ``2 ** row_bits`` 128-byte rows and joins the rest; ``row_bits`` can be up to 24 and does not
    affect scores. The mixer's initial weights are fitted on all texts, with each task loading about
    ``mixer_sample_bytes`` at a time.
    """

    frequent_words: int = 400_000
    row_bits: int = 18
    mixer_sample_bytes: int = 1024 * 1024


class CorpusModel:
    """Unigram and context-mixing models trained on the full ``text`` of every ``training`` row.

    Duplicate rows are counted each time, and a null or empty text contributes only its end token.
    If there are no rows, every token is unknown and the baseline score is 0.
    """

    def __init__(
        self, training: DataFrame, limits: ModelLimits = ModelLimits()
    ) -> None:
        texts = training.select("text")
        counts = map_chunks(
            texts, _count_words, "word binary, count long", _WORD_PIECE_BYTES
        )
        self._vocabulary = store(
            counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        word_bytes = col("count") * length("word")
        totals = self._vocabulary.agg(
            F.sum("count"), count("*"), F.sum(word_bytes)
        ).first()
        self.tokens, self.distinct_tokens, total_bytes = (
            total or 0 for total in totals
        )
        frequent_words = _top_frequent_words(self._vocabulary, limits.frequent_words)

        hasher = ContextHasher.fit(_count_bytes(frequent_words), limits.row_bits)
        self._contexts = ContextCounts(
            texts, self._vocabulary, spell, hasher, total_bytes
        )
        weights = self._fit_weights(texts, hasher, limits.mixer_sample_bytes)
        self.mixer = MixingModel(hasher, weights, *self._contexts.frequent())
        self._shared = broadcast_model(
            training.sparkSession, (self.mixer, frequent_words)
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row of scores per input row, even if its ``doc_id`` is null or duplicated.

        ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.
        ``base_score`` and ``score`` are the text's log10 probabilities under the unigram and mixing
        models, and ``bits_per_byte`` is the mixing model's cost per byte of the space-joined
        tokens. Texts are never truncated, and null is treated as empty. Empty input yields no rows.
        """
        scored = self._score_rows(documents.select(doc_id(), "text"))
        rare_words = scored.select("row", explode("rare").alias("word"))
        matches = shuffle_hash_join(
            rare_words, self._vocabulary, ["word"], "inner"
        ).groupBy("row")
        rare_stats = matches.agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)
        log_counts = col("log_counts") + coalesce("rare_logs", lit(0))
        joined = shuffle_hash_join(scored.drop("rare"), rare_stats, ["row"], "left")
        return _explode_copies(joined).select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (-col("bits") * math.log10(2)).alias("score"),
            (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        )

    def _fit_weights(
        self, texts: DataFrame, hasher: ContextHasher, held_bytes: int
    ) -> np.ndarray:
        """Fit the mixer's initial weights as the mean of per-bundle fits, weighted by gate usage.

        Each symbol is predicted from leave-one-out counts. Otherwise the mixer would overfit to
        rare contexts that have simply memorized the symbol.
        """
        weights = uniform_weights()
        model = MixingModel(
            hasher, weights, *self._contexts.frequent(left_out=1), left_out=1
        )
        shared = broadcast_model(texts.sparkSession, (model, None))
        fit = partial(_fit_texts, held_bytes)
        schema = "place long, weight double, uses double"
        fits = self._read_bundles(texts, fit, schema, model, shared).where(
            col("uses") > 0
        )
        weighted_mean = F.sum(col("weight") * col("uses")) / F.sum("uses")
        for index, weight in fits.groupBy("place").agg(weighted_mean).collect():
            weights.flat[index] = weight
        shared.destroy()
        return weights

    def _score_rows(self, rows: DataFrame) -> DataFrame:
        """Materialize ``_SCORE_SCHEMA`` rows, avoiding a shuffle if all counts were broadcast."""
        if self.mixer.counts is None:
            return self._read_bundles(
                rows, _score_texts, _SCORE_SCHEMA, self.mixer, self._shared
            )
        with_copies = rows.withColumn("copies", lit(1))
        score = partial(_score_texts, self._shared)
        return _materialize_waves(
            [map_chunks(with_copies, score, _SCORE_SCHEMA, _WORD_PIECE_BYTES)]
        )

    def _read_bundles(
        self,
        rows: DataFrame,
        processor: TextProcessor,
        schema: str,
        model: MixingModel,
        shared: Broadcast,
    ) -> DataFrame:
        """Apply ``processor`` to all rows in size-bounded *bundles* and materialize the result.

        Duplicate rows are merged into one with a ``copies`` count and assigned to a bundle by hash,
        so bundles do not depend on the input partitioning. Fetching uncached forecasts writes
        shuffle files several times the size of the texts, so bundles are processed in sequential
        *waves*, each of which releases its files before the next starts.
        """
        bundled, num_bundles = _assign_bundles(rows)
        needs_lookup = model.counts is None
        shards = self._contexts.shards
        num_waves = min(num_bundles, _WAVES) if needs_lookup else 1
        request_schema, output_schema = (
            to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (REQUEST_SCHEMA, schema)
        )

        def build_requests(key: tuple[pa.Scalar, ...], bundle: pa.Table) -> pa.Table:
            events = shared.value[0].uncached(spell(bundle["text"].combine_chunks()))
            return pa.table(
                build_lookup_requests(key[0].as_py(), events, shards),
                schema=request_schema,
            )

        def process_bundle(bundle: pa.Table, responses: pa.Table | None) -> pa.Table:
            fetched = (
                None
                if responses is None
                else lookup_from_responses(responses.to_pylist())
            )
            results = processor(shared, pa.concat_batches(bundle.to_batches()), fetched)
            return pa.concat_tables(
                pa.table(columns, schema=output_schema) for columns in results
            )

        def process_wave(wave_index: int) -> DataFrame:
            bundles = _repartition_and_merge_duplicates(
                bundled.where(col("bundle") % num_waves == wave_index)
            ).groupBy("bundle")
            if not needs_lookup:
                return bundles.applyInArrow(
                    lambda bundle: process_bundle(bundle, None), schema
                )
            responses = self._contexts.answers(
                bundles.applyInArrow(build_requests, REQUEST_SCHEMA), model.left_out
            )
            return bundles.cogroup(responses.groupBy("bundle")).applyInArrow(
                process_bundle, schema
            )

        return _materialize_waves(map(process_wave, range(num_waves)))


def spell(texts: pa.Array) -> RaggedArray:
    """Normalize texts to model input bytes: each word followed by one space, then the end token."""
    # The second padding space after each text is a placeholder for its end token.
    padding, separator = (pa.scalar(value, pa.large_binary()) for value in (b"  ", b""))
    padded = pc.binary_join_element_wise(
        texts.cast(padding.type).fill_null(b""), padding, separator
    )
    data = RaggedArray.of_bytes(padded)
    normalized = np.empty_like(data.values)
    offsets = [data.offsets[:1]]
    for batch in batch_texts(data, MAX_CHUNK_BYTES):
        folded = _fold(batch.values)
        folded[batch.offsets[1:] - 1] = _END
        keep_mask = folded != _SPACE
        keep_mask[1:] |= keep_mask[:-1] & (folded[:-1] != _END)
        compacted = folded[keep_mask]
        start = offsets[-1][-1]
        normalized[start : start + len(compacted)] = compacted
        offsets.append(np.flatnonzero(compacted == _END) + start + 1)
    return RaggedArray(normalized[: offsets[-1][-1]], np.concatenate(offsets))


def _fold(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z and replace each byte from tab through carriage return with a space."""
    is_upper = data - ord("A") < 26
    is_whitespace = data - ord("\t") < 5
    return (
        data
        + is_upper.view(np.uint8) * 32
        + is_whitespace.view(np.uint8) * (_SPACE - data)
    )


def _tokenize(normalized: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the tokens (words keep their trailing space) and each text's token offset."""
    boundaries = np.flatnonzero(
        np.append(True, (normalized.values == _SPACE) | (normalized.values == _END))
    )
    return RaggedArray(normalized.values, boundaries).to_binary(), np.searchsorted(
        boundaries, normalized.offsets
    )


def _top_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` most frequent words, dropping any tied group that would exceed it."""
    histogram = vocabulary.groupBy("count").agg(count("*").alias("words"))
    cumulative = histogram.withColumn(
        "words", F.sum("words").over(Window.orderBy(desc("count")))
    )
    min_count = cumulative.where(col("words") <= limit).agg(F.min("count")).first()[0]
    return vocabulary.where(col("count") >= min_count).toArrow().combine_chunks()


def _count_words(piece: pa.RecordBatch) -> Iterator[ColumnBatch]:
    word_counts = _tokenize(spell(piece["text"]))[0].value_counts()
    yield {"word": word_counts.field("values"), "count": word_counts.field("counts")}


def _count_bytes(words: pa.Table) -> np.ndarray:
    """Return the frequency of each byte value, weighted by word count."""
    word_bytes = RaggedArray.of_bytes(words["word"].combine_chunks())
    counts = words["count"].to_numpy()
    return np.bincount(word_bytes.values, np.repeat(counts, word_bytes.lengths), 256)


def _assign_bundles(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with ``bundle`` and ``copies`` columns, and the number of bundles.

    Only hot rows are deduplicated here, because they would skew their bundle's task. Deduplicating
    the rest before repartitioning by bundle would shuffle every text twice.
    """
    row_hash = xxhash64(*rows.columns)
    row_bytes = coalesce(octet_length("text"), lit(0)) + 16
    copies = count("*").alias("copies")
    by_hash = rows.groupBy(row_hash.alias("hash"))
    sizes = materialize(by_hash.agg(F.sum(row_bytes).alias("size"), copies))
    num_bundles = (sizes.agg(F.sum("size")).first()[0] or 0) // _BUNDLE_BYTES + 1
    hot_keys = sizes.where(
        (col("copies") > 1) & (col("size") > _HOT_SHARE * _BUNDLE_BYTES)
    )
    with_copies = rows.withColumn("copies", lit(1))
    if hot_hashes := [
        row["hash"] for row in hot_keys.orderBy(desc("size")).take(_HOT_ROWS)
    ]:
        is_hot = row_hash.isin(hot_hashes)
        merged = store(rows.where(is_hot).groupBy(rows.columns).agg(copies))
        with_copies = with_copies.where(~is_hot).unionByName(merged)
    return with_copies.withColumn("bundle", pmod(row_hash, num_bundles)), num_bundles


def _repartition_and_merge_duplicates(bundled: DataFrame) -> DataFrame:
    """Repartition by bundle and merge duplicate rows, summing their ``copies``."""
    columns = bundled.drop("bundle", "copies").columns
    grouped = bundled.repartition("bundle").groupBy("bundle", *columns)
    # A struct forces sort aggregation: bundles need the sort anyway, and no hash table holds texts.
    merged = grouped.agg(
        first(struct(*columns)).alias("row"), F.sum("copies").alias("copies")
    )
    return merged.select("row.*", "bundle", "copies")


def _materialize_waves(waves: Iterable[DataFrame]) -> DataFrame:
    """Materialize the waves sequentially and union them, adding a globally unique ``row`` id."""
    return union_all(
        store(
            rows.withColumn("row", monotonically_increasing_id() * _WAVES + wave_index)
        )
        for wave_index, rows in enumerate(waves)
    )


def _explode_copies(rows: DataFrame, batch_size: int = 10_000) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two stages to avoid one large array."""
    remaining = explode(sequence("copies", lit(1), lit(-batch_size)))
    copy_index = explode(sequence(lit(1), least("left", lit(batch_size))))
    return (
        rows.withColumn("left", remaining)
        .withColumn("copy", copy_index)
        .drop("left", "copy")
    )


def _fit_texts(
    held_bytes: int,
    shared: Broadcast,
    piece: pa.RecordBatch,
    fetched: ForecastLookup | None,
) -> Iterator[ColumnBatch]:
    """Fit the mixer on a chunk and yield each weight with the number of symbols that used it."""
    (mixer, _), piece = shared.value, piece.sort_by("text")
    normalized = spell(piece["text"])
    copies = column_to_numpy(piece, "copies")
    weights, usage_counts = mixer.fit_weights(normalized, copies, held_bytes, fetched)
    yield {
        "place": np.arange(weights.size),
        "weight": weights.ravel(),
        "uses": np.tile(usage_counts, len(weights)),
    }


def _score_texts(
    shared: Broadcast, piece: pa.RecordBatch, fetched: ForecastLookup | None = None
) -> Iterator[ColumnBatch]:
    """Yield each text's cost in bits, its frequent-word totals, and its remaining rare words."""
    mixer, frequent_words = shared.value
    # Batch texts of similar length together, so few steps are spent on a single long text.
    piece = piece.take(pc.sort_indices(pc.binary_length(piece["text"])))
    normalized = spell(piece["text"])
    words, offsets = _tokenize(normalized)
    counts = (
        frequent_words["count"]
        .take(pc.index_in(words, frequent_words["word"]))
        .fill_null(0)
        .to_numpy()
    )
    token_indices = RaggedArray(np.arange(len(words)), offsets)
    rare_indices = token_indices.where(counts == 0)
    batches = batch_texts(normalized, _MODEL_PIECE_BYTES)
    bits = np.concatenate([mixer.bits(batch, fetched) for batch in batches])
    yield {
        "doc_id": piece["doc_id"],
        "copies": piece["copies"],
        "n_tokens": token_indices.lengths,
        "n_known": token_indices.lengths - rare_indices.lengths,
        "log_counts": RaggedArray(np.log10(counts + 1.0), offsets).sums(),
        "bits": bits,
        "n_bytes": normalized.lengths,
        "rare": pa.ListArray.from_arrays(
            rare_indices.offsets, words.take(rare_indices.values)
        ),
    }
