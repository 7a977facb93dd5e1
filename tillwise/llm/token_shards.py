"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

The token ids of all documents form one stream, ordered by ascending ``doc_id`` and split into
shards at document boundaries. Each shard is a single-row, Zstandard-compressed Parquet file under
``<path>/shards``, holding its documents' ids and lengths, the bit-planes and their rank directory.
That file is enough to look up a token by position, count its occurrences and locate them.
``<path>/index`` stores each shard's start offset in the stream, and is written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright, xxhash64

from tillwise.functions.arrays import RaggedArray, lengths_to_offsets
from tillwise.llm.batches import (
    ColumnBatch,
    map_chunks,
    map_partition_chunks,
    broadcast_model,
)
from tillwise.llm.frames import doc_id, with_running_total
from tillwise.llm.library_encoder import LibraryEncoder
from tillwise.llm.wavelet import WaveletMatrix
from tillwise.llm.word_cache import PIECE_BYTES, WordCache
from tillwise.operators.joins import join_lookup_tables
from tillwise.runtime import freeing_shuffles
from tillwise.sources import files

SHARD_TOKENS = 4 * 1024 * 1024

_SHARD_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "planes binary, ranks binary"
)
_INDEX_SCHEMA = "shard long, n_tokens long, start long"

_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1,
    "compression": "zstd",
    "parquet.enable.dictionary": False,
}

# A shard's id is the monotonically_increasing_id() of its first row, which stores the writing
# task's partition id above this many low bits.
_ROW_BITS = 33


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    by_words: bool = False,
) -> TokenShards:
    """Tokenize full texts, append ``end_id`` to each, and write the shards under a new ``path``.

    A null or empty text is stored as just ``end_id``. Every row is stored, including duplicates.
    Null ids sort first, and rows that share an id are ordered by text hash. Documents are never
    split, so a shard's last document can take it over ``shard_tokens``. Empty input produces no
    shards. ``by_words`` is many times faster, for the tokenizers that :class:`WordCache` supports.
    """
    if end_id < 0 or shard_tokens < 1:
        raise ValueError(
            "The end id cannot be negative, and a shard needs at least one token"
        )
    spark = documents.sparkSession
    encoder = LibraryEncoder(files.read_text(spark, tokenizer_file))
    broadcast_encoder = broadcast_model(
        spark, WordCache(encoder.encode_words, encoder.fold) if by_words else encoder
    )
    ordered = documents.select(doc_id(), "text").orderBy("doc_id", xxhash64("text"))
    numbered = ordered.withColumn("row", monotonically_increasing_id())
    build_shards = partial(_build_shards, broadcast_encoder, end_id, shard_tokens)
    writer = map_partition_chunks(
        numbered, build_shards, _SHARD_SCHEMA, PIECE_BYTES
    ).write.options(**_SHARD_WRITE_OPTIONS)
    with freeing_shuffles(spark):
        writer.parquet(f"{path}/shards")
    shard_sizes = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "n_tokens")
    )
    partition_id = shiftright("shard", _ROW_BITS)
    with_running_total(
        shard_sizes, "n_tokens", "start", [], "shard", partition_id
    ).write.parquet(f"{path}/index")
    return TokenShards(spark, path)


class TokenShards:
    """Query interface for the shards under ``path``. Positions are offsets in the whole stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        self._index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position and token ``ids``."""
        return self._map(
            lambda shard: [shard.documents(RaggedArray.to_lists)],
            "doc_id long, start long, ids array<int>",
        )

    def packed_documents(self) -> DataFrame:
        """Like :meth:`documents`, with the ids packed as little-endian int32 for training."""
        return self._map(
            lambda shard: [shard.documents(RaggedArray.to_binary)],
            "doc_id long, start long, ids binary",
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for a range, reading only the overlapping shards."""
        shard_end = col("start") + col("n_tokens")
        overlapping = self._index.where((col("start") < stop) & (shard_end > start))
        first_shard, last_shard = overlapping.agg(
            F.min("shard"), F.max("shard")
        ).first()

        def read_tokens(shard: _Shard) -> Iterator[ColumnBatch]:
            bounds = np.array([start, stop]) - shard.start
            positions = np.arange(*bounds.clip(0, shard.matrix.length))
            yield {
                "position": positions + shard.start,
                "token_id": shard.matrix.access(positions),
            }

        selected_shards = self._shards.where(
            col("shard").between(first_shard, last_shard)
        )
        return self._map(read_tokens, "position long, token_id int", selected_shards)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return each given ``token_id`` and its ``count``, using two ranks per level and shard."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[ColumnBatch]:
            yield {
                "token_id": distinct_ids,
                "count": [shard.matrix.count(token) for token in distinct_ids],
            }

        shard_counts = self._map(count_tokens, "token_id int, count long")
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard) -> Iterator[ColumnBatch]:
            positions = shard.matrix.positions(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, side="right") - 1
            yield {
                "position": positions + shard.start,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
            }

        return self._map(find_occurrences, "position long, doc_id long, offset long")

    def _map(
        self,
        query: Callable[[_Shard], Iterable[ColumnBatch]],
        schema: str,
        shards: DataFrame | None = None,
    ) -> DataFrame:
        def query_shards(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
            for row in batch.to_struct_array():
                yield from query(_Shard.of(row))

        lookups = {"shard": self._index.select("shard", "start")}
        shards_with_starts = join_lookup_tables(
            self._shards if shards is None else shards, lookups, "inner"
        )
        return map_chunks(shards_with_starts, query_shards, schema)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> _Shard:
        offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
        matrix_fields = (row[name].as_py() for name in ("n_tokens", "planes", "ranks"))
        matrix = WaveletMatrix.from_bytes(*matrix_fields)
        return cls(row["start"].as_py(), row["doc_ids"].values, offsets, matrix)

    def documents(self, convert: Callable[[RaggedArray], pa.Array]) -> ColumnBatch:
        ids = RaggedArray(self.matrix.tokens().astype("<i4"), self.offsets)
        return {
            "doc_id": self.doc_ids,
            "start": ids.starts + self.start,
            "ids": convert(ids),
        }


def _build_shards(
    encoder: Broadcast, end_id: int, shard_tokens: int, pieces: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    pending, next_boundary = [], shard_tokens
    for batch in pieces:
        ids = encoder.value.encode(batch["text"])
        terminated_ids = RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )
        rows = batch.drop_columns("text").append_column(
            "ids", terminated_ids.to_lists()
        )
        start_row = 0
        while next_boundary <= terminated_ids.offsets[-1]:
            end_row = int(np.searchsorted(terminated_ids.offsets, next_boundary))
            yield _build_shard_row(
                pa.concat_batches([*pending, rows[start_row:end_row]])
            )
            pending = []
            next_boundary = terminated_ids.offsets[end_row] + shard_tokens
            start_row = end_row
        pending.append(rows[start_row:])
        next_boundary -= terminated_ids.offsets[-1]
    if next_boundary < shard_tokens:
        yield _build_shard_row(pa.concat_batches(pending))


def _build_shard_row(rows: pa.RecordBatch) -> ColumnBatch:
    ids = RaggedArray.of_lists(rows["ids"])
    matrix = WaveletMatrix.build(ids.values)
    return {
        "shard": rows["row"][:1],
        "n_tokens": [matrix.length],
        "doc_ids": [rows["doc_id"].to_pylist()],
        "doc_lengths": [ids.lengths],
        "planes": [matrix.planes.tobytes()],
        "ranks": [matrix.ranks.tobytes()],
    }
