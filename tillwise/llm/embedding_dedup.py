"""Near-duplicate vector detection with Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean distance threshold. Each hash
table projects the vectors onto a few Gaussian directions and quantises the projections into bins.
Vectors that match on every bin of at least one table become candidate pairs, which are then
verified with exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    xxhash64,
)

from tillwise.functions.arrays import RaggedArray, splitmix64
from tillwise.llm.batches import ColumnBatch, map_chunks, column_to_numpy
from tillwise.llm.buckets import (
    ENTRY_SCHEMA,
    map_tiles,
    filter_candidate_buckets,
    iter_tile_pairs,
)
from tillwise.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from tillwise.llm.frames import (
    shuffle_hash_join,
    join_salted,
    salt_column,
    collect_salts,
    store,
)

# Vectors are expensive to replicate, so only buckets above this size are split across tasks.
MAX_UNSPLIT_ROWS = 256

# Quantisation bin width, as a multiple of the distance at the similarity threshold.
_CELL_WIDTH = 4.0

# Expected number of unrelated vectors that collide with a given vector in each hash table.
_FALSE_POSITIVES_PER_TABLE = 0.25

_PAIRS_PER_BATCH = 1 << 18
_COMPONENTS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class PStableLSH:
    """``tables`` hash functions, each made of ``projections`` quantised random projections."""

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def sized(
        cls, min_cosine: float, recall: float, num_vectors: int, seed: int
    ) -> PStableLSH:
        """Choose LSH parameters that find a pair at the threshold with probability ``recall``.

        A larger ``num_vectors`` needs more projections to limit false positives, and therefore
        more tables to maintain recall.
        """
        distance = max(math.sqrt(2 - 2 * min_cosine), 1e-3)
        width = _CELL_WIDTH * distance
        p_near = _collision_probability(width / distance)
        p_unrelated = _collision_probability(width / math.sqrt(2))
        projections = math.ceil(
            math.log(_FALSE_POSITIVES_PER_TABLE / max(num_vectors, 1), p_unrelated)
        )
        tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections)))
        return cls(width, projections, tables, seed)

    def buckets(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return bucket keys with shape (tables, vectors). Different scopes get different buckets."""
        rng = np.random.default_rng([self.seed, vectors.shape[1]])
        total_projections = self.tables * self.projections
        directions = _quantize(
            rng.standard_normal((vectors.shape[1], total_projections))
        )
        unit_vectors = _quantize(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        bins = np.floor(
            unit_vectors @ directions / self.width + rng.random(total_projections)
        ).astype(np.int64)
        multipliers = rng.integers(2**64, size=total_projections, dtype=np.uint64)
        hash_terms = (2 * bins + 1).view(np.uint64) * multipliers
        keys = hash_terms.reshape(-1, self.tables, self.projections).sum(axis=2)
        return splitmix64(np.ascontiguousarray(keys.T) + scopes.view(np.uint64)).view(
            np.int64
        )


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    within: str | None = None,
    recall: float = 0.995,
    seed: int = 0,
    unsplit_rows: int = MAX_UNSPLIT_ROWS,
) -> DataFrame:
    """Cluster near duplicates; return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least
    ``min_cosine`` and, when ``within`` is given, that column is equal and non-null. A pair at the
    threshold is found with probability ``recall``, more similar pairs with higher probability, and
    exact duplicates always. ``n_links`` counts the other directly linked rows. ``kept`` marks the
    smallest id in each connected component.

    Vectors that are null, empty or all zero, contain a null or non-finite value, or have no id are
    never linked, nor are vectors of different dimensions. Repeated rows count as exact duplicates.
    Empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1)")
    input_df = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").alias("vector"),
        (col(within) if within else lit(0)).alias("label"),
    )
    valid_df = input_df.where(_is_linkable()).select("*", salt_column("vec_id"))
    distinct_df = store(
        valid_df.groupBy("label", "vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("copies"), collect_salts())
        .withColumn("scope", xxhash64("label", array_size("vector")))
    )
    max_scope_size = (
        distinct_df.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    hashes = PStableLSH.sized(min_cosine, recall, max_scope_size, seed)

    # Drop singleton buckets before joining the vectors, to reduce shuffle volume.
    vectors_df = distinct_df.select("id", "scope", "vector", "copies")
    entries_df = map_chunks(
        vectors_df, partial(_build_bucket_entries, hashes), f"{ENTRY_SCHEMA}, table int"
    )
    candidates_df = shuffle_hash_join(
        filter_candidate_buckets(entries_df, unsplit_rows), vectors_df, ["id"], "inner"
    )
    verify = partial(_verify_candidates, hashes, min_cosine)
    matches_df = store(
        map_tiles(candidates_df, verify, f"{EDGE_SCHEMA}, id long, partners long")
    )

    components_df = connected_components(matches_df.where(col("node").isNotNull()))
    partial_counts_df = matches_df.where(col("id").isNotNull())
    degrees_df = partial_counts_df.groupBy("id").agg(
        F.sum("partners").alias("partners")
    )
    groups_df = shuffle_hash_join(
        shuffle_hash_join(distinct_df, degrees_df, ["id"], "left"),
        components_df,
        ["id"],
        "left",
    )
    clustered_df = join_salted(valid_df, groups_df, ["label", "vector"]).select(
        "vec_id",
        (coalesce("partners", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    invalid_df = input_df.where(~_is_linkable()).select("vec_id", lit(0), "vec_id")
    return clustered_df.union(invalid_df).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def _is_linkable() -> Column:
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid_vector = is_finite & exists("vector", lambda value: value != 0)
    has_keys = col("vec_id").isNotNull() & col("label").isNotNull()
    return has_keys & coalesce(is_valid_vector, lit(False))


def _collision_probability(relative_width: float) -> float:
    """Return the probability that two points share a bin, given bin width divided by distance."""
    correction = (
        math.sqrt(2 / math.pi) / relative_width * math.expm1(-(relative_width**2) / 2)
    )
    return math.erf(relative_width / math.sqrt(2)) + correction


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round to 20 fractional bits so that dot products are exact and reproducible across machines."""
    return np.rint(values * 2**20) / 2**20


def _group_by_dimension(
    piece: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows and vectors of each dimension.

    Vectors are rescaled by a power of two, which is exact, to avoid overflow and underflow.
    """
    dimensions = RaggedArray.of_lists(piece["vector"]).lengths
    for dimension in np.unique(dimensions):
        group = piece.filter(dimensions == dimension)
        vectors = (
            RaggedArray.of_lists(group["vector"])
            .values.astype(np.float64)
            .reshape(-1, dimension)
        )
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        yield group, np.ldexp(vectors, -exponents)


def _build_bucket_entries(
    hashes: PStableLSH, piece: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    for group, vectors in _group_by_dimension(piece):
        buckets = hashes.buckets(vectors, column_to_numpy(group, "scope")).ravel()
        all_true = np.ones(len(buckets), bool)
        yield {
            "bucket": buckets,
            "id": np.tile(column_to_numpy(group, "id"), hashes.tables),
            "asks": all_true,
            "listed": all_true,
            "table": np.repeat(np.arange(hashes.tables, dtype=np.int32), len(group)),
        }


def _verify_candidates(
    hashes: PStableLSH, min_cosine: float, piece: pa.RecordBatch
) -> Iterator[ColumnBatch]:
    """Verify the pairs in a batch of tiles; yield spanning edges and per-vector neighbour counts."""
    for group, vectors in _group_by_dimension(piece):
        ids, copies, tables = (
            column_to_numpy(group, name) for name in ("id", "copies", "table")
        )
        buckets = hashes.buckets(vectors, column_to_numpy(group, "scope"))
        degrees = np.zeros(len(group), np.int64)
        for left, right in iter_tile_pairs(group, _PAIRS_PER_BATCH):
            is_ordered = ids[left] < ids[right]
            left, right = _filter_first_collisions(
                left[is_ordered], right[is_ordered], tables, buckets
            )
            is_match = _cosine_similarities(vectors, left, right) >= min_cosine
            left, right = left[is_match], right[is_match]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            yield to_star_edges(ids[left], ids[right])
        yield {"id": ids[degrees > 0], "partners": degrees[degrees > 0]}


def _filter_first_collisions(
    left: np.ndarray, right: np.ndarray, tables: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier hash table, so each link is counted once."""
    for table_index, table_buckets in enumerate(buckets):
        is_first = (table_buckets[left] != table_buckets[right]) | (
            tables[left] <= table_index
        )
        left, right = left[is_first], right[is_first]
    return left, right


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    squared_norms = np.vecdot(vectors, vectors)
    num_batches = len(left) * vectors.shape[1] // _COMPONENTS_PER_BATCH + 1
    batches = zip(np.array_split(left, num_batches), np.array_split(right, num_batches))
    dot_products = np.concatenate(
        [
            np.vecdot(vectors[left_idx], vectors[right_idx])
            for left_idx, right_idx in batches
        ]
    )
    return dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
