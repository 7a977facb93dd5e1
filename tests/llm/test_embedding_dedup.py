"""Tests that LSH embedding deduplication matches a brute-force all-pairs comparison."""

import math

import numpy as np

from tests.llm.brute_force import min_reachable_nodes
from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows
from tillwise.llm.embedding_dedup import PStableLSH, near_duplicate_vectors
from tillwise.runtime import create_small_df


def run_dedup(spark, rows, within="label", **options):
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>, label int")
    partitioned_df = with_conflicting_columns(df.repartition(3))
    return collect_sorted_rows(
        near_duplicate_vectors(partitioned_df, 0.93, within, **options)
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly this cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_matches_brute_force_with_skewed_cluster(spark, uncoalesced):
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.standard_normal((150, 32)))
    cluster = rotate_to_cosine(np.tile(base[0], (150, 1)), 0.965, rng)
    chain = rotate_to_cosine(base[1:40], 0.95, rng)
    duplicates = np.vstack([cluster[:20], 3 * base[:9]])
    vectors = np.vstack(
        [base, cluster, chain, rotate_to_cosine(chain, 0.95, rng), duplicates]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = min_reachable_nodes(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, min_id, n == min_id)
        for n, min_id in components.items()
    ]
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    assert run_dedup(spark, rows, recall=1 - 1e-7, unsplit_rows=8) == expected


def test_high_recall_at_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((1500, 64)))
    above = rotate_to_cosine(base[:1000], 0.9301, rng)
    below = rotate_to_cosine(base[1000:], 0.9299, rng)
    rows = (
        (n, vector, 0)
        for n, vector in enumerate(np.vstack([base, above, below]).tolist())
    )
    match_counts = [count for _, count, _, _ in run_dedup(spark, rows)]
    assert (
        sum(match_counts[:1000]) >= 980
        and max(match_counts) == 1
        and not any(match_counts[1000:1500])
    )


def test_lsh_projections_and_tables_grow_with_input_size():
    small, large = (PStableLSH.sized(0.93, 0.995, count, 0) for count in (10**3, 10**6))
    assert small.projections < large.projections and small.tables < large.tables


def test_edge_case_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 1)]
    rows += [(23, [1.0, 1.0], 0), (24, [1.0, 1.0, 0.0], 0), (25, [-1.0, -1.0], 0)]
    rows.insert(0, (None, [1.0, 1.0], 0))
    assert run_dedup(spark, rows) == [(n, 0, n, True) for n, _, _ in rows]


def test_matches_duplicate_rows_and_extreme_magnitudes(spark):
    rows = [
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1e-300], 2),
        *[(3, [1.0, 1.0], None)] * 2,
    ]
    assert run_dedup(spark, rows, within=None) == [
        (n, 3, 1, n == 1) for n, _, _ in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_dedup(spark, []) == []
