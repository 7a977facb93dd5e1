"""Euclidean k-means, with Lloyd's iterations implemented as Spark aggregations over all points.

MLlib's ``KMeans`` runs one initialization for one ``k`` and does not accept initial centroids. Good
results need many restarts for each of eight ``k`` values, which would take it thousands of passes.
Here the restarts run on a small grid summary of all points, similar to how k-means|| selects its
initial centroids from a weighted summary (Bahmani et al., 2012). The best initialization for each
``k`` is then refined on the full dataset.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from tillwise.operators.points import (
    SCALED_FEATURES,
    Centroids,
    aggregate_to_grid,
    nearest_cluster,
    squared_distances,
    cross_join_models,
    with_nearest_centroid,
)

log = logging.getLogger(__name__)

SEED = 42
NUM_STARTS = 20
MAX_ITERATIONS = 300
MOVEMENT_TOLERANCE = 1e-4

# A clustering has converged once at most this share of points is closer to another cluster's mean.
MAX_MISPLACED_SHARE = 0.005

_MIN_SUMMARY_CELLS = 200
_SAME_POINT_VARIANCE = 1e-26

_CLUSTER_AGGREGATES = (
    f"array({', '.join(f'avg({feature})' for feature in SCALED_FEATURES)}) AS mean",
    "count(*) AS size",
    f"({' + '.join(f'var_pop({feature})' for feature in SCALED_FEATURES)}) * count(*) AS cost",
    "count_if(cluster_id != previous_id) AS switched",
)


@dataclass(frozen=True)
class Clustering:
    """Cluster statistics from assigning each point to the nearest of ``centroids``.

    ``cost`` is the sum of squared distances to the cluster ``means``. An empty cluster's mean is its
    centroid. ``switched`` counts the points reassigned relative to the previous centroids.
    """

    centroids: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float
    switched: int


def evaluate_clusterings(
    points_df: DataFrame,
    models: Sequence[np.ndarray],
    previous: Sequence[np.ndarray] = (),
) -> list[Clustering]:
    """Assign points to clusters and compute statistics for every set of centroids in one pass."""
    max_k = max(map(len, models))
    previous_id = nearest_cluster("previous", max_k) if previous else col("cluster_id")
    rows = (
        cross_join_models(points_df, centroids=models, previous=previous or models)
        .withColumn("cluster_id", nearest_cluster("centroids", max_k))
        .withColumn("previous_id", previous_id)
        .groupBy("model", "cluster_id")
        .agg(*map(expr, _CLUSTER_AGGREGATES))
        .collect()
    )

    def build_clustering(model_id: int, centroids: np.ndarray) -> Clustering:
        model_rows = sorted(row for row in rows if row.model == model_id)
        means = centroids.copy()
        sizes = np.zeros(len(centroids), np.int64)
        for row in model_rows:
            means[row.cluster_id], sizes[row.cluster_id] = row.mean, row.size
        cost = sum(row.cost for row in model_rows)
        n_reassigned = sum(row.switched for row in model_rows)
        return Clustering(centroids, means, sizes, cost, n_reassigned)

    return [
        build_clustering(model_id, centroids)
        for model_id, centroids in enumerate(models)
    ]


def refine_centroids(
    points_df: DataFrame,
    centroids: Centroids,
    tolerance: float = MOVEMENT_TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[Clustering, int]:
    """Iterate from the given centroids until their total squared shift is at most ``tolerance``.

    Returns the final clustering, whose ``means`` are the new centroids, and the iteration count.
    """
    current_centroids = np.array(centroids, dtype=float)
    iterations = 0
    while True:
        (result,) = evaluate_clusterings(points_df, [current_centroids])
        iterations += 1
        if (
            (result.means - current_centroids) ** 2
        ).sum() <= tolerance or iterations >= max_iterations:
            return result, iterations
        current_centroids = result.means


def fit_kmeans(
    points_df: DataFrame,
    cluster_counts: Iterable[int],
    seed: int = SEED,
    n_starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Cluster standardized points for each ``k``. Clusters are numbered by sorted centroid.

    With fewer than ``k`` distinct points, each is its own cluster. Empty input returns an empty dict.
    """
    cells, weights = _summarize_on_grid(points_df)
    if not len(cells):
        return {}
    initial_centroids = {
        k: _best_start(
            cells,
            weights,
            min(k, len(cells)),
            n_starts,
            np.random.default_rng([seed, k]),
        )
        for k in cluster_counts
    }
    fitted = dict(
        zip(
            initial_centroids,
            evaluate_clusterings(points_df, list(initial_centroids.values())),
        )
    )
    active_ks = list(fitted)
    for _ in range(max_iterations):
        clusterings = evaluate_clusterings(
            points_df,
            [fitted[k].means for k in active_ks],
            [fitted[k].centroids for k in active_ks],
        )
        unconverged = {
            k: _reseed_empty_clusters(points_df, clustering)
            for k, clustering in zip(active_ks, clusterings)
            if clustering.switched > MAX_MISPLACED_SHARE * weights.sum()
        }
        if not unconverged:
            return fitted
        fitted.update(unconverged)
        active_ks = list(unconverged)
    log.warning(
        "k-means had not settled after %d iterations for k in %s",
        max_iterations,
        active_ks,
    )
    return fitted


def _reseed_empty_clusters(points_df: DataFrame, clustering: Clustering) -> Clustering:
    """Move each empty cluster's centroid to the point farthest from its nearest centroid."""
    while not clustering.sizes.all():
        assigned_df = with_nearest_centroid(points_df, clustering.centroids)
        distance, *point = assigned_df.agg(
            F.max(struct("centroid_distance", *SCALED_FEATURES))
        ).first()[0]
        if not distance:
            break
        centroids = clustering.centroids.copy()
        centroids[clustering.sizes.argmin()] = point
        (clustering,) = evaluate_clusterings(points_df, [centroids])
    return clustering


def _summarize_on_grid(points_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return cell means and sizes, refining the grid until it has enough cells or separates all points.

    Cells are sorted by grid position, which unlike their means does not depend on partitioning.
    """
    for resolution in (8 * 4**step for step in range(24)):
        cells = sorted(
            aggregate_to_grid(
                points_df, [col(feature) for feature in SCALED_FEATURES], resolution
            ).collect()
        )
        all_separated = all(cell.variance <= _SAME_POINT_VARIANCE for cell in cells)
        if all_separated or len(cells) >= _MIN_SUMMARY_CELLS:
            break
    return np.array([cell.mean for cell in cells]), np.array(
        [cell.size for cell in cells], float
    )


def _best_start(
    cells: np.ndarray,
    weights: np.ndarray,
    k: int,
    n_starts: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the lowest-cost centroids from ``n_starts`` k-means++ runs on the weighted cells.

    Values are rounded before comparison so that floating-point noise does not break ties.
    """
    initializations = (
        _init_kmeans_plus_plus(cells, weights, k, rng) for _ in range(n_starts)
    )
    trials = (
        _run_weighted_lloyd(cells, weights, initial) for initial in initializations
    )
    _, centroids = min(trials, key=lambda trial: np.float32(trial[0]))
    return centroids[np.lexsort(centroids.round(9).T[::-1])]


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) with three candidates per step."""
    selected = [rng.choice(len(cells), p=weights / weights.sum())]
    min_distances = squared_distances(cells, cells[selected])[:, 0]
    while len(selected) < k:
        candidates = rng.choice(
            len(cells), 3, p=weights * min_distances / (weights @ min_distances)
        )
        candidate_distances = np.minimum(
            min_distances[:, None], squared_distances(cells, cells[candidates])
        )
        best = np.float32(weights @ candidate_distances).argmin()
        selected.append(candidates[best])
        min_distances = candidate_distances[:, best]
    return cells[selected]


def _run_weighted_lloyd(
    cells: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Move centroids to their cells' weighted means until the cost stops decreasing."""
    cost = np.inf
    while True:
        distances = squared_distances(centroids, cells)
        previous_cost = cost
        cost = distances.min(0) @ weights
        member_weights = (
            distances.argmin(0) == np.arange(len(centroids))[:, None]
        ) * weights
        cluster_weights = member_weights.sum(1, keepdims=True)
        if not cluster_weights.all():
            return np.inf, centroids
        if cost >= previous_cost:
            return cost, centroids
        centroids = member_weights @ cells / cluster_weights
