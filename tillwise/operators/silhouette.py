"""Approximate silhouette scores (Rousseeuw, 1987) using Euclidean distance, in linear time.

The exact score requires all pairwise distances. MLlib's evaluator avoids that only by using squared
distances, which can favour a different ``k``. This module instead bins each cluster's points into a
bounded grid around its mean, without sampling, and computes distances between the weighted cells.
Cell size scales with the cluster's mean radius, so cells are small relative to the distances they
approximate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    sqrt,
)

from tillwise.operators.kmeans import Clustering
from tillwise.operators.points import (
    aggregate_to_grid,
    nearest_cluster,
    offsets_sql,
    squared_distance_sql,
    squared_distances,
    cross_join_models,
)
from tillwise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

GRID_RESOLUTION = 5

_CLUSTER_KEY = ["model", "cluster_id"]
_CELLS_PER_BATCH = 128


def cluster_silhouettes(
    points: DataFrame, clusterings: Sequence[Clustering]
) -> DataFrame:
    """Compute the ``size`` and mean ``silhouette`` of each non-empty cluster.

    ``model`` is the index into ``clusterings``. A point scores 0 if it is in a singleton cluster
    or there is no other cluster to compare with.
    """
    max_cluster_id = max(len(clustering.centroids) for clustering in clusterings) - 1
    target_cluster_id = explode(sequence(lit(0), lit(max_cluster_id)))
    return (
        _aggregate_cluster_cells(points, clusterings)
        .withColumn("scored", target_cluster_id)
        .groupBy("model", "scored")
        .applyInArrow(
            _score_cluster, "model int, cluster_id int, size bigint, silhouette double"
        )
    )


def mean_silhouettes(
    points: DataFrame, clusterings: Sequence[Clustering]
) -> list[float]:
    """Return each clustering's mean silhouette over all points, rounded for reproducibility."""
    mean = F.sum(col("silhouette") * col("size")) / F.sum("size")
    scores = (
        cluster_silhouettes(points, clusterings).groupBy("model").agg(F.round(mean, 9))
    )
    return [score for _, score in sorted(scores.collect())]


def _aggregate_cluster_cells(
    points: DataFrame, clusterings: Sequence[Clustering]
) -> DataFrame:
    """Bin each cluster's points into grid cells. The broadcast radii have one row per cluster."""
    centroids = [clustering.centroids for clustering in clusterings]
    assignments = cross_join_models(
        points,
        centroids=centroids,
        centres=[clustering.means for clustering in clusterings],
    ).withColumn("cluster_id", nearest_cluster("centroids", max(map(len, centroids))))
    radius = avg(sqrt(expr(squared_distance_sql("centres", "cluster_id"))))
    radii = assignments.groupBy(_CLUSTER_KEY).agg(
        greatest(radius, lit(1e-12)).alias("radius")
    )
    offsets = [
        expr(f"{offset} / radius") for offset in offsets_sql("centres", "cluster_id")
    ]
    points_with_radius = assignments.join(broadcast(radii), _CLUSTER_KEY, "left")
    return aggregate_to_grid(points_with_radius, offsets, GRID_RESOLUTION, _CLUSTER_KEY)


def _score_cluster(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
    """Compute one cluster's size and mean silhouette from all of its model's grid cells.

    Return an empty table if the cluster has no points.
    """
    model, cluster_id = key
    labels = cells["cluster_id"].to_numpy()
    means = np.stack(cells["mean"].to_numpy())
    sizes = cells["size"].to_numpy()
    variances = cells["variance"].to_numpy()
    cell_indices = np.flatnonzero(labels == cluster_id.as_py())
    other_weights = (
        labels[:, None] == np.setdiff1d(labels, labels[cell_indices])
    ) * sizes[:, None]
    size, total = sizes[cell_indices].sum(), 0.0
    if size > 1 and other_weights.size:
        for batch in np.array_split(
            cell_indices, len(cell_indices) // _CELLS_PER_BATCH + 1
        ):
            # About half of a cell's variance is orthogonal to the line between the cell means,
            # which increases the expected distance.
            correction = (variances[batch, None] + variances) / 2
            distances = np.sqrt(squared_distances(means[batch], means) + correction)
            intra_dist = distances[:, cell_indices] @ sizes[cell_indices] / (size - 1)
            inter_dist = (distances @ other_weights / other_weights.sum(0)).min(1)
            total += sizes[batch] @ (
                (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
            )
    row = {
        "model": model,
        "cluster_id": cluster_id,
        "size": size,
        "silhouette": total / max(size, 1),
    }
    return pa.Table.from_pylist([row]).slice(0, min(size, 1))
