"""Distance calculations, nearest-centroid assignment and grid summaries for scaled features.

A points DataFrame has the three columns in ``SCALED_FEATURES``. Multiple clusterings, identified by
``model``, are processed in the same pass, so trying eight cluster counts takes no extra scans.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    ceil,
    count,
    expr,
    greatest,
    lit,
    log2,
    rint,
    sqrt,
    var_pop,
)

from tillwise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SCALED_FEATURES = ("recencia_z", "frecuencia_z", "monto_z")

Centroids = np.ndarray | Sequence[Sequence[float]]


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between ``points`` and ``others``."""
    return sum(
        (points[:, axis, None] - others[:, axis]) ** 2
        for axis in range(points.shape[1])
    )


def cross_join_models(
    points_df: DataFrame, **centroid_sets: Sequence[Centroids]
) -> DataFrame:
    """Return one row per point and ``model``, with a centroid column for each keyword argument.

    Centroids are passed as column values rather than inlined as constants in an expression, so
    Spark reuses its generated code across iterations.
    """

    def to_sql_array(centroids: Centroids) -> str:
        return f"array({', '.join(f'{value!r}D' for value in np.ravel(centroids).tolist())})"

    model_structs = (
        f"struct({model_id}, {', '.join(map(to_sql_array, entries))})"
        for model_id, entries in enumerate(zip(*centroid_sets.values(), strict=True))
    )
    return points_df.select(
        "*",
        expr(f"inline(array({', '.join(model_structs)}))").alias(
            "model", *centroid_sets
        ),
    )


def offsets_sql(centroids_column: str, cluster: int | str) -> list[str]:
    """Build SQL for each feature's offset from a centroid in a :func:`cross_join_models` column."""
    return [
        f"({feature} - get({centroids_column}, {len(SCALED_FEATURES)} * {cluster} + {index}))"
        for index, feature in enumerate(SCALED_FEATURES)
    ]


def squared_distance_sql(centroids_column: str, cluster: int | str) -> str:
    """Build SQL for a point's squared distance to a centroid, null if the cluster does not exist."""
    return " + ".join(
        f"pow({offset}, 2)" for offset in offsets_sql(centroids_column, cluster)
    )


def nearest_cluster(centroids_column: str, max_clusters: int) -> Column:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    distances_sql = ", ".join(
        squared_distance_sql(centroids_column, cluster)
        for cluster in range(max_clusters)
    )
    distances = expr(f"array({distances_sql})")
    return array_position(distances, array_min(distances)).cast("int") - 1


def with_nearest_centroid(
    points_df: DataFrame, centroids: Centroids, measure_to: Centroids | None = None
) -> DataFrame:
    """Add each point's nearest centroid as ``cluster_id``, and its ``centroid_distance``.

    If ``measure_to`` is given, the distance is measured to its entry for the assigned cluster.
    """
    reference_centroids = centroids if measure_to is None else measure_to
    distance = sqrt(expr(squared_distance_sql("centres", "cluster_id")))
    return (
        cross_join_models(
            points_df, centroids=[centroids], centres=[reference_centroids]
        )
        .withColumn("cluster_id", nearest_cluster("centroids", len(centroids)))
        .withColumn("centroid_distance", distance)
        .drop("model", "centroids", "centres")
    )


def aggregate_to_grid(
    points_df: DataFrame,
    offsets: Sequence[Column],
    resolution: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Bin points into a grid and return each ``cell`` with its ``mean``, ``size`` and ``variance``.

    ``offsets`` locate a point relative to the grid's centre, in units of the innermost ring's radius.
    Cells are ``1 / resolution`` wide in that ring and double in width each time the distance doubles
    (Har-Peled and Mazumdar, 2004). Each ring has at most ``(2 * resolution + 1) ** 3`` cells, so
    the summary stays small regardless of the number of points and still isolates outliers.
    """
    ring = ceil(log2(greatest(lit(1.0), *(F.abs(offset) for offset in offsets))))
    coords = (
        rint(offset * resolution / F.pow(2.0, "ring")).cast("bigint")
        for offset in offsets
    )
    coord_columns = {f"step_{index}": coord for index, coord in enumerate(coords)}
    cells = (
        points_df.withColumn("ring", ring)
        .withColumns(coord_columns)
        .groupBy(*by, "ring", *coord_columns)
    )
    return cells.agg(
        array("ring", *coord_columns).alias("cell"),
        array(*(avg(feature) for feature in SCALED_FEATURES)).alias("mean"),
        count("*").alias("size"),
        sum(var_pop(feature) for feature in SCALED_FEATURES).alias("variance"),
    ).drop("ring", *coord_columns)
