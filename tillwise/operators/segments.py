"""Customer segmentation: feature scaling and cluster assignment, labelling and profiling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from tillwise.functions.rounding import exact_ratio, round_amount, round_ratio
from tillwise.operators.kmeans import SEED, Clustering, fit_kmeans
from tillwise.operators.points import SCALED_FEATURES, with_nearest_centroid
from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.rfm import FEATURES, customer_profile, unpivot_features
from tillwise.operators.silhouette import mean_silhouettes

CLUSTER_COUNTS = range(2, 10)
UNKNOWN_COUNTRY = "Unknown"
NEW_CUSTOMER_LABEL = "Nuevo"
NO_CLUSTER = -1

_ZERO_VARIANCE_THRESHOLD = 1e-24


@dataclass(frozen=True)
class Scaler:
    """Standard scaler holding each feature's mean and scale, in ``FEATURES`` order."""

    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, rfm: DataFrame) -> Scaler:
        """Compute means and *population* standard deviations; constant features get scale 1."""
        means, scales = [], []
        for name in FEATURES:
            has_variance = F.min(name) < F.max(name)
            mean = when(has_variance, F.sum(name).cast("double") / count(name))
            means.append(coalesce(mean, F.min(name).cast("double"), lit(0.0)))
            scales.append(when(has_variance, stddev_pop(name)).otherwise(1.0))
        return cls(*rfm.agg(array(*means), array(*scales)).first())

    def apply(self, rfm: DataFrame) -> DataFrame:
        """Add the standardized features as the ``SCALED_FEATURES`` columns."""
        return rfm.withColumns(
            {
                output_col: (col(name).cast("double") - mean) / scale
                for output_col, name, mean, scale in zip(
                    SCALED_FEATURES, FEATURES, self.means, self.scales
                )
            }
        )

    def invert(self, point: Iterable[float]) -> list[float]:
        """Convert a scaled point back to the original feature units."""
        return [
            float(z * scale + mean)
            for z, mean, scale in zip(point, self.means, self.scales)
        ]


@dataclass(frozen=True)
class SegmentModel:
    """A fitted scaler and the centroids in scaled units, indexed by cluster ID."""

    scaler: Scaler
    centroids: Sequence[Sequence[float]]

    def assign(self, rfm: DataFrame) -> DataFrame:
        """Add each customer's ``cluster_id`` and ``centroid_distance``. Supports streaming."""
        return with_nearest_centroid(self.scaler.apply(rfm), self.centroids)


@dataclass(frozen=True)
class ClusteringCandidate:
    """A clustering into ``k`` clusters and its mean silhouette score."""

    k: int
    clustering: Clustering
    silhouette: float


def score_cluster_counts(
    points: DataFrame, cluster_counts: Iterable[int] = CLUSTER_COUNTS, seed: int = SEED
) -> list[ClusteringCandidate]:
    """Fit and score k-means for each ``k`` below the number of distinct points."""
    clusterings = {
        k: clustering
        for k, clustering in sorted(fit_kmeans(points, cluster_counts, seed).items())
        if clustering.cost > _ZERO_VARIANCE_THRESHOLD * clustering.sizes.sum()
    }
    scores = mean_silhouettes(points, list(clusterings.values())) if clusterings else []
    return [
        ClusteringCandidate(k, clusterings[k], score)
        for k, score in zip(clusterings, scores)
    ]


def select_best_candidate(
    candidates: Sequence[ClusteringCandidate],
) -> ClusteringCandidate | None:
    """Return the candidate with the highest silhouette score, breaking ties by smallest ``k``."""
    return max(candidates, key=lambda c: (c.silhouette, -c.k), default=None)


def _cluster_means(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's size and feature means, as decimals rounded to two places."""
    return assignments.groupBy("cluster_id").agg(
        count("*").alias("n_clientes"),
        *(
            exact_ratio(F.sum(name), count("*"), 2).alias(f"{name}_promedio")
            for name in FEATURES
        ),
    )


def _percentage(
    count_col: str, places: int, partition_cols: Sequence[str] = ()
) -> Column:
    """Return a count as a percentage of its total. Use only on data aggregated per cluster."""
    return round_ratio(
        col(count_col) * 100,
        F.sum(count_col).over(Window.partitionBy(*partition_cols)),
        places,
    )


def label_clusters(assignments: DataFrame) -> DataFrame:
    """Label each cluster by comparing its rounded means with quantiles over all customers.

    Comparisons are strict and the first matching rule applies. Clusters can share a label.
    """
    quantiles = exact_quantiles(
        unpivot_features(assignments), "value", (30, 50, 80), ["metric"]
    )
    thresholds = {row.metric: row for row in quantiles.collect()}

    def get_threshold(metric: str, percentile: int) -> Column:
        return lit(thresholds[metric][f"q{percentile}"] if thresholds else None)

    recency, frequency, spend = (col(f"{name}_promedio") for name in FEATURES)
    is_frequent = frequency > get_threshold("frecuencia", 50)
    label = (
        when((spend > get_threshold("monto", 80)) & is_frequent, "Clientes VIP")
        .when(recency > get_threshold("recencia", 80), "Clientes Perdidos")
        .when(
            (recency < get_threshold("recencia", 30)) & is_frequent, "Clientes Activos"
        )
        .when(spend < get_threshold("monto", 30), "Clientes de Bajo Valor")
        .otherwise("Clientes Regulares")
    )
    return _cluster_means(assignments).select(
        "cluster_id",
        label.alias("cluster_nombre"),
        *(mean.cast("double") for mean in (recency, frequency, spend)),
    )


def cluster_profile(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's size and share, and the mean and exact median of each feature."""
    unpivoted = unpivot_features(assignments, ["cluster_id"])
    quantiles = exact_quantiles(unpivoted, "value", [50], ["cluster_id", "metric"])
    medians = quantiles.groupBy("cluster_id").pivot("metric", list(FEATURES)).max("q50")
    stat_cols = []
    for name in FEATURES:
        stat_cols.append(col(f"{name}_promedio").cast("double"))
        stat_cols.append(round_amount(col(name)).alias(f"{name}_mediana"))
    percentage = _percentage("n_clientes", 1).alias("porcentaje")
    clusters = _cluster_means(assignments).join(medians, "cluster_id")
    return clusters.select("cluster_id", "n_clientes", percentage, *stat_cols)


def cluster_box_stats(assignments: DataFrame) -> DataFrame:
    """Compute box plot statistics per cluster and feature, with whiskers within 1.5 * IQR."""
    group_cols = ["cluster_id", "metric"]
    quartiles = ["q25", "q50", "q75"]
    unpivoted = unpivot_features(assignments, ["cluster_id"])
    bounds = exact_quantiles(unpivoted, "value", (25, 50, 75), group_cols).selectExpr(
        *group_cols,
        *(f"CAST({name} AS double) AS {name}" for name in quartiles),
        "q25 - 1.5 * (q75 - q25) AS low_fence",
        "q75 + 1.5 * (q75 - q25) AS high_fence",
    )
    is_inlier = col("value").between(col("low_fence"), col("high_fence"))
    # The bounds have only three rows per cluster, so they are safe to broadcast.
    return (
        unpivoted.join(broadcast(bounds), group_cols)
        .groupBy(*group_cols, *quartiles)
        .agg(
            F.min(when(is_inlier, col("value"))).cast("double").alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).cast("double").alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def build_customer_segments(
    sales: DataFrame, customers: DataFrame, model: SegmentModel, run_date: date
) -> DataFrame:
    """Score and label every customer with purchases, using the ``segmentacion_clientes`` schema."""
    assignments = model.assign(customer_profile(sales))
    labels_by_id = dict(
        label_clusters(assignments).select("cluster_id", "cluster_nombre").collect()
    )
    labels = lit(
        [labels_by_id.get(cluster_id, "") for cluster_id in range(len(model.centroids))]
    )
    return assignments.join(customers, "customer_id", "left").select(
        "customer_id",
        "cluster_id",
        labels[col("cluster_id")].alias("cluster_nombre"),
        "recencia",
        "frecuencia",
        round_amount(col("monto")).alias("monto_total"),
        "primera_compra",
        "ultima_compra",
        col("frecuencia").alias("total_ordenes"),
        "total_productos",
        round_ratio(col("monto"), col("total_lineas")).alias("monto_promedio"),
        "dias_como_cliente",
        coalesce("pais", lit(UNKNOWN_COUNTRY)).alias("pais"),
        lit(run_date).alias("fecha_actualizacion"),
        lit(True).alias("activo"),
    )


def cluster_totals(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's size, unrounded feature means and total spend."""
    size = count("*")
    return assignments.groupBy("cluster_id").agg(
        size.alias("total_clientes"),
        *(
            (F.sum(name).cast("double") / size).alias(f"{name}_promedio")
            for name in FEATURES
        ),
        F.sum("monto").cast("double").alias("monto_total_cluster"),
    )


def build_cluster_summary(segments: DataFrame, run_date: date) -> DataFrame:
    """Aggregate published segment rows per cluster, using the ``resumen_clusters`` schema."""
    size = count("*")
    total_spend = F.sum(col("monto_total").cast("decimal(28,2)"))
    clusters = segments.groupBy("cluster_id", "cluster_nombre").agg(
        size.alias("total_clientes"),
        round_ratio(F.sum("recencia"), size).alias("recencia_promedio"),
        round_ratio(F.sum("frecuencia"), size).alias("frecuencia_promedio"),
        round_ratio(total_spend, size).alias("monto_promedio"),
        total_spend.cast("double").alias("monto_total_cluster"),
        round_ratio(F.sum("total_ordenes"), size).alias("ordenes_promedio"),
        round_ratio(F.sum("dias_como_cliente"), size).alias("dias_promedio"),
        lit(run_date).alias("fecha_actualizacion"),
    )
    return clusters.withColumn("porcentaje_clientes", _percentage("total_clientes", 2))


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Compute the distinct customer count and percentage per segment for each published run."""
    counts = segments.groupBy("fecha_actualizacion", "cluster_nombre").agg(
        count_distinct("customer_id").alias("n_clientes")
    )
    return counts.withColumn(
        "porcentaje", _percentage("n_clientes", 1, ["fecha_actualizacion"])
    )


def segment_migration(assignments: DataFrame, segments: DataFrame) -> DataFrame:
    """Count customer transitions from their latest published label to their current cluster."""
    latest_first = struct(-unix_date("fecha_actualizacion"), "cluster_nombre")
    previous_labels = segments.groupBy("customer_id").agg(
        min_by("cluster_nombre", latest_first).alias("previous_label")
    )
    transitions = (
        previous_labels.join(assignments, "customer_id", "full")
        .fillna({"previous_label": NEW_CUSTOMER_LABEL, "cluster_id": NO_CLUSTER})
        .groupBy("previous_label", "cluster_id")
        .agg(count("*").alias("n_clientes"))
    )
    label_total = F.sum("n_clientes").over(Window.partitionBy("previous_label"))
    return transitions.withColumn("share", col("n_clientes") / label_total)
