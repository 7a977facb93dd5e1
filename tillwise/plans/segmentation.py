"""Jobs that cluster customers by recency, frequency and spend, and profile the clusters."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    lit,
    map_entries,
    sort_array,
    transform,
    when,
)

from tillwise.functions.fields import ISO
from tillwise.operators import segments
from tillwise.operators.kmeans import (
    SEED,
    fit_kmeans,
    evaluate_clusterings,
    refine_centroids,
)
from tillwise.operators.points import SCALED_FEATURES, with_nearest_centroid
from tillwise.operators.rfm import (
    FEATURES,
    aggregate_customer_history,
    customer_rfm,
    day_after_last_sale,
    build_rfm_table,
)
from tillwise.operators.segments import Scaler, SegmentModel
from tillwise.operators.silhouette import cluster_silhouettes
from tillwise.plans.common import (
    RUN_DATE,
    read_export_lines,
    open_model_store,
    read_sales,
    read_table,
)
from tillwise.runtime import create_small_df
from tillwise.sources.csv_files import export_csv
from tillwise.sources.model_store import (
    VERSION_FORMAT,
    SegmentMetadata,
    load_segment_model,
    new_version,
    save_scaler,
    save_segment_model,
    parse_version_timestamp,
)
from tillwise.sources.star_loader import replace_star
from tillwise.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

_SINGLE_CLUSTER_CENTROIDS = [[0.0] * len(SCALED_FEATURES)]


def _load_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_rfm(read_sales(spark, data_dir))


def _load_stored_model(spark: SparkSession, data_dir: str) -> SegmentModel:
    return load_segment_model(Warehouse(spark, data_dir))


def _assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_stored_model(spark, data_dir).assign(_load_rfm(spark, data_dir))


def _customer_columns() -> list[Column | str]:
    return [
        "customer_id",
        "recencia",
        "frecuencia",
        col("monto").cast("double"),
        "cluster_id",
    ]


def _metadata(
    model: SegmentModel,
    rfm_df: DataFrame,
    version: str,
    silhouette: float | None = None,
) -> SegmentMetadata:
    cluster_sizes = dict(model.assign(rfm_df).groupBy("cluster_id").count().collect())
    return SegmentMetadata(
        best_k=len(model.centroids),
        silhouette_score=silhouette,
        fecha_entrenamiento=parse_version_timestamp(version),
        fecha_referencia=day_after_last_sale(rfm_df),
        n_customers=sum(cluster_sizes.values()),
        cluster_distribution=cluster_sizes,
    )


def standardize_rfm(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Fit the feature scaler on all customers, save it as ``feature_scaling``, and apply it.

    The RFM features differ by orders of magnitude; without scaling, spend would dominate.
    """
    rfm_df = _load_rfm(spark, data_dir)
    scaler = Scaler.fit(rfm_df)
    save_scaler(Warehouse(spark, target), scaler)
    return scaler.apply(rfm_df).select("customer_id", *SCALED_FEATURES)


def kmeans_segments(
    spark: SparkSession, data_dir: str, *, k: int = 5, seed: int = SEED
) -> DataFrame:
    """Group all customers into ``k`` clusters, with each one's distance to their cluster's mean."""
    rfm_df = _load_rfm(spark, data_dir)
    scaled_df = Scaler.fit(rfm_df).apply(rfm_df)
    fitted = fit_kmeans(scaled_df, [k], seed).get(k)
    centroids, means = (
        (fitted.centroids, fitted.means)
        if fitted
        else (_SINGLE_CLUSTER_CENTROIDS, _SINGLE_CLUSTER_CENTROIDS)
    )
    assignments_df = with_nearest_centroid(scaled_df, centroids, measure_to=means)
    return assignments_df.select(*_customer_columns(), "centroid_distance")


def select_cluster_count(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Compute the cost and silhouette score for k from 2 to 9, and flag the best k.

    Cost always decreases as k grows, so the best k is the one with the highest silhouette score.
    """
    rfm_df = _load_rfm(spark, data_dir)
    candidates = segments.score_cluster_counts(
        Scaler.fit(rfm_df).apply(rfm_df), seed=seed
    )
    best = segments.select_best_candidate(candidates)
    rows = (
        (c.k, c.clustering.sizes.sum(), c.clustering.cost, c.silhouette, c is best)
        for c in candidates
    )
    schema = "k int, n_clientes bigint, cost double, silhouette double, chosen boolean"
    return create_small_df(spark, rows, schema)


def train_customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    version: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the customers in ``dim_cliente`` using the best k, and save the model.

    The model gets a timestamp version, which makes it the latest, and the customers' RFM values and
    cluster assignments are exported as CSV. Falls back to a single cluster if the customers are too
    few or too similar to split.
    """
    customers_df = read_table(spark, data_dir, "dim_cliente")
    history_df = aggregate_customer_history(read_sales(spark, data_dir))
    rfm_df = build_rfm_table(history_df.join(customers_df, "customer_id", "left_semi"))
    scaler = Scaler.fit(rfm_df)
    candidates = segments.score_cluster_counts(scaler.apply(rfm_df), seed=seed)
    log.info("Silhouette by k: %s", {c.k: c.silhouette for c in candidates})
    best = segments.select_best_candidate(candidates)
    model = SegmentModel(
        scaler,
        best.clustering.centroids.tolist() if best else _SINGLE_CLUSTER_CENTROIDS,
    )
    score = best.silhouette if best else None

    store = open_model_store(spark, data_dir, target)
    version = version or new_version()
    assignments_df = model.assign(rfm_df).select(_customer_columns())
    export_csv(assignments_df, store.new_path(f"training_exports/{version}"))
    save_segment_model(store, model, version, _metadata(model, rfm_df, version, score))
    return assignments_df.withColumns(
        {
            "best_k": lit(len(model.centroids)),
            "silhouette_score": lit(score).cast("double"),
            "scores_by_k": lit(",".join(str(c.silhouette) for c in candidates)),
        }
    )


def refine_stored_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from the stored centroids, so that cluster ids stay stable.

    Returns the updated centroids in unscaled feature units, with cluster sizes and iteration count.
    """
    model = _load_stored_model(spark, data_dir)
    scaled_df = model.scaler.apply(_load_rfm(spark, data_dir))
    refined, iterations = refine_centroids(scaled_df, model.centroids)
    rows = (
        (cluster_id, *model.scaler.invert(mean), size, iterations)
        for cluster_id, (mean, size) in enumerate(zip(refined.means, refined.sizes))
    )
    schema = """
        cluster_id int, recencia double, frecuencia double, monto double, n_clientes bigint,
        rounds int"""
    return create_small_df(spark, rows, schema)


def assign_stored_clusters(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Assign each customer to a cluster using the stored model, and export the result as CSV.

    Neither the scaler nor the centroids are refitted. Returns the rows read back from the export.
    """
    assignments_df = _assign_clusters(spark, data_dir).select(
        *_customer_columns(), "centroid_distance"
    )
    export_dir = Warehouse(spark, target).new_path("cluster_exports")
    log.info("Exporting the customers' clusters to %s", export_dir)
    return export_csv(assignments_df, export_dir)


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's silhouette score on current customers, per cluster and overall.

    A declining score signals a need to retrain. Scores are null if only one cluster has customers.
    """
    model = _load_stored_model(spark, data_dir)
    scaled_df = model.scaler.apply(_load_rfm(spark, data_dir))
    silhouettes_df = cluster_silhouettes(
        scaled_df, evaluate_clusterings(scaled_df, [np.array(model.centroids)])
    )
    model_window = Window.partitionBy("model")
    has_multiple_clusters = count("*").over(model_window) > 1
    weighted_score = col("silhouette") * col("size")
    overall_score = F.sum(weighted_score).over(model_window) / F.sum("size").over(
        model_window
    )
    return silhouettes_df.select(
        "cluster_id",
        col("size").alias("n_clientes"),
        when(has_multiple_clusters, col("silhouette")).alias("cluster_silhouette"),
        when(has_multiple_clusters, overall_score).alias("overall_silhouette"),
    )


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cluster a business label by comparing its averages with all customers."""
    return segments.label_clusters(_assign_clusters(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, customer share, and feature means and medians of each cluster."""
    return segments.cluster_profile(_assign_clusters(spark, data_dir))


def cluster_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per cluster and feature."""
    return segments.cluster_box_stats(_assign_clusters(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer transitions from their last published segment to their current cluster.

    Customers with no published segment start from ``Nuevo``; those without sales get cluster -1.
    """
    published_df = read_table(spark, data_dir, "segmentacion_clientes")
    return segments.segment_migration(_assign_clusters(spark, data_dir), published_df)


def save_segment_model_version(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    version: str = RUN_DATE.strftime(VERSION_FORMAT),
) -> DataFrame:
    """Save the latest segment model as a new version with fresh metadata, and list all versions."""
    store = Warehouse(spark, data_dir).copy_to(target)
    model = load_segment_model(store)
    save_segment_model(
        store, model, version, _metadata(model, _load_rfm(spark, data_dir), version)
    )

    versions_df = store.read("segment_models")
    latest_version = versions_df.agg(F.max("model_version")).scalar()
    cluster_sizes = transform(
        sort_array(map_entries("metadata.cluster_distribution")),
        lambda entry: concat_ws(":", entry["key"], entry["value"]),
    )
    spend_index = FEATURES.index("monto")
    return versions_df.select(
        "model_version",
        (col("model_version") == latest_version).alias("is_latest"),
        F.size("centroids").alias("n_clusters"),
        col("means")[spend_index].alias("monto_mean"),
        col("scales")[spend_index].alias("monto_scale"),
        "metadata.n_customers",
        "metadata.fecha_referencia",
        array_join(cluster_sizes, ",").alias("cluster_distribution"),
    )


def refresh_from_export(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    csv_folder: str | None = None,
    date_format: str = ISO,
) -> DataFrame:
    """Load the CSV export into the star schema, score its customers, and summarize their clusters.

    Also writes ``customer_clusters`` and ``cluster_totals``, and returns the latter.
    """
    model = _load_stored_model(spark, data_dir)
    warehouse = Warehouse(spark, target)
    replace_star(warehouse, read_export_lines(spark, data_dir, csv_folder), date_format)
    assignments_df = model.assign(_load_rfm(spark, warehouse.root))
    result_tables = {
        "customer_clusters": assignments_df.select(_customer_columns()),
        "cluster_totals": segments.cluster_totals(assignments_df),
    }
    warehouse.commit(Change(replace=warehouse.stage_all(result_tables)))
    return warehouse.read("cluster_totals")
