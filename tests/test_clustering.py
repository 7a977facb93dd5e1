"""Test k-means, silhouettes, labels and the model store against brute-force and known results."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_facts_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tillwise.operators import segments
from tillwise.operators.kmeans import fit_kmeans, evaluate_clusterings, refine_centroids
from tillwise.operators.points import SCALED_FEATURES, with_nearest_centroid
from tillwise.operators.segments import Scaler, SegmentModel
from tillwise.operators.silhouette import cluster_silhouettes, mean_silhouettes
from tillwise.plans import sales_sql, segmentation, segmentation_sql
from tillwise.runtime import create_small_df
from tillwise.sources.model_store import (
    MissingModelError,
    load_scaler,
    load_segment_model,
    save_segment_model,
)
from tillwise.sources.warehouse import Warehouse

RFM_COLUMNS = ["customer_id", "recencia", "frecuencia", "monto"]


@pytest.fixture(params=["shop_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_points_df(spark, coordinates):
    rows = np.array(coordinates, dtype=float).tolist()
    return create_small_df(
        spark, rows, ", ".join(f"{feature} double" for feature in SCALED_FEATURES)
    )


def make_rfm_df(spark, rows):
    schema = "cluster_id int, recencia int, frecuencia bigint, monto decimal(28,3)"
    return create_small_df(spark, [(*row[:3], Decimal(row[3])) for row in rows], schema)


def load_model_and_points(spark, data_dir):
    model = load_segment_model(Warehouse(spark, data_dir))
    features = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(run_sql(data_dir, sales_sql.CUSTOMER_RFM))
        ]
    )
    return model, (features - model.scaler.means) / model.scaler.scales


def assert_good_clustering(rows, k):
    """Check convergence and cost; return the points, labels and distances to assigned centroids."""
    points = brute_force.standardize(np.array([row[1:4] for row in rows], dtype=float))
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(k))
    distances = brute_force.pairwise_distances(
        points, np.array([points[labels == c].mean(0) for c in range(k)])
    )
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert (distances.argmin(1) == labels).mean() >= 0.995
    assert (assigned_distances**2).sum() <= 1.03 * brute_force.best_kmeans_cost(
        points, k
    )
    return points, labels, assigned_distances


def test_kmeans_segments_are_converged_near_optimal_and_deterministic(spark, data_dir):
    result = segmentation.kmeans_segments(spark, data_dir)
    assert_matches_sql(result.select(RFM_COLUMNS), data_dir, sales_sql.CUSTOMER_RFM)
    rows = result.collect()
    _, _, assigned_distances = assert_good_clustering(rows, 5)
    assert [row.centroid_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert_same_rows(
        collect_sorted_rows(segmentation.kmeans_segments(spark, data_dir)),
        collect_sorted_rows(result),
    )


def test_cost_is_near_optimal_for_every_cluster_count(spark, data_dir):
    features = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(run_sql(data_dir, sales_sql.CUSTOMER_RFM))
        ]
    )
    points = brute_force.standardize(features)
    rows = segmentation.select_cluster_count(spark, data_dir).collect()
    assert [(row.k, row.n_clientes) for row in rows] == [
        (k, len(points)) for k in range(2, 10)
    ]
    assert [row for row in rows if row.chosen] == [
        max(rows, key=lambda row: row.silhouette)
    ]
    for row in rows:
        assert row.cost <= 1.05 * brute_force.best_kmeans_cost(points, row.k)


def test_training_saves_a_model_that_reproduces_its_clusters(spark, data_dir, tmp_path):
    result = segmentation.train_customer_segments(spark, data_dir, target=str(tmp_path))
    assert_matches_sql(
        result.select(RFM_COLUMNS), data_dir, segmentation_sql.KNOWN_CUSTOMER_RFM
    )
    rows = result.collect()
    best_k, best_score, scores_csv = rows[0][-3:]
    points, labels, _ = assert_good_clustering(rows, best_k)
    scores = [float(text) for text in scores_csv.split(",")]
    assert (len(scores), best_k, best_score) == (
        8,
        2 + scores.index(max(scores)),
        max(scores),
    )
    assert best_score == pytest.approx(
        brute_force.silhouette_scores(points, labels).mean(), abs=0.005
    )

    store = Warehouse(spark, str(tmp_path))
    rescored_df = load_segment_model(store).assign(result.select(RFM_COLUMNS))
    assignments = collect_sorted_rows(result.select(*RFM_COLUMNS, "cluster_id"))
    assert (
        collect_sorted_rows(rescored_df.select(*RFM_COLUMNS, "cluster_id"))
        == assignments
    )
    metadata = store.read("segment_models").sort("model_version").collect()[-1].metadata
    assert (metadata.best_k, metadata.n_customers) == (best_k, len(rows))
    assert metadata.cluster_distribution == dict(enumerate(np.bincount(labels)))
    assert metadata.feature_names == RFM_COLUMNS[1:]
    exported = [path.read_text().splitlines() for path in Path(tmp_path).rglob("*.csv")]
    assert {lines[0] for lines in exported} == {
        "customer_id,recencia,frecuencia,monto,cluster_id"
    }
    assert sum(len(lines) - 1 for lines in exported) == len(rows)


def test_centroid_refinement_matches_lloyds_algorithm(spark, data_dir):
    model, points = load_model_and_points(spark, data_dir)
    centroids, labels, iterations = brute_force.lloyd_kmeans(
        points, np.array(model.centroids), 1e-4
    )
    unscaled = centroids * model.scaler.scales + model.scaler.means
    expected = [
        (c, *centroid, (labels == c).sum(), iterations)
        for c, centroid in enumerate(unscaled)
    ]
    assert_same_rows(
        collect_sorted_rows(segmentation.refine_stored_centroids(spark, data_dir)),
        expected,
    )


def test_stored_model_silhouettes_approximate_exact_scores(spark, data_dir):
    model, points = load_model_and_points(spark, data_dir)
    labels = brute_force.pairwise_distances(points, np.array(model.centroids)).argmin(1)
    exact = brute_force.silhouette_scores(points, labels)
    scores_by_cluster = {cluster: exact[labels == cluster] for cluster in set(labels)}
    expected = [
        (cluster, len(scores), scores.mean(), exact.mean())
        for cluster, scores in scores_by_cluster.items()
    ]
    result = collect_sorted_rows(segmentation.segment_silhouette(spark, data_dir))
    assert result == [pytest.approx(row, abs=0.005) for row in sorted(expected)]


SHAPE_GENERATORS = {
    "blob": lambda rng: rng.normal(size=(1500, 3)),
    "line": lambda rng: rng.uniform(size=(1500, 1)) * [1, 0, 0],
    "heavy tails": lambda rng: rng.pareto(1.1, size=(1500, 3)),
    "a third in one spot": lambda rng: rng.normal(size=(1500, 3))
    * (np.arange(1500)[:, None] >= 500),
    "one giant": lambda rng: np.vstack(
        [rng.lognormal(size=(1500, 3)), [1e7, 1e7, 1e7]]
    ),
}


@pytest.mark.parametrize("shape", SHAPE_GENERATORS)
def test_cost_and_silhouettes_are_accurate_on_edge_case_distributions(spark, shape):
    coordinates = brute_force.standardize(
        SHAPE_GENERATORS[shape](np.random.default_rng(1))
    )
    points_df = make_points_df(spark, coordinates)
    clusterings = list(fit_kmeans(points_df, [2, 7]).values())
    scores = cluster_silhouettes(points_df, clusterings).collect()
    for model_index, (k, clustering) in enumerate(zip([2, 7], clusterings)):
        assert clustering.cost <= 1.05 * brute_force.best_kmeans_cost(coordinates, k)
        labels = brute_force.pairwise_distances(
            coordinates, clustering.centroids
        ).argmin(1)
        exact = brute_force.silhouette_scores(coordinates, labels)
        estimated = {
            row.cluster_id: row.silhouette for row in scores if row.model == model_index
        }
        expected = {cluster: exact[labels == cluster].mean() for cluster in range(k)}
        assert estimated == pytest.approx(expected, abs=0.015)


def test_silhouette_uses_unsquared_euclidean_distances(spark):
    points_df = make_points_df(spark, [[value, 0, 0] for value in (0, 1, 4, 6)])
    clusterings = evaluate_clusterings(
        points_df, [np.array([[0.5, 0, 0], [5.0, 0, 0]])]
    )
    assert mean_silhouettes(points_df, clusterings) == [
        pytest.approx(0.653734, abs=1e-6)
    ]


def test_cluster_count_is_limited_by_distinct_points(spark):
    points_df = make_points_df(
        spark, [[0.1, 0, 0], [0.1001, 0, 0], [1, 0.3, 0], [2, 0, 0.7]] * 30
    )
    assert fit_kmeans(points_df, [5])[5].sizes.tolist() == [30] * 4
    assert [candidate.k for candidate in segments.score_cluster_counts(points_df)] == [
        2,
        3,
    ]


def test_ties_use_lowest_cluster_id_and_empty_clusters_keep_their_centroids(spark):
    points_df = make_points_df(spark, [[0, 0, 0]])
    centroids = [[9, 9, 9], [1, 0, 0], [-1, 0, 0]]
    assert with_nearest_centroid(points_df, centroids).first().cluster_id == 1
    refined, iterations = refine_centroids(points_df, centroids)
    assert (refined.means.tolist(), iterations) == (
        [[9, 9, 9], [0, 0, 0], [-1, 0, 0]],
        2,
    )


def test_scaler_uses_population_stddev_and_handles_constant_features(spark):
    rfm_df = make_rfm_df(spark, [(0, recency, 3, "0.1") for recency in (0, 1, 4, 6)])
    scaler = Scaler.fit(rfm_df)
    assert scaler.scales == [pytest.approx(2.384848), 1, 1]
    assert collect_sorted_rows(
        scaler.apply(rfm_df).select(*SCALED_FEATURES[1:]).distinct()
    ) == [(0, 0)]


def test_scaler_is_saved_for_later_scoring(spark, tiny_dir, warehouse):
    segmentation.standardize_rfm(spark, tiny_dir, target=warehouse.root)
    features = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(run_sql(tiny_dir, sales_sql.CUSTOMER_RFM))
        ]
    )
    scaler = load_scaler(warehouse)
    assert [*scaler.means, *scaler.scales] == pytest.approx(
        [*features.mean(0), *features.std(0)]
    )


def test_labels_use_strict_thresholds_and_first_matching_rule(spark):
    # These rows set the thresholds: recency 20 and 200, frequency 3, spend 100 and 1,000.
    baseline_rows = [(9, 20, 3, 100)] * 50 + [(9, 200, 3, 1000)] * 50
    expected_labels = {
        (0, 300, 5, 2000): "Clientes VIP",
        (1, 300, 3, 2000): "Clientes Perdidos",
        (2, 10, 4, 50): "Clientes Activos",
        (3, 10, 3, 50): "Clientes de Bajo Valor",
        (4, 200, 3, 100): "Clientes Regulares",
        (5, 20, 4, 1000): "Clientes Regulares",
    }
    labels = collect_sorted_rows(
        segments.label_clusters(make_rfm_df(spark, [*expected_labels, *baseline_rows]))
    )
    assert [row[1] for row in labels[:-1]] == list(expected_labels.values())


def test_loads_requested_or_latest_model_version(warehouse):
    def make_model(scale):
        return SegmentModel(Scaler([0.0] * 3, [scale] * 3), [[0.0] * 3, [1.0] * 3])

    with pytest.raises(MissingModelError):
        load_segment_model(warehouse)
    save_segment_model(warehouse, make_model(1.0), "20110201_000000")
    save_segment_model(warehouse, make_model(2.0), "20110101_000000")
    save_segment_model(warehouse, make_model(3.0), "20110201_000000")
    assert warehouse.read("segment_models").count() == 2
    assert load_segment_model(warehouse) == make_model(3.0)
    assert load_segment_model(warehouse, "20110101_000000") == make_model(2.0)
    with pytest.raises(MissingModelError):
        load_segment_model(warehouse, "20100101_000000")


@pytest.mark.parametrize("customers", [0, 1])
def test_training_handles_too_few_customers(spark, tiny_dir, tmp_path, customers):
    data_dir = write_tables(
        tmp_path,
        fact_ventas=make_facts_df(
            spark, [("1", date(2011, 1, 1), 1, "A1", 1, 2)] * customers
        ),
        dim_cliente=create_small_df(
            spark, [(1, "UK")], "customer_id bigint, pais string"
        ),
        segment_models=spark.read.parquet(f"{tiny_dir}/segment_models.parquet"),
    )
    assert segmentation.select_cluster_count(spark, data_dir).isEmpty()
    for job in (segmentation.kmeans_segments, segmentation.train_customer_segments):
        assert (
            collect_sorted_rows(job(spark, data_dir).select("cluster_id"))
            == [(0,)] * customers
        )
    silhouettes_df = segmentation.segment_silhouette(spark, data_dir).drop("cluster_id")
    assert collect_sorted_rows(silhouettes_df) == [(1, None, None)] * customers


def test_cluster_emptied_during_iteration_is_reseeded(spark, monkeypatch):
    # The middle cluster starts with -3 and 3, and loses both once the other centroids are updated.
    initial_centroids = np.array([[-7.0, 0, 0], [0, 0, 0], [7, 0, 0]])
    monkeypatch.setattr(
        "tillwise.operators.kmeans._best_start", lambda *_: initial_centroids
    )
    rows = [(x, 0.0, 0.0) for x in (-4.0, -3.0, 3.0, 4.0)] * 10
    points_df = create_small_df(
        spark, rows, ", ".join(f"{feature} double" for feature in SCALED_FEATURES)
    )
    clustering = fit_kmeans(points_df, [3])[3]
    assert sorted(clustering.sizes) == [
        10,
        10,
        20,
    ] and clustering.cost == pytest.approx(5)
