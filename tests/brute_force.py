"""Brute-force reference implementations of the algorithms, independent of the library code."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np

FORM_PARAMETER_COUNTS = {"000": 2, "001": 3, "010": 1, "011": 2, "100": 3}


def split_csv(line: str) -> list[str] | None:
    """Parse a CSV line character by character; return ``None`` on a misplaced or unclosed quote."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1], state = fields[-1] + char, "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "closed" or char == '"':
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def errors(y: Sequence[float], intercept, ar_coef, ma_coef) -> list:
    """Return a model's monthly residuals. Coefficients may be arrays of candidate values."""
    residuals = [0.0 * ma_coef] * min(12, len(y))
    for t in range(12, len(y)):
        residuals.append(
            y[t] - intercept - ar_coef * y[t - 12] - ma_coef * residuals[t - 12]
        )
    return residuals


def aic(sse: float, n_months: int, n_params: int) -> float:
    n_obs = n_months - 12
    return n_obs * (math.log(2 * math.pi * max(sse / n_obs, 1e-12)) + 1) + 2 * n_params


def min_aic_by_form(y: Sequence[float]) -> dict[str, float]:
    """Return the minimum AIC of each model form, using a grid search over the MA coefficient."""
    y, ma_grid = np.array(y), np.linspace(-0.9, 0.9, 721)
    filtered_y = np.array(errors(y, 0, 0, ma_grid))
    filtered_ones = np.array(errors(np.zeros(len(y)), -1, 0, ma_grid))
    design_matrix = np.column_stack([np.ones(len(y) - 12), y[:-12]])
    residuals = {
        "000": y[12:] - y[12:].mean(),
        "001": filtered_y
        - filtered_ones
        * (filtered_y * filtered_ones).sum(0)
        / (filtered_ones * filtered_ones).sum(0),
        "010": y[12:] - y[:-12],
        "011": np.array(errors(y, 0, 1, ma_grid)),
        "100": y[12:] - design_matrix @ np.linalg.lstsq(design_matrix, y[12:])[0],
    }
    min_sse = {form: (residual**2).sum(0).min() for form, residual in residuals.items()}
    return {
        form: aic(sse, len(y), FORM_PARAMETER_COUNTS[form])
        for form, sse in min_sse.items()
    }


def forecast(
    y: Sequence[float], intercept, ar_coef, ma_coef, horizon: int
) -> list[float]:
    """Forecast ``horizon`` months assuming zero future errors, and invert the log transform."""
    series = [0.0] * 12 + list(y)
    residuals = [0.0] * 12 + errors(y, intercept, ar_coef, ma_coef)
    for _ in range(horizon):
        series.append(intercept + ar_coef * series[-12] + ma_coef * residuals[-12])
        residuals.append(0.0)
    return [
        math.expm1(value) if value < 709 else math.inf for value in series[-horizon:]
    ]


def arima_errors(
    y: Sequence[float], d: int, seasonal_d: int, c, ar, ma, sar, sma
) -> list[float]:
    """Return the residuals of a multiplicative seasonal ARIMA model with zero pre-sample values."""

    def get_or_zero(values: Sequence[float], t: int) -> float:
        return values[t] if t >= 0 else 0.0

    w = list(y)
    for lag in [12] * seasonal_d + [1] * d:
        w = [w[t] - w[t - lag] if t >= lag else 0.0 for t in range(len(w))]
    e = [0.0] * 12
    for t in range(12, len(y)):
        ar_term = ar * w[t - 1] + sar * w[t - 12] - ar * sar * get_or_zero(w, t - 13)
        ma_term = ma * e[t - 1] + sma * e[t - 12] + ma * sma * get_or_zero(e, t - 13)
        e.append(w[t] - c - ar_term - ma_term)
    return e


def count_itemsets(baskets: Iterable[Iterable[str]]) -> Counter:
    """Count the baskets that contain each non-empty itemset."""
    deduped = (sorted(set(basket)) for basket in baskets)
    return Counter(
        subset
        for items in deduped
        for n in range(len(items))
        for subset in combinations(items, n + 1)
    )


def standardize(features: np.ndarray) -> np.ndarray:
    std = features.std(0)
    return (features - features.mean(0)) / np.where(std > 0, std, 1)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def lloyd_kmeans(points: np.ndarray, centroids: np.ndarray, tolerance: float):
    """Run Lloyd's algorithm and return the final centroids, last labels and iteration count."""
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centroids).argmin(1)
        new_centroids = np.array(
            [
                points[labels == c].mean(0) if c in labels else old
                for c, old in enumerate(centroids)
            ]
        )
        squared_shift, centroids = (
            (new_centroids - centroids) ** 2
        ).sum(), new_centroids
        if squared_shift <= tolerance:
            break
    return centroids, labels, iteration


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten converged k-means++ runs."""
    rng, costs = np.random.default_rng(k), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_dists = pairwise_distances(points, centroids).min(1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_dists / sq_dists.sum())]
            )
        centroids, labels, _ = lloyd_kmeans(points, centroids, 0)
        costs.append(((points - centroids[labels]) ** 2).sum())
    return min(costs)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the exact silhouette score of each point."""
    scores = np.zeros(len(points))
    clusters = np.unique(labels)
    for index, label in enumerate(labels):
        distances = np.linalg.norm(points - points[index], axis=1)
        if (labels == label).sum() > 1:
            intra_dist = distances[labels == label].sum() / (
                (labels == label).sum() - 1
            )
            inter_dist = min(
                distances[labels == other].mean()
                for other in clusters
                if other != label
            )
            scores[index] = (inter_dist - intra_dist) / max(intra_dist, inter_dist)
    return scores
