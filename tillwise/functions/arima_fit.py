"""Conditional least squares fitting of the full seasonal ARIMA grid, vectorized across series.

With ``B`` the one-month backshift operator and ``w`` the series after any differencing, the
model is::

    (1 - ar B)(1 - lag B^12) w = intercept + (1 + ma B)(1 + error B^12) e

Pre-sample values are treated as zero. Every residual is then a true one-step forecast error over
the same months, so orders with different differencing are comparable.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from tillwise.functions.seasonal_fit import (
    MAX_ERROR_WEIGHT,
    SEASONAL_PERIOD,
    column_dot,
    fit_series_blocks,
)
from tillwise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ARIMA_FIELDS = (
    "intercept",
    "ar_weight",
    "ma_weight",
    "lag_weight",
    "error_weight",
    "sse",
    "next",
)

# (p, d, q, P, D, Q)
ArimaOrder = tuple[int, int, int, int, int, int]

_INTERCEPT, _AR, _MA, _SEASONAL_AR, _SEASONAL_MA = range(5)
_MA_LAGS = {_MA: 1, _SEASONAL_MA: SEASONAL_PERIOD}
_WEIGHT_BOUNDS = np.array(
    [[np.inf], [np.inf], [MAX_ERROR_WEIGHT], [np.inf], [MAX_ERROR_WEIGHT]]
)

# Fits that do not converge within this many steps are excluded from model selection.
MAX_STEPS = 500

_MIN_IMPROVEMENT = 1e-4
_RIDGE = 1e-9

# The batch size is chosen to fit in the CPU cache. Once only a few fits remain unconverged, call
# overhead dominates each step, so they are deferred and batched with other orders' stragglers.
_FITS_AT_ONCE, _STRAGGLERS = 2048, 96


class _FitState(NamedTuple):
    """Optimizer state for a batch of fits, indexed along the last axis.

    ``place`` is each fit's index in the results array and ``following`` is its next forecast.
    """

    place: np.ndarray
    w: np.ndarray
    scored: np.ndarray
    free: np.ndarray
    weights: np.ndarray
    errors: np.ndarray
    sse: np.ndarray
    following: np.ndarray
    damping: np.ndarray
    steps: np.ndarray
    months: np.ndarray

    def only(self, mask: np.ndarray) -> _FitState:
        """Return the fits selected by a boolean mask."""
        indices = np.flatnonzero(mask)
        return self._make(values.take(indices, -1, mode="wrap") for values in self)


def free_weight_indices(order: ArimaOrder) -> np.ndarray:
    """Return the indices of the weights an order estimates. Differencing removes the intercept."""
    p, d, q, seasonal_p, seasonal_d, seasonal_q = order
    return np.flatnonzero([not (d or seasonal_d), p, q, seasonal_p, seasonal_q])


def fit_arima_orders(series: Column, orders: Sequence[ArimaOrder]) -> Column:
    """Fit each series and return an array with each order's weights, SSE and next forecast."""
    return fit_series_blocks(
        series,
        lambda y, scored: _solve_arima_orders(y, scored, orders),
        len(orders),
        ARIMA_FIELDS,
    )


def _solve_arima_orders(
    y: np.ndarray, scored: np.ndarray, orders: Sequence[ArimaOrder]
) -> np.ndarray:
    """Run Levenberg-Marquardt for every order and series, starting from zero AR and MA weights."""
    results = np.empty((len(ARIMA_FIELDS), len(orders) * y.shape[1]))
    pending: list[_FitState] = []
    for fits in _iter_initial_fits(y, scored, orders):
        pending.append(_iterate_until_converged(fits, results, _STRAGGLERS))
        if len(pending) * _STRAGGLERS > _FITS_AT_ONCE:
            pending = [
                _iterate_until_converged(_concat_fits(pending), results, _STRAGGLERS)
            ]
    _iterate_until_converged(_concat_fits(pending), results, 0)
    return results.reshape(len(ARIMA_FIELDS), len(orders), -1).swapaxes(0, 1)


def _iter_initial_fits(
    y: np.ndarray, scored: np.ndarray, orders: Sequence[ArimaOrder]
) -> Iterator[_FitState]:
    """Yield the initial state for each order, in batches of at most ``_FITS_AT_ONCE`` series."""
    all_indices = np.arange(y.shape[1])
    for batch_indices in np.array_split(
        all_indices, -(-len(all_indices) // _FITS_AT_ONCE)
    ):
        series = y.take(batch_indices, 1)
        mask = scored.take(batch_indices, 1)
        months = mask.sum(0).astype(int)
        for order_index, order in enumerate(orders):
            _, d, _, _, seasonal_d, _ = order
            w = _difference(series, SEASONAL_PERIOD) if seasonal_d else series
            w = _difference(w, 1) if d else w
            weights = np.zeros((len(_WEIGHT_BOUNDS), len(batch_indices)))
            free = np.zeros(weights.shape, bool)
            free[free_weight_indices(order)] = True
            if free[_INTERCEPT, 0]:
                weights[_INTERCEPT] = column_dot(w[SEASONAL_PERIOD:], mask) / months
            result_indices = order_index * len(all_indices) + batch_indices
            evaluation = _evaluate_weights(w, mask, months, weights)
            damping = np.full(len(batch_indices), 1e-3)
            steps = np.zeros(len(batch_indices), int)
            yield _FitState(
                result_indices,
                w,
                mask,
                free,
                weights,
                *evaluation,
                damping,
                steps,
                months,
            )


def _concat_fits(states: Sequence[_FitState]) -> _FitState:
    return _FitState._make(np.concatenate(values, axis=-1) for values in zip(*states))


def _iterate_until_converged(
    fits: _FitState, results: np.ndarray, max_remaining: int
) -> _FitState:
    """Iterate until at most ``max_remaining`` fits are unfinished, and return those fits.

    Finished fits are written to ``results``, with a NaN SSE if they failed to converge.
    """
    active = fits.free.any(0)
    while True:
        done = ~active | (fits.steps >= MAX_STEPS)
        if done.any():
            outputs = np.vstack(
                [fits.weights, np.where(active, np.nan, fits.sse), fits.following]
            )
            results[:, fits.place[done]] = outputs[:, done]
            fits = fits.only(~done)
        if len(fits.place) <= max_remaining:
            return fits
        fits, active = _levenberg_marquardt_step(fits)


def _levenberg_marquardt_step(fits: _FitState) -> tuple[_FitState, np.ndarray]:
    """Try one step, accepting it where SSE improves. Return the fits and an unconverged mask."""
    trial_weights = _damped_step(fits)
    errors, sse, forecast = _evaluate_weights(
        fits.w, fits.scored, fits.months, trial_weights
    )
    improvement = 1 - sse / fits.sse
    accepted = improvement > 0
    updates = {
        "weights": trial_weights,
        "errors": errors,
        "sse": sse,
        "following": forecast,
    }
    rejected_indices = np.flatnonzero(~accepted)
    for name, values in updates.items():
        values[..., rejected_indices] = getattr(fits, name).take(rejected_indices, -1)
    damping = np.where(accepted, fits.damping / 4 + _RIDGE, fits.damping * 4 + 0.25)
    return (
        fits._replace(**updates, damping=damping, steps=fits.steps + 1),
        np.abs(improvement) > _MIN_IMPROVEMENT,
    )


def _damped_step(fits: _FitState) -> np.ndarray:
    """Return the weights after a damped Gauss-Newton step, holding those at active bounds fixed."""
    is_estimated = fits.free.any(1)
    free_indices = [
        index
        for index in (_MA, _INTERCEPT, _AR, _SEASONAL_AR, _SEASONAL_MA)
        if is_estimated[index]
    ]
    jacobian = _compute_jacobian(fits, free_indices)
    weights = fits.weights[free_indices]
    neg_gradient = np.einsum("tis,ts->is", jacobian, fits.errors)
    updatable = fits.free[free_indices] & (
        (np.abs(weights) < _WEIGHT_BOUNDS[free_indices]) | (neg_gradient * weights < 0)
    )
    normal_matrix = []
    for row in range(len(free_indices)):
        products = np.einsum("tis,ts->is", jacobian[:, row:], jacobian[:, row])
        products *= updatable[row:] & updatable[row]
        products[0] += products[0] * fits.damping + _RIDGE
        normal_matrix.append(products)
    new_weights = fits.weights.copy()
    new_weights[free_indices] += _solve_symmetric(
        normal_matrix, neg_gradient * updatable
    )
    return np.minimum(np.maximum(new_weights, -_WEIGHT_BOUNDS), _WEIGHT_BOUNDS)


def _solve_symmetric(rows: list[np.ndarray], rhs: np.ndarray) -> np.ndarray:
    """Solve symmetric positive definite systems in place, given their upper-triangle rows."""
    for index, row in enumerate(rows):
        for offset in range(1, len(row)):
            factor = row[offset] / row[0]
            rows[index + offset] -= factor * row[offset:]
            rhs[index + offset] -= factor * rhs[index]
    for index, row in reversed(list(enumerate(rows))):
        rhs[index] = (rhs[index] - (row[1:] * rhs[index + 1 :]).sum(0)) / row[0]
    return rhs


def _evaluate_weights(
    w: np.ndarray, scored: np.ndarray, months: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the one-step errors for the scored months, their SSE and the next forecast."""
    ar_filtered = _subtract_lagged(w, weights[_AR], 1)
    expected = weights[_INTERCEPT]
    if weights[_SEASONAL_AR].any():
        expected = expected + weights[_SEASONAL_AR] * ar_filtered[:-SEASONAL_PERIOD]
    errors = ar_filtered[SEASONAL_PERIOD:] - expected
    for index, lag in _MA_LAGS.items():
        _invert_ma_in_place(errors, weights[index], lag)
    # The month after a series ends is zero-padded, so its residual is the negated forecast.
    forecast = -errors[months, np.arange(len(months))]
    errors *= scored
    return errors, column_dot(errors, errors), forecast


def _compute_jacobian(fits: _FitState, free_indices: Sequence[int]) -> np.ndarray:
    """Return the negated Jacobian of the errors, with shape (months, weights, fits).

    ``free_indices`` must list the non-seasonal MA term first and the seasonal MA term last, since
    neither term's filter is applied to the other's derivative.
    """
    w = fits.w
    weights = fits.weights
    errors = fits.errors
    jacobian = np.empty((len(errors), len(free_indices), errors.shape[1]))
    for index, derivative in zip(free_indices, jacobian.swapaxes(0, 1)):
        if index in _MA_LAGS:
            lag = _MA_LAGS[index]
            derivative[:lag], derivative[lag:] = 0, errors[:-lag]
        elif index == _AR:
            derivative[:] = _subtract_lagged(w, weights[_SEASONAL_AR], SEASONAL_PERIOD)[
                SEASONAL_PERIOD - 1 : -1
            ]
        elif index == _SEASONAL_AR:
            derivative[:] = _subtract_lagged(w[:-SEASONAL_PERIOD], weights[_AR], 1)
        else:
            derivative[:] = 1
    _invert_ma_in_place(
        jacobian[:, : len(free_indices) - (_SEASONAL_MA in free_indices)],
        weights[_MA],
        1,
    )
    _invert_ma_in_place(
        jacobian[:, int(_MA in free_indices) :], weights[_SEASONAL_MA], SEASONAL_PERIOD
    )
    # All series in a block end in the same year, so only that year needs masking.
    jacobian[-SEASONAL_PERIOD:] *= fits.scored[-SEASONAL_PERIOD:, None]
    return jacobian


def _invert_ma_in_place(shocks: np.ndarray, weight: np.ndarray, lag: int) -> None:
    """Solve ``e[t] + weight * e[t - lag] = shocks[t]`` for ``e``, in place."""
    if weight.any():
        periods = list(
            shocks.reshape(-1, lag, *shocks.shape[1:]) if lag > 1 else shocks
        )
        for previous, current in zip(periods, periods[1:]):
            current -= weight * previous


def _subtract_lagged(values: np.ndarray, weight: np.ndarray, lag: int) -> np.ndarray:
    if not weight.any():
        return values
    result = np.empty_like(values)
    result[:lag] = values[:lag]
    np.subtract(
        values[lag:],
        np.multiply(weight, values[:-lag], out=result[lag:]),
        out=result[lag:],
    )
    return result


def _difference(values: np.ndarray, lag: int) -> np.ndarray:
    return np.concatenate([np.zeros_like(values[:lag]), values[lag:] - values[:-lag]])
