"""Conditional least squares fitting of the five seasonal forms (Box and Jenkins, 1970).

Moving-average errors are recursive, which Spark can express only with interpreted lambda functions.
This Arrow UDF vectorizes the recursion across a batch of series, using arrays of shape
(months, series). It only estimates coefficients; series construction, scoring, model selection
and forecasting stay in Spark. Errors are set to zero in a series' first year, and the sum of
squared errors (SSE) covers the remaining months.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillwise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

SEASONAL_PERIOD = 12
MAX_ERROR_WEIGHT = 0.9

SEASONAL_FIELDS = ("intercept", "lag_weight", "error_weight", "sse")
_ERROR_WEIGHT = SEASONAL_FIELDS.index("error_weight")
_SSE = SEASONAL_FIELDS.index("sse")

# Maps zero-padded series and a 0/1 mask of their scored months to a (fits, fields, series) array.
Solver = Callable[[np.ndarray, np.ndarray], np.ndarray]


def fit_seasonal_forms(series: Column) -> Column:
    """Return each series' best-fit coefficients for the forms 000, 001, 010, 011 and 100."""
    return fit_series_blocks(series, _solve_seasonal_forms, 5, SEASONAL_FIELDS)


def fit_series_blocks(
    series: Column, solver: Solver, n_fits: int, fields: Sequence[str]
) -> Column:
    """Run a solver on blocks of series that span the same number of years.

    Series with ``SEASONAL_PERIOD`` months or fewer are too short to fit and yield NaN.
    """

    def fit_batch(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        values = batch.flatten().to_numpy()
        years = lengths // SEASONAL_PERIOD + 1
        fits = np.full((len(fields), len(lengths), n_fits), np.nan)
        for n_years in np.unique(years[lengths > SEASONAL_PERIOD]):
            in_block = (years == n_years) & (lengths > SEASONAL_PERIOD)
            observed = np.arange(n_years * SEASONAL_PERIOD)[:, None] < lengths[in_block]
            y = np.zeros(observed.shape)
            y.T[observed.T] = values[np.repeat(in_block, lengths)]
            with np.errstate(all="ignore"):
                fits[:, in_block] = solver(
                    y, observed[SEASONAL_PERIOD:].astype(float)
                ).transpose(1, 2, 0)
        structs = pa.StructArray.from_arrays(
            [field.ravel() for field in fits], names=fields
        )
        return pa.ListArray.from_arrays(np.arange(len(lengths) + 1) * n_fits, structs)

    result_type = f"array<struct<{', '.join(f'{name} double' for name in fields)}>>"
    return arrow_udf(fit_batch, result_type)(series)


def column_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the column-wise dot product of two (months, series) arrays."""
    return np.einsum("ts,ts->s", left, right)


def invert_moving_average(
    shocks: np.ndarray, weight: np.ndarray, lag: int
) -> np.ndarray:
    """Solve ``e[t] + weight * e[t - lag] = shocks[t]`` for ``e``."""
    errors = shocks.copy()
    for start in range(lag, len(errors), lag):
        errors[start : start + lag] -= weight * errors[start - lag : start]
    return errors


def _solve_seasonal_forms(y: np.ndarray, scored: np.ndarray) -> np.ndarray:
    current = y[SEASONAL_PERIOD:]
    lagged = y[:-SEASONAL_PERIOD] * scored
    zeros = np.zeros(y.shape[1])
    ones = np.ones(y.shape[1])

    def fit(
        lag_weight: np.ndarray, error_weight: np.ndarray, has_intercept: bool
    ) -> np.ndarray:
        errors = invert_moving_average(
            current - lag_weight * lagged, error_weight, SEASONAL_PERIOD
        )
        errors *= scored
        intercept = zeros
        if has_intercept:
            step_response = (
                invert_moving_average(scored, error_weight, SEASONAL_PERIOD) * scored
            )
            intercept = column_dot(errors, step_response) / column_dot(
                step_response, step_response
            )
            errors -= intercept * step_response
        return np.array(
            [intercept, lag_weight, error_weight, column_dot(errors, errors)]
        )

    def search_error_weight(lag_weight: np.ndarray, has_intercept: bool) -> np.ndarray:
        """Grid-search the error weight in steps of 0.1, then refine it by halving the step."""

        def update_best(best: np.ndarray, weight: np.ndarray) -> np.ndarray:
            trial = fit(
                lag_weight,
                weight.clip(-MAX_ERROR_WEIGHT, MAX_ERROR_WEIGHT),
                has_intercept,
            )
            return np.where(trial[_SSE] < best[_SSE], trial, best)

        best = fit(lag_weight, zeros, has_intercept)
        for tenths in range(-9, 10):
            best = update_best(best, zeros + tenths / 10)
        for step in 0.05 / 2 ** np.arange(5):
            center = best[_ERROR_WEIGHT]
            best = update_best(update_best(best, center - step), center + step)
        return best

    centered = (lagged - lagged.sum(0) / scored.sum(0)) * scored
    sum_squares = column_dot(centered, centered)
    sum_products = column_dot(centered, current - current.sum(0) / scored.sum(0))
    slope = np.where(sum_squares > 1e-20, sum_products / sum_squares, 0.0)
    return np.array(
        [
            fit(zeros, zeros, has_intercept=True),
            search_error_weight(zeros, has_intercept=True),
            fit(ones, zeros, has_intercept=False),
            search_error_weight(ones, has_intercept=False),
            fit(slope, zeros, has_intercept=True),
        ]
    )
