"""Seasonal models for monthly time series: fitting, model selection by AIC and forecasting.

With ``y = ln(1 + value)``, the model is::

    y[t] = intercept + lag_weight * y[t-12] + error_weight * e[t-12] + e[t]

``seasonal_order`` identifies the seasonal ARIMA form (P, D, Q), which determines which of the three
coefficients are estimated. All forms are scored on the same months, those after the first year, so
their AICs (Akaike, 1974) are comparable.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    expm1,
    expr,
    flatten,
    floor,
    greatest,
    inline_outer,
    isnan,
    isnotnull,
    isnull,
    lit,
    log,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillwise.functions.arima_fit import (
    ARIMA_FIELDS,
    ArimaOrder,
    fit_arima_orders,
    free_weight_indices,
)
from tillwise.functions.seasonal_fit import (
    SEASONAL_PERIOD,
    SEASONAL_FIELDS,
    fit_seasonal_forms,
)

COEFFICIENTS = ("seasonal_order", "intercept", "lag_weight", "error_weight")

# Additional columns for grid search models. These are null for the five seasonal-only forms.
GRID_COEFFICIENTS = {
    "nonseasonal_order": "string",
    "ar_weight": "double",
    "ma_weight": "double",
}

# All model columns required for forecasting.
MODEL_STATE = (*COEFFICIENTS, *GRID_COEFFICIENTS, "last_values", "last_errors")

# Number of parameters in each form, including the variance.
PARAMETER_COUNT_BY_FORM = {"000": 2, "001": 3, "010": 1, "011": 2, "100": 3}

# Every (p, d, q)(P, D, Q) with terms of order 0 or 1, in search order.
ARIMA_ORDERS: tuple[ArimaOrder, ...] = tuple(product((0, 1), repeat=6))

# One year of warm-up, plus more scored months than any form has parameters.
MIN_MONTHS = 16

_MIN_VARIANCE = 1e-12

# Maximum value and residual lags used by a grid search model.
_VALUES_KEPT = 2 * (SEASONAL_PERIOD + 1)
_ERRORS_KEPT = SEASONAL_PERIOD + 1
_LAGS = [
    months + SEASONAL_PERIOD * years for months, years in product(range(3), repeat=2)
][1:]


def _aic(sse: Column, n_params: Column) -> Column:
    n_obs = col("n_months") - SEASONAL_PERIOD
    variance = greatest(sse / n_obs, lit(_MIN_VARIANCE))
    return n_obs * (log(2 * math.pi * variance) + 1) + 2 * n_params


def _series_mean() -> Column:
    return aggregate("series", lit(0.0), lambda acc, y: acc + y) / col("n_months")


def _has_min_history() -> Column:
    return col("n_months") >= MIN_MONTHS


def _with_fits(series: DataFrame) -> DataFrame:
    """Add ``fits``: the five fitted forms as structs sortable by AIC, or null for short series."""
    form_names = lit(list(PARAMETER_COUNT_BY_FORM))
    param_counts = lit(list(PARAMETER_COUNT_BY_FORM.values()))
    fits = transform(
        fit_seasonal_forms(col("series")),
        lambda fit, index: struct(
            _aic(fit["sse"], param_counts[index]).alias("aic"),
            form_names[index].alias("seasonal_order"),
            *(fit[name].alias(name) for name in SEASONAL_FIELDS),
        ),
    )
    return series.withColumn("fits", when(_has_min_history(), fits))


def candidate_fits(series: DataFrame) -> DataFrame:
    """Return a row per form for series with enough history; ``chosen`` marks the lowest AIC."""
    fitted = _with_fits(series.where(_has_min_history()))
    return (
        fitted.withColumn("best", array_min("fits")["seasonal_order"])
        .select("*", inline_outer("fits"))
        .withColumn("chosen", col("seasonal_order") == col("best"))
        .drop("fits", "best")
    )


def fit_models(series: DataFrame) -> DataFrame:
    """Add each series' best model, with the last year's values and residuals for forecasting.

    Series that are too short or have no valid fit fall back to a constant mean model with null AIC.
    """
    best = col("best")
    has_valid_fit = best.isNotNull() & ~isnan(best["aic"])
    fallback = {
        "seasonal_order": "000",
        "intercept": _series_mean(),
        "lag_weight": 0.0,
        "error_weight": 0.0,
        "aic": None,
    }
    models = (
        _with_fits(series)
        .withColumn("best", array_min("fits"))
        .withColumns(
            {
                name: when(has_valid_fit, best[name]).otherwise(value)
                for name, value in fallback.items()
            }
        )
    )
    last_year_indices = sequence(col("n_months") - SEASONAL_PERIOD, col("n_months") - 1)
    padded = concat(array_repeat(lit(0.0), SEASONAL_PERIOD), col("series"))
    return models.drop("fits", "best").withColumns(
        {
            "last_values": F.slice(padded, -SEASONAL_PERIOD, SEASONAL_PERIOD),
            "last_errors": transform(last_year_indices, _error_at),
            **{
                name: lit(None).cast(dtype) for name, dtype in GRID_COEFFICIENTS.items()
            },
        }
    )


def _error_at(index: Column) -> Column:
    """Compute the residual at ``index`` recursively from the same month in earlier years."""
    y = col("series")

    def next_error(prev_error: Column, t: Column) -> Column:
        predicted = col("intercept") + col("lag_weight") * y[t - SEASONAL_PERIOD]
        return y[t] - predicted - col("error_weight") * prev_error

    same_month_indices = sequence(
        index % SEASONAL_PERIOD + SEASONAL_PERIOD, index, lit(SEASONAL_PERIOD)
    )
    return when(
        index >= SEASONAL_PERIOD, aggregate(same_month_indices, lit(0.0), next_error)
    ).otherwise(0.0)


def project_forecasts(offset_col: str, horizon: int) -> Column:
    """Forecast ``horizon`` months, after skipping the number of months in ``offset_col``.

    The forecasts are raw and may be NaN or infinite.
    """
    seasonal = when(
        isnull("nonseasonal_order"), _seasonal_projection(col(offset_col), horizon)
    )
    return seasonal.otherwise(_grid_projection(offset_col, horizon))


def _seasonal_projection(offset: Column, horizon: int) -> Column:
    def predict_next_year(y: Column) -> Column:
        return col("intercept") + col("lag_weight") * y

    def forecast_month(y: Column, index: Column) -> Column:
        year_steps = array_repeat(
            lit(0), floor((offset + index) / SEASONAL_PERIOD).cast("int")
        )
        return expm1(aggregate(year_steps, y, lambda acc, _: predict_next_year(acc)))

    first_year = zip_with(
        "last_values",
        "last_errors",
        lambda y, error: predict_next_year(y) + col("error_weight") * error,
    )
    tiled_first_year = flatten(array_repeat(first_year, horizon // SEASONAL_PERIOD + 2))
    return transform(
        F.slice(tiled_first_year, offset % SEASONAL_PERIOD + 1, horizon), forecast_month
    )


def _bind_lag_weights(sql: str) -> Column:
    """Bind the lag weights referenced by a SQL expression built with :func:`_prediction_sql`.

    The non-seasonal and seasonal autoregressive and differencing polynomials are expanded once per
    model rather than at every step of the recursion.
    """

    def expand_polynomial(weight_col: str, order_col: str) -> tuple[str, str, str]:
        diff_order = f"int(substr({order_col}, 2, 1))"
        return "1", f"(-{weight_col} - {diff_order})", f"{weight_col} * {diff_order}"

    nonseasonal = expand_polynomial("ar_weight", "nonseasonal_order")
    seasonal = expand_polynomial("lag_weight", "seasonal_order")
    weights = (
        f"{nonseasonal[lag % SEASONAL_PERIOD]} * {seasonal[lag // SEASONAL_PERIOD]} AS back_{lag}"
        for lag in _LAGS
    )
    return expr(f"transform(array(struct({', '.join(weights)})), memory -> {sql})[0]")


def _prediction_sql(
    lagged_value: Callable[[int], str], lagged_error: Callable[[int], str]
) -> str:
    """Build a grid search model's one-step prediction from SQL for lagged values and residuals."""
    lag_terms = (f"memory.back_{lag} * {lagged_value(lag)}" for lag in _LAGS)
    return f"""intercept - ({" + ".join(lag_terms)}) + ma_weight * {lagged_error(1)}
        + error_weight * ({lagged_error(SEASONAL_PERIOD)} + ma_weight * {lagged_error(SEASONAL_PERIOD + 1)})"""


def _grid_projection(offset_col: str, horizon: int) -> Column:
    """Forecast recursively, one month at a time, treating future residuals as 0."""
    prediction = _prediction_sql(
        lambda lag: f"""if(step < {lag},
            element_at(last_values, step - {lag}), y[step - {lag}])""",
        lambda lag: f"coalesce(get(last_errors, step + {_ERRORS_KEPT - lag}), 0)",
    )
    steps = f"sequence(0, {offset_col} + {horizon - 1})"
    empty_array = "CAST(array() AS array<double>)"
    forecast_sql = (
        f"aggregate({steps}, {empty_array}, (y, step) -> y || array({prediction}))"
    )
    forecasts = transform(
        F.slice(_bind_lag_weights(forecast_sql), -horizon, horizon), expm1
    )
    return when(isnotnull("last_values"), forecasts)


def with_grid_state(models: DataFrame) -> DataFrame:
    """Add the values and residuals needed for forecasting to :func:`search_arima_orders` output.

    The series is left-padded so that its differenced pre-sample values are 0, as during fitting.
    """
    prediction = _prediction_sql(
        lambda lag: f"coalesce(get(extended, t - {lag}), 0)",
        lambda lag: f"element_at(e, -{lag})",
    )
    pad_length = 3 * SEASONAL_PERIOD
    first = pad_length + SEASONAL_PERIOD
    last = "size(extended) - 1"
    scored_indices = f"if({last} < {first}, array(), sequence({first}, {last}))"
    errors_sql = f"""aggregate({scored_indices}, array_repeat(0D, {_ERRORS_KEPT}),
        (e, t) -> slice(e, 2, {_ERRORS_KEPT}) || array(extended[t] - ({prediction})))"""
    padded = expr(f"""
        CASE WHEN seasonal_order LIKE '_1_'
             THEN flatten(array_repeat(slice(series, 1, {SEASONAL_PERIOD}), {pad_length // SEASONAL_PERIOD}))
             ELSE array_repeat(if(nonseasonal_order LIKE '_1_', series[0], 0D), {pad_length})
        END || series""")
    state = {
        "last_values": F.slice("extended", -_VALUES_KEPT, _VALUES_KEPT),
        "last_errors": _bind_lag_weights(errors_sql),
    }
    return models.withColumn("extended", padded).withColumns(state).drop("extended")


def search_arima_orders(
    series: DataFrame, restrict_sparse: bool = False, max_fits: int = len(ARIMA_ORDERS)
) -> DataFrame:
    """Grid search seasonal ARIMA orders and add each series' best model and next-month forecast.

    A fit is skipped if it has no more scored months than parameters, does not converge or has a
    non-finite AIC. The best of the first ``max_fits`` valid fits is selected. With
    ``restrict_sparse``, series with fewer than two positive months get no non-seasonal terms. If
    no fit is valid, the model falls back to the series mean.
    """
    order_names = split(
        lit(",".join("".join(map(str, order)) for order in ARIMA_ORDERS)), ","
    )
    param_counts = lit([len(free_weight_indices(order)) + 1 for order in ARIMA_ORDERS])
    candidates = transform(
        fit_arima_orders(col("series"), ARIMA_ORDERS),
        lambda fit, index: struct(
            _aic(fit["sse"], param_counts[index]).alias("aic"),
            order_names[index].alias("order"),
            param_counts[index].alias("parameters"),
            fit.alias("fit"),
        ),
    )
    seasonal_only = lit(restrict_sparse) & (size("points") < 2)

    def is_valid_fit(candidate: Column) -> Column:
        is_allowed = ~seasonal_only | candidate["order"].startswith("000")
        has_enough_obs = col("n_months") - SEASONAL_PERIOD > candidate["parameters"]
        return is_allowed & has_enough_obs & (F.abs(candidate["aic"]) < math.inf)

    fits = when(
        _has_min_history(), F.slice(F.filter(candidates, is_valid_fit), 1, max_fits)
    )
    order = coalesce("best.order", lit("000000"))
    fallback = {"intercept": _series_mean(), "next": _series_mean(), "sse": lit(None)}
    fit_fields = {
        name: coalesce(f"best.fit.{name}", fallback.get(name, lit(0.0)))
        for name in ARIMA_FIELDS
    }
    model_cols = {
        "n_fits": coalesce(array_size("fits"), lit(0)),
        "nonseasonal_order": substring(order, 1, 3),
        "seasonal_order": substring(order, 4, 3),
        "aic": col("best.aic"),
        "raw_forecast": expm1(fit_fields.pop("next")),
        **fit_fields,
    }
    fitted = series.withColumn("fits", fits).withColumn("best", array_min("fits"))
    return fitted.withColumns(model_cols).drop("fits", "best")
