"""Test time series, guardrails and fallbacks on small histories with known results."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expm1, rint

from tests import brute_force
from tests.support import make_facts_df, month, collect_sorted_rows, make_table_df
from tillwise.functions import arima_fit
from tillwise.functions.arima_fit import fit_arima_orders
from tillwise.operators import forecasts
from tillwise.operators.sales import filter_valid_sales
from tillwise.operators.seasonal import ARIMA_ORDERS, search_arima_orders
from tillwise.operators.series import (
    CUSTOMERS,
    PRODUCTS,
    zero_filled_values,
    build_histories,
    with_filled_series,
)
from tillwise.runtime import create_small_df
from tillwise.sources.model_store import load_forecast_models, save_forecast_models


def make_sales_df(spark, **units_by_code):
    """Build one sale per code and month from January 2008, all for one customer at a price of 1."""
    lines = [
        ("1", month(index), 1, code, units, 1)
        for code, series in units_by_code.items()
        for index, units in enumerate(series)
    ]
    return filter_valid_sales(make_facts_df(spark, lines))


def make_constant_model(model_id, code, intercept, last_month=month(0)):
    state = (last_month, [0.0] * 12, [0.0] * 12, 1)
    return (model_id, "product", code, None, "000", intercept, 0.0, 0.0, None, *state)


def test_extrapolates_seasonal_constant_and_single_month_series(spark):
    pattern = list(range(10, 130, 10))
    sales_df = make_sales_df(spark, seasonal=pattern * 3, steady=[7] * 24, single=[5])
    forecast_df = forecasts.horizon_forecasts(
        forecasts.train_models(build_histories(sales_df, PRODUCTS)), PRODUCTS, 24
    )
    result = forecast_df.orderBy("step").collect()

    def get_values(code, column):
        return [row[column] for row in result if row.stockcode == code]

    assert get_values("seasonal", "forecast_value") == pattern * 2
    assert set(get_values("seasonal", "seasonal_order")) == {"010"}
    assert get_values("steady", "forecast_value") == [7] * 24
    assert get_values("single", "forecast_value") == [5] * 24
    assert get_values("single", "fecha_prediccion")[0] == date(2008, 2, 1)


def test_zero_fills_gaps_between_first_and_last_sales_month(spark):
    history_df = build_histories(
        make_sales_df(spark, A=[0, 2, 0, 6, -3, 1, 0]), PRODUCTS
    )
    assert history_df.select("first_month", zero_filled_values()).first() == (
        month(1),
        [2, 0, 6, 0, 1],
    )


# A raw forecast and each guardrail's expected output for a history with peak 100 and mean 40.
GUARDRAIL_CASES = [
    # raw, product next month, customer next month, product horizon, customer horizon
    (-0.5, 0, 0, 0, 0),
    (2.5, 2, 2.5, 2, 2.5),
    (200.0, 200, 200, 200, 200),
    (250.0, 250, 40, 250, 250),
    (300.004, 300, 40, 300, 300),
    (350.0, 350, 40, 350, 40),
    (2e6, 40, 40, 2e6, 40),
    (1e19, 40, 40, None, 40),
    (math.nan, 40, 40, None, 0),
    (math.inf, 40, 40, None, 40),
]


@pytest.mark.parametrize(("subject", "column"), [(PRODUCTS, 1), (CUSTOMERS, 2)])
def test_guardrails(spark, subject, column):
    rows = [(case[0], 100, 120, 3) for case in GUARDRAIL_CASES]
    raw_df = create_small_df(
        spark, rows, "raw double, peak bigint, total bigint, n_months int"
    )
    next_month = forecasts.apply_next_month_guardrails(
        raw_df, col("raw"), subject
    ).collect()
    assert [row.forecast_value for row in next_month] == [
        case[column] for case in GUARDRAIL_CASES
    ]
    horizon = forecasts.apply_horizon_guardrails(
        raw_df, array("raw"), subject
    ).collect()
    assert [row.guarded and row.guarded[0] for row in horizon] == [
        c[column + 2] for c in GUARDRAIL_CASES
    ]


def test_fallback_covers_top_keys_without_a_usable_model(spark, caplog):
    sales_df = make_sales_df(
        spark, **{f"R{rank}": [100 - rank] for rank in range(1, 9)}
    )
    models = [
        make_constant_model(1, "R1", math.log1p(10)),
        make_constant_model(2, "R2", math.nan),
        make_constant_model(3, "R3", 1.0, last_month=month(1)),
        make_constant_model(4, "R4", math.log1p(30)),
        make_constant_model(5, "R4", math.log1p(40)),
        make_constant_model(6, "never sold", 1.0),
    ]
    models_df = make_table_df(spark, "forecast_models", models)
    scored_df = forecasts.score_keys(
        build_histories(sales_df, PRODUCTS), models_df, PRODUCTS, horizon=1
    )
    forecast_df = forecasts.select_forecasts_with_fallback(
        scored_df, PRODUCTS, horizon=1
    )
    assert collect_sorted_rows(forecast_df.drop("fecha_prediccion")) == [
        ("R1", 10, "model"),
        ("R2", 98, "mean"),
        ("R3", 97, "mean"),
        ("R4", 40, "model"),
        ("R5", 95, "mean"),
    ]
    assert all(
        reason in caplog.text
        for reason in ("overflows", "no_sales", "fitted_beyond_last_sale")
    )


def test_recent_mean_skips_months_without_sales(spark):
    sales_df = make_sales_df(spark, A=[100, 10, 0, 20, 30, 0, 40, 50, 0, 0, 60])
    history_df = build_histories(sales_df, PRODUCTS)
    empty_models_df = make_table_df(spark, "forecast_models", [])
    scored_df = forecasts.score_keys(history_df, empty_models_df, PRODUCTS)
    forecast_df = forecasts.select_forecasts_with_fallback(scored_df, PRODUCTS)
    assert collect_sorted_rows(forecast_df) == [
        ("A", month(11 + step), 35, "mean") for step in range(12)
    ]
    jittered_rows = forecasts.select_forecasts_with_fallback(
        scored_df, PRODUCTS, jitter_seed=3
    ).collect()
    values = {row.forecast_value for row in jittered_rows}
    assert len(values) > 1 and values <= set(range(30, 41))


def test_rejects_zero_horizon(spark):
    with pytest.raises(ValueError, match="horizon"):
        forecasts.raw_forecasts(0)


def test_saving_upserts_models_by_key(spark, warehouse):
    initial_df = make_sales_df(spark, A=[1], B=[2])
    models = {
        subject: forecasts.train_models(build_histories(initial_df, subject))
        for subject in (PRODUCTS, CUSTOMERS)
    }
    save_forecast_models(warehouse, models)
    updates_df = make_sales_df(spark, **{"B": [9], "1": [4]})
    save_forecast_models(
        warehouse,
        {PRODUCTS: forecasts.train_models(build_histories(updates_df, PRODUCTS))},
    )

    level = rint(expm1("intercept"))
    products_df = load_forecast_models(warehouse, PRODUCTS).select("stockcode", level)
    assert collect_sorted_rows(products_df) == [("1", 4), ("A", 1), ("B", 9)]
    customers_df = load_forecast_models(warehouse, CUSTOMERS).select(
        "customer_id", level
    )
    assert collect_sorted_rows(customers_df) == [(1, 3)]
    assert warehouse.read("forecast_models").select("model_id").distinct().count() == 4


def test_restrict_sparse_excludes_nonseasonal_terms(spark):
    series_df = with_filled_series(
        build_histories(make_sales_df(spark, A=[5]), CUSTOMERS, through=month(40))
    )
    assert search_arima_orders(series_df).first().n_fits == 64
    restricted = search_arima_orders(series_df, restrict_sparse=True).first()
    assert (restricted.n_fits, restricted.nonseasonal_order) == (8, "000")


def test_arima_fit_recovers_coefficients_of_simulated_series(spark):
    true_params = c, ar, ma, sar, sma = 1.0, 0.6, 0.3, 0.5, 0.4
    e = np.random.default_rng(5).normal(0, 0.2, 3000)
    e[:13] = 0
    y = [c / (1 - ar) / (1 - sar)] * 13
    for t in range(13, len(e)):
        ar_terms = ar * y[t - 1] + sar * y[t - 12] - ar * sar * y[t - 13]
        y.append(
            c + ar_terms + e[t] + ma * e[t - 1] + sma * e[t - 12] + ma * sma * e[t - 13]
        )
    series_df = create_small_df(spark, [(y,)], "series array<double>")
    (fit,) = series_df.select(
        fit_arima_orders(col("series"), [(1, 0, 1, 1, 0, 1)])
    ).first()[0]

    def compute_sse(params):
        return sum(error**2 for error in brute_force.arima_errors(y, 0, 0, *params))

    # Compare the long-run mean, which is well identified; the intercept alone is sensitive to
    # estimation error in the AR coefficients.
    long_run_mean = fit.intercept / (1 - fit.ar_weight) / (1 - fit.lag_weight)
    assert (long_run_mean, *fit[1:5]) == pytest.approx(
        (y[0], *true_params[1:]), abs=0.08
    )
    perturbed_params = [
        fit[:5] + delta for delta in np.vstack([np.eye(5), -np.eye(5)]) * 0.01
    ]
    assert fit.sse == pytest.approx(compute_sse(fit[:5]))
    assert fit.sse <= min(map(compute_sse, [true_params, *perturbed_params]))


def test_slow_fit_converges_or_returns_nan_at_max_steps(spark, monkeypatch):
    noise = np.random.default_rng(0).normal(3, 1, (400, 20)).tolist()
    series_df = create_small_df(spark, zip(noise), "series array<double>")

    def collect_sse():
        sse_df = series_df.select(
            fit_arima_orders(col("series"), [(1, 0, 1, 1, 0, 1)])[0]["sse"]
        )
        return np.array(sse_df.collect())[:, 0]

    default_sse = collect_sse()
    monkeypatch.setattr(arima_fit, "MAX_STEPS", 30)
    step_limited_sse = collect_sse()
    unconverged = np.isnan(step_limited_sse)
    assert np.isfinite(default_sse[unconverged]).any()
    assert step_limited_sse[~unconverged] == pytest.approx(default_sse[~unconverged])


def test_batching_orders_gives_same_results_in_fewer_solver_steps(monkeypatch):
    observed_mask = np.arange(36)[:, None] < np.tile(np.arange(24, 36), 5)
    y = np.random.default_rng(1).normal(3, 1, observed_mask.shape) * observed_mask
    score_mask = observed_mask[12:].astype(float)
    original_step = arima_fit._damped_step
    calls = []
    monkeypatch.setattr(
        arima_fit, "_damped_step", lambda fits: calls.append(1) or original_step(fits)
    )
    batched = arima_fit._solve_arima_orders(y, score_mask, ARIMA_ORDERS)
    batched_steps = len(calls)
    unbatched = np.concatenate(
        [
            arima_fit._solve_arima_orders(y, score_mask, [order])
            for order in ARIMA_ORDERS
        ]
    )
    assert batched == pytest.approx(unbatched, nan_ok=True)
    assert 3 * batched_steps < len(calls) - batched_steps
