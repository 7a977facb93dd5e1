"""Test the model-fitting jobs against brute-force results for each key."""

import math
from collections import defaultdict
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from functools import cache

import pytest

from tests import brute_force
from tests.support import assert_matches_sql, month, collect_sorted_rows, run_sql
from tillwise.plans import forecasting, forecasting_sql, publishing, segmentation


@dataclass(frozen=True)
class MonthlyHistory:
    """One key's monthly values, zero-filled from its first month with sales through ``last``."""

    sold: dict[date, Fraction]
    last: date

    @property
    def values(self):
        first_month = min(self.sold)
        n_months = (
            (self.last.year - first_month.year) * 12
            + self.last.month
            - first_month.month
            + 1
        )
        return [
            self.sold.get(month(index, first_month), Fraction(0))
            for index in range(n_months)
        ]

    @property
    def y(self):
        return [math.log1p(value) for value in self.values]

    @property
    def mean(self):
        return sum(self.values) / len(self.values)

    @property
    def recent_mean(self):
        recent = [self.sold[month_start] for month_start in sorted(self.sold)[-6:]]
        return sum(recent) / len(recent)


@cache
def histories(data_dir, kind):
    sales_by_key = defaultdict(dict)
    for row_kind, key, month_start, value in collect_sorted_rows(
        run_sql(data_dir, forecasting_sql.MONTHLY_VALUES)
    ):
        if row_kind == kind:
            sales_by_key[key][month_start] = Fraction(value)
    return {
        key: MonthlyHistory(months, max(months)) for key, months in sales_by_key.items()
    }


def weights(row):
    return row.intercept, row.lag_weight, row.error_weight


def score(row, y):
    """Check a row's coefficients against its seasonal order's constraints and return their AIC."""
    fixed_coefficients = {
        "000": {"lag_weight": 0, "error_weight": 0},
        "001": {"lag_weight": 0},
        "010": {"intercept": 0, "lag_weight": 1, "error_weight": 0},
        "011": {"intercept": 0, "lag_weight": 1},
        "100": {"error_weight": 0},
    }[row.seasonal_order]
    assert {name: row[name] for name in fixed_coefficients} == fixed_coefficients
    assert abs(row.error_weight) <= 0.9
    sse = sum(error**2 for error in brute_force.errors(y, *weights(row)))
    return brute_force.aic(
        sse, len(y), brute_force.FORM_PARAMETER_COUNTS[row.seasonal_order]
    )


def verify_fit_and_forecast(row, history, months=12):
    """Check that the row's model is a best fit and return its forecast."""
    y = history.y
    if len(y) < 16:
        assert (row.seasonal_order, *weights(row)) == (
            "000",
            pytest.approx(sum(y) / len(y)),
            0,
            0,
        )
    else:
        assert score(row, y) <= min(brute_force.min_aic_by_form(y).values()) + 0.01
    return brute_force.forecast(y, *weights(row), months)


def group_rows_by_key(df, key):
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row[1]):
        groups[str(row[key])].append(row)
    return groups


def test_each_candidate_minimizes_aic_for_its_seasonal_order(spark, any_dir):
    products = histories(any_dir, "product")
    fits = group_rows_by_key(
        forecasting.product_seasonal_fits(spark, any_dir), "stockcode"
    )
    assert set(fits) == {
        code for code, history in products.items() if len(history.y) >= 16
    }
    for code, rows in fits.items():
        y = products[code].y
        min_aics = brute_force.min_aic_by_form(y)
        assert [row.seasonal_order for row in rows] == list(min_aics)
        assert [row for row in rows if row.chosen] == [
            min(rows, key=lambda row: row.aic)
        ]
        for row in rows:
            assert row.n_months == len(y)
            assert row.sse == pytest.approx(
                sum(e**2 for e in brute_force.errors(y, *weights(row)))
            )
            assert row.aic == pytest.approx(score(row, y))
            assert row.aic <= min_aics[row.seasonal_order] + 0.01


def test_training_stores_best_model_for_every_key(spark, any_dir):
    models = forecasting.train_forecast_models(spark, any_dir).collect()
    keys = [
        (kind, key)
        for kind in ("customer", "product")
        for key in histories(any_dir, kind)
    ]
    assert sorted((row.kind, row.entity_key) for row in models) == sorted(keys)
    for row in models:
        history = histories(any_dir, row.kind)[row.entity_key]
        verify_fit_and_forecast(row, history)
        assert (row.n_months, row.last_month) == (len(history.y), history.last)
        assert row.aic == (
            pytest.approx(score(row, history.y)) if row.n_months >= 16 else None
        )


def test_scoring_from_saved_models_matches_retraining(spark, tiny_dir, warehouse):
    warehouse.replace(
        "fact_ventas", spark.read.parquet(f"{tiny_dir}/fact_ventas.parquet")
    )
    forecasting.train_forecast_models(spark, warehouse.root, target=warehouse.root)
    columns = ["stockcode", "fecha_prediccion", "cantidad_predicha"]
    scored_df = publishing.publish_product_forecasts(spark, warehouse.root).select(
        columns
    )
    retrained_df = forecasting.forecast_all_products(spark, tiny_dir).select(columns)
    assert collect_sorted_rows(scored_df) == collect_sorted_rows(retrained_df)


def test_product_forecasts_match_fitted_models(spark, any_dir):
    products = histories(any_dir, "product")
    result = group_rows_by_key(
        forecasting.forecast_all_products(spark, any_dir), "stockcode"
    )
    assert set(result) == set(products)
    for code, rows in result.items():
        history = products[code]
        raw = verify_fit_and_forecast(rows[0], history)
        expected = [history.recent_mean] * 12 if max(raw) >= 2**63 else raw
        forecast_months = [month(step, history.last) for step in range(1, 13)]
        assert [row.fecha_prediccion for row in rows] == forecast_months
        units = [max(0, round(value)) for value in expected]
        assert [row.cantidad_predicha for row in rows] == pytest.approx(
            units, rel=1e-12
        )


def test_customer_forecasts_match_fitted_models_with_guardrails(spark, any_dir):
    customers = histories(any_dir, "customer")
    result = group_rows_by_key(
        forecasting.forecast_all_customers(spark, any_dir), "customer_id"
    )
    assert set(result) == set(customers)
    for key, rows in result.items():
        history = customers[key]
        raw = verify_fit_and_forecast(rows[0], history)
        limit, mean = 3 * max(history.values), float(round(history.mean, 2))
        expected = [mean if value > limit else max(0, value) for value in raw]
        assert [row.monto_predicho for row in rows] == pytest.approx(
            expected, abs=0.00500001
        )
        if len(history.values) == 1:
            assert {row.monto_predicho for row in rows} == {mean}


@pytest.mark.parametrize(
    ("job", "kind", "as_key", "tolerance"),
    [
        (forecasting.next_month_product_forecast, "product", str, 0.5),
        (forecasting.next_month_customer_forecast, "customer", int, 0.00500001),
    ],
)
def test_forecasts_next_month_for_top_keys(
    spark, any_dir, job, kind, as_key, tolerance
):
    history_by_key = histories(any_dir, kind)
    top_keys = sorted(
        history_by_key, key=lambda key: (-sum(history_by_key[key].values), as_key(key))
    )[:5]
    rows = job(spark, any_dir).collect()
    assert sorted(str(row[0]) for row in rows) == sorted(top_keys)
    assert [row[3] for row in rows] == sorted((row[3] for row in rows), reverse=True)
    for row in rows:
        history = history_by_key[str(row[0])]
        (raw,) = verify_fit_and_forecast(row, history, months=1)
        limit = 1e6 if kind == "product" else min(1e5, 2 * max(history.values))
        assert abs(row[3] - (history.mean if raw > limit else max(0, raw))) <= tolerance
        assert (
            row.mes_prediccion
            == f"{month(1, max(history_by_key[key].last for key in top_keys)):%Y-%m}"
        )


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (forecasting.product_forecast_backtest, "product"),
        (forecasting.customer_forecast_backtest, "customer"),
    ],
)
def test_backtest_trains_only_on_data_before_cutoff(spark, any_dir, job, kind):
    cutoff = date(2010, 12, 1)
    history_by_key = histories(any_dir, kind)
    result = group_rows_by_key(job(spark, any_dir), 0)
    assert set(result) == {
        key for key in history_by_key if min(history_by_key[key].sold) < cutoff
    }
    for key, rows in result.items():
        monthly_sales = history_by_key[key].sold
        train = MonthlyHistory(
            {day: monthly_sales[day] for day in monthly_sales if day < cutoff},
            month(-1, cutoff),
        )
        raw_forecasts = verify_fit_and_forecast(rows[0], train)
        baseline = float(train.recent_mean)
        assert [row.fecha_prediccion for row in rows] == [
            month(i, cutoff) for i in range(12)
        ]
        for row, raw in zip(rows, raw_forecasts):
            actual = float(monthly_sales.get(row.fecha_prediccion, 0))
            predicted = float(train.mean) if raw > 1e6 else max(0, raw)
            if kind == "customer":
                guarded = train.mean if raw > 3 * max(train.values) else max(0, raw)
                predicted = round(row.model_spend, 2)
                assert abs(predicted - guarded) <= 0.00500001
            expected = (
                actual,
                baseline,
                abs(baseline - actual),
                predicted,
                abs(predicted - actual),
            )
            assert row[2:7] == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_full_grid_metrics_match_coefficients_and_aic_is_no_worse_than_seasonal_fits(
    spark, any_dir
):
    rows = forecasting.full_grid_model_search(spark, any_dir).collect()
    assert len(rows) == len(histories(any_dir, "product")) + len(
        histories(any_dir, "customer")
    )
    for row in rows:
        y = histories(any_dir, row.kind)[row.entity_key].y
        if len(y) < 16:
            assert (row.n_fits, row.aic, row.intercept) == (
                0,
                None,
                pytest.approx(sum(y) / len(y)),
            )
            continue
        p, d, q, seasonal_p, seasonal_d, seasonal_q = map(int, row[4] + row[5])
        free_mask = [not (d or seasonal_d), p, q, seasonal_p, seasonal_q]
        coefficients = [
            row.intercept,
            row.ar_weight,
            row.ma_weight,
            row.lag_weight,
            row.error_weight,
        ]
        assert all(
            is_free or weight == 0 for is_free, weight in zip(free_mask, coefficients)
        )
        *residuals, next_residual = brute_force.arima_errors(
            [*y, 0.0], d, seasonal_d, *coefficients
        )
        assert row.sse == pytest.approx(sum(error**2 for error in residuals), abs=1e-9)
        assert row.aic == pytest.approx(
            brute_force.aic(row.sse, len(y), sum(free_mask) + 1)
        )
        assert row.aic <= min(brute_force.min_aic_by_form(y).values()) + 1
        assert row.n_fits == 64 or len(y) - 12 <= 6
        if row.outcome == "model":
            assert row.forecast_value == pytest.approx(
                math.expm1(-next_residual), abs=0.5001
            )


def test_full_grid_stops_at_max_fits(spark, tiny_dir):
    rows = forecasting.full_grid_model_search(spark, tiny_dir, max_fits=5).collect()
    assert {row.n_fits for row in rows} == {0, 5}
    assert {row.nonseasonal_order for row in rows} == {"000"}
    assert {row.seasonal_order for row in rows} <= set(
        brute_force.FORM_PARAMETER_COUNTS
    )


def test_fallback_jitter_is_bounded_and_deterministic_per_seed(spark, shop_dir):
    result = forecasting.fallback_forecasts(spark, shop_dir)
    recent_means_df = result.drop("forecast_value")
    assert_matches_sql(recent_means_df, shop_dir, forecasting_sql.TOP_KEY_RECENT_MEANS)
    rows = collect_sorted_rows(result)
    for kind, max_jitter, rounding_step in (
        ("product", 0.15, 1),
        ("customer", 0.10, 0.01),
    ):
        pairs = [
            (base, value) for row_kind, _, _, base, value in rows if row_kind == kind
        ]
        assert all(
            abs(value - base) <= max_jitter * base + rounding_step / 2
            for base, value in pairs
        )
        factors = [value / base for base, value in pairs]
        assert (
            min(factors) < 1 - 0.7 * max_jitter and max(factors) > 1 + 0.7 * max_jitter
        )
    assert collect_sorted_rows(forecasting.fallback_forecasts(spark, shop_dir)) == rows
    assert (
        collect_sorted_rows(forecasting.fallback_forecasts(spark, shop_dir, seed=1))
        != rows
    )


def test_partial_retraining_preserves_other_stored_models(spark, tiny_dir, warehouse):
    target_kwargs = {"target": warehouse.root}
    top_products = forecasting.next_month_product_forecast(
        spark, tiny_dir, **target_kwargs
    ).collect()
    trained_codes = {row.stockcode for row in top_products}
    segmentation.train_customer_segments(spark, tiny_dir, **target_kwargs)
    assert warehouse.read("segment_models").count() == 5
    for job in (
        publishing.publish_product_forecasts,
        publishing.publish_customer_forecasts,
    ):
        before, after = collect_sorted_rows(job(spark, tiny_dir)), collect_sorted_rows(
            job(spark, tiny_dir, **target_kwargs)
        )
        unchanged = [row for row in before if row[0] not in trained_codes]
        assert unchanged and unchanged == [
            row for row in after if row[0] not in trained_codes
        ]


def test_publishes_recursive_forecasts_from_best_grid_models(spark, any_dir):
    result = forecasting.publish_full_grid_forecasts(spark, any_dir)
    rows_by_key = defaultdict(list)
    for row in result.orderBy("fecha_prediccion").collect():
        rows_by_key[row.kind, row.entity_key].append(row)
    assert len(rows_by_key) == len(histories(any_dir, "product")) + len(
        histories(any_dir, "customer")
    )
    for (kind, key), rows in rows_by_key.items():
        history, first_row = histories(any_dir, kind)[key], rows[0]
        y = history.y
        params = (
            int(first_row.arima_order[1]),
            int(first_row.seasonal_order[1]),
            *first_row[7:],
        )
        if len(y) < 16:
            y = [first_row.intercept] * 12
        assert [row[2] for row in rows] == [
            month(step, history.last) for step in range(1, 13)
        ]
        for _ in rows:
            y.append(-brute_force.arima_errors([*y, 0.0], *params)[-1])
        if max(map(abs, y)) > 40:
            continue
        for row, raw in zip(rows, map(math.expm1, y[-12:])):
            assert row.raw_forecast == pytest.approx(raw, rel=1e-5, abs=1e-5)
            exceeds_limit = kind == "customer" and raw > 3 * max(history.values)
            guarded = history.mean if exceeds_limit else max(row.raw_forecast, 0)
            assert abs(row.forecast_value - guarded) <= (
                0.5 if kind == "product" else 0.00500001
            )
