"""Jobs that fit monthly models and forecast product units and customer spend."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, lit, log1p, posexplode

from tillwise.functions.dates import month_label
from tillwise.operators import forecasts
from tillwise.operators.forecasts import HORIZON, MIN_FORECAST_KEYS
from tillwise.operators.joins import filter_by_keys
from tillwise.operators.sales import DEFAULT_COUNTRY, with_country, with_description
from tillwise.operators.seasonal import (
    ARIMA_ORDERS,
    COEFFICIENTS,
    candidate_fits,
    search_arima_orders,
    with_grid_state,
)
from tillwise.operators.series import (
    CUSTOMERS,
    PRODUCTS,
    SUBJECTS,
    ForecastSubject,
    zero_filled_values,
    build_histories,
    build_top_histories,
    with_filled_series,
    with_recent_mean,
)
from tillwise.plans.common import (
    CUTOFF_DATE,
    RUN_DATE,
    open_model_store,
    read_sales,
    read_table,
)
from tillwise.runtime import (
    run_in_parallel,
    materialize,
    repartition_by_row_count,
    union_all,
)
from tillwise.scoring import FORECAST_STAGES, ScoringRun
from tillwise.sources.model_store import load_forecast_models, save_forecast_models
from tillwise.sources.publishing import Scope, stage_replacement
from tillwise.sources.warehouse import Warehouse

HOLDOUT_START = date(2010, 12, 1)

# Enough series per task to keep the vectorized grid search efficient.
_SERIES_PER_TASK = 2_500

# Maps standard ARIMA order and coefficient names to the stored model's columns.
_ARIMA_COLUMN_NAMES = {
    "arima_order": "nonseasonal_order",
    "seasonal_order": "seasonal_order",
    "intercept": "intercept",
    "ar": "ar_weight",
    "ma": "ma_weight",
    "seasonal_ar": "lag_weight",
    "seasonal_ma": "error_weight",
}


def _read_histories(
    spark: SparkSession, data_dir: str, subject: ForecastSubject
) -> DataFrame:
    return build_histories(read_sales(spark, data_dir), subject)


def _read_histories_with_models(
    spark: SparkSession, data_dir: str, subject: ForecastSubject
) -> DataFrame:
    models = load_forecast_models(Warehouse(spark, data_dir), subject)
    return forecasts.with_stored_models(
        _read_histories(spark, data_dir, subject), models, subject
    )


def customer_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's zero-filled monthly spend and the log transform used for fitting.

    Each series spans the customer's first to last month with sales. Months without sales are
    filled with 0 and have ``observed`` set to false.
    """
    histories = _read_histories(spark, data_dir, CUSTOMERS)
    return histories.select(
        "*", posexplode(zero_filled_values()).alias("step", "monto")
    ).select(
        "customer_id",
        add_months("first_month", col("step")).alias("anio_mes"),
        "monto",
        log1p("monto").alias("log_monto"),
        (col("monto") > 0).alias("observed"),
    )


def product_seasonal_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five seasonal candidates to each product with enough history and flag the best.

    Training keeps only the best model; this shows how the other candidates compare.
    """
    fits = candidate_fits(
        with_filled_series(_read_histories(spark, data_dir, PRODUCTS))
    )
    weight_cols = ["intercept", "lag_weight", "error_weight"]
    return fits.select(
        "stockcode", "seasonal_order", "n_months", *weight_cols, "sse", "aic", "chosen"
    )


def train_forecast_models(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Fit a model per product and customer, save the models for scoring, and return them.

    Models are upserted by key: retrained models are replaced and the others are left unchanged.
    """
    trained_models = {
        subject: forecasts.train_models(_read_histories(spark, data_dir, subject))
        for subject in SUBJECTS
    }
    saved_models = save_forecast_models(
        open_model_store(spark, data_dir, target), trained_models
    )
    return union_all(
        saved_models.where(col("kind") == subject.kind).select(
            *subject.identity(), "n_months", "last_month", *COEFFICIENTS, "aic"
        )
        for subject in SUBJECTS
    )


def _search_best_models(
    spark: SparkSession, data_dir: str, max_fits: int, subject: ForecastSubject
) -> DataFrame:
    repartitioned = repartition_by_row_count(
        _read_histories(spark, data_dir, subject), subject.key, _SERIES_PER_TASK
    )
    return search_arima_orders(
        with_filled_series(repartitioned), subject is CUSTOMERS, max_fits
    )


def full_grid_model_search(
    spark: SparkSession, data_dir: str, *, max_fits: int = len(ARIMA_ORDERS)
) -> DataFrame:
    """Select the best of 64 seasonal ARIMA orders per product and customer and forecast next month.

    Unlike the five seasonal candidates, these orders also use the previous month, so the result
    shows where a more complex model would fit better. ``n_fits`` counts the orders that could be
    fitted.
    """

    def run_grid_search(subject: ForecastSubject) -> DataFrame:
        best_models = _search_best_models(spark, data_dir, max_fits, subject)
        return forecasts.apply_next_month_guardrails(
            best_models, col("raw_forecast"), subject
        ).select(
            *subject.identity(),
            "n_months",
            "n_fits",
            "nonseasonal_order",
            *COEFFICIENTS,
            "ar_weight",
            "ma_weight",
            "sse",
            "aic",
            add_months("last_month", 1).alias("fecha_prediccion"),
            "outcome",
            "forecast_value",
        )

    return union_all(run_in_parallel(spark, run_grid_search, SUBJECTS).values())


def publish_full_grid_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    cutoff: date = CUTOFF_DATE,
    horizon: int = HORIZON,
    max_fits: int = len(ARIMA_ORDERS),
) -> DataFrame:
    """Save the best of the 64 orders per key, then score the saved models and publish forecasts.

    Each month has the model's ``raw_forecast`` (null if not finite) and the ``forecast_value``
    published after applying guardrails (null if the model was unusable).
    """
    warehouse = Warehouse(spark, data_dir).copy_to(target)
    search_results = run_in_parallel(
        spark, partial(_search_best_models, spark, data_dir, max_fits), SUBJECTS
    )
    best_models = {
        subject: with_grid_state(models) for subject, models in search_results.items()
    }
    saved_models = save_forecast_models(warehouse, best_models).withColumn(
        "model_age", lit(0)
    )
    scoring_run = ScoringRun(warehouse, RUN_DATE, cutoff, horizon)

    def publish_forecasts(subject: ForecastSubject) -> DataFrame:
        stage_output = scoring_run.publish_alone(FORECAST_STAGES[subject]).drop(
            "source"
        )
        published = stage_output.toDF(
            "entity_key", "fecha_prediccion", "forecast_value"
        ).hint("merge")
        models = saved_models.where(col("kind") == subject.kind)
        monthly_forecasts = forecasts.explode_by_month(
            models, forecasts.raw_forecasts(horizon), "raw"
        )
        keyed_forecasts = monthly_forecasts.withColumn(
            "entity_key", col(subject.key).cast("string")
        )
        return keyed_forecasts.join(
            published, ["entity_key", "fecha_prediccion"], "left"
        ).select(
            "kind",
            "entity_key",
            "fecha_prediccion",
            forecasts.finite_or_null(col("raw")).alias("raw_forecast"),
            col("forecast_value").cast("double"),
            *(
                col(stored_name).alias(name)
                for name, stored_name in _ARIMA_COLUMN_NAMES.items()
            ),
        )

    return union_all(run_in_parallel(spark, publish_forecasts, SUBJECTS).values())


def _train_top_keys(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    subject: ForecastSubject,
    n: int,
) -> DataFrame:
    """Fit and save models for the top ``n`` keys and forecast one month ahead.

    All rows are labelled with the latest forecast month.
    """
    top_histories = build_top_histories(read_sales(spark, data_dir), subject, n)
    trained_models = materialize(forecasts.train_models(top_histories))
    save_forecast_models(
        open_model_store(spark, data_dir, target), {subject: trained_models}
    )
    label = month_label(F.max("fecha_prediccion").over(Window.partitionBy()))
    return forecasts.next_month_forecasts(trained_models, subject).withColumn(
        "mes_prediccion", label
    )


def next_month_product_forecast(
    spark: SparkSession, data_dir: str, *, target: str | None = None, n: int = 5
) -> DataFrame:
    """Train and save models for the best-selling products, and forecast next month's units.

    Each product is forecast for the month after its own last sale, and ``mes_prediccion`` is the
    latest of those months. Rows are sorted by forecast in descending order.
    """
    top_forecasts = _train_top_keys(spark, data_dir, target, PRODUCTS, n)
    units = col("forecast_value").cast("bigint").alias("cantidad_predicha")
    products = filter_by_keys(
        read_table(spark, data_dir, "dim_producto"), top_forecasts, "stockcode"
    )
    return (
        with_description(top_forecasts, products)
        .select("stockcode", "descripcion", "mes_prediccion", units, *COEFFICIENTS)
        .orderBy(desc("cantidad_predicha"), "stockcode")
    )


def next_month_customer_forecast(
    spark: SparkSession, data_dir: str, *, target: str | None = None, n: int = 5
) -> DataFrame:
    """Train and save models for the highest-spending customers, and forecast next month's spend.

    Each customer is forecast for the month after their own last purchase, and ``mes_prediccion``
    is the latest of those months. Rows are sorted by forecast in descending order.
    """
    top_forecasts = _train_top_keys(spark, data_dir, target, CUSTOMERS, n)
    spend = col("forecast_value").alias("monto_predicho")
    customers = filter_by_keys(
        read_table(spark, data_dir, "dim_cliente"), top_forecasts, "customer_id"
    )
    return (
        with_country(top_forecasts, customers, DEFAULT_COUNTRY)
        .select("customer_id", "pais", "mes_prediccion", spend, *COEFFICIENTS)
        .orderBy(desc("monto_predicho"), "customer_id")
    )


def forecast_from_stored_models(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Return raw forecasts from the stored models, without refitting or guardrails.

    Use this to find model problems that the guardrails would mask. Non-finite forecasts are null.
    Keys without sales and models fitted beyond their key's last sale produce no rows.
    """

    def build_raw_forecasts(subject: ForecastSubject) -> DataFrame:
        histories = _read_histories_with_models(spark, data_dir, subject).where(
            forecasts.has_usable_model()
        )
        monthly_forecasts = forecasts.explode_by_month(
            histories, forecasts.raw_forecasts(horizon), "raw"
        )
        raw_forecast = forecasts.finite_or_null(col("raw")).alias("raw_forecast")
        return monthly_forecasts.select(
            *subject.identity(), "step", "fecha_prediccion", raw_forecast
        )

    return union_all(map(build_raw_forecasts, SUBJECTS))


def guarded_next_month_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month for each key from its stored model, falling back to its monthly mean.

    ``outcome`` is ``model``, ``floored`` (at 0), ``replaced`` (implausible value) or ``no_model``.
    """
    return union_all(
        forecasts.next_month_forecasts(
            _read_histories_with_models(spark, data_dir, subject), subject
        ).select(*subject.identity(), "fecha_prediccion", "outcome", "forecast_value")
        for subject in SUBJECTS
    )


def trailing_mean_forecasts(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Forecast a baseline per product and customer: the mean of its last six months with sales."""

    def build_baseline_forecasts(subject: ForecastSubject) -> DataFrame:
        histories = with_recent_mean(_read_histories(spark, data_dir, subject))
        values = forecasts.constant_forecast(col("recent_mean"), horizon)
        monthly_forecasts = forecasts.explode_by_month(
            histories, values, "forecast_value"
        )
        return monthly_forecasts.select(
            *subject.identity(), "fecha_prediccion", "months_used", "forecast_value"
        )

    return union_all(map(build_baseline_forecasts, SUBJECTS))


def fallback_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = MIN_FORECAST_KEYS,
    horizon: int = HORIZON,
    seed: int = 42,
) -> DataFrame:
    """Build cold-start forecasts for the top ``n`` keys from recent means with seeded jitter.

    No models are needed. Each month's ``forecast_value`` is within 15% of ``base_value`` for
    products and 10% for customers.
    """

    def build_jittered_forecasts(subject: ForecastSubject) -> DataFrame:
        top_histories = with_recent_mean(
            build_top_histories(read_sales(spark, data_dir), subject, n)
        )
        values = forecasts.recent_mean_forecasts(subject, horizon, seed)
        base_value = col("recent_mean").alias("base_value")
        monthly_forecasts = forecasts.explode_by_month(
            top_histories, values, "forecast_value"
        )
        return monthly_forecasts.select(
            *subject.identity(), "fecha_prediccion", base_value, "forecast_value"
        )

    return union_all(map(build_jittered_forecasts, SUBJECTS))


def forecast_all_products(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Train models for all products and forecast their units.

    If a model overflows in any month, the product's recent mean is used for the whole horizon.
    """
    trained_models = forecasts.train_models(_read_histories(spark, data_dir, PRODUCTS))
    units = col("forecast_value").cast("bigint").alias("cantidad_predicha")
    monthly_forecasts = forecasts.horizon_forecasts(trained_models, PRODUCTS, horizon)
    return monthly_forecasts.select(
        "stockcode", "fecha_prediccion", units, *COEFFICIENTS
    )


def forecast_all_customers(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Train models for all customers and forecast their spend with guardrails applied.

    A forecast above three times the customer's peak month is replaced by their monthly mean.
    """
    trained_models = forecasts.train_models(_read_histories(spark, data_dir, CUSTOMERS))
    spend = col("forecast_value").alias("monto_predicho")
    monthly_forecasts = forecasts.horizon_forecasts(trained_models, CUSTOMERS, horizon)
    return monthly_forecasts.select(
        "customer_id", "fecha_prediccion", spend, *COEFFICIENTS
    )


def _backtest(
    sales: DataFrame,
    subject: ForecastSubject,
    start: date,
    horizon: int,
    column_suffix: str,
) -> DataFrame:
    return forecasts.backtest(sales, subject, start, horizon).select(
        subject.key,
        "fecha_prediccion",
        col("actual").alias(f"actual_{column_suffix}"),
        col("baseline").alias(f"baseline_{column_suffix}"),
        "baseline_error",
        col("model").alias(f"model_{column_suffix}"),
        "model_error",
        *COEFFICIENTS,
    )


def product_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HOLDOUT_START,
    horizon: int = HORIZON,
) -> DataFrame:
    """Hold out the months from ``start`` and compare model and baseline with actual units sold."""
    return _backtest(read_sales(spark, data_dir), PRODUCTS, start, horizon, "units")


def customer_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HOLDOUT_START,
    horizon: int = HORIZON,
) -> DataFrame:
    """Hold out the months from ``start`` and compare model and baseline with actual spend."""
    results = _backtest(read_sales(spark, data_dir), CUSTOMERS, start, horizon, "spend")
    return results.withColumn("actual_spend", col("actual_spend").cast("double"))


def replace_future_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    cutoff: date = CUTOFF_DATE,
    horizon: int = HORIZON,
) -> DataFrame:
    """Publish recent-mean forecasts for all products, replacing those on or after ``cutoff``.

    Returns the full table as written; ``is_new`` flags the rows added by this run.
    """
    table = "predicciones_mensuales"
    warehouse = Warehouse(spark, data_dir).copy_to(target)
    histories = with_recent_mean(_read_histories(spark, data_dir, PRODUCTS))
    monthly_forecasts = forecasts.explode_by_month(
        histories, forecasts.recent_mean_forecasts(PRODUCTS, horizon), "units"
    )
    units = col("units").cast("bigint").alias("cantidad_predicha")
    new_forecasts = monthly_forecasts.select("stockcode", "fecha_prediccion", units)
    update = stage_replacement(
        warehouse, table, new_forecasts, Scope.of(table, RUN_DATE, cutoff)
    )
    update.publish()
    return update.kept_rows.withColumn("is_new", lit(False)).unionByName(
        update.new_rows.withColumn("is_new", lit(True))
    )
