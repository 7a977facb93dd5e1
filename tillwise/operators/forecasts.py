"""Turning models and histories into forecasts: guards, mean fallbacks and backtests.

The inputs are the one-row-per-key frames of :mod:`tillwise.operators.series`. A key's forecasts are
computed as an array in its row and exploded last, so no step here shuffles forecast rows.
"""

from __future__ import annotations

import logging
import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_repeat,
    coalesce,
    col,
    desc,
    get,
    greatest,
    isnan,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillwise.functions.dates import month_index
from tillwise.functions.rounding import round_estimate, round_ratio
from tillwise.operators.seasonal import (
    COEFFICIENTS,
    MODEL_STATE,
    fit_models,
    project_forecasts,
)
from tillwise.operators.series import (
    ForecastSubject,
    build_histories,
    rank_top_histories,
    monthly_totals,
    with_filled_series,
    with_recent_mean,
)
from tillwise.runtime import materialize

log = logging.getLogger(__name__)

HORIZON = 12
MIN_FORECAST_KEYS = 5

_BIGINT_LIMIT = 2.0**63


def train_models(history: DataFrame) -> DataFrame:
    """Add a freshly fitted model to each history."""
    return fit_models(with_filled_series(history)).withColumn("model_age", lit(0))


def with_stored_models(
    history: DataFrame, models: DataFrame, subject: ForecastSubject, how: str = "left"
) -> DataFrame:
    """Join each history to its stored model. ``model_age`` counts the months of sales it missed.

    The age is negative if the model was fitted beyond the last sale, and null if either is absent.
    """
    newest_first = Window.partitionBy(subject.key).orderBy(desc("model_id"))
    stored = (
        models.where((col("kind") == subject.kind) & isnotnull(subject.key))
        .withColumn("place", row_number().over(newest_first))
        .where(col("place") == 1)
        .withColumnRenamed("last_month", "fitted_through")
        .select(subject.key, *MODEL_STATE, "fitted_through")
    )
    age = month_index("last_month") - month_index("fitted_through")
    return history.join(stored, subject.key, how).withColumn("model_age", age)


def has_usable_model() -> Column:
    """Whether a key has sales and a model that does not end after them."""
    return coalesce(col("model_age") >= 0, lit(False))


def raw_forecasts(horizon: int) -> Column:
    """The model's unguarded values for the months after the key's last sale.

    Sales that a stored model missed only move the target months; they never enter the model.
    """
    return project_forecasts("model_age", _validate_horizon(horizon))


def constant_forecast(value: Column, horizon: int) -> Column:
    """The same forecast for each month of the horizon."""
    return array_repeat(value, _validate_horizon(horizon))


def explode_by_month(keys: DataFrame, values: Column, name: str) -> DataFrame:
    """One row per key and array entry, with its ``step`` and month after the key's last month."""
    rows = keys.select("*", posexplode_outer(values).alias("step", name))
    return rows.withColumn("step", col("step") + 1).withColumn(
        "fecha_prediccion", add_months("last_month", col("step"))
    )


def apply_next_month_guardrails(
    keys: DataFrame, raw: Column, subject: ForecastSubject
) -> DataFrame:
    """Add the rounded ``forecast_value`` for a one-month forecast, and the guard's ``outcome``.

    A negative forecast is ``floored`` at 0. The key's mean stands in for one that is ``replaced``
    as implausible, and for a null one, which means ``no_model``.
    """
    value = col("unguarded")
    implausible = isnan(value) | (value > subject.next_month_ceiling)
    if subject.next_month_peak_multiple:
        implausible |= value > (col("peak") * subject.next_month_peak_multiple).cast(
            "double"
        )
    outcome = (
        when(value.isNull(), "no_model")
        .when(value < 0, "floored")
        .when(implausible, "replaced")
        .otherwise("model")
    )
    guarded = (
        when(outcome == "model", round_estimate(value, subject.places))
        .when(outcome == "floored", 0.0)
        .otherwise(_rounded_mean(subject))
    )
    judged = {"outcome": outcome, "forecast_value": guarded}
    return keys.withColumn("unguarded", raw).withColumns(judged).drop("unguarded")


def next_month_forecasts(keys: DataFrame, subject: ForecastSubject) -> DataFrame:
    """Add the guarded forecast for the month after each key's last sale."""
    raw = when(has_usable_model(), get(raw_forecasts(1), 0))
    guarded = apply_next_month_guardrails(keys, raw, subject)
    return guarded.withColumn("fecha_prediccion", add_months("last_month", 1))


def apply_horizon_guardrails(
    keys: DataFrame, raw: Column, subject: ForecastSubject
) -> DataFrame:
    """Add ``guarded``: an array of forecasts rounded and floored at 0, or null if it is unusable.

    A subject with a peak multiple is repaired month by month: NaN becomes 0, and a value above that
    multiple of its best month becomes its mean. Otherwise one overflowing month spoils them all.
    """

    def floored(value: Column) -> Column:
        positive = (value > 0) & ~isnan(value)
        return when(positive, round_estimate(value, subject.places)).otherwise(0.0)

    rounded = transform("unguarded", floored)
    if subject.horizon_peak_multiple:
        limit = (col("peak") * subject.horizon_peak_multiple).cast("double")
        mean = _rounded_mean(subject)
        guarded = transform(
            rounded, lambda value: when(value > limit, mean).otherwise(value)
        )
    else:
        # NaN sorts above every number, so it fails this test too.
        guarded = when(array_max("unguarded") < _BIGINT_LIMIT, rounded)
    return (
        keys.withColumn("unguarded", raw)
        .withColumn("guarded", guarded)
        .drop("unguarded")
    )


def horizon_forecasts(
    keys: DataFrame, subject: ForecastSubject, horizon: int = HORIZON
) -> DataFrame:
    """``horizon`` guarded rows for every key; the recent mean stands in for an unusable model."""
    guarded = apply_horizon_guardrails(
        keys, when(has_usable_model(), raw_forecasts(horizon)), subject
    )
    values = coalesce("guarded", recent_mean_forecasts(subject, horizon))
    return explode_by_month(with_recent_mean(guarded), values, "forecast_value")


def recent_mean_forecasts(
    subject: ForecastSubject, horizon: int, seed: int | None = None
) -> Column:
    """The key's recent mean, rounded, for each month.

    With a ``seed``, each month is varied by up to the subject's jitter. The factor is a hash of
    seed, key and month, so retried tasks and reruns draw the same one.
    """
    if seed is None:
        mean = round_ratio(col("recent_total"), col("months_used"), subject.places)
        return constant_forecast(mean, horizon)

    def varied(step: Column) -> Column:
        draw = xxhash64(lit(seed), col(subject.key), step) / _BIGINT_LIMIT
        return round_estimate(
            col("recent_mean") * (1 + subject.jitter * draw), subject.places
        )

    return transform(sequence(lit(1), lit(_validate_horizon(horizon))), varied)


def score_keys(
    history: DataFrame,
    models: DataFrame,
    subject: ForecastSubject,
    horizon: int = HORIZON,
) -> DataFrame:
    """Each key's ``total``, recent mean, model ``status`` and ``guarded`` forecasts, stored."""
    keys = with_stored_models(with_recent_mean(history), models, subject, "full")
    status = (
        when(isnotnull("guarded"), "usable")
        .when(isnull("fitted_through"), "no_model")
        .when(isnull("last_month"), "no_sales")
        .when(col("model_age") < 0, "fitted_beyond_last_sale")
        .otherwise("overflows")
    )
    needed = [
        "last_month",
        "total",
        "recent_total",
        "months_used",
        "recent_mean",
        "guarded",
    ]
    scored = apply_horizon_guardrails(
        keys, when(has_usable_model(), raw_forecasts(horizon)), subject
    )
    return materialize(scored.select(subject.key, *needed, status.alias("status")))


def select_forecasts_with_fallback(
    scored: DataFrame,
    subject: ForecastSubject,
    horizon: int = HORIZON,
    min_keys: int = MIN_FORECAST_KEYS,
    jitter_seed: int | None = None,
) -> DataFrame:
    """The usable forecasts of :func:`score_keys`, topped up to ``min_keys`` keys with means.

    The top-up takes the leading keys without a usable model. ``source`` tells the two apart, and
    the models that could not be used are logged by reason.
    """
    counts = dict(
        scored.where(col("status") != "no_model").groupBy("status").count().collect()
    )
    shortfall = min_keys - counts.pop("usable", 0)
    if counts:
        log.warning("Skipping unusable %s models: %s", subject.kind, counts)

    chosen = scored.where(isnotnull("guarded")).withColumn("source", lit("model"))
    if shortfall > 0:
        others = scored.where(isnull("guarded") & isnotnull("last_month"))
        means = recent_mean_forecasts(subject, horizon, jitter_seed)
        top_up = rank_top_histories(others, subject, shortfall).drop("key_rank")
        chosen = chosen.unionByName(
            top_up.withColumns({"guarded": means, "source": lit("mean")})
        )
    rows = explode_by_month(chosen, col("guarded"), "forecast_value")
    return rows.select(subject.key, "fecha_prediccion", "forecast_value", "source")


def backtest(
    sales: DataFrame, subject: ForecastSubject, start: date, horizon: int = HORIZON
) -> DataFrame:
    """Train on the months before ``start`` and set model and recent mean beside what followed.

    Gives ``actual``, ``model`` and ``baseline`` values, and both absolute errors, per key and
    held-out month. Quiet months up to ``start`` count as zeros in training. A subject whose
    published forecasts are held to a multiple of its best month is judged on just those values.
    """
    start = start.replace(day=1)
    day = col("fecha")
    history = build_histories(
        sales.where(day < start), subject, through=start - timedelta(days=1)
    )
    held_out = sales.where((day >= start) & (day < add_months(lit(start), horizon)))
    actuals = monthly_totals(held_out, subject).toDF(
        subject.key, "fecha_prediccion", "actual"
    )

    raw = col("raw")
    mean = col("total").cast("double") / col("n_months")
    implausible = isnan(raw) | (raw > subject.next_month_ceiling)
    keys = with_recent_mean(train_models(history))
    if subject.horizon_peak_multiple:
        guarded = apply_horizon_guardrails(keys, raw_forecasts(horizon), subject)
        months = explode_by_month(guarded, col("guarded"), "model")
    else:
        model = when(implausible, mean).otherwise(greatest(raw, lit(0.0)))
        months = explode_by_month(keys, raw_forecasts(horizon), "raw").withColumn(
            "model", model
        )
    baseline = col("recent_mean").alias("baseline")
    forecasts = months.select(
        subject.key, "fecha_prediccion", *COEFFICIENTS, "model", baseline
    )
    compared = forecasts.join(actuals, [subject.key, "fecha_prediccion"], "left")
    return compared.fillna({"actual": 0}).withColumns(
        {
            f"{name}_error": F.abs(col(name) - col("actual"))
            for name in ("model", "baseline")
        }
    )


def finite_or_null(value: Column) -> Column:
    """The value, or null if it is NaN or infinite."""
    return when(F.abs(value) < math.inf, value)


def _validate_horizon(horizon: int) -> int:
    if horizon < 1:
        raise ValueError("The horizon must be at least one month")
    return horizon


def _rounded_mean(subject: ForecastSubject) -> Column:
    """The mean over all months of a history, those without sales included."""
    return round_ratio(col("total"), col("n_months"), subject.places)
