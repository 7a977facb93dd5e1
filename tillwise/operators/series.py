"""Monthly time series of product units and customer spend, one row per key.

Sales are aggregated by key and month before being collected into arrays, so each row holds at most
one entry per calendar month, regardless of how many sales lines the key has.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    flatten,
    get,
    least,
    lit,
    log1p,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
)

from tillwise.functions.dates import month_index
from tillwise.operators.ranking import rank_top_n
from tillwise.runtime import materialize
from tillwise.schemas import MONEY

RECENT_MONTHS = 6


@dataclass(frozen=True)
class ForecastSubject:
    """The entity type and measure to forecast, with plausibility limits for the forecasts."""

    kind: str
    key: str
    measure: str
    value_type: str
    places: int
    jitter: float
    next_month_ceiling: float
    next_month_peak_multiple: int | None = None
    horizon_peak_multiple: int | None = None

    def identity(self) -> list[Column]:
        """Return ``kind`` and ``entity_key``, which let products and customers share one table."""
        return [
            lit(self.kind).alias("kind"),
            col(self.key).cast("string").alias("entity_key"),
        ]


PRODUCTS = ForecastSubject(
    kind="product",
    key="stockcode",
    measure="cantidad",
    value_type="bigint",
    places=0,
    jitter=0.15,
    next_month_ceiling=1_000_000,
)
CUSTOMERS = ForecastSubject(
    kind="customer",
    key="customer_id",
    measure="monto_venta",
    value_type=MONEY,
    places=2,
    jitter=0.10,
    next_month_ceiling=100_000,
    next_month_peak_multiple=2,
    horizon_peak_multiple=3,
)
SUBJECTS = (PRODUCTS, CUSTOMERS)


def monthly_totals(sales: DataFrame, subject: ForecastSubject) -> DataFrame:
    """Compute the exact total ``value`` for each key and month with sales."""
    return sales.groupBy(subject.key, "anio_mes").agg(
        _sum_measure(subject).alias("value")
    )


def monthly_totals_by_subject(sales: DataFrame) -> dict[ForecastSubject, DataFrame]:
    """Compute and materialize :func:`monthly_totals` for all subjects in a single scan."""
    keys = [subject.key for subject in SUBJECTS]
    grouped = sales.groupingSets([[key, "anio_mes"] for key in keys], *keys, "anio_mes")
    totals = materialize(
        grouped.agg(
            *(_sum_measure(subject).alias(subject.kind) for subject in SUBJECTS)
        )
    )
    return {
        subject: totals.select(
            subject.key, "anio_mes", col(subject.kind).alias("value")
        ).dropna()
        for subject in SUBJECTS
    }


def _sum_measure(subject: ForecastSubject) -> Column:
    return F.sum(subject.measure).cast(subject.value_type)


def build_histories(
    sales: DataFrame, subject: ForecastSubject, through: date | None = None
) -> DataFrame:
    """Aggregate sales by month and build one history per key with :func:`collect_histories`."""
    return collect_histories(monthly_totals(sales, subject), subject, through)


def collect_histories(
    monthly_sales: DataFrame, subject: ForecastSubject, through: date | None = None
) -> DataFrame:
    """Collect each key's monthly totals into a sorted ``points`` array, with ``total`` and ``peak``.

    A history spans ``n_months`` from the key's ``first_month`` to its own ``last_month``, or to
    the month of ``through`` if given. Partial months are treated as complete.
    """
    last_month = F.max("anio_mes") if through is None else lit(through.replace(day=1))
    histories = monthly_sales.groupBy(subject.key).agg(
        sort_array(collect_list(struct("anio_mes", "value"))).alias("points"),
        F.min("anio_mes").alias("first_month"),
        last_month.alias("last_month"),
        F.sum("value").alias("total"),
        F.max("value").alias("peak"),
    )
    n_months = month_index("last_month") - month_index("first_month") + 1
    return histories.withColumn("n_months", n_months)


def rank_top_histories(
    histories: DataFrame, subject: ForecastSubject, n: int
) -> DataFrame:
    """Return the top ``n`` histories ranked by total, breaking ties by ascending key."""
    return rank_top_n(histories, [desc("total"), subject.key], n, "key_rank")


def build_top_histories(
    sales: DataFrame, subject: ForecastSubject, n: int
) -> DataFrame:
    """Like :func:`rank_top_histories`, but rank totals first and build only ``n`` histories."""
    totals = sales.groupBy(subject.key).agg(F.sum(subject.measure).alias("total"))
    top_keys = [row[0] for row in totals.orderBy(desc("total"), subject.key).take(n)]
    return rank_top_histories(
        build_histories(sales.where(col(subject.key).isin(top_keys)), subject),
        subject,
        n,
    )


def filter_sales_by_key(
    sales: DataFrame, subject: ForecastSubject, entity_key: str
) -> DataFrame:
    """Return the sales whose key, cast to a string, equals ``entity_key``.

    The key is also compared in its native type to allow predicate pushdown.
    """
    key = col(subject.key)
    typed_key = lit(entity_key).try_cast(sales.schema[subject.key].dataType)
    return sales.where((key == typed_key) & (key.cast("string") == entity_key))


def explode_histories(
    histories: DataFrame, subject: ForecastSubject, *extra_cols: str
) -> DataFrame:
    """Explode histories to one row per key and month with sales, numbered in month order."""
    exploded = histories.select(
        "*", posexplode_outer("points").alias("position", "point")
    )
    return exploded.select(
        *subject.identity(),
        "point.anio_mes",
        *extra_cols,
        (col("position") + 1).alias("month_no"),
        col("point.value").cast("double").alias("monthly_value"),
    )


def zero_filled_values() -> Column:
    """Return an array of a history's ``n_months`` values, filling months without sales with 0."""
    points = col("points")

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count)

    def fill_gap_before(point: Column, index: Column) -> Column:
        gap = month_index(point["anio_mes"]) - month_index(
            get(points, index - 1)["anio_mes"]
        )
        return array_append(
            zeros(coalesce(gap - 1, lit(0))), point["value"].cast("double")
        )

    trailing_gap = month_index("last_month") - month_index(
        element_at(points, -1)["anio_mes"]
    )
    return concat(flatten(transform(points, fill_gap_before)), zeros(trailing_gap))


def with_filled_series(histories: DataFrame) -> DataFrame:
    """Add ``series``, the model training input: ``ln(1 + value)`` for every month."""
    return histories.withColumn("series", transform(zero_filled_values(), log1p))


def with_recent_mean(histories: DataFrame, months: int = RECENT_MONTHS) -> DataFrame:
    """Add the mean of the last ``months`` months *with sales*; gaps are skipped, not zero-filled.

    ``recent_mean`` is the exact decimal ``recent_total`` divided by ``months_used``.
    """
    months_used = least(size("points"), lit(months))
    total = aggregate(
        F.slice("points.value", -months_used, months_used),
        lit(0).cast(MONEY),
        lambda acc, value: (acc + value).cast(MONEY),
    )
    return histories.withColumns(
        {"months_used": months_used, "recent_total": total}
    ).withColumn("recent_mean", col("recent_total").cast("double") / col("months_used"))
