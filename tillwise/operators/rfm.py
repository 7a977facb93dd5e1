"""Per-customer recency, frequency and monetary value (RFM) features and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
    when,
)

from tillwise.operators.quantiles import exact_quantiles
from tillwise.operators.sales import total_amount
from tillwise.runtime import materialize
from tillwise.schemas import MONEY

FEATURES = ("recencia", "frecuencia", "monto")


def aggregate_customer_history(sales: DataFrame) -> DataFrame:
    """Aggregate first and last purchase dates, invoices, lines, units and exact spend per customer.

    ``monto_std`` is the sample standard deviation of the line amounts, or null for a single line.
    """
    amount = col("monto_venta").cast("double")
    all_equal = (count("*") > 1) & (F.min(amount) == F.max(amount))
    return sales.groupBy("customer_id").agg(
        F.min("fecha").alias("primera_compra"),
        F.max("fecha").alias("ultima_compra"),
        count_distinct("invoice").alias("frecuencia"),
        count("*").alias("total_lineas"),
        F.sum("cantidad").alias("total_productos"),
        total_amount().alias("monto"),
        when(all_equal, 0.0).otherwise(stddev_samp(amount)).alias("monto_std"),
    )


def day_after_last_sale(history: DataFrame) -> date | None:
    """Return the default reference date for recency, or ``None`` if there are no customers."""
    return history.agg(date_add(F.max("ultima_compra"), 1)).first()[0]


def build_rfm_table(
    history: DataFrame, extra_cols: Sequence[str] = (), as_of: date | None = None
) -> DataFrame:
    """Return each customer's RFM features, ``ultima_compra`` and ``extra_cols`` from the history.

    Recency is relative to ``as_of``, which defaults to the day after the last sale. The customer
    rows are materialized so that neither computing that date nor later actions rescan the sales.
    """
    customers = materialize(
        history.select(
            "customer_id", "ultima_compra", "frecuencia", "monto", *extra_cols
        )
    )
    reference_date = lit(as_of or day_after_last_sale(customers)).cast("date")
    return customers.withColumn("recencia", datediff(reference_date, "ultima_compra"))


def customer_rfm(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute days since the last purchase, distinct invoice count and exact spend per customer."""
    return build_rfm_table(aggregate_customer_history(sales), as_of=as_of)


def customer_profile(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Extend :func:`customer_rfm` with the other history columns and days since first purchase."""
    extra_cols = ["primera_compra", "total_lineas", "total_productos", "monto_std"]
    tenure = col("recencia") + datediff("ultima_compra", "primera_compra")
    return build_rfm_table(
        aggregate_customer_history(sales), extra_cols, as_of
    ).withColumn("dias_como_cliente", tenure)


def unpivot_features(rfm: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot the features to long format: one decimal ``value`` per customer and ``metric``."""
    decimal_features = rfm.select(
        *id_cols, *(col(name).cast(MONEY) for name in FEATURES)
    )
    return decimal_features.unpivot(list(id_cols), list(FEATURES), "metric", "value")


def describe_features(rfm: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quantiles per feature."""
    values = unpivot_features(rfm)
    double_value = col("value").cast("double")
    stats = values.groupBy("metric").agg(
        count("*").alias("n_clientes"),
        (F.sum("value").cast("double") / count("*")).alias("mean_value"),
        stddev_samp(double_value).alias("std_value"),
        F.min(double_value).alias("min_value"),
        F.max(double_value).alias("max_value"),
    )
    return stats.join(
        exact_quantiles(values, "value", percentiles, ["metric"]), "metric"
    ).select(
        *stats.drop("max_value").columns,
        *(col(f"q{percentile}").cast("double") for percentile in percentiles),
        "max_value",
    )


def approximate_feature_quantiles(
    rfm: DataFrame, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate each feature's quantiles in a single pass.

    Each estimate is an observed value whose rank is within ``n / accuracy`` of the exact rank.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        unpivot_features(rfm)
        .groupBy("metric")
        .agg(
            count("*").alias("n_clientes"),
            percentile_approx(
                col("value").cast("double"), probabilities, accuracy
            ).alias("estimate"),
        )
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("pct"), "estimate")
    exploded = estimates.select("metric", "n_clientes", inline(pairs))
    return exploded.select("metric", "pct", "n_clientes", "estimate")
