"""Filter valid sales, the input to every analysis, and aggregate by product, customer and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillwise.functions.dates import month_label, month_start
from tillwise.operators.joins import join_lookup_tables
from tillwise.operators.ranking import rank_top_n
from tillwise.schemas import MONEY

DEFAULT_COUNTRY = "Desconocido"

# Theta sketches with 2^14 entries are exact up to that size and have a 0.8% standard error beyond.
_SKETCH_BITS = 14


def filter_valid_sales(fact: DataFrame) -> DataFrame:
    """Keep lines with non-null keys and positive quantity and price, adding the amount and month.

    Returns are excluded rather than subtracted, and duplicates are kept. Supports streaming input.
    """
    is_valid = (col("cantidad") > 0) & (col("precio_unitario") > 0)
    for name in ("invoice", "fecha", "customer_id", "stockcode"):
        is_valid &= isnotnull(name)
    return fact.where(is_valid).withColumns(
        {
            "monto_venta": col("cantidad") * col("precio_unitario"),
            "anio_mes": month_start("fecha"),
        }
    )


def total_amount() -> Column:
    """Return an aggregate expression for the exact sum of line amounts."""
    return F.sum("monto_venta").cast(MONEY)


def enrich_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the customer's country and the product's description to every sale line."""
    joined = join_lookup_tables(
        sales, {"customer_id": _with_match_flag(customers), "stockcode": products}
    )
    return _fill_unmatched_country(joined, DEFAULT_COUNTRY)


def with_description(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add the description to rows already aggregated per product; null if there is none."""
    return totals.join(products, "stockcode", "left")


def with_country(
    totals: DataFrame, customers: DataFrame, default_country: str | None = None
) -> DataFrame:
    """Add the country to rows already aggregated per customer."""
    return _fill_unmatched_country(
        totals.join(_with_match_flag(customers), "customer_id", "left"), default_country
    )


def _with_match_flag(customers: DataFrame) -> DataFrame:
    return customers.withColumn("listed", lit(True))


def _fill_unmatched_country(
    joined: DataFrame, default_country: str | None
) -> DataFrame:
    """Use ``default_country`` for rows with no dimension match; preserve nulls in matched rows."""
    country = when(col("listed"), col("pais")).otherwise(default_country)
    return joined.withColumn("pais", country).drop("listed")


def monthly_product_sales(sales: DataFrame) -> DataFrame:
    """Aggregate units, revenue and line count per product and month. Supports streaming input."""
    return sales.groupBy("stockcode", "anio_mes").agg(
        F.sum("cantidad").alias("cantidad_vendida_mes"),
        total_amount().cast("double").alias("monto_vendido_mes"),
        count("*").alias("num_transacciones_mes"),
    )


def monthly_customer_spend(sales: DataFrame) -> DataFrame:
    """Aggregate spend and line count per customer and month."""
    return sales.groupBy("customer_id", "anio_mes").agg(
        total_amount().cast("double").alias("monto_gastado_mes"),
        count("*").alias("num_compras_mes"),
    )


def top_products(sales: DataFrame, n: int) -> DataFrame:
    """Rank the top ``n`` products by units sold, breaking ties by lowest stock code."""
    totals = sales.groupBy("stockcode").agg(F.sum("cantidad").alias("cantidad_total"))
    return rank_top_n(totals, [desc("cantidad_total"), "stockcode"], n, "product_rank")


def top_customers(sales: DataFrame, n: int) -> DataFrame:
    """Rank the top ``n`` customers by spend, breaking ties by lowest customer ID."""
    totals = sales.groupBy("customer_id").agg(total_amount().alias("monto_total"))
    return rank_top_n(totals, [desc("monto_total"), "customer_id"], n, "customer_rank")


def sales_totals(sales: DataFrame) -> DataFrame:
    """Return one row of exact totals, plus the day and the month after the last sale."""
    return sales.agg(
        count("*").alias("total_lineas"),
        count_distinct("customer_id").alias("total_clientes"),
        count_distinct("stockcode").alias("total_productos"),
        coalesce(total_amount(), lit(0)).alias("ventas_totales"),
        date_add(F.max("fecha"), 1).alias("fecha_referencia"),
        add_months(month_start(F.max("fecha")), 1).alias("mes_prediccion"),
    )


def approximate_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers, products and invoices per month, plus a ``total`` row.

    The total merges the monthly sketches, so sales are scanned once. Merged theta sketches keep
    the lowest hashes, which makes the estimates independent of row order and duplicates.
    """
    key_by_metric = {
        "total_clientes": "customer_id",
        "total_productos": "stockcode",
        "total_facturas": "invoice",
    }
    monthly_sketches = sales.groupBy("anio_mes").agg(
        count("*").alias("lines"),
        total_amount().alias("amount"),
        *(
            theta_sketch_agg(xxhash64(key), _SKETCH_BITS).alias(metric)
            for metric, key in key_by_metric.items()
        ),
    )
    merge_exprs = [
        coalesce(F.sum("lines"), lit(0)).alias("total_lineas"),
        coalesce(F.sum("amount").cast("double"), lit(0.0)).alias("ventas_totales"),
        *(
            theta_sketch_estimate(theta_union_agg(metric, _SKETCH_BITS)).alias(metric)
            for metric in key_by_metric
        ),
    ]
    monthly_totals = monthly_sketches.groupBy(
        month_label("anio_mes").alias("period_label")
    ).agg(*merge_exprs)
    return monthly_totals.unionByName(
        monthly_sketches.agg(lit("total").alias("period_label"), *merge_exprs)
    )
