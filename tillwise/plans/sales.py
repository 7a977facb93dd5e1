"""Jobs that summarize valid sales by product, customer and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators import rfm, sales
from tillwise.operators.joins import filter_by_keys
from tillwise.operators.series import (
    SUBJECTS,
    ForecastSubject,
    build_histories,
    explode_histories,
    build_top_histories,
    filter_sales_by_key,
)
from tillwise.plans.common import read_sales, read_table
from tillwise.runtime import materialize, union_all


def valid_sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid sale line with its amount, month, product description and customer country.

    Customers missing from the dimension get the country ``Desconocido``. The lookup joins never add
    or drop rows.
    """
    customers_df = read_table(spark, data_dir, "dim_cliente")
    products_df = read_table(spark, data_dir, "dim_producto")
    return sales.enrich_sales(
        read_sales(spark, data_dir), customers_df, products_df
    ).select(
        "id",
        "invoice",
        "fecha",
        "anio_mes",
        "customer_id",
        "pais",
        "stockcode",
        "descripcion",
        "cantidad",
        col("monto_venta").cast("double"),
    )


def monthly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue and line count per product and month."""
    monthly_df = sales.monthly_product_sales(read_sales(spark, data_dir))
    return sales.with_description(
        monthly_df, read_table(spark, data_dir, "dim_producto")
    ).select(
        "stockcode",
        "anio_mes",
        "descripcion",
        "cantidad_vendida_mes",
        "monto_vendido_mes",
        "num_transacciones_mes",
    )


def monthly_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and line count per customer and month."""
    monthly_df = sales.monthly_customer_spend(read_sales(spark, data_dir))
    enriched_df = sales.with_country(
        monthly_df, read_table(spark, data_dir, "dim_cliente")
    )
    return enriched_df.select(
        "customer_id", "anio_mes", "pais", "monto_gastado_mes", "num_compras_mes"
    )


def top_products(spark: SparkSession, data_dir: str, *, n: int = 30) -> DataFrame:
    """Return the top ``n`` products by units sold.

    These are the first candidates for forecasting. The ranking includes postage and fee codes.
    """
    top_df = materialize(sales.top_products(read_sales(spark, data_dir), n))
    products_df = filter_by_keys(
        read_table(spark, data_dir, "dim_producto"), top_df, "stockcode"
    )
    enriched_df = sales.with_description(top_df, products_df)
    columns = ["stockcode", "product_rank", "descripcion", "cantidad_total"]
    return enriched_df.select(columns).orderBy("product_rank").limit(n)


def top_customers(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """Return the top ``n`` customers by spend.

    These are the first candidates for forecasting. Returns are not subtracted.
    """
    top_df = materialize(sales.top_customers(read_sales(spark, data_dir), n))
    customers_df = filter_by_keys(
        read_table(spark, data_dir, "dim_cliente"), top_df, "customer_id"
    )
    enriched_df = sales.with_country(top_df, customers_df, sales.DEFAULT_COUNTRY)
    columns = [
        "customer_id",
        "customer_rank",
        "pais",
        col("monto_total").cast("double"),
    ]
    return enriched_df.select(columns).orderBy("customer_rank").limit(n)


def monthly_histories(
    spark: SparkSession, data_dir: str, *, entity_key: str | None = None
) -> DataFrame:
    """Return monthly units per product and spend per customer, optionally filtered to one key."""
    sales_df = read_sales(spark, data_dir)

    def build_monthly_rows(subject: ForecastSubject) -> DataFrame:
        filtered_df = (
            sales_df
            if entity_key is None
            else filter_sales_by_key(sales_df, subject, entity_key)
        )
        return explode_histories(build_histories(filtered_df, subject), subject)

    return union_all(map(build_monthly_rows, SUBJECTS))


def top_key_histories(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return monthly histories of the top products and customers, for comparison with forecasts."""
    sales_df = read_sales(spark, data_dir)
    return union_all(
        explode_histories(
            build_top_histories(sales_df, subject, n), subject, "key_rank"
        )
        for subject in SUBJECTS
    )


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall sales totals, the scoring reference date and the first forecast month."""
    totals_df = sales.sales_totals(read_sales(spark, data_dir))
    return totals_df.withColumn("ventas_totales", col("ventas_totales").cast("double"))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer, product and invoice counts per month and overall.

    Sketches avoid the shuffle that exact distinct counts would require for a dashboard. Line counts
    and sales totals are exact.
    """
    return sales.approximate_distinct_counts(read_sales(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each customer.

    ``recencia`` is the number of days from their last purchase to the day after the latest sale
    overall, ``frecuencia`` is their distinct invoice count, and ``monto`` is their spend.
    """
    rfm_df = rfm.customer_rfm(read_sales(spark, data_dir))
    return rfm_df.select(
        "customer_id", "recencia", "frecuencia", col("monto").cast("double")
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase dates, orders, units, spend, and line amount mean and stddev per customer."""
    spend = col("monto").cast("double")
    return rfm.customer_profile(read_sales(spark, data_dir)).select(
        "customer_id",
        "primera_compra",
        "ultima_compra",
        col("frecuencia").alias("total_ordenes"),
        "total_productos",
        spend.alias("monto_total"),
        (spend / col("total_lineas")).alias("monto_promedio"),
        "monto_std",
        "dias_como_cliente",
    )


def rfm_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM summary statistics, including the exact quantiles used to label clusters."""
    rfm_df = rfm.customer_rfm(read_sales(spark, data_dir))
    return rfm.describe_features(rfm_df, (25, 30, 50, 75, 80))


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the RFM quantiles used to label clusters, in a single pass."""
    rfm_df = rfm.customer_rfm(read_sales(spark, data_dir))
    return rfm.approximate_feature_quantiles(rfm_df, (30, 50, 80))
