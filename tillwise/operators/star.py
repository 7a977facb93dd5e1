"""Build star schema tables from cleaned invoice lines, and denormalize them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, min_by, month, year

from tillwise.operators.joins import join_lookup_tables
from tillwise.operators.ranking import first_per_key
from tillwise.schemas import DIMENSION_KEYS


def build_date_dimension(clean_lines: DataFrame) -> DataFrame:
    """Return one row per distinct invoice date, rather than a full calendar."""
    dates = clean_lines.select(
        col("invoicedate").cast("date").alias("fecha")
    ).distinct()
    return dates.withColumns(
        {"anio": year("fecha"), "mes": month("fecha"), "dia": dayofmonth("fecha")}
    )


def build_customer_dimension(clean_lines: DataFrame) -> DataFrame:
    """Return one row per customer, with the country from their first line in source order."""
    customers = clean_lines.select(
        "src_order", "customer_id", col("country").alias("pais")
    )
    return first_per_key(customers, "customer_id", "src_order")


def build_product_dimension(clean_lines: DataFrame) -> DataFrame:
    """Return one row per stock code, with the description from its first line in source order."""
    products = clean_lines.select(
        "src_order", "stockcode", col("description").alias("descripcion")
    )
    return first_per_key(products, "stockcode", "src_order")


def dimensions(clean_lines: DataFrame) -> dict[str, DataFrame]:
    """Build all three dimension tables, keyed by table name."""
    return {
        "dim_fecha": build_date_dimension(clean_lines),
        "dim_cliente": build_customer_dimension(clean_lines),
        "dim_producto": build_product_dimension(clean_lines),
    }


def build_sales_fact(
    clean_lines: DataFrame, id_col: str = "src_order", *extra_cols: str
) -> DataFrame:
    """Return one fact row per cleaned line, keyed by ``id_col`` and including ``extra_cols``."""
    return clean_lines.select(
        col(id_col).alias("id"),
        "invoice",
        col("invoicedate").cast("date").alias("fecha"),
        "customer_id",
        "stockcode",
        col("quantity").alias("cantidad"),
        col("price").alias("precio_unitario"),
        *extra_cols,
    )


def find_new_dimension_rows(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the incoming rows to insert: those whose key is not in the existing dimension."""
    return incoming.join(existing.select(key), key, "left_anti")


def denormalize_star(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join the fact table to its dimensions; unmatched keys get null attributes."""
    facts = tables["fact_ventas"]
    joined = join_lookup_tables(
        facts, {key: tables[table] for table, key in DIMENSION_KEYS.items()}
    )
    return joined.select(*facts.columns, "anio", "mes", "dia", "pais", "descripcion")


def find_dimension_conflicts(clean_lines: DataFrame) -> DataFrame:
    """Find keys with conflicting attribute values and count lines that differ from the first."""
    attributes = clean_lines.selectExpr(
        "src_order",
        """stack(2, 'dim_cliente', CAST(customer_id AS string), country,
                    'dim_producto', stockcode, description) AS (dimension, natural_key, value)""",
    )
    variants = attributes.groupBy("dimension", "natural_key", "value").agg(
        F.min("src_order").alias("first_seen"), count("*").alias("lines")
    )
    return (
        variants.groupBy("dimension", "natural_key")
        .agg(
            count("*").alias("variants"),
            min_by("value", "first_seen").alias("kept_value"),
            F.sum("lines").alias("total_lines"),
            (F.sum("lines") - min_by("lines", "first_seen")).alias("differing_lines"),
        )
        .where(col("variants") > 1)
    )
