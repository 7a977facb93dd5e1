"""Market basket transformations: filter sales lines and aggregate them per invoice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    sort_array,
)

from tillwise.functions.bitsets import WORD_BITS, collect_masks, mask_column_names
from tillwise.functions.codes import is_product
from tillwise.operators.joins import join_lookup_tables
from tillwise.operators.ranking import rank_top_n
from tillwise.runtime import materialize_as_parquet, create_small_df

MIN_BASKET_LINES = 2


def filter_product_lines(fact: DataFrame) -> DataFrame:
    """Return invoiced product lines with positive quantity, regardless of price, date or customer."""
    is_product_sale = (col("cantidad") > 0) & is_product(col("stockcode"))
    return fact.where(is_product_sale & isnotnull("invoice")).select(
        "invoice", "stockcode", "cantidad"
    )


def build_brand_lines(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Return the sales lines of TPC-H-style order tables as ``invoice`` and ``brand``."""
    sales = lineitem.where(
        (col("l_quantity") > 0) & ~col("l_returnflag").eqNullSafe("R")
    )
    branded_parts = part.where((col("p_retailprice") > 0) & isnotnull("p_brand"))
    brands = branded_parts.select(col("p_partkey").alias("l_partkey"), "p_brand")
    lines = join_lookup_tables(sales, {"l_partkey": brands}, "inner")
    return lines.select(
        col("l_orderkey").alias("invoice"), col("p_brand").alias("brand")
    )


def build_segment_lines(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each sales line once per cluster in which its customer has an active row."""
    active_by_customer = segments.where("activo").groupBy("customer_id")
    clusters = active_by_customer.agg(collect_set("cluster_id").alias("clusters"))
    lines = join_lookup_tables(
        sales, {"customer_id": materialize_as_parquet(clusters)}, "inner"
    )
    return lines.select(explode("clusters").alias("cluster_id"), "invoice", "stockcode")


def item_frequency(lines: DataFrame) -> DataFrame:
    """Count the lines (not invoices or units) for each stock code."""
    return lines.groupBy("stockcode").agg(count("*").alias("line_count"))


def top_items(lines: DataFrame, n: int) -> DataFrame:
    """Rank the top ``n`` stock codes by line count, breaking ties by ascending code."""
    return rank_top_n(
        item_frequency(lines), [desc("line_count"), "stockcode"], n, "item_rank"
    )


def top_item_codes(lines: DataFrame, n: int) -> list[str]:
    """Return the stock codes from :func:`top_items`, most frequent first."""
    return [row.stockcode for row in top_items(lines, n).orderBy("item_rank").collect()]


def build_invoice_baskets(
    sales: DataFrame, min_lines: int = MIN_BASKET_LINES
) -> DataFrame:
    """Return each invoice's earliest date and sorted distinct stock codes. Supports streaming.

    Two lines with the same code form a single-item basket. Codes are deduplicated before the
    shuffle, so a basket is never larger than the product catalogue.
    """
    invoices = sales.groupBy("invoice").agg(
        F.min("fecha").alias("fecha"),
        count("*").alias("line_count"),
        sort_array(collect_set("stockcode")).alias("items"),
    )
    return invoices.where(col("line_count") >= min_lines)


def compute_matrix_size(sales: DataFrame) -> DataFrame:
    """Return one row with the distinct product count and total size of all multi-line baskets.

    Baskets are never materialized: a code's basket count is its invoice count minus the invoices
    on which it is the only line.
    """
    invoice_counts = sales.groupBy("stockcode").agg(
        count_distinct("invoice").alias("n")
    )
    invoice_sizes = sales.groupBy("invoice").agg(
        F.max("stockcode").alias("stockcode"), count("*").alias("n")
    )
    single_line_adjustments = invoice_sizes.where(col("n") == 1).select(
        "stockcode", lit(-1).alias("n")
    )
    basket_counts = (
        invoice_counts.unionByName(single_line_adjustments)
        .groupBy("stockcode")
        .agg(F.sum("n").alias("baskets"))
    )
    return basket_counts.where(col("baskets") > 0).agg(
        count("*").alias("n_products"),
        coalesce(F.sum("baskets"), lit(0)).alias("n_cells"),
    )


def matrix_column_names(codes: Sequence[str]) -> dict[str, str]:
    """Map generated matrix column names to stock codes.

    The codes cannot be used as column names because some may differ only in case.
    """
    return {f"item_{rank:03d}": code for rank, code in enumerate(codes, start=1)}


def _with_code_index(lines: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Filter lines to a short list of codes, adding each code's list index as ``slot``."""
    code_index = create_small_df(
        lines.sparkSession, enumerate(codes), "slot int, stockcode string"
    )
    return lines.join(broadcast(code_index), "stockcode")


def build_presence_matrix(lines: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return one row per invoice containing any of the codes, with a 0/1 column per code.

    ``presence`` holds the same indicators as a bit string.
    """
    masks = mask_column_names(len(codes))
    invoices = (
        _with_code_index(lines, codes)
        .groupBy("invoice")
        .agg(F.sum("cantidad").alias("units"), *collect_masks("slot", len(codes)))
    )
    bit_string_expr = " || ".join(
        f"reverse(lpad(bin({mask}), {WORD_BITS}, '0'))" for mask in masks
    )
    return invoices.selectExpr(
        "invoice",
        f"left({bit_string_expr}, {len(codes)}) AS presence",
        f"{' + '.join(f'bit_count({mask})' for mask in masks)} AS item_count",
        "units",
        *(
            f"getbit({masks[slot // WORD_BITS]}, {slot % WORD_BITS}) AS {name}"
            for slot, name in enumerate(matrix_column_names(codes))
        ),
    )


def build_quantity_matrix(lines: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return one row per invoice containing any of the codes, with a quantity column per code."""
    pivoted = (
        _with_code_index(lines, codes)
        .groupBy("invoice")
        .pivot("slot", list(range(len(codes))))
    )
    return (
        pivoted.sum("cantidad").toDF("invoice", *matrix_column_names(codes)).fillna(0)
    )
