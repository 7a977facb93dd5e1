"""Jobs that mine, describe and apply market-basket association rules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, size

from tillwise.functions.codes import join_codes, split_codes
from tillwise.operators import baskets, rules
from tillwise.operators.itemsets import MiningThresholds, mine_itemsets
from tillwise.operators.ranking import filter_latest_date, with_row_numbers, rank_top_n
from tillwise.operators.rules import MIN_BASKETS, MIN_LIFT, MIN_SUPPORT, RULE_SIDES
from tillwise.plans.common import read_sales, read_table
from tillwise.runtime import materialize, materialize_as_parquet, create_small_df
from tillwise.sources import files
from tillwise.sources.model_store import get_or_mine_rules
from tillwise.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

TOP_ITEMS = 100

_RULE_METRICS = ("support", "confidence", "lift")
_PUBLISHED_COLUMN_NAMES = {
    "antecedents": "antecedentes",
    "consequents": "consecuentes",
    "support": "soporte",
    "confidence": "confianza",
}


def _read_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.filter_product_lines(read_table(spark, data_dir, "fact_ventas"))


def _mine_and_format_rules(
    lines: DataFrame,
    thresholds: MiningThresholds,
    min_lift: float,
    item: str = "stockcode",
    by: str | None = None,
) -> DataFrame:
    group_cols = [by] if by else []
    itemsets = mine_itemsets(lines, thresholds, item, by).itemsets
    mined_rules = rules.with_interest_measures(
        rules.derive_rules(itemsets, min_lift, group_cols)
    )
    return rules.format_rule_sides(mined_rules).select(
        *group_cols, *RULE_SIDES, "basket_count", *_RULE_METRICS
    )


def top_items(spark: SparkSession, data_dir: str, *, n: int = TOP_ITEMS) -> DataFrame:
    """Return the top ``n`` products by line count, excluding postage, fees and adjustments."""
    top_products = baskets.top_items(_read_product_lines(spark, data_dir), n)
    return top_products.select("stockcode", "item_rank", "line_count")


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one basket per invoice with at least two sales lines.

    ``basket`` lists the distinct stock codes, sorted and comma-separated; it is never truncated.
    """
    return baskets.build_invoice_baskets(read_sales(spark, data_dir)).select(
        "invoice",
        "line_count",
        size("items").alias("item_count"),
        join_codes("items").alias("basket"),
    )


def top_item_basket_matrix(
    spark: SparkSession, data_dir: str, *, target: str | None = None, n: int = TOP_ITEMS
) -> DataFrame:
    """Write the invoice-by-product presence matrix for the products in :func:`top_items`.

    ``basket_matrix`` has a 0/1 column per product, and ``basket_matrix_columns`` maps those column
    names to stock codes.
    """
    warehouse = Warehouse(spark, target)
    lines = _read_product_lines(spark, data_dir)
    codes = baskets.top_item_codes(lines, n)
    column_mapping = baskets.matrix_column_names(codes).items()
    tables = {
        "basket_matrix": baskets.build_presence_matrix(lines, codes),
        "basket_matrix_columns": create_small_df(
            spark, column_mapping, "column_name string, stockcode string"
        ),
    }
    warehouse.commit(Change(replace=warehouse.stage_all(tables)))
    return warehouse.read("basket_matrix").select(
        "invoice", "presence", "item_count", "units"
    )


def top_item_quantity_matrix(
    spark: SparkSession, data_dir: str, *, n: int = TOP_ITEMS
) -> DataFrame:
    """Return each invoice's quantities of the :func:`top_items`, in columns numbered by rank."""
    lines = _read_product_lines(spark, data_dir)
    return baskets.build_quantity_matrix(lines, baskets.top_item_codes(lines, n))


def frequent_itemsets(
    spark: SparkSession, data_dir: str, *, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return all itemsets that meet ``min_support``, ranked by support.

    ``support`` is the fraction of baskets containing the itemset. Single-item sets are included.
    """
    itemsets = mine_itemsets(
        read_sales(spark, data_dir), MiningThresholds(min_support)
    ).itemsets
    order_by = [desc("basket_count"), "itemset"]
    return with_row_numbers(_format_itemsets(itemsets), order_by, "support_rank")


def top_itemsets(
    spark: SparkSession, data_dir: str, *, n: int = 10, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the top ``n`` frequent itemsets by support."""
    itemsets = mine_itemsets(
        read_sales(spark, data_dir), MiningThresholds(min_support)
    ).itemsets
    order_by = [desc("basket_count"), "itemset"]
    return rank_top_n(_format_itemsets(itemsets), order_by, n, "support_rank")


def approx_frequent_itemsets(
    spark: SparkSession, data_dir: str, *, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return unranked frequent itemsets with their support, for quick exploration.

    Baskets are never sampled, regardless of data size, so the support values are exact.
    """
    itemsets = mine_itemsets(
        read_sales(spark, data_dir), MiningThresholds(min_support)
    ).itemsets
    return _format_itemsets(itemsets).drop("basket_count")


def _format_itemsets(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(
        join_codes("items").alias("itemset"),
        size("items").alias("item_count"),
        "basket_count",
        (col("basket_count") / col("n_baskets")).alias("support"),
    )


def association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine all association rules, with consequents of any size and every interest measure.

    ``confidence`` is the fraction of baskets with the ``antecedents`` that also contain the
    ``consequents``. ``lift`` is the confidence divided by the consequents' overall support.
    """
    mined_rules = rules.mine_rules(read_sales(spark, data_dir), min_support, min_lift)
    return rules.format_rule_sides(rules.with_interest_measures(mined_rules)).select(
        *RULE_SIDES,
        "antecedent_support",
        "consequent_support",
        *_RULE_METRICS,
        "leverage",
        "conviction",
        "zhangs_metric",
    )


def train_rule_model(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
    n: int = 15,
) -> DataFrame:
    """Save all mined rules to ``rule_model`` for optional use in scoring; return the top ``n``."""
    mined_rules = rules.mine_rules(read_sales(spark, data_dir), min_support, min_lift)
    saved_rules = Warehouse(spark, target).replace("rule_model", mined_rules)
    top_rules = rules.format_rule_sides(rules.top_rules(saved_rules, n))
    return top_rules.select("rule_rank", *RULE_SIDES, "basket_count", *_RULE_METRICS)


def mine_top_item_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = TOP_ITEMS,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine and rank rules among the :func:`top_items`, with product descriptions.

    Every invoice with at least one of those products counts as a basket.
    """
    lines = _read_product_lines(spark, data_dir)
    top_item_lines = lines.where(
        col("stockcode").isin(baskets.top_item_codes(lines, n))
    )
    result = mine_itemsets(top_item_lines, MiningThresholds(min_support, min_lines=1))
    mined_rules = rules.with_interest_measures(
        rules.derive_rules(result.itemsets, min_lift)
    )
    ranked_rules = with_row_numbers(mined_rules, rules.rule_sort_order(), "rule_rank")
    counts = (result.n_baskets, result.itemsets.count(), ranked_rules.count())
    log.info("Mined %d baskets into %d itemsets and %d rules", *counts)
    products = Warehouse(spark, data_dir).read_optional("dim_producto")
    return rules.format_rule_sides(
        rules.with_descriptions(ranked_rules, products)
    ).select(
        *RULE_SIDES, "antecedent_desc", "consequent_desc", *_RULE_METRICS, "rule_rank"
    )


def long_tail_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.001,
    min_count: int = 10,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine the full catalogue at low support to cover the long tail, excluding non-product codes.

    Every invoice counts as a basket. ``min_count`` filters out chance co-occurrences when
    ``min_support`` corresponds to only a few baskets.
    """
    thresholds = MiningThresholds(min_support, min_count, min_lines=1)
    return _mine_and_format_rules(
        _read_product_lines(spark, data_dir), thresholds, min_lift
    )


def rules_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_count: int = 10,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine rules per published customer segment, processing all segments in the same passes.

    Support is computed within each segment, so large segments do not mask patterns in small ones.
    """
    segments = read_table(spark, data_dir, "segmentacion_clientes")
    lines = baskets.build_segment_lines(read_sales(spark, data_dir), segments)
    thresholds = MiningThresholds(min_support, min_count, min_baskets=MIN_BASKETS)
    return _mine_and_format_rules(
        materialize_as_parquet(lines), thresholds, min_lift, by="cluster_id"
    )


def brand_association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = 0.001,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Mine brand-level rules from the standard order tables ``lineitem`` and ``part``."""
    source = Warehouse(spark, data_dir)
    lines = baskets.build_brand_lines(source.read("lineitem"), source.read("part"))
    thresholds = MiningThresholds(min_support, min_baskets=MIN_BASKETS)
    return _mine_and_format_rules(
        materialize_as_parquet(lines), thresholds, min_lift, item="brand"
    )


def basket_mining_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Return a one-row summary of a mining run and write it to a text report with the top rules."""
    sales = read_sales(spark, data_dir)
    result = mine_itemsets(
        sales, MiningThresholds(min_support, min_baskets=MIN_BASKETS)
    )
    mined_rules = materialize(rules.derive_rules(result.itemsets, min_lift))
    n_products, n_cells = baskets.compute_matrix_size(sales).first()
    n_itemsets, max_size = result.itemsets.agg(count("*"), F.max(size("items"))).first()
    summary = {
        "n_baskets": result.n_baskets,
        "n_products": n_products,
        "n_cells": n_cells,
        "n_itemsets": n_itemsets,
        "max_itemset_size": max_size or 0,
        "n_rules": mined_rules.count(),
        "too_few": result.n_baskets < MIN_BASKETS,
    }
    top_rules = (
        rules.format_rule_sides(rules.top_rules(mined_rules, 10))
        .orderBy("rule_rank")
        .collect()
    )
    report = _format_mining_report(
        {"min_support": min_support, "min_lift": min_lift, **summary}, top_rules
    )
    path = f"{Warehouse(spark, target).new_path('mining_reports')}.txt"
    files.create_text_atomic(spark, path, report)
    log.info("Wrote the mining report to %s", path)
    schema = """
        n_baskets bigint, n_products bigint, n_cells bigint, n_itemsets bigint,
        max_itemset_size int, n_rules bigint, too_few boolean"""
    return create_small_df(spark, [tuple(summary.values())], schema)


def _format_mining_report(summary: dict[str, object], top_rules: list[Row]) -> str:
    lines = [
        "Association rule mining",
        *(f"{name}: {value}" for name, value in summary.items()),
    ]
    lines += ["", f"Best {len(top_rules)} rules"]
    lines += (
        f"{rule.rule_rank}. {rule.antecedents} -> {rule.consequents}: lift {rule.lift:.3f}, "
        f"confidence {rule.confidence:.3f}, support {rule.support:.3f}"
        for rule in top_rules
    )
    return "\n".join(lines) + "\n"


def load_or_mine_rules(spark: SparkSession, data_dir: str, *, n: int = 5) -> DataFrame:
    """Return the top rules from the published store and from an empty one, which triggers mining.

    A store that has rules returns its latest run without reading any sales. The ``source`` column
    distinguishes stored rules from newly mined ones.
    """
    columns = [*_PUBLISHED_COLUMN_NAMES.values(), "lift"]
    order_by = [
        desc("lift"),
        desc("confianza"),
        "antecedentes",
        "consecuentes",
        desc("soporte"),
    ]

    def mine_from_sales() -> DataFrame:
        mined_rules = rules.with_interest_measures(
            rules.mine_rules(read_sales(spark, data_dir))
        )
        return rules.format_rule_sides(mined_rules).withColumnsRenamed(
            _PUBLISHED_COLUMN_NAMES
        )

    def get_top_rules(store: Warehouse) -> DataFrame:
        latest_rules = filter_latest_date(
            store.read_or_empty("reglas_asociacion"), "fecha_generacion"
        )
        top_rules = rank_top_n(
            get_or_mine_rules(latest_rules.distinct(), mine_from_sales),
            order_by,
            n,
            "rule_rank",
        )
        return top_rules.select("source", "rule_rank", *columns)

    return (
        get_top_rules(Warehouse(spark, data_dir))
        .unionByName(get_top_rules(Warehouse(spark)))
        .distinct()
    )


def describe_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published rule with product descriptions for its stock codes."""
    source = Warehouse(spark, data_dir)
    side_cols = {
        side: split_codes(_PUBLISHED_COLUMN_NAMES[side]) for side in RULE_SIDES
    }
    published_rules = source.read("reglas_asociacion").withColumns(side_cols)
    return rules.with_descriptions(
        published_rules, source.read_optional("dim_producto")
    ).select(
        "regla_id",
        "fecha_generacion",
        "antecedentes",
        "consecuentes",
        "antecedent_desc",
        "consequent_desc",
        "lift",
    )


def recheck_stored_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Revalidate active published rules on current baskets and flag those meeting the thresholds.

    Rules are deduplicated, ignoring item order, so each one is evaluated once.
    """
    active_rules = rules.active_rules(read_table(spark, data_dir, "reglas_asociacion"))
    revalidated = rules.revalidate_rules(
        active_rules, read_sales(spark, data_dir), min_support, min_lift
    )
    result = revalidated.select(
        *RULE_SIDES, "basket_count", *_RULE_METRICS, "still_holds"
    )
    return rules.format_rule_sides(result).withColumnsRenamed(_PUBLISHED_COLUMN_NAMES)


def basket_recommendations(
    spark: SparkSession, data_dir: str, *, n: int = 3
) -> DataFrame:
    """Recommend the top ``n`` products not already on each invoice, using active published rules.

    Postage and fees are never recommended. Invoices that match no rule are omitted.
    """
    active_rules = rules.active_rules(read_table(spark, data_dir, "reglas_asociacion"))
    return rules.recommend_products(active_rules, read_sales(spark, data_dir), n)
