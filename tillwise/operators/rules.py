"""Generate, score, describe and apply association rules (Agrawal and Srikant, 1994).

A mined rule has ``antecedents`` and ``consequents`` as sorted arrays, the number of baskets
containing both sides (``basket_count``) and each side, and ``n_baskets``. Interest measures are
derived from these counts as late as possible, and thresholds are checked on the exact counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    forall,
    getbit,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
)

from tillwise.functions.codes import parse_code_set, is_product, join_codes
from tillwise.functions.rounding import round_ratio
from tillwise.operators.baskets import MIN_BASKET_LINES
from tillwise.operators.itemsets import MiningThresholds, mine_itemsets
from tillwise.operators.joins import join_lookup_tables
from tillwise.operators.ranking import rank_top_n
from tillwise.runtime import materialize, materialize_as_parquet

MIN_SUPPORT = 0.01
MIN_LIFT = 1.0
MIN_BASKETS = 100
MAX_PUBLISHED_RULES = 100

RULE_SIDES = ("antecedents", "consequents")


def _multiply_counts(left: str, right: str) -> Column:
    """Multiply two count columns as decimals, since the product can overflow a bigint."""
    return col(left).cast("decimal(15,0)") * col(right).cast("decimal(15,0)")


def _lift_numerator() -> Column:
    return _multiply_counts("basket_count", "n_baskets")


def _lift_denominator() -> Column:
    return _multiply_counts("antecedent_count", "consequent_count")


def _ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    ratio = Fraction(str(threshold))
    return numerator * ratio.denominator >= denominator * ratio.numerator


def derive_rules(
    itemsets: DataFrame, min_lift: float = MIN_LIFT, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Generate the rules that meet ``min_lift`` from frequent itemsets.

    Every split of an itemset into a non-empty antecedent and consequent, of any size, is tried.
    """

    def select_side(bit: int) -> Column:
        return F.filter("items", lambda _, position: getbit("split", position) == bit)

    rules = (
        itemsets.where(size("items") > 1)
        .withColumn(
            "split", expr("explode(sequence(1L, shiftleft(1L, size(items)) - 2))")
        )
        .withColumns({"antecedents": select_side(1), "consequents": select_side(0)})
    )
    for side, count_col in zip(RULE_SIDES, ("antecedent_count", "consequent_count")):
        counts = itemsets.select(*group_cols, "items", "basket_count").toDF(
            *group_cols, side, count_col
        )
        rules = rules.join(counts, [*group_cols, side])
    return rules.where(
        _ratio_at_least(_lift_numerator(), _lift_denominator(), min_lift)
    ).select(
        *group_cols,
        *RULE_SIDES,
        "basket_count",
        "antecedent_count",
        "consequent_count",
        "n_baskets",
    )


def mine_rules(
    sales: DataFrame, min_support: float = MIN_SUPPORT, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Mine rules from invoices with two or more lines; return no rules below ``MIN_BASKETS``."""
    thresholds = MiningThresholds(min_support, min_baskets=MIN_BASKETS)
    return derive_rules(mine_itemsets(sales, thresholds).itemsets, min_lift)


def with_interest_measures(rules: DataFrame) -> DataFrame:
    """Add the standard interest measures, unrounded.

    A zero denominator gives null, except for Zhang's metric, which defaults to 0. Each measure is
    a single division of exact counts, so a rule and its reverse have identical lift.
    """
    joint_count = col("basket_count").cast("double")
    n = col("n_baskets").cast("double")
    lhs_count = col("antecedent_count").cast("double")
    rhs_count = col("consequent_count").cast("double")
    leverage_numerator = (_lift_numerator() - _lift_denominator()).cast("double")
    zhang = try_divide(
        leverage_numerator,
        greatest(joint_count * (n - lhs_count), lhs_count * (rhs_count - joint_count)),
    )
    return rules.withColumns(
        {
            "antecedent_support": try_divide(lhs_count, n),
            "consequent_support": try_divide(rhs_count, n),
            "support": try_divide(joint_count, n),
            "confidence": try_divide(joint_count, lhs_count),
            "lift": try_divide(
                _lift_numerator().cast("double"), _lift_denominator().cast("double")
            ),
            "leverage": try_divide(leverage_numerator, n * n),
            "conviction": try_divide(
                (n - rhs_count) * lhs_count, n * (lhs_count - joint_count)
            ),
            "zhangs_metric": coalesce(zhang, lit(0.0)),
        }
    )


def format_rule_sides(rules: DataFrame) -> DataFrame:
    """Convert the antecedent and consequent arrays to comma-separated strings."""
    return rules.withColumns({side: join_codes(side) for side in RULE_SIDES})


def rule_sort_order() -> list[Column]:
    """Return the rule sort keys: descending lift, descending confidence, then each side as text."""
    return [
        desc("lift"),
        desc("confidence"),
        *(join_codes(side) for side in RULE_SIDES),
    ]


def top_rules(rules: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rules with their interest measures and ``rule_rank``."""
    return rank_top_n(with_interest_measures(rules), rule_sort_order(), n, "rule_rank")


def rules_to_publish(
    rules: DataFrame, run_date: date, n: int = MAX_PUBLISHED_RULES
) -> DataFrame:
    """Return the top ``n`` rules in the ``reglas_asociacion`` schema, using the rank as the ID."""
    joint_count = col("basket_count")
    return top_rules(rules, n).select(
        col("rule_rank").alias("regla_id"),
        join_codes("antecedents").alias("antecedentes"),
        join_codes("consequents").alias("consecuentes"),
        round_ratio(joint_count, col("n_baskets"), 4).alias("soporte"),
        round_ratio(joint_count, col("antecedent_count"), 4).alias("confianza"),
        round_ratio(_lift_numerator(), _lift_denominator(), 4).alias("lift"),
        lit(run_date).alias("fecha_generacion"),
        lit(True).alias("activa"),
    )


def with_descriptions(rules: DataFrame, products: DataFrame) -> DataFrame:
    """Add each side's product descriptions in item order, falling back to the stock code."""
    sides = rules.select(explode(array(*RULE_SIDES)).alias("side")).distinct()
    indexed_name = struct(
        "position", coalesce("descripcion", "stockcode").alias("name")
    )
    descriptions = (
        sides.select("side", posexplode("side").alias("position", "stockcode"))
        .join(products, "stockcode", "left")
        .groupBy("side")
        .agg(array_join(sort_array(collect_list(indexed_name))["name"], " | "))
    )
    descriptions = materialize_as_parquet(descriptions)
    desc_cols = zip(RULE_SIDES, ("antecedent_desc", "consequent_desc"))
    return join_lookup_tables(
        rules, {side: descriptions.toDF(side, name) for side, name in desc_cols}
    )


def active_rules(published: DataFrame) -> DataFrame:
    """Return the active rows of ``reglas_asociacion``, parsing each side into a set of codes."""
    return published.where("activa").select(
        parse_code_set("antecedentes").alias("antecedents"),
        parse_code_set("consecuentes").alias("consequents"),
        "confianza",
        "lift",
    )


def _rule_items_per_invoice(
    sales: DataFrame, rules: DataFrame, min_lines: int
) -> DataFrame:
    """Collect each invoice's stock codes that appear in any rule into the ``held`` column.

    Invoices with fewer than ``min_lines`` lines are dropped. If ``min_lines`` is at most 1,
    invoices with no matching codes are dropped too.
    """
    codes = rules.select(explode(concat(*RULE_SIDES)).alias("code")).distinct()
    code_lookup = materialize_as_parquet(codes).withColumn("stockcode", col("code"))
    lines = join_lookup_tables(
        sales, {"stockcode": code_lookup}, "left" if min_lines > 1 else "inner"
    )
    invoices = lines.groupBy("invoice").agg(
        count("*").alias("lines"), sort_array(collect_set("code")).alias("held")
    )
    return invoices.where(col("lines") >= min_lines).drop("lines")


def _join_contained_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each basket to the distinct itemsets that are subsets of it.

    Each itemset's join key (``anchor``) is its item that appears in the fewest itemsets. This
    allows an equi-join, so the subset check only runs on baskets containing that item.
    """
    itemset_items = itemsets.withColumn("anchor", explode("items"))
    item_counts = itemset_items.groupBy("anchor").count()
    keyed_itemsets = (
        itemset_items.join(item_counts, "anchor")
        .groupBy(itemsets.columns)
        .agg(min_by("anchor", struct("count", "anchor")).alias("anchor"))
    )
    basket_items = baskets.withColumn("anchor", explode("held"))
    candidates = join_lookup_tables(
        basket_items, {"anchor": materialize_as_parquet(keyed_itemsets)}, "inner"
    )
    return candidates.where(forall("items", lambda code: array_contains("held", code)))


def revalidate_rules(
    rules: DataFrame,
    sales: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Rescore distinct rules on ``sales``; ``still_holds`` flags those that meet the thresholds."""
    rules = (
        rules.select(*RULE_SIDES)
        .distinct()
        .withColumn("whole", sort_array(array_union(*RULE_SIDES)))
    )
    baskets = _rule_items_per_invoice(sales, rules, MIN_BASKET_LINES)
    distinct_baskets = materialize(
        baskets.groupBy("held").agg(count("*").alias("baskets"))
    )
    n_baskets = distinct_baskets.agg(F.sum("baskets")).first()[0] or 0

    itemsets = rules.select(explode(array(*rules.columns)).alias("items")).distinct()
    counts = (
        _join_contained_itemsets(distinct_baskets, itemsets)
        .groupBy("items")
        .agg(F.sum("baskets"))
    )
    count_cols = ["antecedent_count", "consequent_count", "basket_count"]
    for itemset_col, count_col in zip([*RULE_SIDES, "whole"], count_cols):
        rules = rules.join(counts.toDF(itemset_col, count_col), itemset_col, "left")
    rule_counts = rules.fillna(0, count_cols).withColumn(
        "n_baskets", lit(n_baskets).cast("bigint")
    )
    meets_thresholds = (
        (col("basket_count") > 0)
        & _ratio_at_least(col("basket_count"), col("n_baskets"), min_support)
        & _ratio_at_least(_lift_numerator(), _lift_denominator(), min_lift)
    )
    return (
        with_interest_measures(rule_counts)
        .withColumn("still_holds", meets_thresholds)
        .drop("whole")
    )


def _candidates_by_antecedent(rules: DataFrame) -> DataFrame:
    """Collect candidate products and their best scores for each distinct antecedent (``items``)."""
    score = struct("lift", "confianza")
    return (
        rules.withColumn("stockcode", explode("consequents"))
        .where(is_product(col("stockcode")))
        .groupBy(col("antecedents").alias("items"), "stockcode")
        .agg(F.max(score).alias("terms"))
        .groupBy("items")
        .agg(collect_list(struct("stockcode", "terms")).alias("offers"))
    )


def recommend_products(rules: DataFrame, sales: DataFrame, n: int) -> DataFrame:
    """Recommend up to ``n`` products per invoice from matching rules, excluding those it contains.

    Each product is scored by its best matching rule: highest lift, then highest confidence.
    Many invoices share the same few rule items, so rules are applied once per distinct basket.
    """
    invoices = materialize_as_parquet(
        _rule_items_per_invoice(sales, rules, min_lines=1)
    )
    rank_window = Window.partitionBy("held").orderBy(desc("terms"), "stockcode")
    suggestions = (
        _join_contained_itemsets(
            invoices.select("held").distinct(), _candidates_by_antecedent(rules)
        )
        .select("held", inline("offers"))
        .where(~array_contains("held", col("stockcode")))
        .groupBy("held", "stockcode")
        .agg(F.max("terms").alias("terms"))
        .withColumn("suggestion_rank", row_number().over(rank_window))
        .where(col("suggestion_rank") <= n)
    )
    return join_lookup_tables(
        invoices, {"held": materialize_as_parquet(suggestions)}, "inner"
    ).select("invoice", "stockcode", "suggestion_rank", "terms.lift", "terms.confianza")
