"""Mine frequent itemsets from invoice baskets.

Uses the exact count distribution algorithm (Agrawal and Shafer, 1996) for all sizes. Baskets are
built once and packed into blocks; each pass counts itemsets within the blocks, and Spark sums the
partial counts. The first pass counts co-occurring pairs. Frequent itemsets that differ only in
their last item then form a prefix group (a *family*), whose suffixes the next pass combines into
candidates. Each level is materialized as a DataFrame in shared storage. Itemsets are never
collected to the driver, and their number is not capped.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    grouping,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from tillwise.operators.joins import join_lookup_tables
from tillwise.operators.support_counting import count_families, count_pairs, pack_blocks
from tillwise.runtime import materialize, materialize_as_parquet, union_all

log = logging.getLogger(__name__)

# Maximum number of items or itemsets to broadcast directly. Larger tables use a skew-aware join,
# and their itemsets are joined to each block in several shards.
BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class MiningThresholds:
    """Thresholds for itemset support, lines per basket and baskets per group."""

    min_support: float
    min_count: int = 1
    min_lines: int = 2
    min_baskets: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.min_support <= 1:
            raise ValueError("min_support must be above 0 and at most 1")

    def needed(self, n_baskets: int) -> int:
        """Return the minimum support count, computed without floating-point error."""
        return max(
            self.min_count, math.ceil(Fraction(str(self.min_support)) * n_baskets)
        )


@dataclass(frozen=True)
class MinedItemsets:
    """``itemsets`` has sorted ``items``, their ``basket_count`` and the group's ``n_baskets``."""

    itemsets: DataFrame
    n_baskets: int


def mine_itemsets(
    lines_df: DataFrame,
    thresholds: MiningThresholds,
    item: str = "stockcode",
    by: str | None = None,
) -> MinedItemsets:
    """Mine frequent itemsets of all sizes from invoice lines, separately for each value of ``by``.

    ``lines_df`` is scanned twice, so materialize it if it is expensive to compute. ``by`` must be a
    low-cardinality column.
    """
    group = col(by) if by else lit(0)
    lines_df = lines_df.select(group.alias("group"), "invoice", col(item).alias("item"))
    counts_df = materialize(_count_items_and_baskets(lines_df, thresholds.min_lines))
    summary = counts_df.groupBy("group").agg(F.sum("baskets"), F.sum("seen")).collect()
    basket_counts = {group: n_baskets for group, n_baskets, _ in summary}
    min_counts = {
        group: thresholds.needed(n_baskets)
        for group, n_baskets in basket_counts.items()
        if n_baskets >= max(thresholds.min_baskets, 1)
    }
    if not min_counts:
        log.warning(
            "Nothing to mine: only %d baskets are left", sum(basket_counts.values())
        )

    # An item's line count is an upper bound on its support, so pruning on it is safe. The total
    # line count also bounds the number of candidate items.
    candidates_df = counts_df.where(col("seen") >= _lookup_group_count(min_counts))
    max_items = sum(
        n_lines // min_counts[group]
        for group, _, n_lines in summary
        if group in min_counts
    )
    too_short = counts_df.where("too_short").select("group", "invoice")
    blocks_df = materialize(
        _blocks(lines_df, candidates_df, max_items, min_counts, too_short)
    )

    levels = [
        _find_frequent_itemsets(blocks_df, partial(count_pairs, min_counts), min_counts)
    ]
    while size := levels[-1].where("open").count():
        shards_df = _group_by_prefix(
            levels[-1].where("open"), math.ceil(size / BROADCAST_ROWS)
        )
        levels.append(
            _find_frequent_itemsets(
                _join(blocks_df, shards_df, "group", size), count_families, min_counts
            )
        )

    itemsets_df = union_all(levels).select(
        *([col("group").alias(by)] if by else []),
        sort_array("items").alias("items"),
        "basket_count",
        _lookup_group_count(basket_counts).alias("n_baskets"),
    )
    return MinedItemsets(itemsets_df, sum(basket_counts.values()))


def _lookup_group_count(counts: Mapping[Any, int]) -> Column:
    """Look up the count for each row's ``group``, returning null for unknown groups."""
    cases = (when(col("group") == group, count) for group, count in counts.items())
    return coalesce(*cases, lit(None)).cast("bigint")


def _count_items_and_baskets(lines_df: DataFrame, min_lines: int) -> DataFrame:
    """Count lines per item (``seen``) and ``baskets`` per group in a single scan.

    Each ``invoice`` with fewer than ``min_lines`` lines gets its own row, flagged ``too_short``.
    """
    grouped = lines_df.groupingSets(
        [["group", "invoice"], ["group", "item"]], *lines_df.columns
    )
    counts_df = grouped.agg(
        F.count("*").alias("lines"), (grouping("item") == 1).alias("is_invoice")
    )
    is_too_short = col("is_invoice") & (col("lines") < min_lines)
    flagged_df = counts_df.withColumns(
        {"too_short": is_too_short, "invoice": when(is_too_short, col("invoice"))}
    )
    return flagged_df.groupBy("group", "item", "too_short", "invoice").agg(
        expr("count_if(is_invoice AND NOT too_short) AS baskets"),
        expr("sum(if(is_invoice, 0, lines)) AS seen"),
    )


def _blocks(
    lines_df: DataFrame,
    candidates_df: DataFrame,
    max_items: int,
    min_counts: Mapping[Any, int],
    too_short: DataFrame,
) -> DataFrame:
    """Build baskets of candidate items and pack them into blocks.

    Lines are filtered to candidate items and deduplicated before the shuffle, so the support
    threshold bounds the basket size even for heavily skewed invoices.
    """
    items_df = candidates_df.groupBy("item").agg(F.sum("seen").alias("seen"))
    filtered_df = _join(
        lines_df.where(_lookup_group_count(min_counts).isNotNull()),
        items_df,
        "item",
        max_items,
    )
    basket_items = collect_set(struct("seen", "item")).alias("held")
    excluded_df = too_short.toDF("short_group", "short_invoice").hint("merge")
    join_cond = expr("`group` <=> short_group AND invoice <=> short_invoice")
    baskets_df = (
        filtered_df.groupBy("group", "invoice")
        .agg(basket_items)
        .join(excluded_df, join_cond, "left_anti")
    )
    dtypes = dict(baskets_df.dtypes)
    schema = f"group {dtypes['group']}, legend {dtypes['held']}, sizes binary, members binary"
    return baskets_df.drop("invoice").mapInArrow(pack_blocks, schema)


def _find_frequent_itemsets(
    blocks_df: DataFrame, count: Callable, min_counts: Mapping[Any, int]
) -> DataFrame:
    """Run one counting pass and return the frequent itemsets. ``open`` marks extendable ones."""
    group_type, items_type = (
        dtype for _, dtype in blocks_df.select("group", "legend.item").dtypes
    )
    counts_df = blocks_df.mapInArrow(
        count, f"group {group_type}, items {items_type}, open boolean, count bigint"
    )
    support_df = counts_df.groupBy("group", "items", "open").agg(
        F.sum("count").alias("basket_count")
    )
    return materialize(
        support_df.where(col("basket_count") >= _lookup_group_count(min_counts))
    )


def _group_by_prefix(itemsets_df: DataFrame, n_shards: int) -> DataFrame:
    """Group frequent itemsets by prefix and hash them into at most ``n_shards`` rows per group."""
    prefix = F.slice("items", 1, F.size("items") - 1).alias("prefix")
    suffixes = collect_list(element_at("items", -1)).alias("endings")
    prefix_groups_df = (
        itemsets_df.groupBy("group", prefix).agg(suffixes).where(F.size("endings") > 1)
    )
    sharded = prefix_groups_df.groupBy(
        "group", pmod(F.hash("prefix"), n_shards).alias("shard")
    )
    return sharded.agg(collect_list(struct("prefix", "endings")).alias("families"))


def _join(rows: DataFrame, table: DataFrame, key: str, size: int) -> DataFrame:
    """Inner join a table of at most ``size`` items or itemsets, broadcasting it if it is small."""
    if size <= BROADCAST_ROWS:
        return rows.join(broadcast(table), key)
    return join_lookup_tables(rows, {key: materialize_as_parquet(table)}, "inner")
