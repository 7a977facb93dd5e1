"""Temperature-based source mixing: upsample small sources and downsample large ones.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional),
then normalized. Its share of the token budget is sampled in epochs: documents are hashed into
blocks, each epoch visits the blocks in a new seeded order, and the last epoch stops when the budget
is exhausted. No document is sampled twice until every document in its source has been sampled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    rint,
    sequence,
    shiftright,
    to_json,
    when,
    xxhash64,
)

from tillwise.llm.frames import shuffle_hash_join, doc_id, store, with_running_total
from tillwise.operators.joins import join_lookup_tables

DOCUMENTS_PER_BLOCK = 64

_BISECTION_STEPS = 60

# Each source's running total is computed in 4,096 sections, keyed by the top bits of block_order.
_SECTION_SHIFT = 52


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes: distinct positive token totals and the source count for each."""

    tokens: np.ndarray
    sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        """Return the sum of ``tokens ** exponent`` over all sources."""
        return float(self.sources @ self.tokens**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights relative to its maximum, or 1 for a single source."""
        weights = self._weights(exponent)
        num_sources = self.sources.sum()
        return (
            -self.sources @ (weights * np.log(weights)) / math.log(num_sources)
            if num_sources > 1
            else 1.0
        )

    def most_epochs(self, exponent: float, budget: int) -> float:
        """Return the number of epochs for the most repeated source."""
        return float((budget * self._weights(exponent) / self.tokens).max(initial=0))

    def exponent(
        self, budget: int, entropy: float | None, max_epochs: float | None
    ) -> float:
        """Find the largest exponent that reaches ``entropy``, raised if ``max_epochs`` requires it.

        Without an entropy target, return the smallest exponent that satisfies the epoch limit.
        """
        if max_epochs is not None and budget > max_epochs * self.normaliser(1.0) > 0:
            raise ValueError("The budget cannot be met within max_epochs")
        exponent = 0.0
        if entropy is not None:
            exponent = _bisect(lambda value: self.entropy(value) >= entropy, 0.0, 1.0)
        if max_epochs is not None:
            min_exponent = _bisect(
                lambda value: self.most_epochs(value, budget) <= max_epochs, 1.0, 0.0
            )
            exponent = max(exponent, min_exponent)
        return exponent

    def _weights(self, exponent: float) -> np.ndarray:
        return self.tokens**exponent / self.normaliser(exponent)


def mix_by_temperature(
    documents: DataFrame,
    entropy: float | None = 0.95,
    max_epochs: float | None = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    block_documents: int = DOCUMENTS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sample: ``doc_id``, ``source``, ``n_tokens``, position and source target.

    ``entropy`` is the target normalized entropy, from 0 to 1, and ``max_epochs`` caps how often a
    source is repeated; the cap takes precedence if they conflict. ``budget`` defaults to the total
    token count, and ``tokens`` to the word count of ``text``. Each source is ordered by ``epoch``,
    ``block_order`` and ``block_offset``, and falls short of its ``source_budget`` by less than one
    document.

    A null source is treated like any other. Null and empty texts have zero tokens and are sampled
    with their block; a source with no tokens is not sampled. Rows with the same id (including null)
    and source count as one document. Ties are broken by seeded hashes, so the result does not
    depend on partitioning. Empty input yields no rows.
    """
    if not 0 <= (entropy or 0) <= 1 or (budget or 0) < 0 or block_documents < 1:
        raise ValueError(
            "entropy must be from 0 to 1, the budget not negative, a block not empty"
        )
    doc_tokens = store(_count_document_tokens(documents, tokens))
    totals = doc_tokens.groupBy("key").agg(
        F.sum("n_tokens").alias("source_tokens"),
        ceil(count("*") / block_documents).alias("blocks"),
    )
    sources = _with_budgets(
        store(totals.where("source_tokens > 0")), budget, entropy, max_epochs
    )
    assigned = join_lookup_tables(
        doc_tokens, {"key": store(sources)}, "inner"
    ).withColumns(
        {
            "block": pmod(xxhash64("doc_id", lit(seed)), col("blocks")),
            "full_epochs": expr("source_budget div source_tokens"),
            "rest": col("source_budget") % col("source_tokens"),
        }
    )

    def block_order(epoch_col: str) -> Column:
        return xxhash64("key", epoch_col, lit(seed), "block").alias("block_order")

    blocks = assigned.groupBy("key", "block", block_order("full_epochs")).agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    section = shiftright("block_order", _SECTION_SHIFT)
    blocks = with_running_total(
        blocks, "block_tokens", "before", ["key"], "block_order", section
    )
    with_offsets = shuffle_hash_join(
        assigned, blocks.select("key", "block", "before"), ["key", "block"], "inner"
    )
    block_window = Window.partitionBy("key", "block").orderBy(
        F.hash("doc_id", lit(seed)), "doc_id"
    )
    with_offsets = with_offsets.withColumn(
        "block_offset", F.sum("n_tokens").over(block_window) - col("n_tokens")
    )

    remaining_budget = col("rest") - col("before") - col("block_offset")
    num_samples = col("full_epochs") + (
        remaining_budget >= greatest("n_tokens", lit(1))
    ).cast("long")
    epochs = when(num_samples > 0, sequence(lit(0), num_samples - 1))
    sampled = with_offsets.withColumn("epoch", explode(epochs))
    position_cols = ("epoch", block_order("epoch"), "block_offset")
    return sampled.select(
        "doc_id", "source", "n_tokens", *position_cols, "weight", "source_budget"
    )


def _count_document_tokens(documents: DataFrame, tokens: Column | None) -> DataFrame:
    """Count tokens per document and add a non-null join ``key`` for its source."""
    token_count = regexp_count("text", lit(r"\S+")) if tokens is None else tokens
    row_tokens = documents.select(
        doc_id(), "source", greatest(token_count, lit(0)).alias("n_tokens")
    )
    doc_tokens = row_tokens.groupBy("doc_id", "source").agg(
        F.sum("n_tokens").cast("long").alias("n_tokens")
    )
    return doc_tokens.withColumn("key", to_json(array("source")))


def _with_budgets(
    sources: DataFrame,
    budget: int | None,
    entropy: float | None,
    max_epochs: float | None,
) -> DataFrame:
    """Add each source's ``weight`` and ``source_budget``.

    Only the distinct totals are collected to the driver; for T tokens there are at most sqrt(2T).
    """
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    totals, counts = (column.to_numpy() for column in histogram.columns)
    budget = int(totals @ counts) if budget is None else budget
    sizes = SourceSizes(totals.astype(np.float64), counts)
    exponent = sizes.exponent(budget, entropy, max_epochs)
    weight = F.pow("source_tokens", exponent) / sizes.normaliser(exponent)
    return sources.withColumns(
        {"weight": weight, "source_budget": rint(weight * budget).cast("long")}
    )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Bisect from ``feasible`` to the value nearest ``target`` where a monotone predicate holds."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible
