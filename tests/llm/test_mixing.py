"""Tests that temperature mixing meets its entropy and epoch targets and per-source token budgets."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm.corpora import with_conflicting_columns
from tests.support import collect_sorted_rows
from tillwise.llm.mixing import SourceSizes, mix_by_temperature
from tillwise.runtime import create_small_df

SOURCE_SIZES = SourceSizes(np.array([100.0, 900.0, 8100.0]), np.array([2, 1, 1]))
SOURCES = ["web"] * 900 + ["books"] * 90 + [None] * 30
ROWS = [
    (doc_id, "word " * (doc_id % 9 + 1), source)
    for doc_id, source in enumerate(SOURCES)
]


def documents(spark, rows, num_partitions=3):
    df = create_small_df(spark, rows, "doc_id long, text string, source string")
    return with_conflicting_columns(df.repartition(num_partitions))


def test_bisection_finds_square_root_exponent_from_target_entropy():
    weights = np.array([10, 10, 30, 90]) / 140
    entropy = -(weights @ np.log(weights)) / math.log(4)
    assert SOURCE_SIZES.exponent(9200, entropy, None) == pytest.approx(0.5)


def test_bisection_finds_square_root_exponent_from_max_epochs():
    epochs = 9200 * (10 / 140) / 100
    assert SOURCE_SIZES.exponent(9200, None, epochs) == pytest.approx(0.5)
    assert SOURCE_SIZES.exponent(9200, 0.99, epochs) == pytest.approx(0.5)


def test_balanced_sources_are_not_reweighted():
    assert SOURCE_SIZES.exponent(9200, 0.1, 4) == 1


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        SOURCE_SIZES.exponent(20_000, 0.9, 2)


@pytest.fixture(scope="module")
def draws(spark):
    return mix_by_temperature(
        documents(spark, ROWS), 0.9, None, 4000, block_documents=8
    ).collect()


def test_each_source_fills_budget_within_one_document(draws):
    targets = {row.source: (row.weight, row.source_budget) for row in draws}
    weights = np.array([weight for weight, _ in targets.values()])
    assert weights.sum() == pytest.approx(1)
    assert -(weights @ np.log(weights)) / math.log(3) == pytest.approx(0.9)
    for source, (weight, budget) in targets.items():
        assert budget == round(4000 * weight)
        assert (
            0 <= budget - sum(row.n_tokens for row in draws if row.source == source) < 9
        )


def test_documents_repeat_only_after_source_is_exhausted(draws):
    sample_counts = Counter(row.doc_id for row in draws)
    counts_by_source = {
        name: {sample_counts[doc_id] for doc_id, _, source in ROWS if source == name}
        for name in SOURCES
    }
    assert counts_by_source["web"] == {0, 1}
    assert all(max(counts) - min(counts) <= 1 for counts in counts_by_source.values())
    assert min(counts_by_source[None]) >= 2


def test_each_epoch_reshuffles_same_blocks(draws):
    def get_blocks(epoch):
        rows = [row for row in draws if row.source is None and row.epoch == epoch]
        block_orders = sorted({row.block_order for row in rows})
        return [
            sorted(row.doc_id for row in rows if row.block_order == order)
            for order in block_orders
        ]

    assert sorted(get_blocks(0)) == sorted(get_blocks(1)) and len(get_blocks(0)) > 1
    assert not get_blocks(0) == get_blocks(1) == get_blocks(2)


def test_sampling_depends_on_seed_but_not_partitioning(spark, draws, uncoalesced):
    def sample_with_seed(seed):
        df = documents(spark, ROWS[::-1], 7)
        return set(mix_by_temperature(df, 0.9, None, 4000, None, 8, seed).collect())

    assert sample_with_seed(0) == set(draws) != sample_with_seed(1)


def test_handles_duplicate_null_and_empty_rows(spark):
    rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (2, None, "s"),
        (3, "", "s"),
        (None, "w " * 200_000, "s"),
        (4, None, "silent"),
    ]
    sampled_df = mix_by_temperature(documents(spark, rows)).select(
        "doc_id", "n_tokens", "weight"
    )
    assert collect_sorted_rows(sampled_df) == [
        (None, 200_000, 1.0),
        (1, 4, 1.0),
        (2, 0, 1.0),
        (3, 0, 1.0),
    ]


def test_accepts_custom_token_count_column(spark):
    df = documents(spark, [(1, "abcd", "s"), (2, "a", "t")])
    sampled_df = mix_by_temperature(df, 1.0, None, 8, length("text"))
    assert Counter(row.doc_id for row in sampled_df.collect()) == {1: 1, 2: 4}


def test_empty_table_returns_no_rows(spark):
    assert mix_by_temperature(documents(spark, [])).count() == 0
