"""Tests for itemset mining and association rules against brute-force and known results."""

import random
from collections import Counter
from datetime import date

import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    make_facts_df,
    collect_sorted_rows,
    write_tables,
)
from tillwise.operators import baskets, itemsets, joins, rules, support_counting
from tillwise.operators.itemsets import MiningThresholds, mine_itemsets
from tillwise.plans import baskets as jobs
from tillwise.plans import baskets_sql, publishing
from tillwise.runtime import create_small_df
from tillwise.sources.model_store import get_or_mine_rules


def make_basket_lines_df(spark, transactions, segment=0):
    rows = [
        (segment, invoice, code)
        for invoice, basket in enumerate(transactions)
        for code in basket
    ]
    return create_small_df(spark, rows, "segment int, invoice int, stockcode string")


def random_baskets(seed, count):
    rng = random.Random(seed)
    weights = range(10, 0, -1)
    return [
        rng.choices("ABCDEFGHIJ", weights, k=rng.randint(1, 12)) for _ in range(count)
    ]


def collect_itemset_counts(itemsets_df):
    return {tuple(row["items"]): row.basket_count for row in itemsets_df.collect()}


def expected_itemset_counts(transactions, inverse_min_support):
    eligible = [basket for basket in transactions if len(basket) >= 2]
    return {
        s: n
        for s, n in brute_force.count_itemsets(eligible).items()
        if n * inverse_min_support >= len(eligible)
    }


@pytest.fixture(params=[(4096, 100_000, 10_000), (0, 100_000, 10_000), (20, 60, 7)])
def any_limits(request, monkeypatch, spark):
    """Parametrize the mining limits to cover each execution path.

    The cases are a single lookahead pass, one pass per itemset size, and many small blocks
    joined to many shards.
    """
    lookahead, broadcast_rows, batch_rows = request.param
    monkeypatch.setattr(support_counting, "LOOKAHEAD_SETS", lookahead)
    monkeypatch.setattr(itemsets, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("any_limits")
def test_itemset_counts_match_brute_force(spark):
    transactions = random_baskets(1, 400)
    counts = collect_itemset_counts(
        mine_itemsets(
            make_basket_lines_df(spark, transactions), MiningThresholds(0.02)
        ).itemsets
    )
    assert counts == expected_itemset_counts(transactions, 50)
    assert max(map(len, counts)) >= 6


@pytest.mark.usefixtures("any_limits")
def test_groups_are_mined_independently(spark):
    groups = {
        1: random_baskets(2, 600),
        2: random_baskets(3, 150),
        3: random_baskets(4, 20),
    }
    first_df, second_df, third_df = (
        make_basket_lines_df(spark, transactions, key)
        for key, transactions in groups.items()
    )
    thresholds = MiningThresholds(0.05, min_baskets=100)
    itemsets_df = mine_itemsets(
        first_df.union(second_df).union(third_df), thresholds, by="segment"
    ).itemsets
    for key in (1, 2):
        assert collect_itemset_counts(
            itemsets_df.where(f"segment = {key}")
        ) == expected_itemset_counts(groups[key], 20)
    assert itemsets_df.where("segment = 3").isEmpty()


@pytest.mark.usefixtures("any_limits")
def test_support_boundary_is_exact(spark):
    transactions = (
        [["A", "B"]] * 7 + [["C", "D"]] * 6 + [[f"x{n}", f"x{n}"] for n in range(87)]
    )
    result = mine_itemsets(
        make_basket_lines_df(spark, transactions), MiningThresholds(0.07)
    )
    assert collect_itemset_counts(result.itemsets) == {
        ("A",): 7,
        ("B",): 7,
        ("A", "B"): 7,
    }


def test_basket_containing_every_product_is_not_truncated(spark):
    codes = [f"{i:04d}" for i in range(1500)]
    transactions = [codes * 3, *([code, code] for code in codes), codes[:3]]
    result = mine_itemsets(
        make_basket_lines_df(spark, transactions), MiningThresholds(0.001)
    )
    assert Counter(map(len, collect_itemset_counts(result.itemsets))) == {
        1: 1500,
        2: 3,
        3: 1,
    }


def test_rules_are_exact_with_over_10k_frequent_products(spark, tmp_path):
    # Each product appears in ten random invoices plus one invoice containing every product.
    # Only products 0 and 1 share the same ten invoices.
    invoices_by_code = {
        code: random.Random(max(code, 1)).sample(range(9000), 10)
        for code in range(10_500)
    }
    lines = [
        (str(invoice), str(code))
        for code, invoices in invoices_by_code.items()
        for invoice in [*invoices, -1]
    ]
    fact_df = make_facts_df(
        spark, ((invoice, None, None, code, 1, 1) for invoice, code in lines)
    )
    n_baskets = len({invoice for invoice, _ in lines})
    expected_metrics = (11, 11 / n_baskets, 1, n_baskets / 11)
    rules_df = jobs.long_tail_rules(spark, write_tables(tmp_path, fact_ventas=fact_df))
    assert collect_sorted_rows(rules_df) == [
        ("0", "1", *expected_metrics),
        ("1", "0", *expected_metrics),
    ]


def test_large_itemsets_just_below_min_count_are_pruned(spark):
    codes = [f"{i:03d}" for i in range(300)]
    transactions = [codes] * 19 + [[code, code] for code in codes] + [codes[:3]]
    result = mine_itemsets(
        make_basket_lines_df(spark, transactions), MiningThresholds(0.001, min_count=20)
    )
    assert Counter(map(len, collect_itemset_counts(result.itemsets))) == {
        1: 300,
        2: 3,
        3: 1,
    }


def test_items_repeated_within_a_single_large_invoice_are_pruned(spark):
    transactions = [["A", "B"]] * 300 + [["A", *(f"x{n}" for n in range(500))] * 10]
    result = mine_itemsets(
        make_basket_lines_df(spark, transactions), MiningThresholds(0.01)
    )
    assert collect_itemset_counts(result.itemsets) == {
        ("A",): 301,
        ("B",): 300,
        ("A", "B"): 300,
    }


def test_related_products_yield_expected_rules_in_rank_order(spark):
    # Basket counts for each combination of three related products; 33,995 baskets in total.
    basket_counts = {
        "A": 56,
        "B": 24,
        "C": 90,
        "AB": 28,
        "AC": 118,
        "BC": 54,
        "ABC": 354,
        "": 33_271,
    }
    base_baskets = [
        codes for codes, count in basket_counts.items() for _ in range(count)
    ]
    transactions = [[*codes, f"x{i}", f"y{i}"] for i, codes in enumerate(base_baskets)]
    rules_df = rules.mine_rules(make_basket_lines_df(spark, transactions))
    assert rules_df.count() == 12
    top_rows = (
        rules.format_rule_sides(rules.top_rules(rules_df, 10))
        .orderBy("rule_rank")
        .collect()
    )
    assert [
        f"{r.antecedents} > {r.consequents} {r.confidence:.3f} {r.lift:.3f} {r.support:.3f}"
        for r in top_rows
    ] == [
        "B > A,C 0.770 55.427 0.010",
        "A,C > B 0.750 55.427 0.010",
        "B,C > A 0.868 53.050 0.010",
        "A > B,C 0.637 53.050 0.010",
        "A,B > C 0.927 51.142 0.010",
        "C > A,B 0.575 51.142 0.010",
        "B > A 0.830 50.775 0.011",
        "A > B 0.687 50.775 0.011",
        "B > C 0.887 48.948 0.012",
        "C > B 0.662 48.948 0.012",
    ]


def test_mine_rules_requires_100_baskets_and_keeps_lift_of_exactly_one(spark, caplog):
    assert rules.mine_rules(make_basket_lines_df(spark, [["A", "B"]] * 99)).isEmpty()
    assert "only 99 baskets" in caplog.text
    rules_df = rules.with_interest_measures(
        rules.mine_rules(make_basket_lines_df(spark, [["A", "B"]] * 100))
    )
    assert collect_sorted_rows(
        rules_df.select("lift", "leverage", "conviction", "zhangs_metric")
    ) == [
        (1, 0, None, 0),
        (1, 0, None, 0),
    ]


def test_rule_metrics_avoid_bigint_overflow(spark):
    schema = "items array<string>, basket_count bigint, n_baskets bigint"
    counts = [(["A"], 4 * 10**12), (["B"], 5 * 10**12), (["A", "B"], 3 * 10**12)]
    rules_df = rules.derive_rules(
        create_small_df(spark, [(*row, 10**13) for row in counts], schema)
    )
    published_df = rules.rules_to_publish(rules_df, date(2011, 1, 1))
    assert [row[:6] for row in collect_sorted_rows(published_df)] == [
        (1, "A", "B", 0.3, 0.75, 1.5),
        (2, "B", "A", 0.3, 0.6, 1.5),
    ]


def test_approx_frequent_itemsets_matches_exact_sql(spark, any_dir):
    exact_sql = (
        f"SELECT itemset, item_count, support FROM ({baskets_sql.FREQUENT_ITEMSETS})"
    )
    assert_matches_sql(
        jobs.approx_frequent_itemsets(spark, any_dir), any_dir, exact_sql
    )


def test_approx_frequent_itemsets_counts_all_baskets_in_large_input(spark, tmp_path):
    spark.range(450_000).selectExpr(
        "id",
        "string(id) AS invoice",
        "DATE '2011-01-01' AS fecha",
        "1L AS customer_id",
        "explode(array('A', if(id % 80 = 0, 'B', if(id % 150 = 1, 'C', 'A')))) AS stockcode",
        "1 AS cantidad",
        "CAST(1 AS decimal(18,3)) AS precio_unitario",
    ).write.parquet(str(tmp_path / "fact_ventas.parquet"))
    itemsets_df = jobs.approx_frequent_itemsets(spark, str(tmp_path))
    assert collect_sorted_rows(itemsets_df) == [
        ("A", 1, 1),
        ("A,B", 2, 0.0125),
        ("B", 1, 0.0125),
    ]


def test_basket_matrix_has_one_column_per_stockcode_and_a_column_mapping(
    spark, tmp_path, warehouse
):
    sale_date = date(2011, 1, 1)
    lines = [
        ("1", "x", 2),
        ("1", "x", 3),
        ("2", "X", 1),
        ("2", "x", -1),
        ("3", "POST", 1),
    ]
    fact_df = make_facts_df(
        spark,
        [(invoice, sale_date, None, code, units, 0) for invoice, code, units in lines],
    )
    data_dir = write_tables(tmp_path, fact_ventas=fact_df)
    jobs.top_item_basket_matrix(spark, data_dir, target=warehouse.root)
    column_mapping_df = warehouse.read("basket_matrix_columns")
    assert collect_sorted_rows(column_mapping_df) == [
        ("item_001", "x"),
        ("item_002", "X"),
    ]
    matrix_df = warehouse.read("basket_matrix").select(
        "invoice", "item_001", "item_002"
    )
    assert collect_sorted_rows(matrix_df) == [("1", 1, 0), ("2", 0, 1)]
    quantities_df = baskets.build_quantity_matrix(
        baskets.filter_product_lines(fact_df), ["x", "X"]
    )
    assert collect_sorted_rows(quantities_df) == [("1", 5, 0), ("2", 0, 1)]


def test_quantity_matrix_matches_reference_sql(spark, tiny_dir):
    matrix_df = jobs.top_item_quantity_matrix(spark, tiny_dir)
    assert_matches_sql(matrix_df, tiny_dir, baskets_sql.TOP_ITEM_QUANTITY_MATRIX)


def test_mining_report_lists_thresholds_counts_and_ten_rules(spark, tiny_dir, tmp_path):
    summary = jobs.basket_mining_summary(spark, tiny_dir, target=str(tmp_path)).first()
    (report,) = (path.read_text() for path in tmp_path.rglob("*.txt"))
    assert "min_support: 0.01" in report and f"n_rules: {summary.n_rules}" in report
    assert report.count(" -> ") == 10


def test_mining_is_skipped_when_stored_rules_exist(spark):
    stored_df = spark.range(1)
    assert (
        get_or_mine_rules(stored_df, lambda: pytest.fail("mined")).first().source
        == "stored"
    )
    assert (
        get_or_mine_rules(stored_df.limit(0), lambda: stored_df).first().source
        == "mined"
    )


def test_publishing_mines_rules_unless_use_rule_model_is_set(
    spark, tiny_dir, warehouse
):
    def publish(data_dir, **options):
        published_df = publishing.publish_association_rules(spark, data_dir, **options)
        return collect_sorted_rows(
            published_df.where("fecha_generacion = '2011-12-14'")
        )

    jobs.train_rule_model(spark, tiny_dir, target=warehouse.root, min_support=0.08)
    assert publish(tiny_dir, target=warehouse.root) == publish(tiny_dir)
    stored_rules = publish(warehouse.root, use_rule_model=True)
    assert 0 < len(stored_rules) == warehouse.read("rule_model").count() < 100


def test_infrequent_items_are_prefiltered_but_count_toward_min_lines(
    spark, monkeypatch
):
    transactions = (
        [["A", "B", f"rare {n}"] for n in range(6)]
        + [["A", "B"]] * 3
        + [["A", "A", "A"]]
    )
    original_join, joined_items = itemsets._join, []

    def spy_join(df, lookup_df, key, *args):
        joined_df = original_join(df, lookup_df, key, *args)
        if key == "item":
            joined_items.extend(row.item for row in joined_df.collect())
        return joined_df

    monkeypatch.setattr(itemsets, "_join", spy_join)
    result = mine_itemsets(
        make_basket_lines_df(spark, transactions), MiningThresholds(0.5, min_lines=3)
    )
    assert set(joined_items) == {"A", "B"}
    assert result.n_baskets == 7
    assert collect_itemset_counts(result.itemsets) == {
        ("A",): 7,
        ("B",): 6,
        ("A", "B"): 6,
    }
