"""Test jobs against hand-computed results on small datasets covering business-rule edge cases."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    make_facts_df,
    collect_sorted_rows,
    make_table_df,
    write_tables,
)
from tillwise.plans import baskets, reporting, sales, segmentation

JAN, FEB, MAR, APR = (date(2011, month, 1) for month in range(1, 5))
JAN_5 = date(2011, 1, 5)
MAR_10 = date(2011, 3, 10)
MAR_31 = date(2011, 3, 31)

# RFM (recency, invoices, spend) is (22, 2, 18) for customer 1, (1, 1, 18) for customer 2 and
# (22, 1, 0.001) for customer 10. The last five rows are not valid sales.
LINES = [
    ("1", JAN_5, 1, "A", 2, 3),
    ("1", JAN_5, 1, "A", 2, 3),
    ("2", MAR_10, 1, "B", 1, 6),
    ("3", MAR_31, 2, "a", 4, 1),
    ("3", MAR_31, 2, "POST", 1, 14),
    ("4", MAR_10, 10, "A", 1, "0.001"),
    ("C5", JAN_5, 1, "A", -1, 3),
    ("C6", MAR_10, 3, "B", -2, -5),
    ("7", JAN_5, None, "A", 5, 0),
    (None, MAR_10, 1, "B", 1, 2),
    ("8", None, 2, "B", None, 4),
]

# The centroids differ only in recency: customer 2 is in cluster 0, customers 1 and 10 in cluster 1.
CENTROIDS = [[0.0, 0.0, 0.0], [2.0, 0.0, 0.0], [2.0, 0.0, 0.0]]
MODELS = [
    ("20110101_000000", [0.0] * 3, [1.0] * 3, CENTROIDS[::-1]),
    ("20110102_000000", [0.0] * 3, [10.0, 1.0, 1.0], CENTROIDS),
]


def make_segment_row(customer_id, cluster_id, segment_name, segment_date, active):
    return (
        customer_id,
        cluster_id,
        segment_name,
        1,
        1,
        1.0,
        JAN,
        JAN,
        1,
        1,
        1.0,
        1,
        None,
        segment_date,
        active,
    )


def make_rule_row(antecedents, consequents, confidence=0.5, lift=2.0, active=True):
    return 1, antecedents, consequents, 0.1, confidence, lift, JAN, active


def make_basket_facts_df(spark, basket_items):
    indexed_baskets = enumerate(basket_items)
    return make_facts_df(
        spark,
        [
            (str(n), JAN, 1, code, 1, 1)
            for n, codes in indexed_baskets
            for code in codes
        ],
    )


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    """Return a function that asserts a job produces the expected rows on the sample dataset."""
    forecasts = [
        ("A", JAN_5, 6),
        ("A", JAN_5, 6),
        ("A", JAN, 12),
        ("A", FEB, 3),
        ("B", MAR, 2),
    ]
    tables = {
        "dim_cliente": [(1, "UK"), (2, None)],
        "dim_producto": [("A", "Mug"), ("B", None)],
        "segment_models": MODELS,
        "predicciones_mensuales": [*forecasts, ("a", MAR, None), (None, None, 1)],
        "segmentacion_clientes": [
            *[make_segment_row(1, 0, "Gold", FEB, True)] * 2,
            make_segment_row(1, 1, "Base", JAN, False),
            make_segment_row(2, 0, "Gold", FEB, True),
            make_segment_row(2, 1, "Base", FEB, None),
            make_segment_row(3, 2, "Gold", FEB, False),
        ],
    }
    table_dfs = {
        table: make_table_df(spark, table, rows) for table, rows in tables.items()
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("shop"),
        fact_ventas=make_facts_df(spark, LINES),
        **table_dfs
    )
    return lambda job, expected: assert_same_rows(
        collect_sorted_rows(job(spark, data_dir)), expected
    )


def test_valid_sales_enriched(check):
    expected = [
        (1, "1", JAN_5, JAN, 1, "UK", "A", "Mug", 2, 6),
        (2, "1", JAN_5, JAN, 1, "UK", "A", "Mug", 2, 6),
        (3, "2", MAR_10, MAR, 1, "UK", "B", None, 1, 6),
        (4, "3", MAR_31, MAR, 2, None, "a", None, 4, 4),
        (5, "3", MAR_31, MAR, 2, None, "POST", None, 1, 14),
        (6, "4", MAR_10, MAR, 10, "Desconocido", "A", "Mug", 1, 0.001),
    ]
    check(sales.valid_sales_enriched, expected)


def test_monthly_customer_spend(check):
    expected = [(1, JAN, "UK", 12, 2), (1, MAR, "UK", 6, 1), (2, MAR, None, 18, 2)]
    check(sales.monthly_customer_spend, [*expected, (10, MAR, None, 0.001, 1)])


def test_top_customers(check):
    check(
        sales.top_customers,
        [(1, 1, "UK", 18), (2, 2, None, 18), (10, 3, "Desconocido", 0.001)],
    )


def test_histories(check):
    expected = [
        ("customer", "1", JAN, 1, 1, 12),
        ("customer", "1", MAR, 1, 2, 6),
        ("customer", "10", MAR, 3, 1, 0.001),
        ("customer", "2", MAR, 2, 1, 18),
        ("product", "A", JAN, 1, 1, 4),
        ("product", "A", MAR, 1, 2, 1),
        ("product", "B", MAR, 3, 1, 1),
        ("product", "POST", MAR, 4, 1, 1),
        ("product", "a", MAR, 2, 1, 4),
    ]
    check(sales.top_key_histories, expected)
    check(sales.monthly_histories, [(*row[:3], *row[4:]) for row in expected])


def test_customer_profile(check):
    expected = [
        (1, JAN_5, MAR_10, 2, 5, 18, 6, 0, 86),
        (2, MAR_31, MAR_31, 1, 5, 18, 9, math.sqrt(50), 1),
        (10, MAR_10, MAR_10, 1, 1, 0.001, 0.001, None, 22),
    ]
    check(sales.customer_profile, expected)


def test_cluster_profile(check):
    expected = [(0, 1, 33.3, 1, 1, 1, 1, 18, 18), (1, 2, 66.7, 22, 22, 1.5, 1.5, 9, 9)]
    check(segmentation.cluster_profile, expected)


def test_segment_migration(check):
    expected = [
        ("Base", 0, 1, 1),
        ("Gold", -1, 1, 0.5),
        ("Gold", 1, 1, 0.5),
        ("Nuevo", 1, 1, 1),
    ]
    check(segmentation.segment_migration, expected)


def test_segment_distribution(check):
    expected = [(JAN, "Base", 1, 100), (FEB, "Base", 1, 25), (FEB, "Gold", 3, 75)]
    check(reporting.segment_distribution, expected)


def test_cluster_evolution(check):
    expected = [
        (None, "Gold", 0, 1, None, None, 1),
        (JAN, "Gold", 0, 1, 18, 3, 6),
        (MAR, "Gold", 0, 2, 34, 34 / 6, 4),
    ]
    check(reporting.cluster_evolution, expected)


def test_products_by_cluster(check):
    expected = [
        ("Gold", 0, "A", "Mug", 6, 18, 1, 3),
        ("Gold", 0, "B", None, 4, 16, 2, 4),
    ]
    check(reporting.products_by_cluster, expected)


def test_forecast_vs_actual(check):
    expected = [
        (None, None, None, 1, 0, 1, None),
        ("A", "Mug", JAN, 12, 8, 4, 50),
        ("A", "Mug", JAN_5, 6, 8, 2, 25),
        ("A", "Mug", FEB, 3, 0, 3, None),
        ("B", None, MAR, 2, 0, 2, None),
        ("a", None, MAR, None, 4, None, None),
    ]
    check(reporting.forecast_vs_actual, expected)


def test_forecast_error_by_month(check):
    check(
        reporting.forecast_error_by_month,
        [(JAN, 2, 2, 3, 1, 37.5), (FEB, 1, 0, 3, 3, None)],
    )


def test_box_plot_fences_are_inclusive(spark, tmp_path):
    # The quartiles of the amounts are 12 and 16, so the fences are 6 and 22.
    amounts = (5, 6, 12, 13, 14, 15, 16, 22, Decimal("22.001"))
    facts_df = make_facts_df(
        spark, [(str(n), JAN, n, "A", 1, amount) for n, amount in enumerate(amounts)]
    )
    models_df = make_table_df(spark, "segment_models", MODELS)
    data_dir = write_tables(tmp_path, fact_ventas=facts_df, segment_models=models_df)
    assert collect_sorted_rows(segmentation.cluster_box_stats(spark, data_dir)) == [
        (0, "frecuencia", 1, 1, 1, 1, 1, 0),
        (0, "monto", 12, 14, 16, 6, 22, 2),
        (0, "recencia", 1, 1, 1, 1, 1, 0),
    ]


def test_refresh_from_export(spark, tmp_path):
    # Synthetic data; the last three rows are a return, an unparseable row and a truncated row.
    export_lines = [
        "Customer ID,Invoice,Price,Quantity,InvoiceDate,StockCode,Description,Country",
        "1,a,2,3,2011-03-31 23:00:00,A,Mug,UK",
        "2,b,5,1,2011-03-02 09:00:00,A,Mug,UK",
        "2,c,5,2,2011-03-12 09:00:00,A,Mug,UK",
        "3,d,1,1,2011-03-02 09:00:00,A,Mug,UK",
        "3,e,1,-1,2011-04-30 09:00:00,A,Mug,UK",
        "4,f,1,one,2011-04-30 09:00:00,A,Mug,UK",
        "5,g,1,1,2011-04-30",
    ]
    lines_df = make_table_df(
        spark,
        "csv_lines",
        [(n, "f", n, text) for n, text in enumerate(export_lines, 1)],
    )
    models_df = make_table_df(spark, "segment_models", MODELS)
    data_dir = write_tables(tmp_path, csv_lines=lines_df, segment_models=models_df)
    result = collect_sorted_rows(segmentation.refresh_from_export(spark, data_dir))
    assert result == [(0, 1, 1, 1, 6, 6), (1, 2, 25, 1.5, 8, 16)]


def test_describe_stored_rules(spark, tmp_path):
    rules_df = make_table_df(
        spark, "reglas_asociacion", [make_rule_row("C,A, A", "B,D", active=None)] * 2
    )
    products_df = make_table_df(
        spark, "dim_producto", [("A", 'Mug, "red" '), ("B", None), ("C", "Cup")]
    )
    data_dir = write_tables(
        tmp_path, reglas_asociacion=rules_df, dim_producto=products_df
    )
    expected_row = (1, JAN, "C,A, A", "B,D", 'Cup | Mug, "red"  |  A', "B | D", 2)
    assert (
        collect_sorted_rows(baskets.describe_stored_rules(spark, data_dir))
        == [expected_row] * 2
    )


def test_recheck_stored_rules(spark, tmp_path):
    facts_df = make_basket_facts_df(spark, ["ABC", "AB", "AA", "CD", "A"])
    rule_rows = [
        make_rule_row("B,A", "C"),
        make_rule_row("A,B", "C"),
        make_rule_row("A", "C"),
        make_rule_row("X", "A"),
        make_rule_row("A", "X"),
    ]
    rules_df = make_table_df(
        spark, "reglas_asociacion", [*rule_rows, make_rule_row("C", "D", active=None)]
    )
    data_dir = write_tables(tmp_path, fact_ventas=facts_df, reglas_asociacion=rules_df)
    assert collect_sorted_rows(baskets.recheck_stored_rules(spark, data_dir)) == [
        ("A", "C", 1, 0.25, 1 / 3, 2 / 3, False),
        ("A", "X", 0, 0, 0, None, False),
        ("A,B", "C", 1, 0.25, 0.5, 1, True),
        ("X", "A", 0, 0, None, None, False),
    ]


def test_basket_recommendations(spark, tmp_path):
    rule_rows = [
        make_rule_row("E", "F,POST,post", 0.9, 2.0),
        make_rule_row("E", "G", 0.9, 1.0),
        make_rule_row("E", "G", 0.2, 3.0),
        make_rule_row("F,E", "D,H,I", 0.9, 2.0),
        make_rule_row("e", "J", active=False),
    ]
    rules_df = make_table_df(spark, "reglas_asociacion", rule_rows)
    facts_df = make_basket_facts_df(spark, ["E", "EFF", "e"])
    data_dir = write_tables(tmp_path, fact_ventas=facts_df, reglas_asociacion=rules_df)
    assert collect_sorted_rows(baskets.basket_recommendations(spark, data_dir)) == [
        ("0", "F", 2, 2, 0.9),
        ("0", "G", 1, 3, 0.2),
        ("0", "post", 3, 2, 0.9),
        ("1", "G", 1, 3, 0.2),
        ("1", "H", 2, 2, 0.9),
        ("1", "I", 3, 2, 0.9),
    ]


def test_rule_mining_excludes_non_product_codes(spark, tmp_path):
    # The fee-only invoice is excluded, leaving 30 baskets. F and G co-occur in nine, one below
    # the minimum count for long-tail rules.
    basket_items = (
        ["EmM"] * 10 + ["E"] * 10 + ["FG"] * 9 + ["H", ["POST", "BANK CHARGES"]]
    )
    products_df = make_table_df(spark, "dim_producto", [("E", "Mug"), ("F", None)])
    data_dir = write_tables(
        tmp_path,
        fact_ventas=make_basket_facts_df(spark, basket_items),
        dim_producto=products_df,
    )
    assert collect_sorted_rows(baskets.long_tail_rules(spark, data_dir)) == [
        ("E", "m", 10, 1 / 3, 0.5, 1.5),
        ("m", "E", 10, 1 / 3, 1, 1.5),
    ]
    assert collect_sorted_rows(baskets.mine_top_item_rules(spark, data_dir)) == [
        ("E", "m", "Mug", "m", 1 / 3, 0.5, 1.5, 4),
        ("F", "G", "F", "G", 0.3, 1, 10 / 3, 1),
        ("G", "F", "G", "F", 0.3, 1, 10 / 3, 2),
        ("m", "E", "m", "Mug", 1 / 3, 1, 1.5, 3),
    ]


def test_brand_association_rules(spark, tmp_path):
    parts = [(1, "X", 1.0), (2, "Y", 1.0), (3, "Z", 1.0), (4, None, 1.0), (5, "X", 0.0)]
    orders = [(1, 2)] * 25 + [(3, 3)] * 75 + [(2, 4), (2, 5), (2, 6)]
    lines = [
        (order_key, part_key, 1.0, None)
        for order_key, part_keys in enumerate(orders)
        for part_key in part_keys
    ]
    lines += [(100, 1, 1.0, "R"), (101, 1, 0.0, "N")]
    lineitem_df = make_table_df(spark, "lineitem", lines)
    part_df = make_table_df(spark, "part", parts)
    data_dir = write_tables(tmp_path, lineitem=lineitem_df, part=part_df)
    result = baskets.brand_association_rules(spark, data_dir)
    assert collect_sorted_rows(result) == [
        ("X", "Y", 25, 0.25, 1, 4),
        ("Y", "X", 25, 0.25, 1, 4),
    ]
