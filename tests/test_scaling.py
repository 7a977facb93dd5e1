"""Tests for behaviour at cluster scale: physical plans and independence from partitioning."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import make_facts_df, month, collect_sorted_rows, make_table_df
from tillwise.operators import joins, reports
from tillwise.plans import baskets, forecasting, reporting, sales, segmentation


@pytest.fixture(scope="module")
def spread_session(spark):
    """Return a session with auto-broadcast and partition coalescing off, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    return session


@pytest.fixture(scope="module")
def scattered_dir(spark, shop_dir, tmp_path_factory):
    """Return a copy of the ``shop_dir`` dataset with each table repartitioned into several files."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for table in ("csv_lines", "fact_ventas", "segment_models", "reglas_asociacion"):
        name = f"{table}.parquet"
        df = spark.read.parquet(str(Path(shop_dir) / name))
        df.repartition(7).write.parquet(str(output_dir / name))
    return str(output_dir)


def get_executed_plan(df, capsys):
    df.collect()
    df.explain("formatted")
    return capsys.readouterr().out


def get_final_plan(df, capsys):
    """Execute the query and return its final adaptive plan with expression IDs removed."""
    df.collect()
    df.explain()
    return re.sub(r"#\d+L?", "", capsys.readouterr().out.split("== Initial Plan ==")[0])


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10**6, True), (100, False)])
def test_lookup_join_broadcasts_only_small_tables_and_handles_skew(
    spread_session, monkeypatch, capsys, hot_key, max_bytes, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(joins, "fixed_partitions", lambda spark: 40)
    skewed_df = spread_session.range(0, 20_000, 1, 40).selectExpr(
        f"if(id % 10 = 0, id, {hot_key}) key"
    )
    lookup_df = spread_session.range(15_000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.join_lookup_tables(skewed_df, {"key": lookup_df})
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df, capsys)) == broadcast
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 8_000
    )


@pytest.mark.parametrize(
    "job",
    [
        sales.customer_rfm,
        forecasting.guarded_next_month_forecasts,
        baskets.recheck_stored_rules,
        segmentation.segment_silhouette,
        reporting.customer_metrics,
        reporting.forecast_error_by_month,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_join_or_row_wise_python_udf(
    spread_session, tiny_dir, capsys, job
):
    plan = get_executed_plan(job(spread_session, tiny_dir), capsys)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = get_executed_plan(baskets.top_items(spark, tiny_dir), capsys)
    assert "GreaterThan(cantidad,0)" in plan
    assert "ReadSchema: struct<invoice:string,stockcode:string,cantidad:int>" in plan


@pytest.mark.parametrize(
    ("job", "fits"),
    [
        (sales.approx_monthly_reach, 0),
        (forecasting.product_seasonal_fits, 1),
        (forecasting.forecast_all_products, 1),
    ],
)
def test_facts_are_scanned_and_series_fitted_only_once(
    spark, tiny_dir, capsys, job, fits
):
    final_plan = get_executed_plan(job(spark, tiny_dir), capsys).split(
        "== Initial Plan =="
    )[0]
    assert (final_plan.count("Scan parquet"), final_plan.count("ArrowEvalPython")) == (
        1,
        fits,
    )


def test_entity_key_filter_is_pushed_down_to_scan(spark, tiny_dir, capsys):
    all_rows = collect_sorted_rows(sales.monthly_histories(spark, tiny_dir))
    for entity_type, column in (("customer", "customer_id"), ("product", "stockcode")):
        key = max(row[1] for row in all_rows if row[0] == entity_type)
        history_df = sales.monthly_histories(spark, tiny_dir, entity_key=key)
        assert f"EqualTo({column},{key})" in get_executed_plan(history_df, capsys)
        assert collect_sorted_rows(history_df) == [
            row for row in all_rows if row[1] == key
        ]


@pytest.mark.parametrize(
    "job", [reporting.forecast_vs_actual, reporting.forecast_error_by_month]
)
def test_forecast_date_range_is_pushed_down_to_fact_scan(spark, tiny_dir, capsys, job):
    plan = get_executed_plan(job(spark, tiny_dir), capsys)
    assert "GreaterThanOrEqual(fecha," in plan and "LessThanOrEqual(fecha," in plan


def test_top_products_pushes_key_filter_down_to_dimension_scan(
    spread_session, tiny_dir, capsys
):
    assert "In(stockcode" in get_executed_plan(
        sales.top_products(spread_session, tiny_dir), capsys
    )


def test_products_by_cluster_avoids_customer_product_preaggregation(
    spread_session, tiny_dir, capsys
):
    products_df = reporting.products_by_cluster(spread_session, tiny_dir)
    plan = get_final_plan(products_df, capsys)
    assert "keys=[customer_id, stockcode]" not in plan
    assert "SortMergeJoin [customer_id]" not in plan


@pytest.mark.parametrize("repeats", [2, 60_000], ids=["ordinary", "hot"])
def test_products_by_cluster_handles_nulls_duplicates_and_customer_skew(
    spread_session, capsys, repeats
):
    spark = spread_session
    lines = [(1, "B", None, 3), (2, "A", -1, 2), (2, "B", 5, None), (2, "A", 3, 2)]
    lines += [
        (2, "C", None, None),
        (2, None, 1, 1),
        (2, "unlisted", 1, 1),
        (1, None, 1, 1),
    ]
    lines += [(None, "A", 1, 1), (3, "A", 1, 1), (4, "A", 1, 1), (5, "A", 1, 1)]
    lines += [(1, "A", 1, 2)] * repeats
    segment_rows = [(1, 0, "x", True)] * 2 + [(2, 0, "x", True), (2, 1, None, True)]
    segment_rows += [(None, 0, "x", True), (3, 0, "x", False), (4, 0, "x", None)]
    tables = {
        "fact_ventas": make_facts_df(spark, [("1", month(0), *line) for line in lines]),
        "dim_producto": make_table_df(
            spark, "dim_producto", [("A", "Mug"), ("B",), ("C",), (None,)]
        ),
        "segmentacion_clientes": spark.createDataFrame(
            segment_rows,
            "customer_id long, cluster_id int, cluster_nombre string, activo boolean",
        ),
    }
    products_df = reports.run_report(reports.PRODUCTS_BY_CLUSTER, tables)
    assert ("keys=[customer_id, stockcode]" in get_final_plan(products_df, capsys)) == (
        repeats > 2
    )
    assert collect_sorted_rows(products_df) == [
        (None, 1, "A", "Mug", 2, 4.0, 1, 2.0),
        (None, 1, "B", None, 5, None, 1, None),
        (None, 1, "C", None, None, None, 1, None),
        ("x", 0, "A", "Mug", 2 * repeats + 2, 4.0 * repeats + 4, 2, 2.0),
        ("x", 0, "B", None, 5, None, 2, 3.0),
        ("x", 0, "C", None, None, None, 1, None),
    ]


def test_view_row_counts_shuffle_sales_lines_only_once(
    spread_session, tiny_dir, capsys
):
    plan = get_final_plan(
        reporting.publish_reporting_views(spread_session, tiny_dir), capsys
    )
    assert "hashpartitioning(customer_id, stockcode" not in plan
    assert "lag(stockcode" not in plan
