"""Tests for publishing: atomic replacement, reruns, failures, restarts and views."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    make_table_df,
    write_tables,
)
from tillwise.operators.reports import VIEWS
from tillwise.plans import publishing, publishing_sql, reporting, reporting_sql
from tillwise.plans.common import CUTOFF_DATE
from tillwise.schemas import RESULT_TABLES
from tillwise.sources.warehouse import Change, Warehouse


def snapshot_result_tables(warehouse):
    return {
        table: collect_sorted_rows(warehouse.read_or_empty(table))
        for table in RESULT_TABLES
    }


def test_failed_stage_leaves_its_tables_and_views_unchanged(
    spark, tiny_dir, tmp_path, caplog
):
    # Simulate a corrupt model store.
    (tmp_path / "segment_models.parquet").write_text("not a Parquet file")
    session = spark.newSession()
    target = str(tmp_path / "target")
    status_df = publishing.batch_run_selected_stages(
        session, tiny_dir, target=target, segment_store=str(tmp_path)
    )
    assert [row.status for row in status_df.collect()] == [
        "skipped",
        "skipped",
        "ok",
        "failed",
        "ok",
    ]
    assert "Stage segments failed" in caplog.text
    before = snapshot_result_tables(Warehouse(spark, tiny_dir))
    after = snapshot_result_tables(Warehouse(spark, target))
    assert [table for table in before if before[table] != after[table]] == [
        "reglas_asociacion",
        "kpis_dashboard",
    ]
    assert list(filter(session.catalog.tableExists, VIEWS)) == [
        "vista_metricas_clientes"
    ]


def test_unknown_stage_raises_value_error(spark, tiny_dir):
    with pytest.raises(ValueError, match="weather"):
        publishing.batch_run_all_stages(spark, tiny_dir, stages=["rules", "weather"])


def test_segments_require_model_but_not_customer_dimension(spark, tiny_dir, warehouse):
    source = Warehouse(spark, tiny_dir)
    warehouse.replace("fact_ventas", source.read("fact_ventas"))
    segments_df = publishing.publish_customer_segments(
        spark, warehouse.root, target=warehouse.root
    )
    assert segments_df.isEmpty()
    assert not warehouse.has("segmentacion_clientes")

    warehouse.replace("segment_models", source.read("segment_models"))
    segments_df = publishing.publish_customer_segments(
        spark, warehouse.root, target=warehouse.root
    )
    assert collect_sorted_rows(segments_df.select("pais").distinct()) == [("Unknown",)]
    summary = collect_sorted_rows(warehouse.read("resumen_clusters"))
    assert summary == collect_sorted_rows(
        reporting.cluster_summary(spark, warehouse.root)
    )


def test_views_match_reference_sql_and_reflect_table_updates(
    spark, tiny_dir, warehouse
):
    reporting.publish_reporting_views(spark, tiny_dir, target=warehouse.root)
    reference_queries = [
        reporting_sql.CUSTOMER_METRICS,
        reporting_sql.CLUSTER_EVOLUTION,
        reporting_sql.PRODUCTS_BY_CLUSTER,
        reporting_sql.FORECAST_VS_ACTUAL,
    ]
    for view, sql in zip(VIEWS, reference_queries, strict=True):
        assert_matches_sql(spark.table(view), tiny_dir, sql)

    inactive_df = warehouse.read("segmentacion_clientes").withColumn(
        "activo", lit(False)
    )
    forecast_df = make_table_df(
        spark, "predicciones_mensuales", [("A", CUTOFF_DATE, 1)]
    )
    updated_tables = {
        "segmentacion_clientes": inactive_df,
        "predicciones_mensuales": forecast_df,
    }
    warehouse.commit(Change(replace=warehouse.stage_all(updated_tables)))
    assert [spark.table(view).count() for view in VIEWS] == [0, 0, 0, 1]


def test_permanent_views_are_visible_across_sessions_and_reflect_later_runs(
    spark, tiny_dir, warehouse
):
    row_counts_df = reporting.publish_reporting_views(
        spark, tiny_dir, target=warehouse.root, database="bi"
    )
    assert len(collect_sorted_rows(row_counts_df.where("row_count > 0"))) == 4
    publishing.publish_customer_segments(
        spark.newSession(), tiny_dir, target=warehouse.root
    )
    client_view_df = spark.newSession().table("bi.vista_metricas_clientes")
    assert collect_sorted_rows(client_view_df) == collect_sorted_rows(
        reporting.customer_metrics(spark, warehouse.root)
    )
    assert collect_sorted_rows(client_view_df) != collect_sorted_rows(
        reporting.customer_metrics(spark, tiny_dir)
    )


def test_rerun_is_idempotent_when_run_date_precedes_cutoff(spark, tiny_dir, warehouse):
    options = {"target": warehouse.root, "run_date": date(2011, 11, 20)}
    first_run_rows = collect_sorted_rows(
        publishing.publish_association_rules(spark, tiny_dir, **options)
    )
    assert (
        collect_sorted_rows(
            publishing.publish_association_rules(spark, tiny_dir, **options)
        )
        == first_run_rows
    )


def test_retraining_covers_every_product_and_customer(spark, any_dir):
    kpis = dict(
        row[:2]
        for row in collect_sorted_rows(publishing.retrain_and_score(spark, any_dir))
    )
    baseline_kpis = dict(
        row[:2]
        for row in collect_sorted_rows(
            run_sql(any_dir, publishing_sql.SCORING_RUN_KPIS)
        )
    )
    assert kpis.keys() == baseline_kpis.keys()
    for name in (
        "Total Clientes",
        "Total Productos",
        "Ventas Totales",
        "Reglas de Asociación",
    ):
        assert kpis.get(name) == baseline_kpis.get(name)
    assert kpis.get("Predicciones Productos", 0) == 12 * kpis["Total Productos"]
    assert kpis.get("Predicciones Clientes", 0) == 12 * kpis["Total Clientes"]
    assert kpis.get("Clientes Segmentados", 0) == kpis["Total Clientes"]


def test_country_falls_back_to_unknown_when_a_dimension_file_is_corrupt(
    spark, tiny_dir, tmp_path
):
    source = Warehouse(spark, tiny_dir)
    required_tables = {
        table: source.read(table) for table in ("fact_ventas", "segment_models")
    }
    write_tables(tmp_path / "dim_cliente.parquet", a=source.read("dim_cliente"))
    # Simulate one corrupt file in the dimension table.
    (tmp_path / "dim_cliente.parquet" / "b.parquet").write_text("not a Parquet file")
    segments_df = publishing.publish_customer_segments(
        spark, write_tables(tmp_path, **required_tables)
    )
    assert collect_sorted_rows(segments_df.select("pais").distinct()) == [("Unknown",)]


def test_views_with_default_target_reflect_input_changes(spark, tiny_dir, tmp_path):
    source = Warehouse(spark, tiny_dir)
    table = "segmentacion_clientes"
    table_names = ("fact_ventas", "dim_cliente", "dim_producto", "segment_models")
    data_dir = write_tables(
        tmp_path, **{name: source.read(name) for name in table_names}
    )
    write_tables(tmp_path / f"{table}.parquet", first=source.read(table))
    active_count = source.read(table).where("activo").count()
    reporting.publish_reporting_views(spark, data_dir)

    write_tables(tmp_path / f"{table}.parquet", second=source.read(table))
    assert spark.table("vista_metricas_clientes").count() == 2 * active_count
    publishing.publish_customer_segments(spark, data_dir, target=data_dir)
    expected = collect_sorted_rows(reporting.customer_metrics(spark, data_dir))
    assert (
        collect_sorted_rows(spark.table("vista_metricas_clientes")) == expected
        and len(expected) < 2 * active_count
    )
