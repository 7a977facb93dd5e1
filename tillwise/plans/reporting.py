"""Jobs that report on the published segments and forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from tillwise.operators import reports, segments
from tillwise.operators.ranking import filter_latest_date
from tillwise.plans.common import RUN_DATE, read_table
from tillwise.runtime import union_all
from tillwise.sources.views import register_views
from tillwise.sources.warehouse import Warehouse


def _run_report(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return reports.run_report(
        sql, {table: warehouse.read(table) for table in reports.get_source_tables(sql)}
    )


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer row with its activity status and value tier.

    The status changes after 30 and 90 days without a purchase. The tier thresholds are the median
    and the 80th percentile of spend over all published rows, including inactive ones.
    """
    return _run_report(spark, data_dir, reports.CUSTOMER_METRICS)


def cluster_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly buyer counts and net sales per customer segment, latest month first."""
    monthly_df = _run_report(spark, data_dir, reports.CLUSTER_EVOLUTION)
    return monthly_df.orderBy(desc("anio_mes"), "cluster_id", "cluster_nombre")


def products_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product sales per customer segment, with each segment's best sellers first."""
    products_df = _run_report(spark, data_dir, reports.PRODUCTS_BY_CLUSTER)
    return products_df.orderBy("cluster_id", desc("cantidad_total"), "stockcode")


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published product forecast with the actual net units sold that month.

    Forecast rows are deduplicated. The percentage error is null unless net units are positive.
    """
    return _run_report(spark, data_dir, reports.FORECAST_VS_ACTUAL)


def forecast_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and bias of the published product forecasts for each completed month.

    A positive ``mean_bias`` means that the forecasts were too high.
    """
    warehouse = Warehouse(spark, data_dir)
    forecasts_df = warehouse.read("predicciones_mensuales")
    return reports.forecast_error_by_month(forecasts_df, warehouse.read("fact_ventas"))


def cluster_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild ``resumen_clusters`` from the latest published segments."""
    published_df = read_table(spark, data_dir, "segmentacion_clientes")
    summary_df = segments.build_cluster_summary(
        filter_latest_date(published_df, "fecha_actualizacion"), run_date
    )
    return Warehouse(spark, target).replace("resumen_clusters", summary_df)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and percentage per segment name for each published run."""
    return segments.segment_distribution(
        read_table(spark, data_dir, "segmentacion_clientes")
    )


def publish_reporting_views(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register the reporting views for SQL clients, and query each by name for its row count.

    The cluster views require a segment table, and the forecast view a product forecast table. The
    views are permanent if a catalog ``database`` is given, and session-scoped otherwise.
    """
    warehouse = Warehouse(spark, data_dir).copy_to(target)
    views = register_views(
        warehouse,
        with_segments=warehouse.has("segmentacion_clientes"),
        with_forecasts=warehouse.has("predicciones_mensuales"),
        database=database,
    )
    return union_all(
        spark.table(view).agg(
            lit(view).alias("view_name"), count("*").alias("row_count")
        )
        for view in views
    )
