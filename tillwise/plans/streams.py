"""Jobs that backfill the streaming jobs from a stored table and return their final result.

The table is replayed in several batches (deliveries), and the stream is stopped and restarted
after each. To process live input, start a job from :mod:`tillwise.streaming.jobs` on your own feed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators.star import denormalize_star
from tillwise.plans.common import CUTOFF_DATE, RUN_DATE
from tillwise.sources.model_store import load_segment_model
from tillwise.sources.star_loader import read_star
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import jobs
from tillwise.streaming.feed import replay

DEFAULT_DELIVERIES = 3


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream invoice lines into the star schema exactly once, quarantining invalid lines."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, target)
    replay(source, "raw_lines", warehouse, jobs.start_star_load, deliveries)
    return denormalize_star(read_star(warehouse))


def stream_monthly_product_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Incrementally aggregate monthly demand per product; late lines update their invoice month."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, target)
    replay(source, "raw_lines", warehouse, jobs.start_monthly_demand, deliveries)
    return jobs.MONTHLY_DEMAND.read(warehouse)


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain daily line counts, sales totals and exact distinct customer and product counts."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, target)
    replay(source, "raw_lines", warehouse, jobs.start_daily_kpis, deliveries)
    return jobs.DAILY_KPIS.read(warehouse)


def stream_invoice_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Assemble baskets from a stream in which an invoice's lines can arrive months apart."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, target)
    replay(source, "raw_lines", warehouse, jobs.start_baskets, deliveries)
    return jobs.BASKETS.read(warehouse)


def stream_customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Update each customer's RFM features and cluster assignment as facts arrive."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, target)
    job_kwargs = {"model": load_segment_model(source), "as_of": run_date}
    replay(
        source,
        "fact_ventas",
        warehouse,
        jobs.start_customer_segments,
        deliveries,
        **job_kwargs,
    )
    return jobs.CUSTOMER_SEGMENTS.read(warehouse)


def stream_forecast_tracking(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Compare forecasts dated on or after the cutoff with actual units sold as lines arrive."""
    source = Warehouse(spark, data_dir)
    warehouse = Warehouse(spark, target)
    forecasts = source.read("predicciones_mensuales").dropna()
    replay(
        source,
        "raw_lines",
        warehouse,
        jobs.start_forecast_tracking,
        deliveries,
        forecasts=forecasts.where(col("fecha_prediccion") >= cutoff),
        stored_facts=source.read("fact_ventas").where(
            col("fecha") >= cutoff.replace(day=1)
        ),
    )
    return jobs.FORECAST_TRACKING.read(warehouse)
