"""Restartable streaming jobs that incrementally update warehouse tables from a file source."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.codes import join_codes
from tillwise.functions.dates import month_start
from tillwise.operators.baskets import build_invoice_baskets
from tillwise.operators.cleaning import accepted_lines, clean_lines, validate_lines
from tillwise.operators.reports import FORECAST_ERRORS, join_forecast_actuals
from tillwise.operators.sales import monthly_product_sales, filter_valid_sales
from tillwise.operators.segments import SegmentModel
from tillwise.operators.star import build_sales_fact
from tillwise.runtime import materialize, materialize_as_parquet
from tillwise.sources.star_loader import (
    LAST_FACT_ID,
    commit_and_compact,
    insert_dimensions_and_stage_facts,
)
from tillwise.sources.warehouse import Change, Warehouse
from tillwise.streaming.aggregates import running_customer_metrics, running_daily_kpis
from tillwise.streaming.feed import Feed
from tillwise.streaming.results import UpsertTable, is_batch_committed

MONTHLY_DEMAND = UpsertTable("live_monthly_demand", ["stockcode", "anio_mes"])
CUSTOMER_SEGMENTS = UpsertTable("live_customer_segments", ["customer_id"])
DAILY_KPIS = UpsertTable("live_daily_kpis", ["fecha"])
BASKETS = UpsertTable("live_baskets", ["invoice"])
FORECAST_TRACKING = UpsertTable(
    "live_forecast_tracking", ["stockcode", "fecha_prediccion", "cantidad_predicha"]
)

_INITIAL_BATCH_ID = -1


def _read_fact_stream(feed: Feed, target: Warehouse) -> DataFrame:
    """Read the source as sales facts, cleaning and converting raw invoice lines if needed."""
    stream = feed.read(target.spark)
    return (
        build_sales_fact(clean_lines(stream)) if feed.table == "raw_lines" else stream
    )


def start_star_load(feed: Feed, target: Warehouse) -> StreamingQuery:
    """Load raw lines into the star schema exactly once, using ``src_order`` as the fact ID."""
    progress_key = f"stream/star/last_batch/{feed.checkpoint}"

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(target, progress_key, batch_id):
            return
        validated = materialize_as_parquet(validate_lines(batch_df))
        facts = build_sales_fact(accepted_lines(validated))
        staged = insert_dimensions_and_stage_facts(target, validated, facts)
        progress = {progress_key: batch_id, LAST_FACT_ID: None}
        commit_and_compact(target, Change(append=staged, progress=progress))

    return feed.start(feed.read(target.spark), load_batch)


def start_monthly_demand(feed: Feed, target: Warehouse) -> StreamingQuery:
    """Upsert units, revenue and line counts per product and month into ``MONTHLY_DEMAND``."""
    demand = monthly_product_sales(filter_valid_sales(_read_fact_stream(feed, target)))
    return feed.start(demand, partial(MONTHLY_DEMAND.upsert, target))


def start_daily_kpis(feed: Feed, target: Warehouse) -> StreamingQuery:
    """Upsert daily dashboard metrics into ``DAILY_KPIS``."""
    daily_kpis = running_daily_kpis(filter_valid_sales(_read_fact_stream(feed, target)))
    return feed.start(daily_kpis, partial(DAILY_KPIS.upsert, target))


def start_baskets(feed: Feed, target: Warehouse) -> StreamingQuery:
    """Upsert one basket per invoice into ``BASKETS``, updating it with late-arriving lines."""
    baskets = build_invoice_baskets(filter_valid_sales(_read_fact_stream(feed, target)))
    serialized_baskets = baskets.withColumn("basket", join_codes("items")).drop("items")
    return feed.start(serialized_baskets, partial(BASKETS.upsert, target))


def start_customer_segments(
    feed: Feed, target: Warehouse, model: SegmentModel, as_of: date
) -> StreamingQuery:
    """Upsert customer RFM features and clusters into ``CUSTOMER_SEGMENTS``, as of a fixed date."""
    metrics = running_customer_metrics(
        filter_valid_sales(_read_fact_stream(feed, target))
    )
    rfm = metrics.withColumn("recencia", datediff(lit(as_of), "ultima_compra"))
    segments = model.assign(rfm).select(
        "customer_id",
        "ultima_compra",
        "recencia",
        "frecuencia",
        col("monto").cast("double"),
        "cluster_id",
    )
    return feed.start(segments, partial(CUSTOMER_SEGMENTS.upsert, target))


def start_forecast_tracking(
    feed: Feed, target: Warehouse, forecasts: DataFrame, stored_facts: DataFrame
) -> StreamingQuery:
    """Track each forecast against its month's actual net units in ``FORECAST_TRACKING``.

    ``stored_facts`` is aggregated into a baseline on the first run only; streamed quantities are
    added to that baseline.
    """
    baseline_table = "live_forecast_baseline"
    if not target.has(baseline_table):
        target.replace(baseline_table, join_forecast_actuals(forecasts, stored_facts))
    baseline = target.read(baseline_table)
    if not target.has(FORECAST_TRACKING.name):
        initial_snapshot = baseline.selectExpr("*", *FORECAST_ERRORS)
        FORECAST_TRACKING.upsert(target, initial_snapshot, _INITIAL_BATCH_ID)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        monthly_baseline = baseline.withColumn(
            "anio_mes", month_start("fecha_prediccion")
        )
        affected = monthly_baseline.join(
            materialize(batch_df), ["stockcode", "anio_mes"]
        )
        actuals = affected.withColumn(
            "cantidad_real", col("cantidad_real") + col("arrived")
        )
        updates = actuals.selectExpr(*baseline.columns, *FORECAST_ERRORS)
        FORECAST_TRACKING.upsert(target, updates, batch_id)

    grouped = _read_fact_stream(feed, target).groupBy(
        "stockcode", month_start("fecha").alias("anio_mes")
    )
    return feed.start(grouped.agg(F.sum("cantidad").alias("arrived")), upsert_batch)
