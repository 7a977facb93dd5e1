"""Jobs that run the scoring stages, individually or together, and publish their result tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from tillwise.operators.forecasts import HORIZON
from tillwise.plans.baskets import train_rule_model
from tillwise.plans.common import CUTOFF_DATE, RUN_DATE, count_table_rows
from tillwise.plans.forecasting import train_forecast_models
from tillwise.plans.segmentation import train_customer_segments
from tillwise.runtime import run_in_parallel, create_small_df, union_all
from tillwise.schemas import RESULT_DATE_COLUMNS, RESULT_TABLES, TABLE_SCHEMAS
from tillwise.scoring import STAGE_TABLES, STAGES, ScoringRun, require_success
from tillwise.sources.model_store import MissingModelError
from tillwise.sources.star_loader import append_delivery
from tillwise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# SQL expressions for the entity key and main value of each result table.
_ROW_SUMMARIES = {
    "predicciones_mensuales": ("stockcode", "cantidad_predicha"),
    "predicciones_montos_clientes": ("client_id", "monto_predicho"),
    "reglas_asociacion": ("antecedentes || '=>' || consecuentes", "lift"),
    "segmentacion_clientes": ("string(customer_id)", "cluster_id"),
    "kpis_dashboard": ("kpi_nombre", "valor"),
}


def _create_scoring_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    run_date: date = RUN_DATE,
    cutoff: date = CUTOFF_DATE,
) -> ScoringRun:
    """Create a scoring run on the target's copy of the warehouse tables."""
    return ScoringRun(Warehouse(spark, data_dir).copy_to(target), run_date, cutoff)


def publish_product_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    cutoff: date = CUTOFF_DATE,
    horizon: int = HORIZON,
    jitter_seed: int | None = None,
) -> DataFrame:
    """Publish demand forecasts from the stored product models and return the new rows.

    If fewer than five models are usable, the best sellers without one fall back to their recent
    mean. The new rows replace those dated on or after the cutoff, and any earlier rows for the same
    product and month.
    """
    run = _create_scoring_run(spark, data_dir, target, cutoff=cutoff)
    return replace(run, horizon=horizon, jitter_seed=jitter_seed).publish_alone(
        "products"
    )


def publish_customer_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    cutoff: date = CUTOFF_DATE,
    horizon: int = HORIZON,
    jitter_seed: int | None = None,
) -> DataFrame:
    """Publish spend forecasts from the stored customer models and return the new rows.

    If fewer than five models are usable, the top spenders without one fall back to their recent
    mean. The new rows replace those dated on or after the cutoff, and any earlier rows for the same
    customer and month.
    """
    run = _create_scoring_run(spark, data_dir, target, cutoff=cutoff)
    return replace(run, horizon=horizon, jitter_seed=jitter_seed).publish_alone(
        "customers"
    )


def publish_association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    cutoff: date = CUTOFF_DATE,
    use_rule_model: bool = False,
) -> DataFrame:
    """Replace the recent association rules with the top 100 and return the full rule table.

    The rules are mined from all invoices, or loaded from the store if ``use_rule_model`` is set.
    """
    run = _create_scoring_run(spark, data_dir, target, run_date, cutoff)
    replace(run, use_rule_model=use_rule_model).publish_alone("rules")
    return run.warehouse.read("reglas_asociacion")


def publish_customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Publish each customer's labeled segment and the cluster summary, and return the new rows.

    Nothing is published if there is no stored segment model.
    """
    try:
        return _create_scoring_run(
            spark, data_dir, target, run_date, cutoff
        ).publish_alone("segments")
    except MissingModelError as error:
        log.warning("No segments were published; train a model first. %s", error)
        return create_small_df(spark, [], TABLE_SCHEMAS["segmentacion_clientes"])


def publish_dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite the run date's dashboard KPIs with the general KPIs and return the full table."""
    run = _create_scoring_run(spark, data_dir, target, run_date)
    run.publish_alone("kpis")
    return run.warehouse.read("kpis_dashboard")


def batch_run_all_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    stages: Sequence[str] = STAGES,
    run_date: date = RUN_DATE,
    cutoff: date = CUTOFF_DATE,
    view_database: str | None = None,
    use_rule_model: bool = False,
) -> DataFrame:
    """Run the full scoring pipeline, including views, and return the run's dashboard KPIs.

    The stages are ``products``, ``customers``, ``rules`` and ``segments``. A failed stage is logged
    and produces no KPIs; if the KPIs or the views fail, the job raises at the end. An interrupted
    run resumes when restarted on the same target.
    """
    run = _create_scoring_run(spark, data_dir, target, run_date, cutoff)
    reports = replace(
        run, view_database=view_database, use_rule_model=use_rule_model
    ).run(stages)
    require_success(reports, tolerated=STAGES)
    return run.warehouse.read("kpis_dashboard").where(
        col("fecha_actualizacion") == run_date
    )


def retrain_and_score(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Train the forecast, segment and rule models from the star schema alone, then run scoring.

    Returns the run's dashboard KPIs. Every product and customer gets a forecast.
    """
    root = Warehouse(spark, data_dir).copy_to(target).root
    trainers = (train_forecast_models, train_customer_segments, train_rule_model)
    run_in_parallel(spark, lambda train: train(spark, data_dir, target=root), trainers)
    date_kwargs = {"run_date": run_date, "cutoff": cutoff}
    return batch_run_all_stages(
        spark, data_dir, target=root, use_rule_model=True, **date_kwargs
    )


def load_and_rescore(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    first_run_date: date = RUN_DATE,
    first_cutoff: date = CUTOFF_DATE,
    run_date: date = RUN_DATE.replace(year=RUN_DATE.year + 1),
    cutoff: date = CUTOFF_DATE.replace(year=CUTOFF_DATE.year + 1),
    feed: str = "raw_lines",
) -> DataFrame:
    """Run one incremental cycle: score, merge the new lines into the star schema, and rescore.

    Each run only replaces rows dated on or after its own cutoff, preserving earlier runs' history.
    Returns the key, date and main value of every published row, excluding the cluster summary.
    """
    first_run = _create_scoring_run(
        spark, data_dir, target, first_run_date, first_cutoff
    )
    warehouse = first_run.warehouse
    require_success(first_run.run(), tolerated=STAGES)
    append_delivery(warehouse, warehouse.read("raw_lines"), feed)
    require_success(ScoringRun(warehouse, run_date, cutoff).run(), tolerated=STAGES)
    return union_all(
        warehouse.read_or_empty(table).select(
            lit(table).alias("table_name"),
            expr(key_expr).alias("entity_key"),
            col(RESULT_DATE_COLUMNS[table]).alias("fecha"),
            col(value_col).cast("double").alias("valor"),
        )
        for table, (key_expr, value_col) in _ROW_SUMMARIES.items()
    )


def batch_run_selected_stages(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    stages: Sequence[str] = ("rules", "segments"),
    segment_store: str | None = None,
    run_date: date = RUN_DATE,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Run the selected stages and report their status. A failed stage does not block the others.

    The segment model is loaded from ``segment_store``. If it is omitted there is no store to read,
    so the segment stage fails and the job also exercises that failure path.
    """
    run = _create_scoring_run(spark, data_dir, target, run_date, cutoff)
    reports = replace(run, segment_store=Warehouse(spark, segment_store)).run(stages)
    require_success(reports, tolerated=STAGE_TABLES)
    return union_all(
        run.warehouse.read_or_empty(STAGE_TABLES[report.stage]).agg(
            lit(report.stage).alias("stage"),
            lit(report.status).alias("status"),
            lit(report.rows_deleted).cast("bigint").alias("rows_deleted"),
            lit(report.rows_written).cast("bigint").alias("rows_written"),
            count("*").alias("table_rows"),
        )
        for report in reports
        if report.stage in STAGE_TABLES
    )


def batch_run_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    run_date: date = RUN_DATE,
    cutoff: date = CUTOFF_DATE,
) -> DataFrame:
    """Simulate an interrupted scoring run, restart it, and return each result table's row count.

    The first attempt publishes product forecasts and stages rules without publishing them. The
    restart relies only on the state in the target folder, and the job raises if any stage fails.
    """
    interrupted_run = _create_scoring_run(spark, data_dir, target, run_date, cutoff)
    interrupted_run.publish(interrupted_run.prepare("products"))
    interrupted_run.prepare("rules")

    restarted_run = _create_scoring_run(
        spark, data_dir, interrupted_run.warehouse.root, run_date, cutoff
    )
    require_success(restarted_run.run())
    return count_table_rows(restarted_run.warehouse, RESULT_TABLES)
