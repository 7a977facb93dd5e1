"""Publish the reporting views for SQL clients."""

from __future__ import annotations

from tillwise.operators.reports import VIEWS, get_source_tables
from tillwise.sources.warehouse import Warehouse


def register_views(
    warehouse: Warehouse,
    *,
    with_segments: bool,
    with_forecasts: bool,
    database: str | None = None,
) -> list[str]:
    """Create or replace the applicable reporting views and return their names.

    Views are stored as SQL text, so they reflect later warehouse commits. With a catalog
    ``database`` they are persistent and available to other clients; without one they are temporary.
    """
    views = ["vista_metricas_clientes"]
    if with_segments:
        views += ["vista_evolucion_clusters", "vista_productos_por_cluster"]
    if with_forecasts:
        views.append("vista_predicciones_vs_reales")
    tables = {table for view in views for table in get_source_tables(VIEWS[view])}
    sql_names = warehouse.sql_names(tables, database)
    view_type, prefix = ("VIEW", f"{database}.") if database else ("TEMPORARY VIEW", "")
    for view in views:
        definition = VIEWS[view].format(**sql_names)
        warehouse.spark.sql(
            f"CREATE OR REPLACE {view_type} {prefix}{view} AS {definition}"
        )
    return [prefix + view for view in views]
