"""Reporting views and dashboard KPIs.

Each view is defined once, as a SQL template with ``{table}`` placeholders, and is used both as a
stored view and as a DataFrame transformation. The views read *all* fact rows, so sales are net of
returns. Fact rows for hot keys are pre-aggregated before joins to avoid skew and fan-out from
duplicate rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from tillwise.functions.dates import month_start
from tillwise.functions.rounding import round_amount
from tillwise.operators.quantiles import quantiles_sql

CUSTOMER_METRICS = f"""
    WITH cuts AS ({quantiles_sql("{segmentacion_clientes}", "monto_total", (50, 80))}),
    active AS (
        SELECT *, (SELECT struct(q50, q80) FROM cuts) AS spend
        FROM {{segmentacion_clientes}} WHERE activo)
    SELECT customer_id, cluster_nombre, recencia, frecuencia, monto_total, total_ordenes,
           dias_como_cliente, active.pais, listed.pais AS pais_dimension,
           CASE WHEN recencia <= 30 THEN 'Activo'
                WHEN recencia <= 90 THEN 'En Riesgo'
                ELSE 'Inactivo' END AS estado_actividad,
           CASE WHEN monto_total >= spend.q80 THEN 'Alto Valor'
                WHEN monto_total >= spend.q50 THEN 'Medio Valor'
                ELSE 'Bajo Valor' END AS segmento_valor
    FROM active LEFT JOIN {{dim_cliente}} listed USING (customer_id)"""

# A customer's fact rows count once per active segmentation row; "copies" holds that weight.
_CLUSTER_MEMBERS_CTE = """
    members AS (
        SELECT customer_id, cluster_id, cluster_nombre, count(*) AS copies
        FROM {segmentacion_clientes} WHERE activo GROUP BY ALL)"""

CLUSTER_EVOLUTION = f"""
    WITH {_CLUSTER_MEMBERS_CTE},
    customer_months AS (
        SELECT customer_id, trunc(fecha, 'month') AS anio_mes,
               sum(cantidad * precio_unitario) AS amount,
               count(cantidad, precio_unitario) AS amounts, count(invoice) AS lines
        FROM {{fact_ventas}} GROUP BY ALL)
    SELECT anio_mes, cluster_nombre, cluster_id, count(*) AS clientes_activos,
           double(sum(amount * copies)) AS ventas_totales,
           try_divide(double(sum(amount * copies)), sum(amounts * copies)) AS venta_promedio,
           sum(lines * copies) AS total_transacciones
    FROM customer_months JOIN members USING (customer_id) GROUP BY ALL"""

# Customers with more than _HOT_LINES lines are hot keys. The hot key list is capped because it is
# broadcast; its contents do not affect the results.
_HOT_LINES, _HOT_CUSTOMERS = 50_000, 10_000

# Pre-aggregating by customer and product may barely reduce the row count, produces much wider rows
# and adds a shuffle. Lines are therefore partitioned by customer unaggregated, and the buyer is
# counted on the first line of each product. Only hot keys are pre-aggregated, to avoid task skew.
PRODUCTS_BY_CLUSTER = f"""
    WITH {_CLUSTER_MEMBERS_CTE},
    hot AS (
        SELECT customer_id, count(*) AS size FROM {{fact_ventas}} WHERE customer_id IS NOT NULL
        GROUP BY ALL HAVING size > {_HOT_LINES}
        ORDER BY size DESC, customer_id LIMIT {_HOT_CUSTOMERS}),
    hot_sums AS (
        SELECT /*+ BROADCAST(hot) */ customer_id, stockcode, sum(cantidad) AS units,
               sum(cantidad * precio_unitario) AS amount,
               sum(precio_unitario) AS price_sum, count(precio_unitario) AS prices
        FROM {{fact_ventas}} SEMI JOIN hot USING (customer_id) GROUP BY ALL),
    lines AS (
        SELECT /*+ BROADCAST(hot) */ customer_id, stockcode, cantidad, precio_unitario,
               lag(stockcode) OVER (PARTITION BY customer_id ORDER BY stockcode) AS code_before
        FROM {{fact_ventas}} ANTI JOIN hot USING (customer_id)),
    purchases AS (
        SELECT /*+ SHUFFLE_HASH(members) */ members.*, stockcode, units, amount, price_sum, prices,
               1 AS buyers
        FROM hot_sums JOIN members USING (customer_id)
        UNION ALL
        SELECT /*+ SHUFFLE_HASH(members) */ members.*, stockcode, cantidad,
               cantidad * precio_unitario, precio_unitario, int(precio_unitario IS NOT NULL),
               int(stockcode IS DISTINCT FROM code_before)
        FROM lines JOIN members USING (customer_id)),
    totals AS (
        SELECT cluster_nombre, cluster_id, stockcode, sum(units * copies) AS cantidad_total,
               double(sum(amount * copies)) AS ventas_totales, sum(buyers) AS clientes_compradores,
               try_divide(double(sum(price_sum * copies)), sum(prices * copies)) AS precio_promedio
        FROM purchases GROUP BY ALL)
    SELECT cluster_nombre, cluster_id, stockcode, descripcion, cantidad_total, ventas_totales,
           clientes_compradores, precio_promedio
    FROM totals JOIN {{dim_producto}} USING (stockcode)"""

FORECAST_ERRORS = (
    "abs(cantidad_predicha - cantidad_real) AS diferencia_absoluta",
    """if(cantidad_real > 0, 100D * abs(cantidad_predicha - cantidad_real) / cantidad_real, NULL)
       AS error_porcentual""",
)

# The two date bounds are deliberately written differently. Otherwise Spark merges the subqueries
# into one struct, which prevents predicate pushdown.
FORECAST_ACTUALS = """
    WITH sold AS (
        SELECT stockcode AS code, trunc(fecha, 'month') AS month, sum(cantidad) AS units
        FROM {fact_ventas}
        WHERE fecha >= (SELECT trunc(min(fecha_prediccion), 'month') FROM {predicciones_mensuales})
          AND fecha <= (SELECT last_day(fecha_prediccion) FROM {predicciones_mensuales}
                        ORDER BY 1 DESC LIMIT 1)
        GROUP BY ALL),
    forecasts AS (
        SELECT DISTINCT stockcode, fecha_prediccion, cantidad_predicha
        FROM {predicciones_mensuales})
    SELECT forecasts.*, coalesce(units, 0) AS cantidad_real
    FROM forecasts
    LEFT JOIN sold ON code = stockcode AND month = trunc(fecha_prediccion, 'month')"""

FORECAST_VS_ACTUAL = f"""
    SELECT stockcode, descripcion, fecha_prediccion, cantidad_predicha, cantidad_real,
           {", ".join(FORECAST_ERRORS)}
    FROM ({FORECAST_ACTUALS}) LEFT JOIN {{dim_producto}} USING (stockcode)"""

VIEWS = {
    "vista_metricas_clientes": CUSTOMER_METRICS,
    "vista_evolucion_clusters": CLUSTER_EVOLUTION,
    "vista_productos_por_cluster": PRODUCTS_BY_CLUSTER,
    "vista_predicciones_vs_reales": FORECAST_VS_ACTUAL,
}

# A dashboard KPI: (name, value, category).
Kpi = tuple[str, float, str]


def get_source_tables(report_sql: str) -> list[str]:
    """Return the sorted names of the tables referenced by a report's SQL template."""
    return sorted({table for _, table, _, _ in Formatter().parse(report_sql) if table})


def run_report(report_sql: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run a report's SQL template against DataFrames keyed by table name."""
    return next(iter(tables.values())).sparkSession.sql(report_sql, **tables)


def join_forecast_actuals(forecasts: DataFrame, fact: DataFrame) -> DataFrame:
    """Join each distinct published forecast to the net units sold for its product and month."""
    return run_report(
        FORECAST_ACTUALS, {"predicciones_mensuales": forecasts, "fact_ventas": fact}
    )


def forecast_error_by_month(forecasts: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute error and bias of published forecasts per closed month, ignoring rows with nulls."""
    current_month = fact.agg(month_start(F.max("fecha"))).scalar()
    past_forecasts = forecasts.dropna().where(col("fecha_prediccion") < current_month)
    errors = join_forecast_actuals(past_forecasts, fact).selectExpr(
        "*", *FORECAST_ERRORS
    )
    signed_error = col("cantidad_predicha").cast("decimal(20,0)") - col("cantidad_real")
    return errors.groupBy(month_start("fecha_prediccion").alias("anio_mes")).agg(
        count("*").alias("n_forecasts"),
        count("error_porcentual").alias("n_with_sales"),
        avg("diferencia_absoluta").alias("mean_abs_error"),
        (F.sum(signed_error).cast("double") / count("*")).alias("mean_bias"),
        avg("error_porcentual").alias("mean_pct_error"),
    )


def build_dashboard_kpis(
    totals: DataFrame, run_date: date, extra_kpis: Sequence[Kpi] = ()
) -> DataFrame:
    """Build one dashboard row per KPI from a row of sales totals and any ``extra_kpis``."""
    general_kpis = [
        ("Total Clientes", col("total_clientes"), "General"),
        ("Total Productos", col("total_productos"), "General"),
        ("Ventas Totales", round_amount(col("ventas_totales")), "General"),
    ]
    kpi_structs = (
        struct(
            lit(name).alias("kpi_nombre"),
            lit(value).cast("double").alias("valor"),
            lit(category).alias("categoria"),
            lit(run_date).alias("fecha_actualizacion"),
        )
        for name, value, category in [*general_kpis, *extra_kpis]
    )
    return totals.select(inline(array(*kpi_structs)))
