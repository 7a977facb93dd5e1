"""DuckDB SQL batch queries that reproduce the final results of the streaming jobs."""

from tillwise.plans.common_sql import (
    CLUSTER_ASSIGNMENTS_CTE,
    CLEAN_CTE,
    CUTOFF_DATE_SQL,
    RUN_DATE_SQL,
    SALES_CTE,
    SALES_FROM_CLEAN_CTE,
    initial_star_load_sql,
    round_half_even_sql,
)

STREAM_STAR_LOAD = f"WITH {CLEAN_CTE} {initial_star_load_sql('src_order')}"

STREAM_MONTHLY_PRODUCT_SALES = f"""
WITH {CLEAN_CTE}, {SALES_FROM_CLEAN_CTE}
SELECT stockcode, anio_mes, sum(cantidad)::BIGINT AS cantidad_vendida_mes,
       sum(amount)::DOUBLE AS monto_vendido_mes, count(*) AS num_transacciones_mes
FROM sales GROUP BY ALL"""

STREAM_DAILY_KPIS = f"""
WITH {CLEAN_CTE}, {SALES_FROM_CLEAN_CTE}
SELECT fecha, count(*) AS total_lineas, count(DISTINCT customer_id) AS total_clientes,
       count(DISTINCT stockcode) AS total_productos, {round_half_even_sql("sum(amount)")} AS ventas_totales
FROM sales GROUP BY fecha"""

STREAM_INVOICE_BASKETS = f"""
WITH {CLEAN_CTE}, {SALES_FROM_CLEAN_CTE}
SELECT invoice, min(fecha) AS fecha, count(*) AS line_count,
       string_agg(DISTINCT stockcode, ',' ORDER BY stockcode) AS basket
FROM sales GROUP BY invoice HAVING line_count >= 2"""

STREAM_CUSTOMER_SEGMENTS = f"""
WITH {SALES_CTE},
rfm AS (
    SELECT customer_id, max(fecha) AS ultima_compra, ({RUN_DATE_SQL} - max(fecha))::INT AS recencia,
           count(DISTINCT invoice) AS frecuencia, sum(amount)::DOUBLE AS monto
    FROM sales GROUP BY customer_id),
{CLUSTER_ASSIGNMENTS_CTE}
SELECT * EXCLUDE (centroid_distance) FROM assigned"""

STREAM_FORECAST_TRACKING = f"""
WITH {CLEAN_CTE},
moved(code, day, units) AS (
    SELECT stockcode, fecha, cantidad FROM fact_ventas
    UNION ALL SELECT stockcode, invoicedate::DATE, quantity FROM clean),
actuals AS (
    SELECT *, (SELECT coalesce(sum(units), 0)::BIGINT FROM moved
               WHERE code = stockcode
                 AND date_trunc('month', day) = date_trunc('month', fecha_prediccion)
              ) AS cantidad_real
    FROM (SELECT DISTINCT * FROM predicciones_mensuales WHERE COLUMNS(*) IS NOT NULL)
    WHERE fecha_prediccion >= {CUTOFF_DATE_SQL})
SELECT *, abs(cantidad_predicha - cantidad_real) AS diferencia_absoluta,
       if(cantidad_real > 0, 100 * (diferencia_absoluta / cantidad_real), NULL) AS error_porcentual
FROM actuals"""
