"""DuckDB SQL equivalents of the reporting jobs."""

from tillwise.plans.common_sql import RUN_DATE_SQL, round_half_even_sql

_SEGMENT_SALES_CTE = """
pairs AS (
    SELECT *, cantidad * precio_unitario::DECIMAL(28, 3) AS amount
    FROM fact_ventas JOIN segmentacion_clientes USING (customer_id) WHERE activo)"""

CUSTOMER_METRICS = """
WITH cut AS (
    SELECT *, quantile_cont(monto_total, [0.5, 0.8]) OVER () AS tiers FROM segmentacion_clientes)
SELECT customer_id, cluster_nombre, recencia, frecuencia, monto_total, total_ordenes,
       dias_como_cliente, cut.pais, dim_cliente.pais AS pais_dimension,
       if(recencia <= 30, 'Activo',
          if(recencia <= 90, 'En Riesgo', 'Inactivo')) AS estado_actividad,
       if(monto_total >= tiers[2], 'Alto Valor',
          if(monto_total >= tiers[1], 'Medio Valor', 'Bajo Valor')) AS segmento_valor
FROM cut LEFT JOIN dim_cliente USING (customer_id) WHERE activo"""

CLUSTER_EVOLUTION = f"""
WITH {_SEGMENT_SALES_CTE}
SELECT date_trunc('month', fecha)::DATE AS anio_mes, cluster_nombre, cluster_id,
       count(DISTINCT customer_id) AS clientes_activos, sum(amount)::DOUBLE AS ventas_totales,
       avg(amount) AS venta_promedio, count(invoice) AS total_transacciones
FROM pairs GROUP BY ALL"""

PRODUCTS_BY_CLUSTER = f"""
WITH {_SEGMENT_SALES_CTE}
SELECT cluster_nombre, cluster_id, stockcode, descripcion, sum(cantidad)::BIGINT AS cantidad_total,
       sum(amount)::DOUBLE AS ventas_totales, count(DISTINCT customer_id) AS clientes_compradores,
       avg(precio_unitario) AS precio_promedio
FROM pairs JOIN dim_producto USING (stockcode) GROUP BY ALL"""

FORECAST_VS_ACTUAL = """
WITH actuals AS (
    SELECT *, (SELECT coalesce(sum(cantidad), 0)::BIGINT FROM fact_ventas
               WHERE fact_ventas.stockcode = forecast.stockcode
                 AND date_trunc('month', fecha) = date_trunc('month', fecha_prediccion)
              ) AS cantidad_real
    FROM (SELECT DISTINCT * FROM predicciones_mensuales) forecast)
SELECT stockcode, descripcion, fecha_prediccion, cantidad_predicha, cantidad_real,
       abs(cantidad_predicha - cantidad_real) AS diferencia_absoluta,
       if(cantidad_real > 0, 100 * (diferencia_absoluta / cantidad_real), NULL) AS error_porcentual
FROM actuals LEFT JOIN dim_producto USING (stockcode)"""

FORECAST_ERROR_BY_MONTH = f"""
SELECT date_trunc('month', fecha_prediccion)::DATE AS anio_mes, count(*) AS n_forecasts,
       count(*) FILTER (cantidad_real > 0) AS n_with_sales,
       avg(diferencia_absoluta) AS mean_abs_error,
       avg(cantidad_predicha - cantidad_real) AS mean_bias, avg(error_porcentual) AS mean_pct_error
FROM ({FORECAST_VS_ACTUAL})
WHERE stockcode IS NOT NULL AND cantidad_predicha IS NOT NULL
  AND fecha_prediccion < (SELECT date_trunc('month', max(fecha)) FROM fact_ventas)
GROUP BY ALL"""

CLUSTER_SUMMARY = f"""
WITH latest AS (
    SELECT *, monto_total::DECIMAL(28, 2) AS spend FROM segmentacion_clientes
    QUALIFY fecha_actualizacion = max(fecha_actualizacion) OVER ())
SELECT cluster_id, cluster_nombre, count(*) AS total_clientes,
       {round_half_even_sql("sum(recencia)", "count(*)")} AS recencia_promedio,
       {round_half_even_sql("sum(frecuencia)", "count(*)")} AS frecuencia_promedio,
       {round_half_even_sql("sum(spend)", "count(*)")} AS monto_promedio,
       sum(spend)::DOUBLE AS monto_total_cluster,
       {round_half_even_sql("sum(total_ordenes)", "count(*)")} AS ordenes_promedio,
       {round_half_even_sql("sum(dias_como_cliente)", "count(*)")} AS dias_promedio,
       {RUN_DATE_SQL} AS fecha_actualizacion,
       {round_half_even_sql("100 * count(*)", "(SELECT count(*) FROM latest)")} AS porcentaje_clientes
FROM latest GROUP BY cluster_id, cluster_nombre"""

SEGMENT_DISTRIBUTION = f"""
WITH counts AS (
    SELECT fecha_actualizacion, cluster_nombre, count(DISTINCT customer_id) AS n_clientes
    FROM segmentacion_clientes GROUP BY ALL)
SELECT *, {round_half_even_sql("100 * n_clientes", "sum(n_clientes) OVER run", 1)} AS porcentaje
FROM counts WINDOW run AS (PARTITION BY fecha_actualizacion)"""

REPORTING_VIEW_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "vista_metricas_clientes": CUSTOMER_METRICS,
        "vista_evolucion_clusters": CLUSTER_EVOLUTION,
        "vista_productos_por_cluster": PRODUCTS_BY_CLUSTER,
        "vista_predicciones_vs_reales": FORECAST_VS_ACTUAL,
    }.items()
)
