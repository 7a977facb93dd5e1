"""DuckDB SQL equivalents of the publishing jobs."""

from tillwise.plans.common_sql import (
    CLUSTER_ASSIGNMENTS_CTE,
    CUTOFF_DATE_SQL,
    HISTORIES_CTE,
    LABELS_CTE,
    PROJECTIONS_CTE,
    RFM_CTE,
    RUN_DATE_SQL,
    SALES_CTE,
    round_half_even_sql,
    build_mining_cte,
)


def _fallback_forecasts_sql(kind: str) -> str:
    """Return SQL for the future months of the top keys needed to pad ``modelled`` to five keys."""
    return f"""
    SELECT * FROM future ANTI JOIN modelled USING (entity_key) WHERE kind = '{kind}'
    QUALIFY dense_rank() OVER (ORDER BY key_rank) <= 5 - (SELECT count(*) / 12 FROM modelled)"""


PUBLISH_PRODUCT_FORECASTS = f"""
WITH RECURSIVE {SALES_CTE}, {HISTORIES_CTE}, {PROJECTIONS_CTE},
modelled AS (
    SELECT * FROM projected WHERE kind = 'product'
    QUALIFY bool_and(isfinite(raw) AND raw < pow(2, 63)) OVER (PARTITION BY entity_key))
SELECT entity_key AS stockcode, fecha_prediccion,
       greatest(round_even(raw, 0), 0)::BIGINT AS cantidad_predicha, 'model' AS source
FROM modelled
UNION ALL
SELECT entity_key, fecha_prediccion, {round_half_even_sql("recent_total", "months_used", 0)}::BIGINT, 'mean'
FROM ({_fallback_forecasts_sql("product")})"""

PUBLISH_CUSTOMER_FORECASTS = f"""
WITH RECURSIVE {SALES_CTE}, {HISTORIES_CTE}, {PROJECTIONS_CTE},
modelled AS (
    SELECT *, if(isnan(raw) OR raw < 0, 0, round_even(raw * 100, 0) / 100) AS rounded
    FROM projected WHERE kind = 'customer')
SELECT entity_key AS client_id, fecha_prediccion,
       if(rounded > 3 * peak, {round_half_even_sql("total", "n_months")}, rounded) AS monto_predicho,
       'model' AS source
FROM modelled
UNION ALL
SELECT entity_key, fecha_prediccion, {round_half_even_sql("recent_total", "months_used")}, 'mean'
FROM ({_fallback_forecasts_sql("customer")})"""

_NEW_RULES = f"""
WITH RECURSIVE {SALES_CTE}, {build_mining_cte()}
SELECT rule_rank::INT AS regla_id, antecedents AS antecedentes, consequents AS consecuentes,
       {round_half_even_sql("basket_count", "n", 4)} AS soporte,
       {round_half_even_sql("basket_count", "if_count", 4)} AS confianza,
       {round_half_even_sql("basket_count * n", "if_count * then_count", 4)} AS lift,
       {RUN_DATE_SQL} AS fecha_generacion, true AS activa
FROM ranked WHERE rule_rank <= 100"""

PUBLISH_ASSOCIATION_RULES = f"""
SELECT * FROM ({_NEW_RULES})
UNION ALL SELECT * FROM reglas_asociacion WHERE fecha_generacion < {CUTOFF_DATE_SQL}"""

PUBLISH_CUSTOMER_SEGMENTS = f"""
WITH {SALES_CTE}, {RFM_CTE}, {CLUSTER_ASSIGNMENTS_CTE}, {LABELS_CTE},
spans AS (
    SELECT customer_id, min(fecha) AS primera_compra, max(fecha) AS ultima_compra,
           sum(cantidad)::BIGINT AS units, count(*) AS lines
    FROM sales GROUP BY ALL)
SELECT customer_id, cluster_id, cluster_nombre, recencia, frecuencia,
       {round_half_even_sql("monto")} AS monto_total, primera_compra, ultima_compra,
       frecuencia AS total_ordenes, units AS total_productos,
       {round_half_even_sql("monto", "lines")} AS monto_promedio,
       ((SELECT max(fecha) FROM sales) - primera_compra + 1)::INT AS dias_como_cliente,
       coalesce(pais, 'Unknown') AS pais, {RUN_DATE_SQL} AS fecha_actualizacion, true AS activo
FROM assigned JOIN labels USING (cluster_id) JOIN spans USING (customer_id)
     LEFT JOIN dim_cliente USING (customer_id)"""

_GENERAL_KPIS = f"""
WITH {SALES_CTE}
SELECT unnest(['Total Clientes', 'Total Productos', 'Ventas Totales']) AS kpi_nombre,
       unnest([count(DISTINCT customer_id), count(DISTINCT stockcode),
               {round_half_even_sql("coalesce(sum(amount), 0)")}]) AS valor,
       'General' AS categoria, {RUN_DATE_SQL} AS fecha_actualizacion
FROM sales"""

_OTHER_DATE_KPIS = (
    f"SELECT * FROM kpis_dashboard WHERE fecha_actualizacion <> {RUN_DATE_SQL}"
)

PUBLISH_DASHBOARD_KPIS = f"SELECT * FROM ({_GENERAL_KPIS}) UNION ALL {_OTHER_DATE_KPIS}"

_SCORING_RUN_CTES = f"""
products AS ({PUBLISH_PRODUCT_FORECASTS}),
customers AS ({PUBLISH_CUSTOMER_FORECASTS}),
new_rules AS ({_NEW_RULES}),
segments AS ({PUBLISH_CUSTOMER_SEGMENTS}),
stage_figures(name, value, category) AS (
    SELECT 'Predicciones Productos', count(*), 'Predicciones' FROM products
    UNION ALL SELECT 'Productos con Predicción', count(DISTINCT stockcode), 'Predicciones'
              FROM products
    UNION ALL SELECT 'Predicciones Clientes', count(*), 'Predicciones' FROM customers
    UNION ALL SELECT 'Clientes con Predicción', count(DISTINCT client_id), 'Predicciones'
              FROM customers
    UNION ALL SELECT 'Clientes Segmentados', count(*), 'Clustering' FROM segments
    UNION ALL SELECT 'Número de Clusters', count(DISTINCT cluster_id), 'Clustering' FROM segments
    UNION ALL SELECT 'Reglas de Asociación', count(*), 'Recomendaciones' FROM new_rules),
figures AS (
    SELECT * FROM ({_GENERAL_KPIS})
    UNION ALL SELECT *, {RUN_DATE_SQL} FROM stage_figures WHERE value > 0)"""

SCORING_RUN_KPIS = f"WITH {_SCORING_RUN_CTES} SELECT * FROM figures"

RESULT_TABLE_ROW_COUNTS = f"""
WITH {_SCORING_RUN_CTES}
SELECT 'predicciones_mensuales' AS table_name,
       count(*) + (SELECT count(*) FROM products) AS row_count
FROM predicciones_mensuales ANTI JOIN products USING (stockcode, fecha_prediccion)
WHERE fecha_prediccion IS NULL OR fecha_prediccion < {CUTOFF_DATE_SQL}
UNION ALL SELECT 'predicciones_montos_clientes', count(*) FROM customers
UNION ALL SELECT 'reglas_asociacion', count(*) + (SELECT count(*) FROM new_rules)
          FROM reglas_asociacion WHERE fecha_generacion < {CUTOFF_DATE_SQL}
UNION ALL SELECT 'segmentacion_clientes', count(*) + (SELECT count(*) FROM segments)
          FROM segmentacion_clientes WHERE fecha_actualizacion < {CUTOFF_DATE_SQL}
UNION ALL SELECT 'resumen_clusters', count(DISTINCT cluster_id) FROM segments
UNION ALL SELECT 'kpis_dashboard', count(*) + (SELECT count(*) FROM figures) FROM ({_OTHER_DATE_KPIS})"""

SELECTED_STAGE_REPORTS = f"""
WITH new_rules AS ({_NEW_RULES}),
stages(stage, status, rows_deleted, rows_written, stored) AS (
    SELECT 'products', 'skipped', 0, 0, count(*) FROM predicciones_mensuales
    UNION ALL SELECT 'customers', 'skipped', 0, 0, 0
    UNION ALL SELECT 'rules', 'ok', count(*) FILTER (fecha_generacion >= {CUTOFF_DATE_SQL}),
                     (SELECT count(*) FROM new_rules), count(*) FROM reglas_asociacion
    UNION ALL SELECT 'segments', 'failed', 0, 0, count(*) FROM segmentacion_clientes
    UNION ALL SELECT 'kpis', 'ok', count(*) FILTER (fecha_actualizacion = {RUN_DATE_SQL}),
                     (SELECT 3 + sign(count(*)) FROM new_rules), count(*) FROM kpis_dashboard)
SELECT * EXCLUDE (stored), stored - rows_deleted + rows_written AS table_rows FROM stages"""
