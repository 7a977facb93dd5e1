"""DuckDB SQL equivalents of the sales jobs."""

from tillwise.plans.common_sql import (
    HISTORIES_CTE,
    RFM_CTE,
    SALES_CTE,
    build_features_cte,
)

_COUNTRY = "if(dim_cliente.customer_id IS NULL, 'Desconocido', pais) AS pais"

VALID_SALES_ENRICHED = f"""
WITH {SALES_CTE}
SELECT id, invoice, fecha, anio_mes, customer_id, {_COUNTRY}, stockcode, descripcion, cantidad,
       amount::DOUBLE AS monto_venta
FROM sales LEFT JOIN dim_cliente USING (customer_id) LEFT JOIN dim_producto USING (stockcode)"""

MONTHLY_PRODUCT_SALES = f"""
WITH {SALES_CTE}
SELECT stockcode, anio_mes, descripcion, sum(cantidad)::BIGINT AS cantidad_vendida_mes,
       sum(amount)::DOUBLE AS monto_vendido_mes, count(*) AS num_transacciones_mes
FROM sales LEFT JOIN dim_producto USING (stockcode) GROUP BY ALL"""

MONTHLY_CUSTOMER_SPEND = f"""
WITH {SALES_CTE}
SELECT customer_id, anio_mes, pais, sum(amount)::DOUBLE AS monto_gastado_mes,
       count(*) AS num_compras_mes
FROM sales LEFT JOIN dim_cliente USING (customer_id) GROUP BY ALL"""

TOP_PRODUCTS = f"""
WITH {SALES_CTE}
SELECT stockcode, row_number() OVER (ORDER BY sum(cantidad) DESC, stockcode)::INT AS product_rank,
       descripcion, sum(cantidad)::BIGINT AS cantidad_total
FROM sales LEFT JOIN dim_producto USING (stockcode)
GROUP BY stockcode, descripcion ORDER BY product_rank LIMIT 30"""

TOP_CUSTOMERS = f"""
WITH {SALES_CTE}, {RFM_CTE}
SELECT customer_id, row_number() OVER (ORDER BY monto DESC, customer_id)::INT AS customer_rank,
       {_COUNTRY}, monto::DOUBLE AS monto_total
FROM rfm LEFT JOIN dim_cliente USING (customer_id) ORDER BY customer_rank LIMIT 20"""

MONTHLY_HISTORIES = f"""
WITH {SALES_CTE}, {HISTORIES_CTE}
SELECT kind, entity_key, anio_mes,
       row_number() OVER (PARTITION BY kind, entity_key ORDER BY anio_mes)::INT AS month_no,
       value::DOUBLE AS monthly_value
FROM monthly"""

TOP_KEY_HISTORIES = f"""
WITH {SALES_CTE}, {HISTORIES_CTE}
SELECT kind, entity_key, anio_mes, key_rank::INT AS key_rank,
       row_number() OVER (PARTITION BY kind, entity_key ORDER BY anio_mes)::INT AS month_no,
       value::DOUBLE AS monthly_value
FROM monthly JOIN histories USING (kind, entity_key) WHERE key_rank <= 5"""

SALES_TOTALS = f"""
WITH {SALES_CTE}
SELECT count(*) AS total_lineas, count(DISTINCT customer_id) AS total_clientes,
       count(DISTINCT stockcode) AS total_productos,
       coalesce(sum(amount), 0)::DOUBLE AS ventas_totales, max(fecha) + 1 AS fecha_referencia,
       (max(anio_mes) + INTERVAL 1 MONTH)::DATE AS mes_prediccion
FROM sales"""

EXACT_MONTHLY_DISTINCT_COUNTS = f"""
WITH {SALES_CTE}
SELECT coalesce(strftime(anio_mes, '%Y-%m'), 'total') AS period_label, count(*) AS total_lineas,
       coalesce(sum(amount), 0)::DOUBLE AS ventas_totales,
       count(DISTINCT customer_id) AS total_clientes,
       count(DISTINCT stockcode) AS total_productos, count(DISTINCT invoice) AS total_facturas
FROM sales GROUP BY ROLLUP (anio_mes)"""

CUSTOMER_RFM = (
    f"WITH {SALES_CTE}, {RFM_CTE} SELECT * REPLACE (monto::DOUBLE AS monto) FROM rfm"
)

CUSTOMER_PROFILE = f"""
WITH {SALES_CTE}
SELECT customer_id, min(fecha) AS primera_compra, max(fecha) AS ultima_compra,
       count(DISTINCT invoice) AS total_ordenes, sum(cantidad)::BIGINT AS total_productos,
       sum(amount)::DOUBLE AS monto_total, avg(amount) AS monto_promedio,
       stddev_samp(amount) AS monto_std,
       ((SELECT max(fecha) FROM sales) - min(fecha) + 1)::INT AS dias_como_cliente
FROM sales GROUP BY customer_id"""

_QUANTILES = ", ".join(
    f"quantile_cont(value::DOUBLE, 0.{percent}) AS q{percent}"
    for percent in (25, 30, 50, 75, 80)
)

RFM_STATISTICS = f"""
WITH {SALES_CTE}, {RFM_CTE}, {build_features_cte("rfm")}
SELECT metric, count(*) AS n_clientes, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value)::DOUBLE AS min_value, {_QUANTILES}, max(value)::DOUBLE AS max_value
FROM features GROUP BY metric"""
