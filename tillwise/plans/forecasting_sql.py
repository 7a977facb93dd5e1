"""DuckDB reference queries for the forecasting jobs that do not fit models."""

from tillwise.plans.common_sql import (
    CUTOFF_DATE_SQL,
    HISTORIES_CTE,
    PROJECTIONS_CTE,
    SALES_CTE,
    round_half_even_sql,
)

MONTHLY_VALUES = f"WITH {SALES_CTE}, {HISTORIES_CTE} SELECT kind, entity_key, anio_mes, value FROM monthly"

CUSTOMER_SERIES_FILLED = f"""
WITH {SALES_CTE},
spend AS (SELECT customer_id, anio_mes, sum(amount)::DOUBLE AS amount FROM sales GROUP BY ALL),
calendar AS (
    SELECT customer_id,
           unnest(generate_series(min(anio_mes), max(anio_mes), INTERVAL 1 MONTH))::DATE AS anio_mes
    FROM spend GROUP BY customer_id)
SELECT customer_id, anio_mes, coalesce(amount, 0) AS monto, ln(1 + monto) AS log_monto,
       amount IS NOT NULL AS observed
FROM calendar LEFT JOIN spend USING (customer_id, anio_mes)"""

FORECAST_FROM_STORED_MODELS = f"""
WITH RECURSIVE {SALES_CTE}, {HISTORIES_CTE}, {PROJECTIONS_CTE}
SELECT kind, entity_key, step, fecha_prediccion, if(isfinite(raw), raw, NULL) AS raw_forecast
FROM projected"""

CAPPED_NEXT_MONTH_FORECASTS = f"""
WITH RECURSIVE {SALES_CTE}, {HISTORIES_CTE}, {PROJECTIONS_CTE}
SELECT kind, entity_key, fecha_prediccion,
       CASE WHEN raw IS NULL THEN 'no_model'
            WHEN raw < 0 THEN 'floored'
            WHEN NOT isfinite(raw) OR raw > if(kind = 'product', 1000000, least(100000, 2 * peak))
                THEN 'replaced'
            ELSE 'model' END AS outcome,
       CASE WHEN outcome = 'floored' THEN 0
            WHEN outcome = 'model' AND kind = 'product' THEN round_even(raw, 0)
            WHEN outcome = 'model' THEN round_even(raw * 100, 0) / 100
            WHEN kind = 'product' THEN {round_half_even_sql("total", "n_months", 0)}
            ELSE {round_half_even_sql("total", "n_months")} END AS forecast_value
FROM future LEFT JOIN (SELECT kind, entity_key, step, raw FROM projected)
     USING (kind, entity_key, step)
WHERE step = 1"""

TRAILING_MEAN_FORECASTS = f"""
WITH {SALES_CTE}, {HISTORIES_CTE}
SELECT kind, entity_key, fecha_prediccion, months_used,
       recent_total::DOUBLE / months_used AS forecast_value
FROM future"""

TOP_KEY_RECENT_MEANS = f"""
WITH {SALES_CTE}, {HISTORIES_CTE}
SELECT kind, entity_key, fecha_prediccion, recent_total::DOUBLE / months_used AS base_value
FROM future WHERE key_rank <= 5"""

REPLACE_FUTURE_FORECASTS = f"""
WITH {SALES_CTE}, {HISTORIES_CTE},
fresh AS (
    SELECT entity_key AS stockcode, fecha_prediccion,
           {round_half_even_sql("recent_total", "months_used", 0)}::BIGINT AS cantidad_predicha
    FROM future WHERE kind = 'product')
SELECT *, true AS is_new FROM fresh
UNION ALL
SELECT *, false FROM predicciones_mensuales ANTI JOIN fresh USING (stockcode, fecha_prediccion)
WHERE fecha_prediccion IS NULL OR fecha_prediccion < {CUTOFF_DATE_SQL}"""
