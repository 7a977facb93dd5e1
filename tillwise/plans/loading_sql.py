"""DuckDB reference queries for the loading jobs."""

from tillwise.plans.common_sql import (
    CLEAN_CTE,
    EXPORT_CTE,
    MISSING_TOKENS_SQL,
    build_clean_cte,
    initial_star_load_sql,
)
from tillwise.schemas import DIMENSION_KEYS, RAW_FIELDS

_SOURCE_ORDER_ROW_NUMBER = "row_number() OVER (ORDER BY src_order)"

READ_SALES_CSV = f"WITH {EXPORT_CTE} SELECT * FROM export"

CLEAN_SALES_LINES = f"WITH {CLEAN_CTE} SELECT * FROM clean"

_MISSING_FIELDS = ", ".join(
    f"if({name} IS NULL OR {name} IN ({MISSING_TOKENS_SQL}), '{name}', NULL)"
    for name in RAW_FIELDS
)
_UNREADABLE_FIELDS = ", ".join(
    f"if({name} NOT IN ({MISSING_TOKENS_SQL}) AND read_{name} IS NULL, '{name}', NULL)"
    for name in ("quantity", "invoicedate", "price", "customer_id")
)

REJECTED_SALES_LINES = f"""
WITH {CLEAN_CTE}
SELECT src_order, invoice, concat_ws(',', {_MISSING_FIELDS}) AS missing_fields,
       concat_ws(',', {_UNREADABLE_FIELDS}) AS unreadable_fields
FROM typed ANTI JOIN clean USING (src_order)"""

DATE_DIMENSION = f"""
WITH {CLEAN_CTE}
SELECT DISTINCT invoicedate::DATE AS fecha, year(invoicedate)::INT AS anio,
       month(invoicedate)::INT AS mes, day(invoicedate)::INT AS dia
FROM clean"""

CUSTOMER_DIMENSION = f"""
WITH {CLEAN_CTE}
SELECT customer_id, first(country ORDER BY src_order) AS pais FROM clean GROUP BY ALL"""

PRODUCT_DIMENSION = f"""
WITH {CLEAN_CTE}
SELECT stockcode, first(description ORDER BY src_order) AS descripcion FROM clean GROUP BY ALL"""

DIMENSION_CONFLICTS = f"""
WITH {CLEAN_CTE},
attributes AS (
    SELECT 'dim_cliente' AS dimension, customer_id::VARCHAR AS natural_key, country AS value,
           src_order
    FROM clean
    UNION ALL SELECT 'dim_producto', stockcode, description, src_order FROM clean),
compared AS (
    SELECT *, first_value(value) OVER (PARTITION BY dimension, natural_key ORDER BY src_order)
              AS kept_value
    FROM attributes)
SELECT dimension, natural_key, count(DISTINCT value) AS variants, kept_value,
       count(*) AS total_lines, count(*) FILTER (value <> kept_value) AS differing_lines
FROM compared GROUP BY ALL HAVING variants > 1"""

MERGE_PRODUCT_DIMENSION = f"""
SELECT *, false AS inserted FROM dim_producto
UNION ALL SELECT *, true FROM ({PRODUCT_DIMENSION}) ANTI JOIN dim_producto USING (stockcode)"""

LOAD_STAR_SCHEMA = f"WITH {EXPORT_CTE}, {build_clean_cte('export')} {initial_star_load_sql(_SOURCE_ORDER_ROW_NUMBER)}"

LOAD_STAR_RESTART = (
    f"WITH {CLEAN_CTE} {initial_star_load_sql(_SOURCE_ORDER_ROW_NUMBER)}"
)

LOAD_STAR_INCREMENTAL = f"""
WITH {CLEAN_CTE},
arrived AS ({initial_star_load_sql(f"(SELECT coalesce(max(id), 0) FROM fact_ventas) + {_SOURCE_ORDER_ROW_NUMBER}")}),
facts AS (
    FROM fact_ventas UNION ALL SELECT * EXCLUDE (anio, mes, dia, pais, descripcion) FROM arrived),
days AS (
    FROM dim_fecha
    UNION SELECT fecha, anio, mes, dia FROM arrived ANTI JOIN dim_fecha USING (fecha)),
customers AS (
    FROM dim_cliente
    UNION SELECT customer_id, pais FROM arrived ANTI JOIN dim_cliente USING (customer_id)),
products AS (
    FROM dim_producto
    UNION SELECT stockcode, descripcion FROM arrived ANTI JOIN dim_producto USING (stockcode))
SELECT facts.*, anio, mes, dia, pais, descripcion
FROM facts LEFT JOIN days USING (fecha) LEFT JOIN customers USING (customer_id)
     LEFT JOIN products USING (stockcode)"""

_PRIMARY_KEY_CHECKS = [
    f"""
    SELECT '{table}', '{key}', 'null_key', count(*), 0 FROM {table} WHERE {key} IS NULL
    UNION ALL
    SELECT '{table}', '{key}', 'duplicate_key', coalesce(sum(n - 1), 0)::BIGINT, count(*)
    FROM (SELECT count({key}) AS n FROM {table} GROUP BY {key} HAVING n > 1)"""
    for table, key in {"fact_ventas": "id", **DIMENSION_KEYS}.items()
]
_FOREIGN_KEY_CHECKS = [
    f"""
    SELECT 'fact_ventas', '{key}', 'null_reference', count(*), 0
    FROM fact_ventas WHERE {key} IS NULL
    UNION ALL
    SELECT 'fact_ventas', '{key}', 'orphan', count({key}), count(DISTINCT {key})
    FROM fact_ventas ANTI JOIN {table} USING ({key})"""
    for table, key in DIMENSION_KEYS.items()
]

STAR_INTEGRITY_AUDIT = f"""
SELECT * FROM ({" UNION ALL ".join(_PRIMARY_KEY_CHECKS + _FOREIGN_KEY_CHECKS)})
    checks(table_name, column_name, check_name, violations, distinct_values)"""

_FACT_TYPES = {
    "id": "bigint",
    "invoice": "string",
    "fecha": "date",
    "customer_id": "bigint",
    "stockcode": "string",
    "cantidad": "int",
    "precio_unitario": "decimal(18,3)",
}

FACT_TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS column_position, '{data_type}' AS data_type,
           count(*) AS total_rows, count({name}) AS non_null, count(*) - count({name}) AS null_rows
    FROM fact_ventas"""
    for position, (name, data_type) in enumerate(_FACT_TYPES.items(), start=1)
)

DATABASE_SALES_EXTRACT = """
SELECT fact_ventas.*, pais FROM fact_ventas JOIN dim_cliente USING (customer_id)"""
