"""DuckDB fragments shared by the SQL restatements of the jobs.

The restatements favour the obvious formulation over the scalable one, so that they check the jobs
instead of repeating them. Each fragment here is a list of common table expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from tillwise.functions.codes import NON_PRODUCT_CODES
from tillwise.functions.fields import MISSING_TOKENS
from tillwise.plans.common import CUTOFF_DATE, RUN_DATE
from tillwise.schemas import RAW_FIELDS


def _to_sql_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


RUN_DATE_SQL = f"DATE '{RUN_DATE}'"
CUTOFF_DATE_SQL = f"DATE '{CUTOFF_DATE}'"
MISSING_TOKENS_SQL = _to_sql_list(MISSING_TOKENS)
NON_PRODUCT_CODES_SQL = _to_sql_list(NON_PRODUCT_CODES)


def round_half_even_sql(numerator: str, denominator: str = "1", places: int = 2) -> str:
    """An exact ratio rounded half-even in integer arithmetic, as a double."""
    top = f"(CAST(abs({numerator}) * 1000 AS HUGEINT) * {10**places})"
    bottom = f"(CAST({denominator} AS HUGEINT) * 1000)"
    up = f"2 * ({top} % {bottom}) + ({top} // {bottom}) % 2 > {bottom}"
    return f"(CAST(sign({numerator}) * ({top} // {bottom} + ({up})::INT) AS DOUBLE) / {10**places})"


SALES_CTE = """
sales AS (
    SELECT *, cantidad * CAST(precio_unitario AS DECIMAL(28, 3)) AS amount,
           CAST(date_trunc('month', fecha) AS DATE) AS anio_mes
    FROM fact_ventas
    WHERE cantidad > 0 AND precio_unitario > 0 AND invoice IS NOT NULL AND fecha IS NOT NULL
      AND customer_id IS NOT NULL AND stockcode IS NOT NULL)"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

EXPORT_CTE = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
              THEN list_transform(regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
                       lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM csv_lines),
headers AS (
    SELECT file_name,
           list_transform(fields, lambda f: replace(lower(trim(f, ' ')), ' ', '_')) AS names
    FROM split WHERE line_no = 1),
records AS (
    SELECT *, NOT coalesce(len(fields) = len(names)
                           AND list_has_all(names, [{_to_sql_list(RAW_FIELDS)}]), false) AS malformed,
           list_transform(fields, lambda f: if(f IN ({MISSING_TOKENS_SQL}), NULL, f)) AS filled
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no <> 1 AND line_text <> ''),
export AS (
    SELECT src_order, file_name, malformed, {", ".join(
        f"if(malformed, NULL, filled[list_position(names, '{name}')]) AS {name}"
        for name in RAW_FIELDS
    )}
    FROM records)"""


def build_clean_cte(lines: str) -> str:
    """``typed``, every line with its four read values, and ``clean``, the faultless ones."""
    number = r"' *-?[0-9]+(\.[0-9]+)? *'"
    return rf"""
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(quantity, {number})
             THEN TRY_CAST(split_part(trim(quantity), '.', 1) AS INTEGER) END AS read_quantity,
        CASE WHEN regexp_full_match(invoicedate, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
              AND invoicedate NOT LIKE '0000%'
             THEN try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S') END AS read_invoicedate,
        CASE WHEN regexp_full_match(price, {number})
             THEN TRY_CAST(trim(price) AS DECIMAL(18, 3)) END AS read_price,
        CASE WHEN regexp_full_match(customer_id, {number})
             THEN TRY_CAST(split_part(trim(customer_id), '.', 1) AS BIGINT) END AS read_customer_id
    FROM {lines}),
clean AS (
    SELECT src_order, invoice, stockcode, description, read_quantity AS quantity,
           read_invoicedate AS invoicedate, read_price AS price, read_customer_id AS customer_id,
           country
    FROM typed
    WHERE COLUMNS('read_.*') IS NOT NULL
      AND invoice NOT IN ({MISSING_TOKENS_SQL}) AND stockcode NOT IN ({MISSING_TOKENS_SQL})
      AND description NOT IN ({MISSING_TOKENS_SQL}) AND country NOT IN ({MISSING_TOKENS_SQL}))"""


CLEAN_CTE = build_clean_cte("raw_lines")

SALES_FROM_CLEAN_CTE = """
sales AS (
    SELECT invoice, CAST(invoicedate AS DATE) AS fecha, customer_id, stockcode,
           quantity AS cantidad, quantity * CAST(price AS DECIMAL(28, 3)) AS amount,
           CAST(date_trunc('month', invoicedate) AS DATE) AS anio_mes
    FROM clean WHERE quantity > 0 AND price > 0)"""


def initial_star_load_sql(fact_id: str) -> str:
    """The query for a star loaded from ``clean`` alone, read back."""
    return f"""
SELECT {fact_id} AS id, invoice, CAST(invoicedate AS DATE) AS fecha, customer_id, stockcode,
       quantity AS cantidad, price AS precio_unitario, year(invoicedate)::INT AS anio,
       month(invoicedate)::INT AS mes, day(invoicedate)::INT AS dia,
       first_value(country) OVER (PARTITION BY customer_id ORDER BY src_order) AS pais,
       first_value(description) OVER (PARTITION BY stockcode ORDER BY src_order) AS descripcion
FROM clean"""


RFM_CTE = """
rfm AS (
    SELECT customer_id, ((SELECT max(fecha) FROM sales) - max(fecha) + 1)::INT AS recencia,
           count(DISTINCT invoice) AS frecuencia, sum(amount) AS monto
    FROM sales GROUP BY customer_id)"""

CLUSTER_ASSIGNMENTS_CTE = """
model AS (SELECT * FROM segment_models ORDER BY model_version DESC LIMIT 1),
measured AS (
    SELECT *, (SELECT list_transform(centroids, lambda c: sqrt(
                   pow((recencia - means[1]) / scales[1] - c[1], 2)
                   + pow((frecuencia - means[2]) / scales[2] - c[2], 2)
                   + pow((monto::DOUBLE - means[3]) / scales[3] - c[3], 2)))
               FROM model) AS distances
    FROM rfm),
assigned AS (
    SELECT * EXCLUDE (distances),
           (list_position(distances, list_min(distances)) - 1)::INT AS cluster_id,
           list_min(distances) AS centroid_distance
    FROM measured)"""


def quantile_sql(percent: int, ordered: str = "ordered") -> str:
    """The exact, linearly interpolated quantile of a sorted list of decimals."""
    position = f"({percent} * (len({ordered}) - 1))"
    below = f"{ordered}[{position} // 100 + 1]"
    above = f"{ordered}[({position} + 99) // 100 + 1]"
    return f"({below} + ({above} - {below}) * ({position} % 100)::TINYINT * 0.01)"


def build_features_cte(customers: str) -> str:
    """``features``: one exact value per customer and metric."""
    return f"""
features AS (
    SELECT *, unnest(['recencia', 'frecuencia', 'monto']) AS metric,
           unnest([recencia, frecuencia, monto])::DECIMAL(28, 3) AS value
    FROM {customers})"""


LABELS_CTE = f"""{build_features_cte("assigned")},
cuts AS (
    SELECT metric, {quantile_sql(30)} AS q30, {quantile_sql(50)} AS q50, {quantile_sql(80)} AS q80
    FROM (SELECT metric, list(value ORDER BY value) AS ordered FROM features GROUP BY metric)),
means AS (
    SELECT cluster_id, {round_half_even_sql("sum(recencia)", "count(*)")}::DECIMAL(28, 2) AS r,
           {round_half_even_sql("sum(frecuencia)", "count(*)")}::DECIMAL(28, 2) AS f,
           {round_half_even_sql("sum(monto)", "count(*)")}::DECIMAL(28, 2) AS m
    FROM assigned GROUP BY cluster_id),
compared AS (
    SELECT *, f > (SELECT q50 FROM cuts WHERE metric = 'frecuencia') AS frequent,
           (SELECT cuts FROM cuts WHERE metric = 'monto') AS spend,
           (SELECT cuts FROM cuts WHERE metric = 'recencia') AS recency
    FROM means),
labels AS (
    SELECT *, CASE WHEN m > spend.q80 AND frequent THEN 'Clientes VIP'
                   WHEN r > recency.q80 THEN 'Clientes Perdidos'
                   WHEN r < recency.q30 AND frequent THEN 'Clientes Activos'
                   WHEN m < spend.q30 THEN 'Clientes de Bajo Valor'
                   ELSE 'Clientes Regulares' END AS cluster_nombre
    FROM compared)"""

HISTORIES_CTE = """
monthly AS (
    SELECT 'product' AS kind, stockcode AS entity_key, 0::BIGINT AS id, anio_mes,
           sum(cantidad)::DECIMAL(28, 3) AS value
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'customer', customer_id::VARCHAR, customer_id, anio_mes, sum(amount)::DECIMAL(28, 3)
    FROM sales GROUP BY ALL),
histories AS (
    SELECT kind, entity_key, max(anio_mes) AS last_sale, sum(value) AS total, max(value) AS peak,
           date_diff('month', min(anio_mes), max(anio_mes)) + 1 AS n_months,
           list_sum(list(value ORDER BY anio_mes DESC)[:6]) AS recent_total,
           least(count(*), 6)::INT AS months_used,
           row_number() OVER (PARTITION BY kind ORDER BY sum(value) DESC, id, entity_key)
               AS key_rank
    FROM monthly GROUP BY kind, entity_key, id),
future AS (
    SELECT *, (last_sale + to_months(step))::DATE AS fecha_prediccion
    FROM (SELECT *, unnest(range(1, 13))::INT AS step FROM histories))"""

# Needs WITH RECURSIVE. Carries every stored model forward a year at a time.
PROJECTIONS_CTE = """
carried AS (
    SELECT h.kind, h.entity_key, last_sale, intercept, lag_weight, last_month AS year_before,
           list_transform(last_values, lambda y, i:
               intercept + lag_weight * y + error_weight * last_errors[i]) AS ys
    FROM forecast_models m JOIN histories h
      ON h.kind = m.kind AND h.entity_key = if(m.kind = 'product', stockcode, customer_id::VARCHAR)
    WHERE last_month <= last_sale
    UNION ALL
    SELECT kind, entity_key, last_sale, intercept, lag_weight,
           (year_before + INTERVAL 1 YEAR)::DATE,
           list_transform(ys, lambda y: intercept + lag_weight * y)
    FROM carried WHERE year_before < last_sale),
projected AS (
    SELECT future.*, exp(ys[date_diff('month', year_before, fecha_prediccion)]) - 1 AS raw
    FROM future JOIN carried USING (kind, entity_key)
    WHERE date_diff('month', year_before, fecha_prediccion) BETWEEN 1 AND 12)"""


def build_mining_cte(
    lines: str = "SELECT 0 AS grp, invoice, stockcode AS item FROM sales",
    one_in: int = 100,
    min_count: int = 1,
    min_lines: int = 2,
    min_baskets: int = 100,
) -> str:
    """``itemsets`` held by one basket in ``one_in``, and their ``rules``. Needs WITH RECURSIVE."""
    return f"""
lines AS ({lines}),
baskets AS (SELECT grp, invoice FROM lines GROUP BY ALL HAVING count(*) >= {min_lines}),
sizes AS (SELECT grp, count(*) AS n FROM baskets GROUP BY grp HAVING n >= {min_baskets}),
cells AS (SELECT DISTINCT * FROM lines JOIN baskets USING (grp, invoice)),
grown AS (
    SELECT grp, n, [item] AS items, list(invoice) AS holders
    FROM cells JOIN sizes USING (grp) GROUP BY grp, n, item
    HAVING {one_in} * count(*) >= n AND count(*) >= {min_count}
    UNION ALL
    SELECT grp, n, list_append(items, item), list(invoice)
    FROM (SELECT grp, n, items, unnest(holders) AS invoice FROM grown)
         JOIN cells USING (grp, invoice)
    WHERE item > items[-1] GROUP BY grp, n, items, item
    HAVING {one_in} * count(*) >= n AND count(*) >= {min_count}),
itemsets AS (SELECT grp, n, items, len(holders) AS held FROM grown),
splits AS (
    SELECT *, list_filter(items, lambda x, i: (mask >> (i - 1)) % 2 = 1) AS if_side,
           list_filter(items, lambda x, i: (mask >> (i - 1)) % 2 = 0) AS then_side
    FROM (SELECT *, unnest(range(1, (1::BIGINT << len(items)) - 1)) AS mask FROM itemsets)),
rules AS (
    SELECT s.grp, s.n, if_side, then_side, array_to_string(if_side, ',') AS antecedents,
           array_to_string(then_side, ',') AS consequents, s.held AS basket_count,
           a.held AS if_count, c.held AS then_count, s.held / s.n AS support,
           s.held / a.held AS confidence, (s.held * s.n) / (a.held * c.held) AS lift
    FROM splits s JOIN itemsets a ON a.grp = s.grp AND a.items = if_side
                  JOIN itemsets c ON c.grp = s.grp AND c.items = then_side
    WHERE s.held * s.n >= a.held * c.held),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY lift DESC, confidence DESC, antecedents, consequents)
              AS rule_rank
    FROM rules)"""
