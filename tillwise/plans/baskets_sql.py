"""DuckDB reference queries for the market-basket jobs."""

from tillwise.plans.common_sql import NON_PRODUCT_CODES_SQL, SALES_CTE, build_mining_cte

_PRODUCT_LINES_CTE = f"""
goods AS (
    SELECT * FROM fact_ventas
    WHERE cantidad > 0 AND invoice IS NOT NULL AND stockcode NOT IN ({NON_PRODUCT_CODES_SQL})),
top AS (
    SELECT stockcode, row_number() OVER (ORDER BY count(*) DESC, stockcode)::INT AS item_rank,
           count(*) AS line_count
    FROM goods GROUP BY stockcode ORDER BY item_rank LIMIT 100)"""

_RULE_COLUMNS = "antecedents, consequents, basket_count, support, confidence, lift"


def _descriptions_sql(stockcodes_expr: str) -> str:
    return f"""(
        SELECT string_agg(coalesce(descripcion, stockcode), ' | ' ORDER BY place)
        FROM (SELECT unnest({stockcodes_expr}) AS stockcode, generate_subscripts({stockcodes_expr}, 1) AS place)
             LEFT JOIN dim_producto USING (stockcode))"""


TOP_ITEMS = f"WITH {_PRODUCT_LINES_CTE} SELECT * FROM top"

INVOICE_BASKETS = f"""
WITH {SALES_CTE}
SELECT invoice, count(*) AS line_count, count(DISTINCT stockcode)::INT AS item_count,
       string_agg(DISTINCT stockcode, ',' ORDER BY stockcode) AS basket
FROM sales GROUP BY invoice HAVING line_count >= 2"""

TOP_ITEM_BASKET_MATRIX = f"""
WITH {_PRODUCT_LINES_CTE},
held AS (
    SELECT invoice, list(DISTINCT item_rank) AS ranks, sum(cantidad)::BIGINT AS units,
           (SELECT count(*) FROM top) AS width
    FROM goods JOIN top USING (stockcode) GROUP BY invoice)
SELECT invoice,
       array_to_string(list_transform(range(1, width + 1), lambda r: (r IN ranks)::INT), '')
           AS presence,
       len(ranks)::INT AS item_count, units
FROM held"""

_UNITS_BY_RANK = ", ".join(
    f"sum(if(item_rank = {rank}, cantidad, 0))::BIGINT AS item_{rank:03d}"
    for rank in range(1, 101)
)

# Assumes at least 100 products in the catalogue, excluding non-product codes.
TOP_ITEM_QUANTITY_MATRIX = f"""
WITH {_PRODUCT_LINES_CTE} SELECT invoice, {_UNITS_BY_RANK} FROM goods JOIN top USING (stockcode) GROUP BY ALL"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {SALES_CTE}, {build_mining_cte(min_baskets=0)}
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS item_count, held AS basket_count,
       held / n AS support,
       row_number() OVER (ORDER BY held DESC, array_to_string(items, ',')) AS support_rank
FROM itemsets"""

TOP_ITEMSETS = f"""
SELECT * REPLACE (support_rank::INT AS support_rank)
FROM ({FREQUENT_ITEMSETS}) WHERE support_rank <= 10"""

ASSOCIATION_RULES = f"""
WITH RECURSIVE {SALES_CTE}, {build_mining_cte()},
shares AS (SELECT *, if_count / n AS a, then_count / n AS c FROM rules)
SELECT antecedents, consequents, a AS antecedent_support, c AS consequent_support, support,
       confidence, lift, support - a * c AS leverage,
       (1 - c) / nullif(1 - confidence, 0) AS conviction,
       coalesce(leverage / nullif(greatest(support * (1 - a), a * (c - support)), 0), 0)
           AS zhangs_metric
FROM shares"""

BEST_MINED_RULES = f"""
WITH RECURSIVE {SALES_CTE}, {build_mining_cte()}
SELECT rule_rank::INT AS rule_rank, {_RULE_COLUMNS} FROM ranked WHERE rule_rank <= 15"""

_TOP_ITEM_LINES = (
    "SELECT 0 AS grp, invoice, stockcode AS item FROM goods JOIN top USING (stockcode)"
)

MINE_TOP_ITEM_RULES = f"""
WITH RECURSIVE {_PRODUCT_LINES_CTE}, {build_mining_cte(_TOP_ITEM_LINES, min_lines=1, min_baskets=0)}
SELECT antecedents, consequents, {_descriptions_sql("if_side")} AS antecedent_desc,
       {_descriptions_sql("then_side")} AS consequent_desc, support, confidence, lift, rule_rank
FROM ranked"""

_ALL_PRODUCT_LINES = "SELECT 0 AS grp, invoice, stockcode AS item FROM goods"
_LONG_TAIL_CTE = build_mining_cte(
    _ALL_PRODUCT_LINES, one_in=1000, min_count=10, min_lines=1, min_baskets=0
)

LONG_TAIL_RULES = f"WITH RECURSIVE {_PRODUCT_LINES_CTE}, {_LONG_TAIL_CTE} SELECT {_RULE_COLUMNS} FROM rules"

_SEGMENT_LINES = """
    SELECT cluster_id AS grp, invoice, stockcode AS item
    FROM sales
    JOIN (SELECT DISTINCT customer_id, cluster_id FROM segmentacion_clientes WHERE activo)
         USING (customer_id)"""

RULES_BY_SEGMENT = f"""
WITH RECURSIVE {SALES_CTE}, {build_mining_cte(_SEGMENT_LINES, min_count=10)}
SELECT grp AS cluster_id, {_RULE_COLUMNS} FROM rules"""

_BRAND_LINES = """
    SELECT 0 AS grp, l_orderkey AS invoice, p_brand AS item
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE l_quantity > 0 AND l_returnflag IS DISTINCT FROM 'R' AND p_retailprice > 0
      AND p_brand IS NOT NULL"""

BRAND_ASSOCIATION_RULES = f"""
WITH RECURSIVE {build_mining_cte(_BRAND_LINES, one_in=1000)} SELECT {_RULE_COLUMNS} FROM rules"""

BASKET_MINING_SUMMARY = f"""
WITH RECURSIVE {SALES_CTE}, {build_mining_cte()}
SELECT count(DISTINCT invoice) AS n_baskets, count(DISTINCT item) AS n_products,
       count(*) AS n_cells, (SELECT count(*) FROM itemsets) AS n_itemsets,
       (SELECT coalesce(max(len(items)), 0)::INT FROM itemsets) AS max_itemset_size,
       (SELECT count(*) FROM rules) AS n_rules, n_baskets < 100 AS too_few
FROM cells"""

LOAD_OR_MINE_RULES = f"""
WITH RECURSIVE {SALES_CTE}, {build_mining_cte()},
latest AS (
    SELECT DISTINCT * FROM reglas_asociacion
    WHERE fecha_generacion = (SELECT max(fecha_generacion) FROM reglas_asociacion)),
candidates AS (
    SELECT 'stored' AS source, antecedentes, consecuentes, soporte, confianza, lift FROM latest
    UNION ALL SELECT 'mined', antecedents, consequents, support, confidence, lift FROM rules)
SELECT source,
       row_number() OVER (
           PARTITION BY source
           ORDER BY lift DESC, confianza DESC, antecedentes, consecuentes, soporte DESC
       )::INT AS rule_rank,
       * EXCLUDE (source)
FROM candidates QUALIFY rule_rank <= 5"""

DESCRIBE_STORED_RULES = f"""
SELECT regla_id, fecha_generacion, antecedentes, consecuentes,
       {_descriptions_sql("string_split(antecedentes, ',')")} AS antecedent_desc,
       {_descriptions_sql("string_split(consecuentes, ',')")} AS consequent_desc, lift
FROM reglas_asociacion"""

RECHECK_STORED_RULES = f"""
WITH {SALES_CTE},
baskets AS (
    SELECT list(DISTINCT stockcode) AS held FROM sales GROUP BY invoice HAVING count(*) >= 2),
active AS (
    SELECT DISTINCT list_sort(list_distinct(string_split(antecedentes, ','))) AS if_side,
           list_sort(list_distinct(string_split(consecuentes, ','))) AS then_side
    FROM reglas_asociacion WHERE activa),
counted AS (
    SELECT *, (SELECT count(*) FROM baskets) AS n,
           (SELECT count(*) FROM baskets WHERE list_has_all(held, if_side)) AS a,
           (SELECT count(*) FROM baskets WHERE list_has_all(held, then_side)) AS c,
           (SELECT count(*) FROM baskets WHERE list_has_all(held, if_side || then_side)) AS s
    FROM active)
SELECT array_to_string(if_side, ',') AS antecedentes,
       array_to_string(then_side, ',') AS consecuentes,
       s AS basket_count, s / nullif(n, 0) AS soporte, s / nullif(a, 0) AS confianza,
       s * n / nullif(a * c, 0) AS lift, s > 0 AND 100 * s >= n AND s * n >= a * c AS still_holds
FROM counted"""

BASKET_RECOMMENDATIONS = f"""
WITH {SALES_CTE},
baskets AS (SELECT invoice, list(DISTINCT stockcode) AS held FROM sales GROUP BY invoice),
fired AS (
    SELECT invoice, held, unnest(string_split(consecuentes, ',')) AS stockcode, lift, confianza
    FROM baskets JOIN reglas_asociacion ON list_has_all(held, string_split(antecedentes, ','))
    WHERE activa),
best AS (
    SELECT * FROM fired
    WHERE NOT list_contains(held, stockcode) AND stockcode NOT IN ({NON_PRODUCT_CODES_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY invoice, stockcode ORDER BY lift DESC, confianza DESC) = 1)
SELECT invoice, stockcode,
       row_number() OVER (PARTITION BY invoice ORDER BY lift DESC, confianza DESC, stockcode)::INT
           AS suggestion_rank,
       lift, confianza
FROM best QUALIFY suggestion_rank <= 3"""
