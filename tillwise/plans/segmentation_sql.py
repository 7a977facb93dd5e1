"""DuckDB SQL equivalents of the segmentation jobs that do not train a clustering model."""

from tillwise.plans.common_sql import (
    CLUSTER_ASSIGNMENTS_CTE,
    EXPORT_CTE,
    LABELS_CTE,
    RFM_CTE,
    SALES_CTE,
    SALES_FROM_CLEAN_CTE,
    build_clean_cte,
    build_features_cte,
    round_half_even_sql,
    quantile_sql,
)

_FEATURES = ("recencia", "frecuencia", "monto")
_CLUSTER_ASSIGNMENT_CTES = f"{SALES_CTE}, {RFM_CTE}, {CLUSTER_ASSIGNMENTS_CTE}"

_Z_SCORES = ", ".join(
    f"""({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1)
        AS {name}_z"""
    for name in _FEATURES
)

STANDARDIZE_RFM = (
    f"WITH {SALES_CTE}, {RFM_CTE} SELECT customer_id, {_Z_SCORES} FROM rfm"
)

KNOWN_CUSTOMER_RFM = f"""
WITH {SALES_CTE},
listed AS (SELECT * FROM sales SEMI JOIN dim_cliente USING (customer_id))
SELECT customer_id, ((SELECT max(fecha) FROM listed) - max(fecha) + 1)::INT AS recencia,
       count(DISTINCT invoice) AS frecuencia, sum(amount)::DOUBLE AS monto
FROM listed GROUP BY customer_id"""

ASSIGN_STORED_CLUSTERS = f"WITH {_CLUSTER_ASSIGNMENT_CTES} SELECT * REPLACE (monto::DOUBLE AS monto) FROM assigned"

LABEL_CLUSTERS = f"""
WITH {_CLUSTER_ASSIGNMENT_CTES}, {LABELS_CTE}
SELECT cluster_id, cluster_nombre, r::DOUBLE AS recencia_promedio,
       f::DOUBLE AS frecuencia_promedio, m::DOUBLE AS monto_promedio
FROM labels"""


def _twice_median_sql(column: str) -> str:
    sorted_values = f"list({column} ORDER BY {column})"
    return f"{sorted_values}[(count(*) + 1) // 2] + {sorted_values}[count(*) // 2 + 1]"


_MEANS_AND_MEDIANS = ", ".join(
    f"""{round_half_even_sql(f"sum({name})", "count(*)")} AS {name}_promedio,
        {round_half_even_sql(_twice_median_sql(name), "2")} AS {name}_mediana"""
    for name in _FEATURES
)

CLUSTER_PROFILE = f"""
WITH {_CLUSTER_ASSIGNMENT_CTES}
SELECT cluster_id, count(*) AS n_clientes,
       {round_half_even_sql("100 * count(*)", "(SELECT count(*) FROM rfm)", 1)} AS porcentaje,
       {_MEANS_AND_MEDIANS}
FROM assigned GROUP BY cluster_id"""

CLUSTER_BOX_STATS = f"""
WITH {_CLUSTER_ASSIGNMENT_CTES}, {build_features_cte("assigned")},
boxes AS (
    SELECT *, {quantile_sql(25)} AS low, {quantile_sql(50)} AS middle, {quantile_sql(75)} AS high
    FROM (SELECT cluster_id, metric, list(value ORDER BY value) AS ordered
          FROM features GROUP BY ALL)),
fenced AS (
    SELECT *, list_filter(ordered, lambda v:
                  v BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)) AS inside
    FROM boxes)
SELECT cluster_id, metric, low::DOUBLE AS q25, middle::DOUBLE AS q50, high::DOUBLE AS q75,
       inside[1]::DOUBLE AS whisker_low, inside[-1]::DOUBLE AS whisker_high,
       len(ordered) - len(inside) AS outliers
FROM fenced"""

SEGMENT_MIGRATION = f"""
WITH {_CLUSTER_ASSIGNMENT_CTES},
previous AS (
    SELECT customer_id,
           first(cluster_nombre ORDER BY fecha_actualizacion DESC, cluster_nombre) AS name
    FROM segmentacion_clientes GROUP BY customer_id),
moves AS (
    SELECT coalesce(name, 'Nuevo') AS previous_label, coalesce(cluster_id, -1) AS cluster_id,
           count(*) AS n_clientes
    FROM previous FULL JOIN assigned USING (customer_id) GROUP BY ALL)
SELECT *, n_clientes / sum(n_clientes) OVER (PARTITION BY previous_label) AS share FROM moves"""

SAVE_SEGMENT_MODEL_VERSION = f"""
WITH {_CLUSTER_ASSIGNMENT_CTES},
sizes AS (SELECT cluster_id, count(*) AS n FROM assigned GROUP BY ALL),
versions AS (
    SELECT model_version, centroids, means, scales, metadata.n_customers, metadata.fecha_referencia,
           NULL AS cluster_distribution
    FROM segment_models WHERE model_version <> '20111214_000000'
    UNION ALL
    SELECT '20111214_000000', centroids, means, scales, (SELECT count(*) FROM rfm),
           (SELECT max(fecha) + 1 FROM sales),
           (SELECT coalesce(string_agg(cluster_id || ':' || n, ',' ORDER BY cluster_id), '')
            FROM sizes)
    FROM model)
SELECT model_version, model_version = max(model_version) OVER () AS is_latest,
       len(centroids)::INT AS n_clusters, means[3] AS monto_mean, scales[3] AS monto_scale,
       n_customers, fecha_referencia, cluster_distribution
FROM versions"""

REFRESH_FROM_EXPORT = f"""
WITH {EXPORT_CTE}, {build_clean_cte("export")}, {SALES_FROM_CLEAN_CTE}, {RFM_CTE}, {CLUSTER_ASSIGNMENTS_CTE}
SELECT cluster_id, count(*) AS total_clientes, avg(recencia) AS recencia_promedio,
       avg(frecuencia) AS frecuencia_promedio, avg(monto) AS monto_promedio,
       sum(monto)::DOUBLE AS monto_total_cluster
FROM assigned GROUP BY cluster_id"""
