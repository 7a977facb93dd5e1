"""Table schema definitions.

The shop's tables and dashboards use Spanish names: ventas (sales), fecha (date), cantidad
(quantity), precio (price), monto (amount), pais (country), reglas (rules), promedio (mean).
"""

# Decimals keep monetary sums exact; they are cast to double only in final results.
MONEY = "decimal(28,3)"

RAW_FIELDS = (
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer_id",
    "country",
)
_RAW_COLUMNS = ", ".join(f"{name} string" for name in RAW_FIELDS)

TABLE_SCHEMAS = {
    # Exports
    "csv_lines": "src_order bigint, file_name string, line_no bigint, line_text string",
    "raw_lines": f"src_order bigint, {_RAW_COLUMNS}",
    "rejected_lines": f"""
        src_order bigint, {_RAW_COLUMNS}, reason string, missing_fields string,
        unreadable_fields string, file_name string, line_no bigint, line_text string""",
    "loaded_lines": "feed string, src_order bigint",
    # Order tables (only the columns needed for brand baskets)
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double, l_returnflag string",
    "part": "p_partkey bigint, p_brand string, p_retailprice double",
    # Star schema
    "fact_ventas": """
        id bigint, invoice string, fecha date, customer_id bigint, stockcode string,
        cantidad int, precio_unitario decimal(18,3)""",
    "dim_fecha": "fecha date, anio int, mes int, dia int",
    "dim_cliente": "customer_id bigint, pais string",
    "dim_producto": "stockcode string, descripcion string",
    # Models
    "forecast_models": """
        model_id bigint, kind string, stockcode string, customer_id bigint, seasonal_order string,
        intercept double, lag_weight double, error_weight double, aic double, last_month date,
        last_values array<double>, last_errors array<double>, n_months int,
        nonseasonal_order string, ar_weight double, ma_weight double""",
    "segment_models": """
        model_version string, means array<double>, scales array<double>,
        centroids array<array<double>>,
        metadata struct<best_k int, silhouette_score double, fecha_entrenamiento timestamp_ntz,
                        fecha_referencia date, n_customers bigint, feature_names array<string>,
                        cluster_distribution map<int, bigint>>""",
    "feature_scaling": "feature string, mean double, scale double",
    "rule_model": """
        antecedents array<string>, consequents array<string>, basket_count bigint,
        antecedent_count bigint, consequent_count bigint, n_baskets bigint""",
    # Published results
    "predicciones_mensuales": "stockcode string, fecha_prediccion date, cantidad_predicha bigint",
    "predicciones_montos_clientes": """
        client_id string, fecha_prediccion date, monto_predicho double""",
    "reglas_asociacion": """
        regla_id int, antecedentes string, consecuentes string, soporte double, confianza double,
        lift double, fecha_generacion date, activa boolean""",
    "segmentacion_clientes": """
        customer_id bigint, cluster_id int, cluster_nombre string, recencia int, frecuencia bigint,
        monto_total double, primera_compra date, ultima_compra date, total_ordenes bigint,
        total_productos bigint, monto_promedio double, dias_como_cliente int, pais string,
        fecha_actualizacion date, activo boolean""",
    "resumen_clusters": """
        cluster_id int, cluster_nombre string, total_clientes bigint, recencia_promedio double,
        frecuencia_promedio double, monto_promedio double, monto_total_cluster double,
        ordenes_promedio double, dias_promedio double, fecha_actualizacion date,
        porcentaje_clientes double""",
    "kpis_dashboard": "kpi_nombre string, valor double, categoria string, fecha_actualizacion date",
}

# Maps each dimension table to its foreign key in the fact table.
DIMENSION_KEYS = {
    "dim_fecha": "fecha",
    "dim_cliente": "customer_id",
    "dim_producto": "stockcode",
}
STAR_TABLES = ("fact_ventas", *DIMENSION_KEYS)

# Maps each result table to its date column.
RESULT_DATE_COLUMNS = {
    "predicciones_mensuales": "fecha_prediccion",
    "predicciones_montos_clientes": "fecha_prediccion",
    "reglas_asociacion": "fecha_generacion",
    "segmentacion_clientes": "fecha_actualizacion",
    "resumen_clusters": "fecha_actualizacion",
    "kpis_dashboard": "fecha_actualizacion",
}
RESULT_TABLES = tuple(RESULT_DATE_COLUMNS)

# Maps each result table to its main metric column.
RESULT_VALUE_COLUMNS = {
    "predicciones_mensuales": "cantidad_predicha",
    "predicciones_montos_clientes": "monto_predicho",
    "reglas_asociacion": "lift",
    "segmentacion_clientes": "monto_total",
    "resumen_clusters": "monto_total_cluster",
    "kpis_dashboard": "valor",
}

FORECAST_KEYS = {
    "predicciones_mensuales": "stockcode",
    "predicciones_montos_clientes": "client_id",
}
