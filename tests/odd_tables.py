"""Build a deliberately corrupted copy of the smallest retail dataset as synthetic test data.

Only the schema constraints are preserved: unique keys and non-nullable columns.
"""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_raw_line
from tillwise.schemas import RAW_FIELDS

NULLABLE_COLUMNS = {
    "csv_lines": [],
    "raw_lines": RAW_FIELDS,
    "fact_ventas": [
        "invoice",
        "fecha",
        "customer_id",
        "stockcode",
        "cantidad",
        "precio_unitario",
    ],
    "dim_fecha": ["anio", "mes", "dia"],
    "dim_cliente": ["pais"],
    "dim_producto": ["descripcion"],
    "forecast_models": ["stockcode", "customer_id", "aic"],
    "segment_models": ["metadata"],
    "predicciones_mensuales": ["stockcode", "fecha_prediccion", "cantidad_predicha"],
    "segmentacion_clientes": ["pais", "activo"],
    "reglas_asociacion": ["activa"],
    "kpis_dashboard": ["valor"],
    "lineitem": ["l_partkey", "l_quantity", "l_returnflag"],
    "part": ["p_brand", "p_retailprice"],
}
TABLES_ALLOWING_DUPLICATES = [
    "predicciones_mensuales",
    "segmentacion_clientes",
    "reglas_asociacion",
    "kpis_dashboard",
]
HOT_KEYS = {
    "fact_ventas": ["invoice", "customer_id"],
    "raw_lines": ["invoice", "stockcode"],
}

MAX_LONG_ID = 2**63 - 1
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
VALID_LINE = "9,Z9,Lamp,1,2011-05-05 10:00:00,2,7,UK"
EDGE_CASE_FILES = {
    "no header.csv": [VALID_LINE, VALID_LINE],
    "short header.csv": [
        HEADER.removesuffix(",Country"),
        VALID_LINE.removesuffix(",UK"),
    ],
    "wide.csv": [f'"Note",{HEADER}', f"x,{VALID_LINE}", VALID_LINE],
    "quotes.csv": [
        HEADER.replace("Customer ID", '" Customer ID "'),
        *(
            VALID_LINE.replace("Lamp", text).replace("Z9", f"Q{index}")
            for index, text in enumerate(
                [
                    '"a,""b"""',
                    '""',
                    '"NA"',
                    'a"b',
                    '"a"b',
                    ' "a"',
                    '"open',
                    "a\\",
                    '"a\\"',
                    '""""',
                ]
                + ['"' + '"",' * 20_000 + '"', "ñ 猫 🙂"]
            )
        ),
        ",,,,,,,",
        " ",
        "",
    ],
}
EDGE_CASE_FIELDS = {
    "quantity": [
        "2147483647.9",
        "2147483648",
        "-0.5",
        "+1",
        "1e3",
        "1.",
        ".5",
        "\t1",
        "1\n",
        "١",
    ],
    "price": [
        "0.0005",
        "-0.0005",
        "1." + "4" * 60,
        "999999999999999.9995",
        " 007.10 ",
        "1_0",
    ],
    "customer_id": [f"{MAX_LONG_ID}.7", str(MAX_LONG_ID + 1), "0" * 30 + "7", "-3"],
    "invoicedate": [
        "2012-02-29 23:59:59",
        "2011-02-29 00:00:00",
        "2012-03-11 02:30:00",
        "2012-1-05 09:00:00",
        "2012-01-05T09:00:00",
        " 2012-01-05 09:00:00",
        "2012-01-05 24:00:00",
        "0000-01-01 00:00:00",
    ],
    "stockcode": [" ", "a1", "A1 ", "Na", "Ａ", "\U0001f642"],
}


def edge_case_rows(table_name: str) -> list[tuple]:
    """Return hand-picked edge case rows to append to the given table."""
    base_date = date(2011, 6, 1)
    monthly_values = [0.5] * 12
    csv_lines = [
        (name, n, text)
        for name in EDGE_CASE_FILES
        for n, text in enumerate(EDGE_CASE_FILES[name], 1)
    ]
    field_overrides = [
        {name: text} for name in EDGE_CASE_FIELDS for text in EDGE_CASE_FIELDS[name]
    ]
    return {
        "csv_lines": [(10**12 + order, *line) for order, line in enumerate(csv_lines)],
        "raw_lines": [
            make_raw_line(-order, **override)
            for order, override in enumerate(field_overrides, 1)
        ],
        "fact_ventas": [
            (-1, "", base_date, MAX_LONG_ID, "", 1, Decimal("12.345")),
            (-2, "old", date(1975, 1, 31), -1, "Ａ", 3, Decimal("0.001")),
            (-3, "old", date(2012, 2, 29), -1, "Ａ", 3, Decimal("0.005")),
            (-4, "old", base_date, -1, "\U0001f642", 2**31 - 1, Decimal("0.001")),
            (-5, "old", base_date, -1, "\U0001f642", 2**31 - 1, Decimal("0.001")),
            (2**40, "credit", date(2013, 1, 1), -2, "POST", -1, Decimal("-5")),
        ],
        "forecast_models": [
            (
                -1,
                "product",
                "",
                None,
                "000",
                math.nan,
                0.0,
                0.0,
                None,
                base_date,
                monthly_values,
                monthly_values,
            ),
            (
                -2,
                "product",
                "Ａ",
                None,
                "100",
                1.0,
                1.5,
                0.0,
                1.0,
                date(1976, 1, 1),
                monthly_values,
                monthly_values,
            ),
            (
                -3,
                "product",
                "\U0001f642",
                None,
                "000",
                50.0,
                0.0,
                0.0,
                None,
                base_date,
                monthly_values,
                monthly_values,
            ),
            (
                -4,
                "customer",
                None,
                MAX_LONG_ID,
                "000",
                math.nan,
                0.0,
                0.0,
                None,
                base_date,
                monthly_values,
                monthly_values,
            ),
            (
                -5,
                "customer",
                None,
                -1,
                "001",
                900.0,
                0.0,
                0.9,
                None,
                base_date,
                monthly_values,
                monthly_values,
            ),
        ],
        "reglas_asociacion": [
            (1, "POST,POST", "POST,nowhere", 0.0, 0.0, 0.0, base_date, True),
            (2, "", "Ａ", 0.1, 0.2, 3.0, base_date, True),
            (3, "\U0001f642,Ａ", "post,M", 0.1, 0.2, 3.0, base_date, True),
        ],
    }.get(table_name, [])


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables in shuffled row order, injecting nulls, duplicates, hot keys and edge cases."""
    rng = random.Random(7)
    for table_name, nullable_columns in NULLABLE_COLUMNS.items():
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = source_table.to_pylist()
        hot_key_values = {name: rows[0][name] for name in HOT_KEYS.get(table_name, [])}
        for row in rows:
            row.update(
                {
                    name: value
                    for name, value in hot_key_values.items()
                    if rng.random() < 1 / 3
                }
            )
            row.update({name: None for name in nullable_columns if rng.random() < 0.03})
        if table_name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        rows += [
            dict(zip(source_table.column_names, row, strict=True))
            for row in edge_case_rows(table_name)
        ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table_name}.parquet",
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    """Write an empty copy of each table, except ``segment_models``, which is copied in full."""
    for table_name in NULLABLE_COLUMNS:
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        pq.write_table(
            source_table if table_name == "segment_models" else source_table[:0],
            target_dir / f"{table_name}.parquet",
        )
