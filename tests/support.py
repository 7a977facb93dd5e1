"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.runtime import create_small_df
from tillwise.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, in a sort order that is robust to floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal, allowing a small tolerance for floats."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
        return left == right

    assert len(actual) == len(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(values_match, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a job's column names, types and rows match those of the reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with the table's declared schema, padding missing trailing columns with nulls."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    return create_small_df(
        spark, ((*row, *[None] * (len(schema) - len(row))) for row in rows), schema
    )


def write_tables(output_dir: Path, **tables: DataFrame) -> str:
    """Write each DataFrame to a single Parquet file in ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def make_facts_df(spark: SparkSession, lines: Iterable[Sequence]) -> DataFrame:
    """Create sales facts with sequential IDs from ``(invoice, day, customer, code, quantity, price)`` tuples."""
    rows = (
        (row_id, *line, None if price is None else Decimal(str(price)))
        for row_id, (*line, price) in enumerate(lines, start=1)
    )
    return make_table_df(spark, "fact_ventas", rows)


def make_raw_line(order: int, **overrides: str | None) -> tuple:
    """Return a valid ``raw_lines`` row with the given field overrides applied."""
    defaults = {
        "invoice": "1001",
        "stockcode": "A1",
        "description": "Red mug",
        "quantity": "2",
        "invoicedate": "2011-01-05 09:00:00",
        "price": "2.5",
        "customer_id": "1.0",
        "country": "UK",
    }
    return (order, *{**defaults, **overrides}.values())


def month(offset: int, start: date = date(2008, 1, 1)) -> date:
    """Return the first day of the month ``offset`` months after ``start``."""
    years, months = divmod(start.month - 1 + offset, 12)
    return date(start.year + years, months + 1, 1)
