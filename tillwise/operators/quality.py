"""Data quality checks for constraints that files cannot enforce: primary key, foreign key, not null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillwise.runtime import union_all
from tillwise.schemas import DIMENSION_KEYS

Checks = dict[tuple[str, str], Column]


def _count_rows_by_key(
    star_tables: Mapping[str, DataFrame], table_names: list[str], key: str
) -> DataFrame:
    """Count the rows in each table for every value of ``key``, including null."""
    keys_df = union_all(
        star_tables[table].select(key, lit(index).alias("origin"))
        for index, table in enumerate(table_names)
    )
    return keys_df.groupBy(key).agg(
        *(
            count_if(col("origin") == index).alias(table)
            for index, table in enumerate(table_names)
        )
    )


def _primary_key_checks(table: str, key: str) -> Checks:
    return {
        (table, "null_key"): when(isnull(key), col(table)),
        (table, "duplicate_key"): when(isnotnull(key), col(table) - 1),
    }


def _foreign_key_checks(dimension: str, key: str) -> Checks:
    fact_count = col("fact_ventas")
    return {
        ("fact_ventas", "null_reference"): when(isnull(key), fact_count),
        ("fact_ventas", "orphan"): when(
            isnotnull(key) & (col(dimension) == 0), fact_count
        ),
    }


def _count_violations(key_counts_df: DataFrame, key: str, checks: Checks) -> DataFrame:
    """Aggregate per-key violation counts into one row per check."""
    results = (
        struct(
            lit(table).alias("table_name"),
            lit(key).alias("column_name"),
            lit(check).alias("check_name"),
            coalesce(F.sum(when(n_violations > 0, n_violations)), lit(0)).alias(
                "violations"
            ),
            count(when(n_violations > 0, col(key))).alias("distinct_values"),
        )
        for (table, check), n_violations in checks.items()
    )
    return key_counts_df.agg(array(*results).alias("results")).select(inline("results"))


def audit_integrity(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null or duplicate primary keys, and fact rows with null or orphaned foreign keys.

    Facts and dimensions are counted per key in one aggregation instead of being joined, so a hot
    key shuffles only one row per task.
    """
    id_counts_df = _count_rows_by_key(star_tables, ["fact_ventas"], "id")
    reports = [
        _count_violations(id_counts_df, "id", _primary_key_checks("fact_ventas", "id"))
    ]
    for dimension, key in DIMENSION_KEYS.items():
        checks = _primary_key_checks(dimension, key) | _foreign_key_checks(
            dimension, key
        )
        reports.append(
            _count_violations(
                _count_rows_by_key(star_tables, ["fact_ventas", dimension], key),
                key,
                checks,
            )
        )
    return union_all(reports)


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and null and non-null counts in a single scan."""
    total_rows = count("*")
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            total_rows.alias("total_rows"),
            count(name).alias("non_null"),
            (total_rows - count(name)).alias("null_rows"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
