"""Exact, linearly interpolated quantiles of tables too large for one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here a first pass
builds a histogram with log-scale buckets of width 0.001 to find the buckets containing the target
ranks. A second pass sorts the distinct values of only those buckets. The number of buckets depends
on the value range rather than the row count, and neither pass shuffles the full table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def quantiles_sql(
    relation: str, value: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> str:
    """Build the :func:`exact_quantiles` query over a named relation, for use in SQL views."""
    group_columns = "".join(f"{name}, " for name in by)
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    contains_target_rank = " OR ".join(
        f"(before <= {_upper_rank_sql(pct)} AND {_lower_rank_sql(pct)} < before + size)"
        for pct in percentiles
    )
    return f"""
        WITH banded AS (
            SELECT {group_columns}{value} AS value,
                   floor(signum({value}) * log1p(abs({value})) * 1000) AS band
            FROM {relation} WHERE {value} IS NOT NULL),
        bands AS (
            SELECT {group_columns}band, count(*) AS size,
                   sum(count(*)) OVER ({partition_clause} ORDER BY band) - count(*) AS before,
                   sum(count(*)) OVER ({partition_clause}) - 1 AS last_rank
            FROM banded GROUP BY {group_columns}band),
        wanted AS (SELECT * FROM bands WHERE {contains_target_rank}),
        ranked AS (
            SELECT /*+ BROADCAST(wanted) */ {group_columns}value, last_rank,
                   before + sum(count(*)) OVER (PARTITION BY {group_columns}band ORDER BY value) AS through
            FROM banded JOIN wanted USING ({group_columns}band)
            GROUP BY {group_columns}band, before, last_rank, value)
        SELECT {group_columns}{", ".join(f"{_interpolation_sql(pct)} AS q{pct}" for pct in percentiles)}
        FROM ranked GROUP BY ALL"""


def exact_quantiles(
    df: DataFrame, value: str, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with a ``q<percentile>`` column for each integer percentile.

    Decimal inputs give exact decimal results. Grouping columns must be non-null and low-cardinality,
    such as clusters or metrics, because up to two rows per group and percentile are broadcast.
    """
    return df.sparkSession.sql(quantiles_sql("{rows}", value, percentiles, by), rows=df)


def _lower_rank_sql(percentile: int) -> str:
    return f"({percentile} * last_rank) DIV 100"


def _upper_rank_sql(percentile: int) -> str:
    return f"({percentile} * last_rank + 99) DIV 100"


def _interpolation_sql(percentile: int) -> str:
    lower = f"min(value) FILTER (WHERE through > {_lower_rank_sql(percentile)})"
    upper = f"min(value) FILTER (WHERE through > {_upper_rank_sql(percentile)})"
    weight = f"CAST({percentile} * max(last_rank) % 100 AS decimal(2, 0)) * 0.01"
    return f"{lower} + ({upper} - {lower}) * ({weight})"
