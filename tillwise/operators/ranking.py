"""Ranking and row numbering without sorting a large table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, monotonically_increasing_id

from tillwise.runtime import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33

_POSITION_COLUMN = "sorted_position"


def rank_top_n(df: DataFrame, order_by: Order, n: int, output_column: str) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, ranked from 1 in ``output_column``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(
        output_column, F.row_number().over(Window.orderBy(*order_by))
    )


def with_positions(sorted_df: DataFrame) -> DataFrame:
    """Add a position ID to a sorted DataFrame so its rows can be numbered once materialized."""
    return sorted_df.withColumn(_POSITION_COLUMN, monotonically_increasing_id())


def assign_row_numbers_from_positions(
    df: DataFrame, output_column: str, offset: int = 0
) -> tuple[DataFrame, int]:
    """Number rows consecutively from ``offset + 1`` and return them with the last row number.

    ``df`` must be the materialized output of :func:`with_positions`, or the first rows of each of
    its partitions. Only one count per partition is collected.
    """
    partition_id_sql = f"int({_POSITION_COLUMN} div {_ROWS_PER_PARTITION})"
    partition_sizes = dict(df.groupBy(expr(partition_id_sql)).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    starts = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in partition_ids),
            initial=offset + 1,
        )
    )
    partition_start = expr(
        f"array({', '.join(f'{start}L' for start in starts)})[{partition_id_sql}]"
    )
    row_number = partition_start + col(_POSITION_COLUMN) % _ROWS_PER_PARTITION
    return (
        df.withColumn(output_column, row_number).drop(_POSITION_COLUMN),
        starts[-1] - 1,
    )


def with_row_numbers(df: DataFrame, order_by: Order, output_column: str) -> DataFrame:
    """Number all rows from 1 by ``order_by``, using a range-partitioned sort."""
    return assign_row_numbers_from_positions(
        materialize(with_positions(df.orderBy(*order_by))), output_column
    )[0]


def first_per_key(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order_column``, which is dropped.

    Unlike a window function, an aggregation reduces hot keys before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (key, order_column)]
    return df.groupBy(key).agg(
        *(min_by(name, order_column).alias(name) for name in value_columns)
    )


def split_into_ordered_slices(
    df: DataFrame, order_column: str, n_slices: int
) -> list[DataFrame]:
    """Split all rows into ``n_slices`` ascending ranges of the integer ``order_column``."""
    if n_slices < 1:
        raise ValueError("At least one slice is needed")
    low, high = (
        bound or 0 for bound in df.agg(F.min(order_column), F.max(order_column)).first()
    )
    upper_bounds = [
        low + (high - low) * (index + 1) // n_slices for index in range(n_slices)
    ]
    position = col(order_column)
    return [
        df.where(
            position <= end if start is None else (position > start) & (position <= end)
        )
        for start, end in zip([None, *upper_bounds], upper_bounds)
    ]


def filter_latest_date(df: DataFrame, date_column: str) -> DataFrame:
    """Return all rows with the latest date in ``date_column``."""
    return df.where(col(date_column) == df.agg(F.max(date_column)).scalar())
