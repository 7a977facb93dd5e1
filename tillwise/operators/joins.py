"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillwise.runtime import fixed_partitions, estimate_size_bytes

# Compressed size on disk; a table is many times larger in memory.
MAX_BROADCAST_BYTES = 10 * 1024 * 1024

# A key is hot if it holds more than this share of the rows, so there are at most 200 hot keys.
HOT_KEY_SHARE = 0.005


def join_lookup_tables(
    rows: DataFrame, tables: Mapping[str, DataFrame], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to each lookup table in ``tables``, a mapping of join key to table.

    Small tables are broadcast. For large tables, a first pass detects hot keys, and their rows are
    salted across all partitions. Size is estimated from a table's source files, so pass derived
    tables through :func:`tillwise.runtime.materialize_as_parquet` first.
    """
    large_table_keys = [
        key
        for key, table in tables.items()
        if estimate_size_bytes(table) > MAX_BROADCAST_BYTES
    ]
    hot_hashes = (
        _find_hot_key_hashes(rows, large_table_keys) if large_table_keys else {}
    )
    for key, table in tables.items():
        if key in hot_hashes:
            rows = _salted_join(rows, table, key, hot_hashes[key], how)
        else:
            rows = rows.join(broadcast(table), key, how)
    return rows


def filter_by_keys(table: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys of a materialized top-n list using predicate pushdown."""
    return table.where(col(key).isin([row[0] for row in few.select(key).collect()]))


def _find_hot_key_hashes(rows: DataFrame, keys: list[str]) -> dict[str, list[int]]:
    """Return the hashes of each column's hot keys, including null. May contain false positives."""
    hashes_df = rows.select(*(xxhash64(key).alias(key) for key in keys))
    return dict(zip(keys, hashes_df.freqItems(keys, HOT_KEY_SHARE).first()))


def _salted_join(
    rows: DataFrame, table: DataFrame, key: str, hot_hashes: list[int], how: str
) -> DataFrame:
    """Join with hot keys salted by partition ID, replicating their lookup rows for each salt."""
    is_hot = xxhash64(key).isin(hot_hashes)
    n_salts = when(is_hot, fixed_partitions(rows.sparkSession)).otherwise(1)
    salted_df = rows.withColumn("salt", spark_partition_id() % n_salts)
    replicated_df = table.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")
