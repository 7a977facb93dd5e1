"""Skew-tolerant verification of candidate pairs in hash buckets.

A bucket entry is a query (``asks``), an indexed entry (``listed``), or both. Candidate pairs are
never materialized as rows. Instead, queries and indexed entries are each partitioned into blocks of
bounded size, and every combination of a query block and an index block forms a *tile*. A task
verifies a tile's pairs in memory and keeps only a summary that is linear in the tile's row count.
Nearly all buckets fit in a single small tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tillwise.functions.arrays import bounded_slices, concat_ranges
from tillwise.llm.batches import ColumnBatch, map_groups, column_to_numpy
from tillwise.llm.frames import join_salted, salt_column, collect_salts, store

ENTRY_SCHEMA = "bucket long, id long, asks boolean, listed boolean"

MAX_BLOCK_ROWS = 4096

_ROLE_COLUMNS = ("asks", "listed")

_MAX_CHUNK_BYTES = 1024 * 1024


def filter_candidate_buckets(entries_df: DataFrame, split_threshold: int) -> DataFrame:
    """Return the entries of buckets that contain a candidate pair, with each bucket's block counts.

    Above ``split_threshold`` rows, the block count and block size both grow with the square root of
    the bucket size, which balances tile size against the replication of each entry.
    """

    def num_blocks(row_count: Column) -> Column:
        return ceil(
            greatest(sqrt(row_count / split_threshold), row_count / MAX_BLOCK_ROWS)
        )

    salted_df = store(entries_df).select("*", salt_column("id"))
    buckets_df = salted_df.groupBy("bucket").agg(
        count("*").alias("entries"),
        *(num_blocks(count_if(role)).alias(f"{role}_blocks") for role in _ROLE_COLUMNS),
        collect_salts(),
    )
    candidates_df = buckets_df.where(
        "entries > 1 AND asks_blocks > 0 AND listed_blocks > 0"
    )
    return join_salted(salted_df, store(candidates_df.drop("entries")), ["bucket"])


def map_tiles(
    entries_df: DataFrame,
    verify: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Partition the output of :func:`filter_candidate_buckets` into tiles and apply ``verify``.

    A bucket's tiles form a grid. Each query is replicated across one row, and each indexed entry
    down one column. ``verify`` enumerates the candidate pairs with :func:`iter_tile_pairs`.
    """
    height = col("asks_blocks")
    width = col("listed_blocks")
    cell = col("cell")
    row, column = (
        pmod(xxhash64("id", "bucket"), num_blocks) for num_blocks in (height, width)
    )

    def cells_for_role(role: str, first: Column, last: Column, step: Column) -> Column:
        return when(col(role), sequence(first, last, step)).otherwise(array())

    query_cells = cells_for_role("asks", row * width, (row + 1) * width - 1, lit(1))
    index_cells = cells_for_role("listed", column, (height - 1) * width + column, width)
    replicated_df = entries_df.withColumn(
        "cell", explode(array_union(query_cells, index_cells))
    )
    tiles_df = replicated_df.withColumns(
        {
            "tile": xxhash64("bucket", cell),
            "asks": col("asks") & (cell - cell % width == row * width),
            "listed": col("listed") & (cell % width == column),
        }
    ).drop("bucket", "asks_blocks", "listed_blocks", "cell")
    return map_groups(tiles_df, "tile", verify, schema, _MAX_CHUNK_BYTES)


def iter_tile_pairs(
    chunk: pa.RecordBatch, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's (query, indexed entry) pairs, ``batch_size`` at a time.

    Across a bucket's tiles, each query is paired once with every indexed entry, including itself.
    """
    tile_ids = column_to_numpy(chunk, "tile")
    queries, indexed = (
        np.flatnonzero(column_to_numpy(chunk, role)) for role in _ROLE_COLUMNS
    )
    starts, ends = (
        np.searchsorted(tile_ids[indexed], tile_ids[queries], side)
        for side in ("left", "right")
    )
    pair_counts = ends - starts
    for rows in bounded_slices(pair_counts, batch_size):
        yield np.repeat(queries[rows], pair_counts[rows]), indexed[
            concat_ranges(starts[rows], pair_counts[rows])
        ]
