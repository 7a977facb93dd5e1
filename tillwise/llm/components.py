"""Distributed connected components, computed without collecting the graph to the driver.

Two steps alternate until every component is a star centered on its smallest node, which takes a
logarithmic number of iterations (based on Kiveris et al., 2014): pointer jumping links each node to
its parent's smallest parent, and local contraction reduces the edges within each task. Neither step
adds edges or requires all of a node's edges to be in the same partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tillwise.llm.batches import ColumnBatch, map_partition_chunks, column_to_numpy
from tillwise.llm.frames import shuffle_hash_join, store

EDGE_SCHEMA = "node long, parent long"

_CHUNKS_PER_CONTRACTION = 64


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component_id``, the smallest node in its component.

    The smallest node itself is omitted. ``edges_df`` has the columns ``node`` and ``parent``, and
    either may be the larger. Pass a materialized table so that Spark packs its files into full
    partitions, letting tasks contract much of the graph before the first shuffle.
    """
    while True:
        edges_df = _contract_edges(edges_df)
        unconverged_df = store(_find_unconverged_nodes(edges_df))
        if unconverged_df.isEmpty():
            return edges_df.toDF("id", "component_id")
        relinked_df = shuffle_hash_join(
            edges_df, unconverged_df.toDF("parent", "above"), ["parent"], "left"
        )
        relinked_df = relinked_df.withColumn("parent", coalesce("above", "parent"))
        edges_df = _contract_edges(
            relinked_df.hint("rebalance", "node").sortWithinPartitions("node")
        )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Return a minimal edge list that links each node to the smallest node in its component."""
    nodes, inverse = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = inverse.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(nodes))
    return {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    def contract_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in map(pa.concat_batches, batched(chunks, _CHUNKS_PER_CONTRACTION)):
            yield to_star_edges(
                column_to_numpy(batch, "node"), column_to_numpy(batch, "parent")
            )

    return store(
        map_partition_chunks(
            edges_df.select("node", "parent"), contract_partition, EDGE_SCHEMA
        )
    )


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge, with their smallest parent."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, above)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("above").alias("above"), count("*").alias("edges")
    )
    return nodes_df.where(col("above").isNotNull() & (col("edges") > 1)).drop("edges")
