"""Helpers for running NumPy code in Spark tasks on chunks of bounded byte size.

Spark passes thousands of documents to Python per batch, and vectorized code needs dozens of bytes
of memory per byte of text. Small chunks bound memory usage and mostly fit in the CPU cache.
"""

from __future__ import annotations

import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.arrays import bounded_slices, run_offsets

MAX_CHUNK_BYTES = 256 * 1024

# Maps each output column name to an Arrow array, a NumPy array or a list.
ColumnBatch = Mapping[str, Any]

_FIELD_BYTES = 8

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 16 * MAX_CHUNK_BYTES


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = MAX_CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk of its input column."""
    _limit_arrow_batch_size(SparkSession.active())

    def apply_in_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for row_slice in bounded_slices(_estimate_row_bytes(array), chunk_bytes):
                yield func(array[row_slice])

    # The UDF is deterministic; the flag only stops Spark from inlining the call at every reference.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()


def map_partition_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
    chunk_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of chunks. Omitted output columns are null."""
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in bounded_slices(
                sum(map(_estimate_row_bytes, batch.columns)), chunk_bytes
            )
        )
        for columns in func(chunks):
            if n_rows := len(next(iter(columns.values()))):
                arrays = [
                    (
                        columns[field.name]
                        if field.name in columns
                        else pa.nulls(n_rows, field.type)
                    )
                    for field in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
    chunk_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk independently."""

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in chunks:
            yield from func(chunk)

    return map_partition_chunks(df, process_chunks, schema, chunk_bytes)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
    chunk_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Like :func:`map_chunks`, but chunks contain complete groups, sorted by the integer ``key``.

    Unlike ``applyInArrow``, this processes many small groups per call. Group sizes must be bounded.
    """

    def process_groups(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        buffered: list[pa.RecordBatch] = []
        for chunk in chunks:
            last_group_start = int(run_offsets(column_to_numpy(chunk, key))[-2])
            if last_group_start or (
                buffered and buffered[-1][key][-1] != chunk[key][0]
            ):
                yield from func(
                    pa.concat_batches([*buffered, chunk[:last_group_start]])
                )
                buffered = []
            buffered.append(chunk[last_group_start:])
        if buffered:
            yield from func(pa.concat_batches(buffered))

    partitioned_df = df.repartition(key).sortWithinPartitions(key)
    return map_partition_chunks(partitioned_df, process_groups, schema, chunk_bytes)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a bounded-size model with its classes, so executors don't need them installed.

    Arrays are sent compressed and decompressed directly into NumPy-allocated memory. This avoids
    a second copy in each task, and NumPy's huge pages make random lookups in large tables much
    faster.
    """
    buffers: list[pickle.PickleBuffer] = []
    pickled = cloudpickle.dumps(model, buffer_callback=buffers.append)
    decompress = partial(
        operator.call,
        _RestoreOnUnpickle(pickle.loads, cloudpickle.dumps(_decompress_array)),
    )
    arrays = [
        _RestoreOnUnpickle(decompress, zstandard.compress(buffer.raw(), 1))
        for buffer in buffers
    ]
    return spark.sparkContext.broadcast(
        _RestoreOnUnpickle(partial(pickle.loads, buffers=arrays), pickled)
    )


@dataclass(frozen=True)
class _RestoreOnUnpickle:
    """Wrapper that unpickles to the result of ``restore(data)``."""

    restore: Callable[[Any], Any]
    data: Any

    def __reduce__(self) -> tuple:
        return self.restore, (self.data,)


def _decompress_array(packed: bytes) -> np.ndarray:
    array = np.empty(zstandard.frame_content_size(packed), np.uint8)
    with zstandard.ZstdDecompressor().stream_reader(packed) as reader:
        if len(array) and reader.readinto(array) != len(array):
            raise ValueError("A shared array arrived incomplete")
    return array


def column_to_numpy(chunk: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return chunk[name].to_numpy(zero_copy_only=False)


def take_columns(
    chunk: pa.RecordBatch, names: Iterable[str], indices: np.ndarray
) -> dict[str, pa.Array]:
    """Select the named columns at the given row indices, to pass them through to the output."""
    return {name: chunk[name].take(indices) for name in names}


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to and from Python, unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _estimate_row_bytes(array: pa.Array) -> np.ndarray:
    if pa.types.is_struct(array.type):
        return sum(map(_estimate_row_bytes, array.flatten()))
    if pa.types.is_list(array.type):
        return _FIELD_BYTES * (
            pc.list_value_length(array).fill_null(0).to_numpy() + np.int64(1)
        )
    if array.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(array).fill_null(0).to_numpy() + np.int64(_FIELD_BYTES)
    return np.full(len(array), _FIELD_BYTES)
