"""Execution helpers: shared scratch space, checkpoints, size estimates and parallel actions."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AQE_SETTING = "spark.sql.adaptive.enabled"

# Exception types raised by a failed Spark call.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

Item = TypeVar("Item")
Result = TypeVar("Result")

_folder_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def fixed_partitions(spark: SparkSession) -> int:
    """Return a partition count, at least one per core, for work that AQE cannot size.

    A cluster may still be scaling up, so there ``spark.sql.shuffle.partitions`` is the minimum.
    """
    minimum = (
        1
        if is_local_mode(spark)
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(spark.sparkContext.defaultParallelism, minimum)


def get_scratch_dir(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    with _folder_lock:
        scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not scratch_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder shared by all executors"
                )
            scratch_dir = tempfile.mkdtemp(prefix="tillwise-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/tillwise-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, so it survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_by_key(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Like :func:`materialize`, but partitioned by key so later queries can skip the shuffle."""
    spark = df.sparkSession
    previous_value = spark.conf.get(_AQE_SETTING)
    # Checkpointing an adaptive plan loses its output partitioning.
    spark.conf.set(_AQE_SETTING, "false")
    try:
        with freeing_shuffles(spark):
            return materialize(df.repartition(num_partitions, *keys))
    finally:
        spark.conf.set(_AQE_SETTING, previous_value)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet: more overhead, much faster scans of large data."""
    path = new_work_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as that query ends.

    Otherwise they accumulate on the executors' disks until the driver runs garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def repartition_by_row_count(
    df: DataFrame, key: str, min_rows_per_task: int
) -> DataFrame:
    """Size partitions by row count, for work that costs far more than its byte size suggests."""
    checkpointed = materialize(df)
    num_tasks = min(
        checkpointed.count() // min_rows_per_task + 1, fixed_partitions(df.sparkSession)
    )
    return checkpointed.repartition(num_tasks, key)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from rows held on the driver, such as a model or a run report."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def memoize(func: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that calls ``func`` once and caches the result."""
    lock, cached = threading.Lock(), cache(func)

    def wrapper() -> Result:
        with lock:
            return cached()

    return wrapper


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
