"""A streaming file source that reads Parquet files from a landing directory."""

from __future__ import annotations

import posixpath
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.ranking import split_into_ordered_slices
from tillwise.runtime import fixed_partitions, materialize_as_parquet
from tillwise.schemas import TABLE_SCHEMAS
from tillwise.sources import files
from tillwise.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

# State never expires, so default to RocksDB to keep it off-heap. Session settings take precedence.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A stream of Parquet files under ``inbox`` with the schema of ``table``.

    Offsets and state are stored in ``checkpoint``. With a trigger ``interval`` such as
    ``"1 minute"`` the query keeps running; without one it processes the available data and stops.
    ``state_partitions`` cannot be changed after the first run.
    """

    table: str
    inbox: str
    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read ``inbox`` as a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.schema(TABLE_SCHEMAS[self.table])
        return reader.option("recursiveFileLookup", True).parquet(self.inbox)

    def start(self, stream: DataFrame, batch_handler: BatchHandler) -> StreamingQuery:
        """Start or resume a query that passes new and updated rows to ``batch_handler``."""
        spark = stream.sparkSession
        writer = stream.writeStream.outputMode("update").foreachBatch(batch_handler)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        partitions = self.state_partitions or fixed_partitions(spark)
        conf = {
            key: spark.conf.get(key, default)
            for key, default in ROCKSDB_STATE_SETTINGS.items()
        }
        with _temporary_settings(
            spark, {**conf, "spark.sql.shuffle.partitions": str(partitions)}
        ):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def replay(
    source: Warehouse,
    table: str,
    target: Warehouse,
    start_job: Callable[..., StreamingQuery],
    deliveries: int,
    **job_options: object,
) -> None:
    """Backfill a streaming job from a table, split into ``deliveries`` batches by its first column.

    The job stops after each batch and restarts from its checkpoint, as it would when run by a
    scheduler. Replaying into the same target again skips rows that are already in the inbox.
    """
    spark = source.spark
    replay_dir = f"{target.root}/replays/{start_job.__name__}"
    feed = Feed(table, f"{replay_dir}/inbox", f"{replay_dir}/progress")
    df = source.read(table)
    order_col = df.columns[0]
    if files.exists(spark, feed.inbox):
        existing = spark.read.schema(df.schema).parquet(
            feed.inbox, recursiveFileLookup=True
        )
        df = materialize_as_parquet(
            df.join(existing.select(order_col), order_col, "left_anti")
        )
    for batch_df in split_into_ordered_slices(df, order_col, deliveries):
        (staged_path,) = target.stage(table, batch_df)
        files.atomic_rename(
            spark, staged_path, f"{feed.inbox}/{posixpath.basename(staged_path)}"
        )
        start_job(feed, target, **job_options).awaitTermination()
