"""Streaming result tables with idempotent upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tillwise.sources.warehouse import MAX_FOLDERS, Change, Warehouse


def is_batch_committed(warehouse: Warehouse, progress_key: str, batch_id: int) -> bool:
    """Return whether this batch was already committed under ``progress_key``.

    Spark replays only the last batch after a restart. An earlier batch ID raises ``RuntimeError``:
    it means the checkpoint was lost, and continuing would silently skip or duplicate rows.
    """
    last_id = warehouse.progress(progress_key)
    if last_id is not None and batch_id < last_id:
        raise RuntimeError(
            f"Batch {batch_id} follows batch {last_id}; the checkpoint was replaced"
        )
    return batch_id == last_id


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per ``key``.

    An upsert appends only the changed rows, tagged with their batch ID, and reads keep the latest
    row per key. Recent updates are compacted once the table has more than ``max_folders`` folders.
    """

    name: str
    key: Sequence[str]
    max_folders: int = MAX_FOLDERS

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(warehouse.read(self.name)).drop("batch_id")

    def upsert(self, warehouse: Warehouse, updates: DataFrame, batch_id: int) -> None:
        """Upsert ``updates`` by key, unless this batch has already been committed."""
        progress_key = f"stream/{self.name}/last_batch"
        # Stage replayed batches too: Spark commits state only after all rows are consumed.
        batch_df = updates.withColumn("batch_id", lit(batch_id).cast("bigint"))
        folders = warehouse.stage(self.name, batch_df)
        if is_batch_committed(warehouse, progress_key, batch_id):
            return
        warehouse.commit(
            Change(append={self.name: folders}, progress={progress_key: batch_id})
        )
        warehouse.compact(self.name, self.max_folders, self._newest)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("batch_id"))
        )
        return df.withColumn("age", row_number).where("age = 1").drop("age")
