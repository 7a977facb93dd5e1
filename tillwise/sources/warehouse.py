"""A directory of Parquet tables with atomic, manifest-based commits.

Plain Parquet cannot delete rows, and a failed overwrite leaves readers with a partial table. A job
therefore first *stages* rows in a new folder, and then *commits* a small JSON manifest that lists
the folders of every table. The manifest also stores the job's progress, so data and progress stay
consistent. Files are never overwritten or deleted. Only one application may write to a warehouse
at a time.

A table that is not in the manifest is read from ``<root>/<table>.parquet``, so a directory of plain
Parquet tables is also a valid warehouse, and one job's target can be the next job's input.
"""

from __future__ import annotations

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime import (
    SPARK_ERRORS,
    run_in_parallel,
    new_work_dir,
    create_small_df,
)
from tillwise.schemas import TABLE_SCHEMAS
from tillwise.sources import files

log = logging.getLogger(__name__)

MAX_FOLDERS = 32

_COPY_SOURCE_KEY = "copy_of"

_commit_lock = threading.Lock()

# Last commit version this application saw per root; the search for the latest version starts here.
_seen_versions: dict[str, int] = {}

# This application's views to refresh after a commit, keyed by (root, table). Each view maps to the
# warehouse it reads from.
_followers: dict[tuple[str, str], dict[tuple[SparkSession, str], Warehouse]] = {}


@dataclass(frozen=True)
class Change:
    """Staged folders and progress updates to commit atomically.

    Setting a progress entry to ``None`` removes it.
    """

    replace: Mapping[str, Sequence[str]] = field(default_factory=dict)
    append: Mapping[str, Sequence[str]] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)


@dataclass
class _Manifest:
    version: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """Parquet tables stored under ``root``, which defaults to a new shared work directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root or new_work_dir(spark)))

    def copy_to(self, root: str | None) -> Warehouse:
        """Create a shallow clone at ``root`` that reads each table from here until it writes it."""
        clone = Warehouse(self.spark, root)
        if clone.root not in dict(self._layers()):
            clone.commit(Change(progress={_COPY_SOURCE_KEY: self.root}))
        return clone

    def folders(self, table: str) -> list[str]:
        """Return the table's current data folders, or an empty list if it does not exist."""
        for root, manifest in self._layers():
            if table in manifest.tables:
                return manifest.tables[table]
            if files.exists(self.spark, _plain_table_path(root, table)):
                return [_plain_table_path(root, table)]
        return []

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return bool(self.folders(table))

    def read(self, table: str, folders: Sequence[str] = ()) -> DataFrame:
        """Read the table, or the given ``folders``, using its declared schema if it has one."""
        reader = (
            self.spark.read.schema(TABLE_SCHEMAS[table])
            if table in TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(
            *(folders or self.folders(table) or [_plain_table_path(self.root, table)])
        )

    def read_or_empty(
        self, table: str, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a declared table or ``folders``; with no folders, return an empty DataFrame."""
        folders = self.folders(table) if folders is None else folders
        return (
            self.read(table, folders)
            if folders
            else create_small_df(self.spark, [], TABLE_SCHEMAS[table])
        )

    def read_optional(self, table: str) -> DataFrame:
        """Read an optional dimension; warn and return an empty DataFrame if a full scan fails."""
        try:
            df = self.read(table)
            df.write.format("noop").mode("append").save()
        except SPARK_ERRORS as error:
            log.warning("Going on without %s, which cannot be read: %s", table, error)
            return create_small_df(self.spark, [], TABLE_SCHEMAS[table])
        return df

    def progress(self, key: str, inherit: bool = False) -> Any:
        """Return the progress for ``key``. With ``inherit``, a clone falls back to its source."""
        for _, manifest in self._layers():
            if key in manifest.progress or not inherit:
                return manifest.progress.get(key)
        return None

    def new_path(self, name: str) -> str:
        """Return a unique path under ``<root>/<name>``."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def stage(self, table: str, df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder that readers do not see until it is committed."""
        folder = self.new_path(table)
        df.write.parquet(folder)
        return [folder]

    def stage_all(self, tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
        """Stage multiple tables in parallel."""
        return run_in_parallel(
            self.spark, lambda table: self.stage(table, tables[table]), tables
        )

    def commit(self, change: Change) -> None:
        """Commit a change atomically, then refresh the affected views."""
        with _commit_lock:
            manifest = self._manifest()
            manifest.version += 1
            for table, folders in change.replace.items():
                manifest.tables[table] = list(folders)
            for table, folders in change.append.items():
                manifest.tables[table] = [*self.folders(table), *folders]
            progress = {**manifest.progress, **change.progress}
            manifest.progress = {
                key: value for key, value in progress.items() if value is not None
            }
            path = _commit_path(self.root, manifest.version)
            files.create_text_atomic(
                self.spark, path, json.dumps(asdict(manifest), indent=1)
            )
            for table in (*change.replace, *change.append):
                permanent_views = manifest.progress.get(f"sql/{table}", [])
                views = {(self.spark, view): self for view in permanent_views}
                for (_, view), source in (
                    views | _followers.get((self.root, table), {})
                ).items():
                    if source.spark.sparkContext is self.spark.sparkContext:
                        source._point_view(view, table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df``, which may be derived from it; return the written rows."""
        folders = self.stage(table, df)
        self.commit(Change(replace={table: folders}))
        return self.read(table, folders)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating it if needed; return the written rows."""
        folders = self.stage(table, df)
        self.commit(Change(append={table: folders}))
        return self.read(table, folders)

    def compact(
        self,
        table: str,
        max_folders: int = MAX_FOLDERS,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact a table's newest folders into one if it has more than ``max_folders``.

        Older folders are skipped while they are larger than all later ones combined. This limits
        write amplification: a row is rewritten roughly once per doubling of its folder's size.
        """
        folders = self.folders(table)
        if len(folders) <= max_folders:
            return
        sizes = [files.get_size_bytes(self.spark, folder) for folder in folders]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -2
        )
        compacted = self.stage(
            table, merge(self.read(table, folders[start:])).hint("rebalance")
        )
        self.commit(Change(replace={table: folders[:start] + compacted}))

    def sql_names(
        self, tables: Iterable[str], database: str | None = None
    ) -> dict[str, str]:
        """Register a SQL view for each table and return a mapping of table name to view name.

        Views are created in ``database``, or as temporary views if none is given. They reflect file
        changes in plain tables, and this application's commits to this warehouse or its clone
        source. Permanent views also reflect other applications' commits to this warehouse.
        """
        prefix = f"{database}." if database else ""
        suffix = hashlib.sha256(self.root.encode()).hexdigest()[:12]
        views = {table: f"{prefix}{table}_{suffix}" for table in tables}
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            progress = {
                f"sql/{table}": sorted({view, *(self.progress(f"sql/{table}") or [])})
                for table, view in views.items()
            }
            self.commit(Change(progress=progress))
        for root, _ in self._layers():
            for table, view in views.items():
                _followers.setdefault((root, table), {})[self.spark, view] = self
        run_in_parallel(
            self.spark, lambda table: self._point_view(views[table], table), views
        )
        return views

    def _point_view(self, view: str, table: str) -> None:
        """Create or replace a view using SQL text, so Spark resolves its files on every query."""
        df = self.read_or_empty(table)
        folders = self.folders(table) or self.stage(table, df)
        columns = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in df.dtypes
        )
        query = " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.`{path}`" for path in folders
        )
        view_type = "VIEW" if "." in view else "TEMPORARY VIEW"
        self.spark.sql(f"CREATE OR REPLACE {view_type} {view} AS {query}")

    def _manifest(self) -> _Manifest:
        return _read_manifest(self.spark, self.root)

    def _layers(self) -> Iterator[tuple[str, _Manifest]]:
        """Yield the root and latest manifest of this warehouse, then of each clone ancestor."""
        root = self.root
        while root:
            manifest = _read_manifest(self.spark, root)
            yield root, manifest
            root = manifest.progress.get(_COPY_SOURCE_KEY)


def _plain_table_path(root: str, table: str) -> str:
    return f"{root}/{table}.parquet"


def _commit_path(root: str, version: int) -> str:
    return f"{root}/_commits/{version:010d}.json"


def _latest_version(spark: SparkSession, root: str) -> int:
    """Return the latest commit version, or 0 if there are no commits.

    Versions are consecutive, so an exponential search avoids listing the commit directory.
    """

    def version_exists(version: int) -> bool:
        return version == 0 or files.exists(spark, _commit_path(root, version))

    last_seen = _seen_versions.get(root, 0)
    version, step = last_seen if version_exists(last_seen) else 0, 1
    while version_exists(version + step):
        version, step = version + step, 2 * step
    while step := step // 2:
        version += step * version_exists(version + step)
    _seen_versions[root] = version
    return version


def _read_manifest(spark: SparkSession, root: str) -> _Manifest:
    version = _latest_version(spark, root)
    if not version:
        return _Manifest()
    return _Manifest(**json.loads(files.read_text(spark, _commit_path(root, version))))
