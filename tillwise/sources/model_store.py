"""Table-backed store for forecast, clustering and rule models, shared by training and scoring."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, monotonically_increasing_id

from tillwise.operators.rfm import FEATURES
from tillwise.operators.seasonal import MODEL_STATE
from tillwise.operators.segments import Scaler, SegmentModel
from tillwise.operators.series import ForecastSubject
from tillwise.runtime import create_small_df, union_all
from tillwise.schemas import TABLE_SCHEMAS
from tillwise.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

VERSION_FORMAT = "%Y%m%d_%H%M%S"


class MissingModelError(LookupError):
    """Raised when the requested model is not in the store."""


@dataclass(frozen=True)
class SegmentMetadata:
    """Segment model training metadata. ``cluster_distribution`` counts customers per cluster."""

    best_k: int
    silhouette_score: float | None
    fecha_entrenamiento: datetime
    fecha_referencia: date | None
    n_customers: int
    cluster_distribution: Mapping[int, int]
    feature_names: list[str] = field(default_factory=lambda: list(FEATURES))


def save_forecast_models(
    warehouse: Warehouse, trained: Mapping[ForecastSubject, DataFrame]
) -> DataFrame:
    """Upsert forecast models by kind and key, and return the newly saved models."""
    table = "forecast_models"
    existing = warehouse.read_or_empty(table)
    state_columns = [*MODEL_STATE, "aic", "last_month", "n_months"]
    models = union_all(
        existing.limit(0).unionByName(
            fitted.select(lit(subject.kind).alias("kind"), subject.key, *state_columns),
            allowMissingColumns=True,
        )
        for subject, fitted in trained.items()
    )
    last_id = (
        existing.agg(F.max("model_id")).first()[0] if warehouse.has(table) else None
    )
    model_id = monotonically_increasing_id() + (last_id or 0) + 1
    staged_dirs = warehouse.stage(table, models.withColumn("model_id", model_id))
    saved = warehouse.read(table, staged_dirs)
    if last_id is not None:
        key = coalesce("stockcode", col("customer_id").cast("string"))
        upsert_keys = saved.select("kind", key.alias("key")).hint("merge")
        unchanged = existing.withColumn("key", key).join(
            upsert_keys, ["kind", "key"], "left_anti"
        )
        staged_dirs += warehouse.stage(table, unchanged.select(existing.columns))
    warehouse.commit(Change(replace={table: staged_dirs}))
    return saved


def load_forecast_models(warehouse: Warehouse, subject: ForecastSubject) -> DataFrame:
    """Load the product or customer models, or an empty DataFrame if none have been trained."""
    return warehouse.read_or_empty("forecast_models").where(col("kind") == subject.kind)


def save_scaler(warehouse: Warehouse, scaler: Scaler) -> None:
    """Save a standalone feature scaler, one row per feature."""
    table = "feature_scaling"
    rows = zip(FEATURES, scaler.means, scaler.scales)
    warehouse.replace(
        table, create_small_df(warehouse.spark, rows, TABLE_SCHEMAS[table])
    )


def load_scaler(warehouse: Warehouse) -> Scaler:
    """Load the scaler last saved by :func:`save_scaler`."""
    rows = {row.feature: row for row in warehouse.read("feature_scaling").collect()}
    return Scaler(
        [rows[name].mean for name in FEATURES], [rows[name].scale for name in FEATURES]
    )


def new_version() -> str:
    """Generate a model version from the current UTC time. Versions sort chronologically."""
    return datetime.now(UTC).strftime(VERSION_FORMAT)


def parse_version_timestamp(version: str) -> datetime:
    """Parse the training timestamp from a model version."""
    return datetime.strptime(version, VERSION_FORMAT)


def save_segment_model(
    warehouse: Warehouse,
    model: SegmentModel,
    version: str,
    metadata: SegmentMetadata | None = None,
) -> None:
    """Upsert a segment model by version, leaving other versions unchanged."""
    table = "segment_models"
    vectors = (model.scaler.means, model.scaler.scales, model.centroids)
    row = (version, *vectors, asdict(metadata) if metadata else None)
    other_versions = warehouse.read_or_empty(table).where(
        col("model_version") != version
    )
    warehouse.replace(
        table,
        other_versions.unionByName(
            create_small_df(warehouse.spark, [row], TABLE_SCHEMAS[table])
        ),
    )


def load_segment_model(
    warehouse: Warehouse, version: str | None = None
) -> SegmentModel:
    """Load a segment model, defaulting to the latest version. Its metadata is optional."""
    versions = warehouse.read_or_empty("segment_models")
    if version is not None:
        versions = versions.where(col("model_version") == version)
    row = versions.orderBy(desc("model_version")).first()
    if row is None:
        raise MissingModelError(
            f"No segment model {version or 'is stored'} in {warehouse.root}"
        )
    log.info("Loaded segment model %s; metadata: %s", row.model_version, row.metadata)
    return SegmentModel(Scaler(row.means, row.scales), row.centroids)


def get_or_mine_rules(
    stored_rules: DataFrame, mine_rules: Callable[[], DataFrame]
) -> DataFrame:
    """Return the stored rules, or mine them if there are none; ``source`` records their origin."""
    if stored_rules.isEmpty():
        return mine_rules().withColumn("source", lit("mined"))
    return stored_rules.withColumn("source", lit("stored"))
