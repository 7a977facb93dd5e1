"""Load invoice lines into the star schema, as a full refresh or incrementally per delivery."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from tillwise.functions.fields import ISO
from tillwise.operators.cleaning import (
    accepted_lines,
    has_parseable_date,
    validate_lines,
    rejected_lines,
)
from tillwise.operators.quality import audit_integrity
from tillwise.operators.ranking import assign_row_numbers_from_positions, with_positions
from tillwise.operators.star import (
    dimensions,
    denormalize_star,
    build_sales_fact,
    find_new_dimension_rows,
)
from tillwise.runtime import materialize_as_parquet
from tillwise.schemas import DIMENSION_KEYS, STAR_TABLES, TABLE_SCHEMAS
from tillwise.sources.csv_files import parse_export_lines, with_date_formats
from tillwise.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

# Progress key that stores the high-water mark of the fact ids.
LAST_FACT_ID = "star/last_fact_id"


class IntegrityError(RuntimeError):
    """Raised when a newly built star schema violates its key constraints and is not published."""


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the four star schema tables, keyed by name."""
    return {table: warehouse.read_or_empty(table) for table in STAR_TABLES}


def read_with_date_formats(warehouse: Warehouse) -> DataFrame:
    """Read the denormalized facts, each with the ``date_format`` of its export file."""
    reader = warehouse.spark.read.schema(
        f"{TABLE_SCHEMAS['fact_ventas']}, date_format string"
    )
    facts = reader.parquet(*warehouse.folders("fact_ventas"))
    denormalized = denormalize_star({**read_star(warehouse), "fact_ventas": facts})
    return denormalized.select(*denormalized.drop("date_format").columns, "date_format")


def validate_integrity(star: Mapping[str, DataFrame]) -> None:
    """Raise :class:`IntegrityError` on duplicate keys or referential integrity violations."""
    failures = audit_integrity(star).where(col("violations") > 0).collect()
    if failures:
        raise IntegrityError(str([failure.asDict() for failure in failures]))


def publish_star(
    warehouse: Warehouse, staged: Mapping[str, list[str]], last_id: int | None = None
) -> None:
    """Atomically replace the star schema with the staged tables and reset ``loaded_lines``."""
    warehouse.commit(
        Change({**staged, "loaded_lines": []}, progress={LAST_FACT_ID: last_id})
    )


def replace_star(
    warehouse: Warehouse, export_lines: DataFrame, date_format: str | None = ISO
) -> None:
    """Rebuild the star schema from the lines of a CSV export, quarantining invalid lines.

    If ``date_format`` is ``None``, it is detected per file; the fact files record the format used.
    All tables are staged and validated first, then replace the old ones atomically. If no date can
    be parsed, an error is logged and any existing star schema is left unchanged.
    """
    if date_format is None:
        lines = with_date_formats(export_lines)
    else:
        lines = export_lines.withColumn("date_format", lit(date_format))
    validated = validate_lines(
        parse_export_lines(lines), date_format or col("date_format")
    )
    rejected_text = when(~col("clean"), col("line_text"))
    validated = _materialize_sorted(validated.withColumn("line_text", rejected_text))
    facts, last_id = _build_facts_with_ids(validated, 0, "date_format")
    if not (last_id or has_parseable_date(validated)):
        log.error(
            "No date of the export can be read as %s", date_format or "any known format"
        )
        if warehouse.has("fact_ventas"):
            return
    staged = warehouse.stage_all(
        {
            "fact_ventas": facts,
            **dimensions(accepted_lines(validated)),
            "rejected_lines": rejected_lines(validated),
        }
    )
    validate_integrity(
        {table: warehouse.read(table, staged[table]) for table in STAR_TABLES}
    )
    publish_star(warehouse, staged, last_id)
    log.info("Replaced the star in %s with %d facts", warehouse.root, last_id)


def commit_and_compact(warehouse: Warehouse, change: Change) -> None:
    """Commit a change, then compact any appended table that spans too many directories."""
    warehouse.commit(change)
    for table in change.append:
        warehouse.compact(table)


def insert_dimensions_and_stage_facts(
    warehouse: Warehouse, validated: DataFrame, facts: DataFrame
) -> dict[str, list[str]]:
    """Commit a delivery's new dimension rows; return its staged facts and rejected lines.

    Existing dimension rows are never updated, and retrying after a crash inserts no duplicates.
    """
    inserts = {
        table: find_new_dimension_rows(
            df, warehouse.read_or_empty(table), DIMENSION_KEYS[table]
        )
        for table, df in dimensions(accepted_lines(validated)).items()
    }
    staged = warehouse.stage_all(
        {**inserts, "fact_ventas": facts, "rejected_lines": rejected_lines(validated)}
    )
    commit_and_compact(
        warehouse, Change(append={table: staged.pop(table) for table in inserts})
    )
    return staged


def prepare_delivery(
    warehouse: Warehouse, raw: DataFrame, feed: str, date_format: str = ISO
) -> Change | None:
    """Run :func:`append_delivery` up to its final commit. Return ``None`` if no lines are new."""
    in_range = col("src_order").between(
        *raw.agg(F.min("src_order"), F.max("src_order")).first()
    )
    loaded = warehouse.read_or_empty("loaded_lines").where(
        (col("feed") == feed) & in_range
    )
    new_lines = raw.join(loaded, "src_order", "left_anti")
    validated = _materialize_sorted(
        validate_lines(new_lines.repartitionByRange("src_order"), date_format)
    )
    if validated.isEmpty():
        return None
    facts, last_id = _build_facts_with_ids(validated, _get_last_fact_id(warehouse))
    staged = insert_dimensions_and_stage_facts(warehouse, validated, facts)
    key_dirs = warehouse.stage(
        "loaded_lines", validated.select(lit(feed).alias("feed"), "src_order")
    )
    return Change(
        append={**staged, "loaded_lines": key_dirs}, progress={LAST_FACT_ID: last_id}
    )


def append_delivery(
    warehouse: Warehouse, raw: DataFrame, feed: str, date_format: str = ISO
) -> None:
    """Merge raw lines into the star schema exactly once, keeping fact ids contiguous.

    ``src_order`` identifies a line within its ``feed``. Loaded lines are recorded in the same
    commit as the facts, so deliveries may overlap, be replayed or arrive out of order.
    """
    change = prepare_delivery(warehouse, raw, feed, date_format)
    if change is None:
        log.info("The delivery holds no new lines of feed %s", feed)
    else:
        commit_and_compact(warehouse, change)


def _materialize_sorted(validated: DataFrame) -> DataFrame:
    """Materialize lines as Parquet, so each downstream table reads only the columns it needs.

    The input must be range-partitioned by ascending ``src_order``; each partition is sorted here.
    """
    sorted_lines = validated.sortWithinPartitions(desc("clean"), "src_order")
    return materialize_as_parquet(with_positions(sorted_lines))


def _build_facts_with_ids(
    validated: DataFrame, id_offset: int, *extra_columns: str
) -> tuple[DataFrame, int]:
    numbered, last_id = assign_row_numbers_from_positions(
        validated.where("clean"), "id", id_offset
    )
    return (
        build_sales_fact(
            accepted_lines(numbered, "id", *extra_columns), "id", *extra_columns
        ),
        last_id,
    )


def _get_last_fact_id(warehouse: Warehouse) -> int:
    last_id = warehouse.progress(LAST_FACT_ID)
    if last_id is not None:
        return last_id
    return warehouse.read_or_empty("fact_ventas").agg(F.max("id")).first()[0] or 0
