"""Skew-tolerant DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillwise.runtime import freeing_shuffles, materialize_as_parquet

# Join key for attaching per-text results back to their documents; see with_text_keys.
TEXT_KEY = ("doc", "variant")

# One salt per bit of a long, so the salts used by a key fit in a single bitmask.
_NUM_SALTS = 64

_MAX_DOC_ID = 2**63 - 1


def store(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared directory and clean up its shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize_as_parquet(rows)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def with_text_keys(documents: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct and add the non-null join key ``(doc, variant)``.

    ``variant`` distinguishes different texts with the same id. ``doc`` preserves id order;
    documents with a null id sort last, by text hash.
    """
    surrogate_id = _MAX_DOC_ID - shiftrightunsigned(xxhash64("text"), 8)
    return documents.select(
        struct("*").alias("row"),
        coalesce(doc_id(), surrogate_id).alias("doc"),
        F.hash("text").alias("variant"),
    )


def shuffle_hash_join(
    rows: DataFrame, build_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join wide ``rows`` to a narrow ``build_df`` without sorting or broadcasting either side."""
    return rows.join(build_df.hint("shuffle_hash"), list(on), how)


def salt_column(*columns: str) -> Column:
    """Return a ``salt`` column, hashed from ``columns``, to spread a hot key across partitions."""
    return pmod(xxhash64(*columns), _NUM_SALTS).cast("int").alias("salt")


def collect_salts() -> Column:
    """Return the ``salts`` aggregate, a bitmask of the ``salt`` values present in a group."""
    return expr("bit_or(shiftleft(1L, salt)) AS salts")


def join_salted(
    rows: DataFrame, aggregates_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join rows with a :func:`salt_column` to group aggregates that include :func:`collect_salts`.

    Each aggregate row is replicated only for the salts its group uses, so small groups add no
    overhead and no list of hot keys is needed. Adaptive query execution handles any remaining skew.
    """
    used_salts = F.filter(
        lit(list(range(_NUM_SALTS))), lambda salt: bit_get("salts", salt) == 1
    )
    replicated_df = aggregates_df.withColumn("salt", explode(used_salts)).drop("salts")
    return shuffle_hash_join(rows, replicated_df, [*on, "salt"], "inner").drop("salt")


def with_running_total(
    rows: DataFrame,
    value_col: str,
    output_col: str,
    keys: Sequence[str],
    order_col: str,
    section: Column,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over preceding rows with the same non-null keys.

    ``section`` buckets ``order_col`` into ordered ranges. Each section is summed independently and
    then offset by the total of the preceding sections, so no task sorts all the rows of a key.
    """

    def exclusive_prefix_sum(partition_by: Sequence[str], order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        inclusive_sum = F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return inclusive_sum - col(value_col)

    section_keys = [*keys, "section"]
    sectioned_df = rows.withColumn("section", section)
    totals_df = sectioned_df.groupBy(*section_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets_df = totals_df.select(
        *section_keys, exclusive_prefix_sum(keys, "section").alias(output_col)
    )
    joined_df = shuffle_hash_join(sectioned_df, offsets_df, section_keys, "inner")
    return joined_df.withColumn(
        output_col, col(output_col) + exclusive_prefix_sum(section_keys, order_col)
    ).drop("section")
