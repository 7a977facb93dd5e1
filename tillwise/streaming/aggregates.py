"""Running aggregates over a stream of sales.

A line can arrive months late and must still count, so there is no watermark and no state expires.
Every state row has a fixed size: exact distinct counts are computed by deduplicating and then
counting, rather than by storing an unbounded set per group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tillwise.functions.rounding import round_amount
from tillwise.operators.sales import total_amount


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Streaming deduplication has no map-side step, so duplicates are first dropped within each Arrow
    batch. Otherwise all duplicates of a hot key would be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def _running_totals(
    sales: DataFrame, key: str, distinct: Mapping[str, str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate sales by ``key``, computing ``agg_exprs`` and exact distinct counts.

    ``distinct`` maps each output column name to the column whose distinct values are counted.
    """
    values = sales.select(
        key, *(F.col(column).cast("string") for column in distinct.values())
    )
    deduplicated = deduplicate_stream(
        values.unpivot(key, None, "counted", "value")
    ).drop("value")
    events = sales.unionByName(deduplicated, allowMissingColumns=True)
    counts = (
        count_if(F.col("counted") == col).alias(name) for name, col in distinct.items()
    )
    return events.groupBy(key).agg(*agg_exprs, *counts)


def running_customer_metrics(sales: DataFrame) -> DataFrame:
    """Compute each customer's running last purchase, distinct invoice count and exact spend."""
    agg_exprs = (F.max("fecha").alias("ultima_compra"), total_amount().alias("monto"))
    return _running_totals(sales, "customer_id", {"frecuencia": "invoice"}, *agg_exprs)


def running_daily_kpis(sales: DataFrame) -> DataFrame:
    """Compute running daily line counts, distinct customers and products, and rounded sales."""
    distinct = {"total_clientes": "customer_id", "total_productos": "stockcode"}
    line_count = count("monto_venta").alias("total_lineas")
    total_sales = round_amount(total_amount()).alias("ventas_totales")
    daily_kpis = _running_totals(sales, "fecha", distinct, line_count, total_sales)
    return daily_kpis.select("fecha", "total_lineas", *distinct, "ventas_totales")
