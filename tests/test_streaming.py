"""Tests for streaming jobs: late data, crash recovery around commits, upserts and compaction."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_facts_df,
    make_raw_line,
    collect_sorted_rows,
    make_table_df,
    write_tables,
)
from tillwise.operators.segments import Scaler, SegmentModel
from tillwise.plans import streams
from tillwise.runtime import create_small_df
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import jobs
from tillwise.streaming.feed import Feed
from tillwise.streaming.results import UpsertTable

JANUARY, JUNE = date(2011, 1, 5), date(2011, 6, 1)

INPUT_BATCHES = [
    [
        make_raw_line(1),
        make_raw_line(2, invoice="1002", invoicedate="2011-06-01 00:00:00"),
    ],
    [
        make_raw_line(3, stockcode="B2", customer_id="1", country="Spain"),
        make_raw_line(4, quantity=""),
    ],
    [make_raw_line(5, quantity="4", customer_id="2")],
]


class CrashingWarehouse(Warehouse):
    """Warehouse that raises just before or just after the commit that marks a batch complete."""

    def __init__(self, spark, root, after_commit):
        super().__init__(spark, root)
        self.after_commit = after_commit

    def commit(self, change):
        if self.after_commit or not change.progress:
            super().commit(change)
        if change.progress:
            raise ConnectionError("simulated crash")


def run_with_crash(spark, tmp_path, start_job, after_commit):
    """Run the job on all input batches with a crash in the second, and return the warehouse."""
    source = Feed("raw_lines", str(tmp_path / "inbox"), str(tmp_path / "progress"))
    target = Warehouse(spark, str(tmp_path / "target"))
    for batch_index, lines in enumerate(INPUT_BATCHES):
        make_table_df(spark, "raw_lines", lines).write.mode("append").parquet(
            source.inbox
        )
        if batch_index == 1:
            crashing_warehouse = CrashingWarehouse(spark, target.root, after_commit)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                start_job(source, crashing_warehouse).awaitTermination()
        else:
            start_job(source, target).awaitTermination()
    return target


@pytest.mark.parametrize("after_commit", [False, True])
def test_star_load_recovers_from_crash(spark, tmp_path, after_commit):
    target = run_with_crash(spark, tmp_path, jobs.start_star_load, after_commit)
    assert collect_sorted_rows(target.read("fact_ventas").select("id")) == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    assert collect_sorted_rows(target.read("dim_cliente")) == [(1, "UK"), (2, "UK")]
    assert collect_sorted_rows(target.read("rejected_lines").select("src_order")) == [
        (4,)
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_late_data_updates_daily_kpis_exactly_once_after_crash(
    spark, tmp_path, after_commit
):
    target = run_with_crash(spark, tmp_path, jobs.start_daily_kpis, after_commit)
    assert collect_sorted_rows(jobs.DAILY_KPIS.read(target)) == [
        (JANUARY, 3, 2, 2, 20),
        (JUNE, 1, 1, 1, 5),
    ]


def test_late_lines_are_merged_into_existing_basket(spark, tmp_path):
    target = run_with_crash(spark, tmp_path, jobs.start_baskets, after_commit=True)
    assert collect_sorted_rows(jobs.BASKETS.read(target)) == [
        ("1001", JANUARY, 3, "A1,B2")
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_invoice_split_across_batches_is_counted_once(spark, tmp_path, after_commit):
    model = SegmentModel(Scaler([0, 0, 0], [1, 1, 1]), [[10, 2, 15], [150, 1, 10]])
    start_job = partial(
        jobs.start_customer_segments, model=model, as_of=date(2011, 6, 11)
    )
    target = run_with_crash(spark, tmp_path, start_job, after_commit)
    segments = collect_sorted_rows(jobs.CUSTOMER_SEGMENTS.read(target))
    assert segments == [(1, JUNE, 10, 2, 15, 0), (2, JANUARY, 157, 1, 10, 1)]


@pytest.mark.parametrize("after_commit", [False, True])
def test_forecast_tracking_combines_stored_and_streamed_actuals(
    spark, tmp_path, after_commit
):
    forecast_rows = [
        ("A1", JANUARY, 10),
        ("A1", JANUARY, 10),
        ("A1", JUNE, 1),
        ("C3", JUNE, 4),
    ]
    start_job = partial(
        jobs.start_forecast_tracking,
        forecasts=make_table_df(spark, "predicciones_mensuales", forecast_rows),
        stored_facts=make_facts_df(
            spark, [("C9", date(2011, 1, 31), None, "A1", -1, 0)]
        ),
    )
    target = run_with_crash(spark, tmp_path, start_job, after_commit)
    assert collect_sorted_rows(jobs.FORECAST_TRACKING.read(target)) == [
        ("A1", JANUARY, 10, 5, 5, 100),
        ("A1", JUNE, 1, 2, 1, 50),
        ("C3", JUNE, 4, 0, 4, None),
    ]


def test_result_is_independent_of_batching_and_reruns(
    spark, tiny_dir, tmp_path, warehouse
):
    job = streams.stream_monthly_product_sales
    single_batch_rows = collect_sorted_rows(job(spark, tiny_dir, deliveries=1))
    lines_df = Warehouse(spark, tiny_dir).read("raw_lines")
    subset_dir = write_tables(
        tmp_path, raw_lines=lines_df.where("src_order % 1000 >= 500")
    )
    job(spark, subset_dir, target=warehouse.root, deliveries=1)
    for n_deliveries in (3, 2):
        resumed_df = job(
            spark, tiny_dir, target=warehouse.root, deliveries=n_deliveries
        )
        assert collect_sorted_rows(resumed_df) == single_batch_rows


def test_upsert_compaction_keeps_latest_row_per_key(spark, warehouse):
    table = UpsertTable("stock", ["code"], max_folders=2)
    for batch_id, rows in enumerate(
        [[("A", 1), ("B", 1)], [("A", 2)], [("C", 3)], [("B", 4)]]
    ):
        table.upsert(
            warehouse, create_small_df(spark, rows, "code string, units int"), batch_id
        )
    assert collect_sorted_rows(table.read(warehouse)) == [("A", 2), ("B", 4), ("C", 3)]
    assert len(warehouse.folders("stock")) <= table.max_folders
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.upsert(warehouse, table.read(warehouse), batch_id=0)


def test_two_sources_load_into_same_star_schema(spark, tmp_path, warehouse):
    for name, lines in zip(["shop", "outlet"], INPUT_BATCHES):
        source = Feed(
            "raw_lines", str(tmp_path / name), str(tmp_path / f"{name}-progress")
        )
        make_table_df(spark, "raw_lines", lines).write.parquet(source.inbox)
        jobs.start_star_load(source, warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.read("fact_ventas").select("id")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_running_query_processes_new_files_without_changing_session_conf(
    spark, tmp_path, warehouse
):
    source = Feed(
        "raw_lines", str(tmp_path / "inbox"), str(tmp_path / "progress"), "0.1 seconds"
    )
    (tmp_path / "inbox").mkdir()
    original_conf = spark.conf.getAll
    query = jobs.start_monthly_demand(source, warehouse)
    try:
        for lines in INPUT_BATCHES:
            make_table_df(spark, "raw_lines", lines).write.mode("append").parquet(
                source.inbox
            )
            query.processAllAvailable()
    finally:
        query.stop()
    jobs.start_monthly_demand(
        replace(source, interval=None), warehouse
    ).awaitTermination()
    demand_df = jobs.MONTHLY_DEMAND.read(warehouse).select(
        "stockcode", "cantidad_vendida_mes"
    )
    assert collect_sorted_rows(demand_df) == [("A1", 2), ("A1", 6), ("B2", 2)]
    assert spark.conf.getAll == original_conf
