"""Tests for the warehouse, scratch directories, CSV exports and the CLI."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows, make_table_df, write_tables
from tillwise import cli
from tillwise.runtime import get_scratch_dir, create_small_df
from tillwise.sources import files
from tillwise.sources.csv_files import export_csv
from tillwise.sources.warehouse import Change, Warehouse


def test_writing_to_warehouse_copy_leaves_original_unchanged(spark, tmp_path):
    customers_df = make_table_df(spark, "dim_cliente", [(1, "UK")])
    original = Warehouse(spark, write_tables(tmp_path / "in", dim_cliente=customers_df))
    copy = original.copy_to(str(tmp_path / "out"))
    copy.append("dim_cliente", make_table_df(spark, "dim_cliente", [(2, "Spain")]))
    reopened_copy = original.copy_to(copy.root)
    assert collect_sorted_rows(reopened_copy.read("dim_cliente")) == [
        (1, "UK"),
        (2, "Spain"),
    ]
    assert not reopened_copy.has("dim_producto")
    assert [path.name for path in (tmp_path / "in").iterdir()] == [
        "dim_cliente.parquet"
    ]
    assert collect_sorted_rows(original.read("dim_cliente")) == [(1, "UK")]


def test_tables_and_progress_are_committed_atomically(spark, warehouse):
    staged = warehouse.stage_all({"a": spark.range(1), "b": spark.range(2)})
    assert not warehouse.has("a") and warehouse.progress("step") is None
    warehouse.commit(Change(replace=staged, progress={"step": 0}))
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.read("a").count(), reopened.read("b").count()) == (1, 2)
    assert reopened.progress("step") == 0


def test_compaction_runs_only_above_max_folders_and_preserves_rows(spark, warehouse):
    for n_rows, expected_folders in ((1, 1), (2, 2), (3, 1)):
        warehouse.append("numbers", spark.range(n_rows))
        warehouse.compact("numbers", max_folders=2)
        assert len(warehouse.folders("numbers")) == expected_folders
    assert collect_sorted_rows(warehouse.read("numbers")) == [
        (0,),
        (0,),
        (0,),
        (1,),
        (1,),
        (2,),
    ]


def test_commit_cost_and_write_amplification_stay_bounded_over_100_batches(
    spark, warehouse, monkeypatch
):
    rewritten_counts = []
    exists_calls = []
    original_exists = files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: exists_calls.append(batch_id) or original_exists(*args),
    )

    def record_row_count(df):
        rewritten_counts.append(df.count())
        return df

    for batch_id in range(100):
        batch_dir = Path(urlparse(warehouse.new_path("numbers")).path)
        batch_dir.mkdir(parents=True)
        values = np.random.default_rng(batch_id).random(1000)
        pq.write_table(pa.table({"value": values}), batch_dir / "part.parquet")
        warehouse.commit(Change(append={"numbers": [str(batch_dir)]}))
        warehouse.compact("numbers", 8, record_row_count)
        assert len(warehouse.folders("numbers")) <= 8
    assert (
        warehouse.read("numbers").count() == 100_000 and sum(rewritten_counts) < 350_000
    )
    assert max(map(exists_calls.count, range(80, 99))) <= max(
        map(exists_calls.count, range(1, 20))
    )


def test_commits_from_another_application_are_visible(warehouse, monkeypatch):
    for step in range(1, 12):
        warehouse.commit(Change(progress={"step": step}))
        monkeypatch.setattr("tillwise.sources.warehouse._seen_versions", {})
        assert warehouse.progress("step") == step


def test_create_text_atomic_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.txt")
    files.create_text_atomic(spark, path, "año")
    with pytest.raises(FileExistsError):
        files.create_text_atomic(spark, path, "other")
    assert files.read_text(spark, path) == "año"


def test_scratch_dir_requires_checkpoint_dir_on_a_cluster():
    checkpoint_dirs = []
    mock_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert (
        [get_scratch_dir(configured_session)] == checkpoint_dirs == ["hdfs:///scratch"]
    )


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    rows = [(1, ' a,"b" ', 0.1 + 0.2), (2, "\\", 1e-300), (3, None, None)]
    df = create_small_df(spark, rows, "n int, text string, x double")
    assert collect_sorted_rows(
        export_csv(df, str(tmp_path / "out"))
    ) == collect_sorted_rows(df)


def test_cli_option_types_match_job_parameters():
    argv = (
        "batch_run_all_stages in --stages rules segments --run-date 2012-01-31".split()
    )
    options = cli.build_parser().parse_args(argv)
    assert (options.stages, options.run_date) == (
        ["rules", "segments"],
        date(2012, 1, 31),
    )
    assert all(name in cli.build_parser().format_help() for name in cli.JOBS)


def test_cli_run_date_defaults_to_today():
    options = cli.build_parser().parse_args(
        "batch_run_all_stages in --use-rule-model".split()
    )
    assert (options.run_date, options.use_rule_model) == (date.today(), True)


def test_cli_runs_jobs_and_returns_nonzero_on_failure(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    assert (
        cli.main(
            ["top_products", tiny_dir, "--n", "3", "--output", str(tmp_path / "top")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    assert (
        cli.main(["batch_run_selected_stages", tiny_dir, "--stages", "segments"]) == 1
    )
