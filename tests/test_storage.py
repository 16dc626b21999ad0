"""Tests that scratch space uses shared storage and cleanup deletes only data created by the run."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbflow import storage
from kerbflow.operators.components import connected_components
from kerbflow.session import run_concurrently
from tests.support import collect_sorted, list_scratch_folders


def make_stub_session(spark, checkpoint_dir, context=None):
    conf = SimpleNamespace(get=lambda name, default: checkpoint_dir)
    return SimpleNamespace(conf=conf, sparkContext=context or spark.sparkContext)


def test_scratch_folder_is_under_configured_checkpoint_dir(spark, tmp_path):
    folder = storage.scratch_folder(make_stub_session(spark, str(tmp_path)), "trial")
    assert Path(folder).is_relative_to(tmp_path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(make_stub_session(spark, None, cluster_context), "trial")


def test_materialized_table_exposes_metrics_and_can_be_released(spark):
    table = storage.materialize_with_metrics(spark.range(10), total=F.sum("id"))
    assert (table.count, table.figures, table.rows.count()) == (10, {"total": 45}, 10)
    table.release()
    assert not storage.exists(spark, table.folder)


def test_release_scratch_ignores_non_scratch_folders(spark, tmp_path):
    storage.release_scratch(spark, str(tmp_path))
    assert tmp_path.exists()


def test_scratch_scope_releases_its_own_tables_across_threads(spark):
    unscoped_table = storage.materialize_with_metrics(spark.range(1))
    with storage.scratch_scope(spark):
        (scoped_table,) = run_concurrently(
            spark, lambda: storage.materialize_with_metrics(spark.range(1))
        )
    assert storage.exists(spark, unscoped_table.folder) and not storage.exists(
        spark, scoped_table.folder
    )


def test_iterative_operator_cleans_up_intermediate_tables(spark):
    folders_before = list_scratch_folders(spark)
    labels = connected_components(spark.range(30).selectExpr("id AS a", "id + 1 AS b"))
    assert len(list_scratch_folders(spark) - folders_before) == 1
    assert labels.count() == 31 and len(set(collect_sorted(labels, "label"))) == 1


def test_failure_cleans_up_intermediate_tables_and_preserves_input(spark):
    input_df = storage.materialize(spark.range(3))
    folders_before = list_scratch_folders(spark)

    def materialize_then_fail():
        storage.materialize(input_df)
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        storage.materialize_and_clean_up(spark, materialize_then_fail)
    assert list_scratch_folders(spark) == folders_before and input_df.count() == 3
