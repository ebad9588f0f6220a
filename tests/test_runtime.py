"""Tests for shared scratch storage, size limits and session configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from riskloom import runtime
from riskloom.session import apply_default_settings, tuned
from tests.support import rows


def mock_session_without_storage_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.new_scratch_path(spark, "a").startswith(checkpoint_dir)
    assert runtime.new_scratch_path(spark, "a") != runtime.new_scratch_path(spark, "a")


def test_shared_dir_is_required_except_in_local_mode():
    assert Path(
        runtime.get_shared_dir(mock_session_without_storage_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_session_without_storage_dir("yarn"))


def test_rolling_checkpoint_retains_only_latest_step(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    source_df = runtime.materialize(spark.range(3))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpoint = runtime.RollingCheckpoint()
    steps = [source_df]
    for _ in range(3):
        steps.append(checkpoint.advance(steps[-1].selectExpr("id + 1 AS id")))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert sorted(row.id for row in steps[-1].collect()) == [3, 4, 5]
    assert source_df.count() == 3


def test_large_tables_are_neither_collected_nor_broadcast(spark):
    assert len(runtime.collect_bounded(spark.range(3), "rules", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rules"):
        runtime.collect_bounded(spark.range(4), "rules", limit=3)
    df = spark.range(1)
    assert runtime.broadcast_if_small(df, runtime.SMALL_TABLE_ROWS + 1) is df


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert runtime.run_concurrently(
        spark, spark.range(5).count, spark.range(2).count
    ) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_default_settings_do_not_override_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    assert (
        apply_default_settings(session).conf.get("spark.sql.codegen.hugeMethodLimit")
        == "9000"
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_scoped_tuning_restores_session_config(spark):
    with tuned(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.sql.pivotMaxValues": "7"}
    ):
        assert (
            runtime.get_shuffle_partitions(spark),
            spark.conf.get("spark.sql.pivotMaxValues"),
        ) == (4, "7")
    assert (
        runtime.get_shuffle_partitions(spark),
        spark.conf.get("spark.sql.pivotMaxValues", None),
    ) == (4, None)


def test_workspace_deletes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_workspace_df = runtime.Workspace(spark, "trial").stage(spark.range(2))
    with runtime.Workspace(spark, "trial") as workspace:
        assert (
            workspace.stage(spark.range(3)).count() == 3
            and len(list(checkpoint_dir.glob("trial-*"))) == 2
        )
    assert (
        other_workspace_df.count() == 2
        and len(list(checkpoint_dir.glob("trial-*"))) == 1
    )


def test_skewed_join_broadcasts_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 5)
    skewed_df = spark.range(90).selectExpr("id", "IF(id < 30, -1, id) AS key")
    counts_df = skewed_df.filter("id < 80").groupBy("key").count()
    joined_df = runtime.join_skewed(skewed_df, counts_df, ["key"], "count")
    assert rows(joined_df, "id") == rows(skewed_df.join(counts_df, "key"), "id")
    assert "LeftAnti" in joined_df._jdf.queryExecution().executedPlan().toString()
