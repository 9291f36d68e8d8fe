"""Run folders live under the session's shared checkpoint folder and never repeat."""

from __future__ import annotations

from wattline.sources import workspace


def test_run_dirs_under_checkpoint_root(spark):
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert workspace.checkpoint_root(spark) == root
    a, b = workspace.new_run_dir(spark, "job"), workspace.new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert workspace.stable_dir(spark, "run_store") == workspace.stable_dir(spark, "run_store")
