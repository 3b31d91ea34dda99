"""Outputs go under the session's checkpoint folder, one fresh folder per run."""

from __future__ import annotations

from farelens.sources.workspace import new_run_dir, runs_on_one_machine, workspace_root


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = workspace_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/farelens/job/")


def test_only_one_machine_may_use_a_private_folder():
    assert runs_on_one_machine("local") and runs_on_one_machine("local[8]")
    assert not any(map(runs_on_one_machine, ["local-cluster[3,2,1024]", "yarn", "spark://host:7077", "k8s://https://host"]))
