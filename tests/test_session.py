"""The shared work folder and fresh output paths."""

from __future__ import annotations

from tiegraph.session import fresh_path, work_dir


def test_work_dir_is_the_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder
    assert spark.sparkContext.getCheckpointDir() is not None
    assert work_dir(spark) == folder


def test_fresh_paths_do_not_repeat(spark):
    first, second = fresh_path(spark, "edges"), fresh_path(spark, "edges")
    assert first != second
    assert first.startswith(work_dir(spark)) and "/edges-" in first
