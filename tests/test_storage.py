"""Tests that intermediate results are written to storage shared by all executors."""

from types import SimpleNamespace

import pytest

from quartermill import storage


def session(master, configured_dir):
    """Return a stub session with no checkpoint directory yet, and a list of the directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    conf = {storage.CHECKPOINT_SETTING: configured_dir}
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def make_stub_dataframe(spark):
    return SimpleNamespace(sparkSession=spark, checkpoint=lambda: "pinned")


def test_cluster_checkpoint_uses_configured_shared_dir():
    spark, checkpoint_dirs = session("yarn", "hdfs:///shared")
    assert storage.checkpoint_df(make_stub_dataframe(spark)) == "pinned"
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_checkpoint_does_not_fall_back_to_local_dir():
    spark, checkpoint_dirs = session("yarn", None)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.checkpoint_df(make_stub_dataframe(spark))
    assert checkpoint_dirs == []


def test_staged_rows_are_read_from_shared_dir(spark):
    staged_df = storage.stage(spark.range(3), "numbers")
    shared_dir = (
        spark.conf.get(storage.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert staged_df.count() == 3
    assert all(
        shared_dir.removeprefix("file:") in file for file in staged_df.inputFiles()
    )
