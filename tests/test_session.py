"""Tests for the work folders that hold intermediate results, using stub sessions with fake URLs."""

from types import SimpleNamespace

import pytest

from kilnbook.session import SHARED_FOLDER_SETTING, new_work_folder


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(
        master="spark://cluster.invalid:7077", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_work_folders_are_unique_and_under_configured_shared_folder():
    spark = make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first = new_work_folder(spark)
    second = new_work_folder(spark)
    assert first.startswith("hdfs:///shared/kilnbook-")
    assert first != second


def test_cluster_session_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_work_folder(make_fake_cluster_session({}))
