"""Tests for session configuration and scratch paths."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from gaugeline.session import CHECKPOINT_DIR_KEY, new_scratch_path, temporary_settings


def make_stub_session(master, conf):
    """Build a SparkSession stub with only the attributes needed to resolve a scratch path."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert new_scratch_path(cluster_session).startswith("hdfs:///shared/gaugeline-")
    assert new_scratch_path(cluster_session) != new_scratch_path(cluster_session)


def test_checkpoint_dir_is_optional_only_in_local_mode():
    local_session = make_stub_session("local[2]", {})
    assert new_scratch_path(local_session).startswith(
        local_session.sparkContext.getCheckpointDir()
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(make_stub_session("yarn", {}))


def test_temporary_settings_restores_conf_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.other": "x"}
    ):
        raise KeyError
    assert spark.conf.getAll == original_conf
