"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from hitmill import workspace


def make_session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_cluster_requires_explicit_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_session_without_checkpoint_dir("yarn"))


def test_cleanup_is_noop_without_checkpoint_dir():
    spark = make_session_without_checkpoint_dir("yarn")
    workspace.cleanup_workspace(spark)
    spark.sql.assert_not_called()


def test_local_session_gets_default_checkpoint_dir():
    spark = make_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = workspace.get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_temporary_tables_removes_only_tables_created_in_context(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    retained_paths = get_input_paths(workspace.materialize(spark.range(3)))
    with workspace.temporary_tables(spark):
        temp_paths = get_input_paths(workspace.materialize(spark.range(3)))

    checkpoint_dir = urlparse(workspace.get_checkpoint_dir(spark)).path
    assert all(
        path.exists() and path.is_relative_to(checkpoint_dir) for path in retained_paths
    )
    assert temp_paths and not any(path.exists() for path in temp_paths)
