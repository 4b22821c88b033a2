"""Tests for Spark session settings and scratch paths."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from genemelt.session import (
    DEFAULT_SETTINGS,
    ObjectStore,
    session_settings,
    temporary_settings,
)
from genemelt.sources.scratch import new_scratch_path


def test_storage_settings_are_read_from_environment():
    # The endpoint and credentials are dummy values.
    environment = {
        "AWS_ENDPOINT_URL": "http://store.invalid:9000",
        "AWS_ACCESS_KEY_ID": "made-up-id",
        "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    }
    store = ObjectStore.from_environment(environment)
    assert session_settings(store) == DEFAULT_SETTINGS | {
        "spark.hadoop.fs.s3a.endpoint": "http://store.invalid:9000",
        "spark.hadoop.fs.s3a.access.key": "made-up-id",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
    assert "made-up-secret" not in repr(store)
    assert session_settings(ObjectStore.from_environment({})) == DEFAULT_SETTINGS


def test_temporary_settings_are_reverted_on_error(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
    original_values = [spark.conf.get(key, None) for key in keys]
    with pytest.raises(KeyError), temporary_settings(spark, dict.fromkeys(keys, "99")):
        raise KeyError
    assert [spark.conf.get(key, None) for key in keys] == original_values


def mock_cluster_session(settings):
    """Return a mock cluster session whose SparkContext has no checkpoint directory set."""
    context = Mock(master="spark://cluster.invalid:7077", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session, "job")
    second = new_scratch_path(session, "job")
    assert first.startswith("hdfs:///shared/job-") and first != second
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_session_never_falls_back_to_local_dir():
    for session in (mock_cluster_session({}), SimpleNamespace(conf={})):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(session, "job")
