"""Tests for checkpoint directory selection and concurrent job execution."""

from unittest import mock

import pytest

from smeltery.session import run_concurrently, materialize, get_shared_folder


def mock_cluster_session(conf: dict[str, str]) -> mock.Mock:
    """Return a mock YARN session with no checkpoint directory set."""
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(10), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_checkpoint_dir_defaults_to_shared_warehouse():
    session = mock_cluster_session(
        {"spark.sql.warehouse.dir": "hdfs://names/warehouse"}
    )
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://names/warehouse/_checkpoints"
    )


def test_cluster_rejects_local_warehouse_as_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(
            mock_cluster_session({"spark.sql.warehouse.dir": "file:/warehouse"})
        )


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
