"""Tests that scratch data on a cluster is written to the shared checkpoint directory, never to local disk."""

from unittest.mock import Mock

import pytest

from ebbline.sources.scratch import scratch_path


def session(master: str, checkpoint_dir_conf: str | None) -> Mock:
    """Return a mock SparkSession whose SparkContext has no checkpoint directory set yet."""
    spark = Mock(
        **{"conf.get.return_value": checkpoint_dir_conf, "sparkContext.master": master}
    )
    context = spark.sparkContext
    context.getCheckpointDir.return_value = None
    context.setCheckpointDir.side_effect = (
        lambda path: context.getCheckpointDir.configure_mock(return_value=path)
    )
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    assert scratch_path(spark, "rows").startswith("hdfs:///shared/rows-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session("yarn", None), "rows")


def test_local_session_sets_temp_checkpoint_dir_once():
    spark = session("local[2]", None)
    assert scratch_path(spark, "rows") != scratch_path(spark, "rows")
    spark.sparkContext.setCheckpointDir.assert_called_once()
