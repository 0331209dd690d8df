"""Tests that only local-mode sessions fall back to a local checkpoint directory."""

from __future__ import annotations

from unittest import mock

import pytest

from keelwatch.runtime import get_checkpoint_dir


def mock_session(master: str, conf: dict[str, str]) -> mock.Mock:
    spark_context = mock.Mock(master=master, getCheckpointDir=lambda: None)
    return mock.Mock(sparkContext=spark_context, conf=conf)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session(master, {}))
    assert (
        get_checkpoint_dir(mock_session(master, {"spark.checkpoint.dir": "hdfs:///a/"}))
        == "hdfs:///a"
    )


@pytest.mark.parametrize("master", ["local", "local[*]", "local[4,2]"])
def test_local_session_falls_back_to_temp_dir(master, tmp_path):
    spark = mock_session(master, {})
    with mock.patch("tempfile.mkdtemp", return_value=str(tmp_path)):
        get_checkpoint_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(str(tmp_path))
