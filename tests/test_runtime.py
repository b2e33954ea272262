"""Tests for retries, restartable runs and shared directories."""

import time
from unittest.mock import Mock

import pytest

from giftpanel.errors import ConcurrentRunError
from giftpanel.runtime import workspace
from giftpanel.runtime.journal import Journal
from giftpanel.runtime.paths import SharedPath
from giftpanel.runtime.session import run_concurrently


@pytest.fixture
def folder(spark, tmp_path):
    return SharedPath(spark, str(tmp_path))


def test_journal_rejects_conflicting_write(folder):
    for version in range(11):
        assert Journal(folder).add({"n": version + 1}, after=version) == version + 1
        assert Journal(folder).latest() == (version + 1, {"n": version + 1})
    with pytest.raises(ConcurrentRunError):
        Journal(folder).add({}, after=10)


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    slow_action = Mock(side_effect=lambda: time.sleep(0.2))
    with pytest.raises(OSError):
        run_concurrently(
            spark, lambda: Mock(side_effect=OSError)(), lambda: slow_action()
        )
    assert slow_action.call_count == 1


def test_materialise_writes_to_checkpoint_dir(spark):
    (file,) = workspace.materialise(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def write_scratch_file() -> SharedPath:
        return SharedPath(
            spark,
            workspace.materialise(spark.range(1, numPartitions=1)).inputFiles()[0],
        )

    existing_file = write_scratch_file()
    with workspace.scratch_scope():
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and write_scratch_file().exists()


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_spark)


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse_dir():
    conf = {"spark.sql.warehouse.dir": "file:/home/analyst/warehouse/"}
    local_spark = Mock(
        **{"conf.get": conf.get, "sparkContext.getCheckpointDir.return_value": None}
    )
    local_spark.sparkContext.master = "local[2]"
    assert (
        workspace.get_shared_root(local_spark)
        == "file:/home/analyst/warehouse/giftpanel"
    )
    local_spark.sparkContext.setCheckpointDir.assert_not_called()
