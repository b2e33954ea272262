import os
from pathlib import Path

import pytest
from giftpanel.runtime.session import build_session
from tests.odd_rows import copy_inputs_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample inputs at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(samples, tmp_path_factory) -> Path:
    """Copy the smallest sample, adding null, malformed, duplicate and boundary-value rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    copy_inputs_with_edge_cases(samples / "sf0.001", data_dir)
    return data_dir


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins, so that joins shuffle as they do when both sides are large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def uneven_slices(spark):
    """Disable AQE partition coalescing, so that groups span multiple partitions as they do at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
