import os
from pathlib import Path

import pytest

from rollgap import Settings
from rollgap.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(out_dir=str(tmp_path / "out"))


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with and without size-based broadcast joins, to cover the shuffle joins used on large inputs."""
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(threshold_key)
    if request.param == "shuffled":
        monkeypatch.setattr("rollgap.runtime.BROADCAST_BYTES", -1)
        spark.conf.set(threshold_key, "-1")
    yield
    spark.conf.set(threshold_key, original_threshold)
