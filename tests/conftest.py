import os
from pathlib import Path

import pytest

from tests import odd_data
from tests.support import write_datasets
from tillvoice.session import build_session

# Tests are too short to benefit from the JVM's optimizing compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # An unusual UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("odd"), **odd_data.generate_datasets()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(settings, monkeypatch):
    """Exercise large-scale code paths on small data: salt keys, and disable partition coalescing and auto-broadcast."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr("tillvoice.operators.skew.ROWS_PER_SALT", 3)
