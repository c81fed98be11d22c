"""Shared fixtures: the Spark session and the test data folder under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from tallyhouse import joins
from tallyhouse.session import build_session
from tests.plain import Feeds


def pytest_addoption(parser):
    parser.addoption(
        "--data", help="folder under TEST_DATA_DIR to check the queries on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Allow two attempts per task to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with DST and a half-hour offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tallyhouse tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Return the test data folder, defaulting to the dataset with extra nulls and duplicates if it exists."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    dataset_name = request.config.getoption("--data", None) or (
        "odd" if (root / "odd").is_dir() else "sf0.01"
    )
    return str(root / dataset_name)


@pytest.fixture(scope="session")
def feeds(data_dir) -> Feeds:
    return Feeds(data_dir)


@pytest.fixture
def like_a_cluster(spark, monkeypatch):
    """Force the large-input code paths: salted joins instead of broadcasts, and no partition coalescing."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
