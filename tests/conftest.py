"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from timegrid.session import build_session
from timegrid.store import Store

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A zone with daylight saving and a half-hour offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that even small shuffles distribute keys across multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
