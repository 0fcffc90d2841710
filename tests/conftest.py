"""Shared fixtures: the Spark session, sample data directories and config overrides."""

import os

import pytest

from fluebook.operators.joins import BROADCAST_BYTES_SETTING, ROWS_PER_SALT_SETTING
from fluebook.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # Keep small test tables in multiple partitions, as large tables would be.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.crossJoin.enabled": "false",
        # Use an extreme UTC offset, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(configure):
    """Force small tables through the code paths for tables that are too large to broadcast."""
    configure(
        {
            BROADCAST_BYTES_SETTING: "0",
            ROWS_PER_SALT_SETTING: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
