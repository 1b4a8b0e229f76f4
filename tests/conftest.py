import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapewise.plans import hot_keys, lookup
from tapewise.streaming.replay import BATCH_BYTES_SETTING
from tests import awkward_market


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A time zone with DST and a half-hour offset exposes any dependency on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def recorded(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return awkward_market.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def large_data_plans(monkeypatch):
    """Force large-data query plans on any input: split hot keys and never broadcast fact tables."""
    monkeypatch.setattr(hot_keys, "MIN_ROWS_TO_SPLIT", 1)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def small_batches(settings):
    """Stream the edge-case tables in about three micro-batches, restarting replays after each batch."""
    settings(BATCH_BYTES_SETTING, awkward_market.BATCH_BYTES)
