"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import hypothesis
import pytest
from pyspark.sql import SparkSession

from nextshelf.runtime import BROADCAST_BYTES, GROUP_ROWS, TASK_BYTES
from nextshelf.session import build_session, session_settings
from tests import rough_tables

# Disable Hypothesis deadlines: a first call may import modules or compete with Spark for resources.
hypothesis.settings.register_profile("untimed", deadline=None)
hypothesis.settings.load_profile("untimed")

# Thresholds low enough for a few hundred rows to exercise the terabyte-scale code paths: no broadcasts,
# split and salted keys, multiple tiles and blocks. Results must also be independent of the session time zone.
TIGHT_LIMITS = {
    BROADCAST_BYTES.key: "0",
    GROUP_ROWS.key: "24",
    TASK_BYTES.key: "200000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Tokyo",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = SparkSession.getActiveSession() or build_session(
        "nextshelf-tests",
        local_cores=4,
        settings={
            # Allow one retry per task so tests can verify that jobs recover from task failures.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tight_limits(spark):
    with session_settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["default limits", "tight limits"])
def either_limits(request):
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory for the ``TEST_SCALE`` scale factor (default ``sf0.01``)."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    return rough_tables.write(tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return rough_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "rough"])
def data_dir(request):
    """The sample tables under default limits, then the rough ones under tight limits."""
    if request.param == "rough":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_dir")
