"""Shared fixtures."""

import pytest

from hourwatt.session import build_session
from tests import awkward
from tests.support import LARGE_SCALE_CONF, write_data_dir, session_settings


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession in a time zone with daylight saving, which must not affect any result."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # ``rows_scanned`` needs metrics for every stage. Above this limit, Spark evicts even recent skipped stages.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def small_blocks(spark):
    """Force small inputs through the large-scale code paths."""
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Return a data directory containing the edge-case tables from ``tests.awkward``."""
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )
