"""Shared pytest fixtures, including a single Spark session for all tests."""

import pytest

from reelpulse.session import build_session, session_settings
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # Use a zone far from UTC and with DST, since results must not depend on the time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        # Some tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = build_session("reelpulse-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return the path of a small dataset with nulls, duplicates, extreme values and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, since tables on a cluster may be too large for them."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
