"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import ExitStack

import pytest

from cardpulse.session import build_session, session_settings
from cardpulse.sources.tables import write_table
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with a DST time zone and a decimal-comma locale; neither should affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    locale = session._jvm.java.util.Locale
    locale.setDefault(locale.GERMANY)
    yield session
    session.stop()


def _test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_data_folder(
        tmp_path_factory.mktemp("awkward"),
        samples.edge_case_extract(),
        samples.edge_case_feed(),
        samples.edge_case_lines(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_data_folder(tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    return samples.write_data_folder(
        tmp_path_factory.mktemp("worked"), samples.worked_example(), [], []
    )


@pytest.fixture
def many_files(spark, tmp_path):
    """Write and return a table of 10,000 amounts, split into eight files per core."""
    amounts_df = spark.range(
        10_000, numPartitions=8 * spark.sparkContext.defaultParallelism
    ).toDF("amount")
    return write_table(amounts_df, str(tmp_path), "stored")


@pytest.fixture
def settings(spark):
    """Override session settings for one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))
