import os
from pathlib import Path

import pytest

from gradeworks.session import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS, build_session
from tests.support import odd_tables
from tests.support.frames import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "gradeworks-tests",
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset exposes time zone bugs by shifting corrections to another date.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, NaN, infinities, duplicates, hot keys and malformed files."""
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of the same tables as ``odd_dir``, with no rows."""
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def tiny_limits(spark):
    """Lower the skew threshold to 12 rows and disable broadcast joins to exercise the large-data code paths."""
    limits = {
        MAX_GROUP_ROWS: "12",
        MAX_BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, limits):
        yield
