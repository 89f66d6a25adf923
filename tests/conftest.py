import os

import pytest

from fieldfix.operators.combinations import CELL_SIZE_CONF_KEY
from fieldfix.operators.joins import BROADCAST_BYTES_CONF_KEY
from fieldfix.session import get_session
from tests.awkward import generate_edge_case_tables
from tests.builders import make_lookups
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Use a time zone with daylight saving to catch jobs that shift wall-clock times.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*,3]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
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
def nothing_is_small(configure):
    """Force the code paths used for tables too large to broadcast or collect."""
    configure(
        {
            BROADCAST_BYTES_CONF_KEY: -1,
            CELL_SIZE_CONF_KEY: 6,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def build(tmp_path_factory):
    """Write the given tables and the default lookups to a new folder and return its path."""
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("tables"), make_lookups() | tables
    )


@pytest.fixture(scope="session")
def sample():
    """Path to realistic sample tables with about four thousand trials."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to small tables containing mostly edge-case values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to a full set of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
