import os

import pytest

from calltide.session import build_session
from calltide.sources.code_lists import build_code_lookup
from calltide.streaming.runner import StreamSettings
from tests import awkward_tables
from tests.support import table

# The tests run many short jobs, which benefit from a small heap and C1-only JIT compilation.
FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn384m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
)


@pytest.fixture(scope="session")
def spark():
    """SparkSession in a DST time zone. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(tmp_path):
    """Stream settings that process all available data and then stop (availableNow trigger)."""
    return StreamSettings(
        str(tmp_path / "checkpoints"), trigger_interval=None, state_partitions=2
    )


@pytest.fixture(scope="session")
def codes(spark):
    return build_code_lookup(table(spark, "radio_codes", awkward_tables.CODES))
