import os

import pytest
from pyspark.sql import SparkSession

from stationlake.session import LOCAL_JVM_OPTIONS
from stationlake.storage.scratch import CHECKPOINT_DIR_SETTING
from tests import awkward

pytest.register_assert_rewrite("tests.compare")

# The tests run many tiny jobs, for which the JVM's optimizing JIT compiler costs more than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m {LOCAL_JVM_OPTIONS}"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone. Results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Europe/Madrid")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def _sample_data_path(name):
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(data_dir, name)


@pytest.fixture(scope="session")
def tiny_tables():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def root(tmp_path):
    """Return a landing root path that does not exist yet."""
    return str(tmp_path / "root")
