import logging
import os
from pathlib import Path

import pytest

from pulseweave.session import build_session
from tests.awkward import write_edge_case_tables
from tests.builders import write_tables

# The tests run many tiny jobs, so fast JIT compilation matters more than highly optimized code.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={os.devnull}",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with a half-hour offset and a DST transition within the data exposes any use of local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("pulseweave-tests", "local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate the table sizes of a full-scale archive."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions to speed up streaming tests, since each partition commits state every micro-batch."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def job_log(caplog):
    """Capture ``pulseweave`` logs at INFO level and above during the test."""
    caplog.set_level(logging.INFO, "pulseweave")
    return caplog
