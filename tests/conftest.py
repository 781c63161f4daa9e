"""Shared fixtures for Spark sessions and sample data directories."""

import os

import pytest

from coinsift.runtime import build_session
from tests.awkward import write_edge_case_source
from tests.support import create_session, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny plans, so the optimising JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A half-hour UTC offset with daylight saving exposes any dependence on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_source():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def source():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_edge_case_source(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def middling_spark(spark):
    """Return a session that broadcasts the sample's aggregates but not its transactions."""
    session = create_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40KB")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces the large-table code paths: shuffles, salting and many tasks."""
    return create_session(spark, broadcasts=False)
