"""Shared fixtures for the Spark session and the datasets used to test the named queries."""

import pytest

from tests.support.folders import DataFolder, get_test_data_path
from tests.support.invented import write_synthetic_tables
from topictide.session import build_session

SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    # Test queries are too short to benefit from the JVM's optimizing compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}

# These limits force the large-data code paths on the synthetic tables: the largest feed is split
# across tasks, and no model is broadcast.
TIGHT_LIMITS = {"taskRows": 60, "broadcastBytes": 256}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,invented",
        help="comma-separated data folders under TEST_DATA_DIR to run the named queries on",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", "sf0.01,invented").split(",")
        if (
            metafunc.definition.get_closest_marker("also_split")
            and "invented" in datasets
        ):
            datasets.append("invented-split")
        metafunc.parametrize("data", datasets, indirect=True)


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "also_split: also run with limits that split large keys"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start outside the repository so that workers cannot import the package.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_path_factory.mktemp("session"))
        session = build_session(SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def limits(spark):
    """Sets `spark.topictide.*` limits for one test."""

    def set_limits(**overrides):
        for name, value in overrides.items():
            spark.conf.set(f"spark.topictide.{name}", str(value))

    yield set_limits
    for name in TIGHT_LIMITS:
        spark.conf.unset(f"spark.topictide.{name}")


@pytest.fixture(scope="session")
def invented(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("invented")
    write_synthetic_tables(data_dir)
    return DataFolder(data_dir)


@pytest.fixture
def data(request, invented, limits):
    if request.param == "invented-split":
        limits(**TIGHT_LIMITS)
    if request.param.startswith("invented"):
        return invented
    return DataFolder(get_test_data_path(request.param))
