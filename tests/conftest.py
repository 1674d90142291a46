"""Shared fixtures for the Spark session and test data directories.

TEST_DATA_DIR points to the directory containing the sample datasets sf0.001, sf0.01 and sf0.1.
"""

import os
from pathlib import Path

import pytest

from chartlab.session import local_session, settings
from tests import awkward_tables
from tests.support import LARGE_SCALE_CONF

_DEFAULT_DATASETS = "sf0.01,awkward"
# On small data the JVM's optimising compiler costs more time than it saves.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -XX:+UseParallelGC"
}
_EVENT_LOG_CONF = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default=_DEFAULT_DATASETS,
        help="comma-separated: folders under TEST_DATA_DIR, 'awkward' or 'empty'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--datasets", _DEFAULT_DATASETS)
        metafunc.parametrize("data_dir", datasets.split(","), indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
    }
    session = local_session(
        cores=4, memory="4g", extra=_FAST_STARTUP_CONF | _EVENT_LOG_CONF | tmp_dir_conf
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def data_dir(request, spark, tmp_path):
    """Yield a dataset directory; 'awkward' uses large-scale settings and a non-UTC time zone."""
    if request.param == "awkward":
        with settings(
            spark,
            LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "America/Los_Angeles"},
        ):
            yield request.getfixturevalue("awkward_dir")
    elif request.param == "empty":
        awkward_tables.write_empty_tables(tmp_path)
        yield str(tmp_path)
    else:
        yield str(request.getfixturevalue("samples") / request.param)


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
