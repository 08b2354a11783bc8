"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample tables for each scale factor."""

import os

import pytest

from tests.support import LARGE_INPUT_CONF, settings
from tillhouse.session import build_session
from tillhouse.sources.folders import generate_unique_name
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens the test warehouse in fresh namespaces, like a new app with an empty catalog."""
    return lambda history_dir=None: Warehouse(
        spark, tmp_path / "warehouse", history_dir, f"t{generate_unique_name()}_"
    )


@pytest.fixture
def warehouse(reopen):
    return reopen()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield
