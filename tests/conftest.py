import os
from collections.abc import Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from barwright.runtime.session import build_session
from barwright.store import Store
from tests.support import awkward


def pytest_configure() -> None:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session with a large UTC offset. As on a cluster, the package isn't on the worker path."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_inputs() -> str:
    """Path to a small but realistic input dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_inputs(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to an edge-case dataset with many nulls, NaNs, ties, duplicates and boundary values."""
    return awkward.write_inputs(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample_inputs", "awkward_inputs"])
def inputs(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
