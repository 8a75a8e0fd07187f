import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import MAX_GROUP_ROWS, build_session
from shelfcast.sources.warehouse import Warehouse
from tests.awkward_tables import EdgeCaseTables, write_table
from tests.helpers import DataSet, settings


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set",
        action="append",
        help="compare the queries on this data: a folder in TEST_DATA_DIR, 'awkward-SEED' or 'empty'",
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        help="a session setting, as NAME=VALUE",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("data_set") or [
            "awkward-1",
            "sf0.001",
        ]
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(
    pytestconfig: pytest.Config, tmp_path_factory: pytest.TempPathFactory
) -> SparkSession:
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset to verify that results do not depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    for setting in pytestconfig.getoption("spark_conf"):
        session.conf.set(*setting.split("=", 1))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> DataSet:
    """Provide each dataset used for end-to-end query comparisons."""
    dataset_type, _, seed = request.param.partition("-")
    if dataset_type not in ("awkward", "empty"):
        return DataSet(spark, request.getfixturevalue("data_root") / request.param)
    folder = tmp_path_factory.mktemp(dataset_type)
    if dataset_type == "awkward":
        EdgeCaseTables(int(seed)).write(folder)
    else:
        for name in EdgeCaseTables(0).tables:
            write_table(folder, name, [])
    return DataSet(spark, folder)


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataSet:
    folder = tmp_path_factory.mktemp("awkward")
    EdgeCaseTables(2).write(folder)
    return DataSet(spark, folder)


@pytest.fixture
def work(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "work"))


@pytest.fixture
def short_series_limit(spark: SparkSession) -> Iterator[None]:
    """Lower the group size limit so that most, but not all, series in the edge case tables are oversized."""
    with settings(spark, {MAX_GROUP_ROWS: "120"}):
        yield
