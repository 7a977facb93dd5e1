"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tillwise.session import build_session
from tillwise.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def shop_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(tiny_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(Path(tiny_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["shop_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the regular, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
