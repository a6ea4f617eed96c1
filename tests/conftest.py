"""Shared fixtures for the Spark session, input datasets and a temporary data lake."""

import os

import pytest

from quotelake.plans.lake import Lake
from quotelake.schemas import INPUTS
from quotelake.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_table


def _get_sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # Use a half-hour UTC offset with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("awkward")
    for table_name, rows in generate_edge_case_tables().items():
        write_table(input_dir / f"{table_name}.parquet", table_name, rows)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUTS:
        write_table(input_dir / f"{table_name}.parquet", table_name, [])
    return str(input_dir)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
