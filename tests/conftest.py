from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from hireforge.plans.setup import set_up
from hireforge.session import build_local_session
from hireforge.warehouse import Warehouse
from tests.support.awkward import write_edge_case_tables
from tests.support.frames import STRESS_SETTINGS, settings
from tests.support.jobs import HireTables, Landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    dir_settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_local_session(
        settings={**dir_settings, "spark.master": "local[8,2]"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse with the core tables."""
    new_warehouse = Warehouse(f"test_{uuid4().hex}", str(tmp_path / "warehouse"))
    set_up(spark, new_warehouse)
    return new_warehouse


@pytest.fixture
def hires(spark: SparkSession, warehouse: Warehouse) -> HireTables:
    return HireTables(spark, warehouse)


@pytest.fixture
def landing(tmp_path: Path) -> Landing:
    return Landing(tmp_path / "Landing")


@pytest.fixture
def unfriendly(spark: SparkSession) -> Iterator[None]:
    with settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_folder: Path) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def large_folder(data_folder: Path) -> str:
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request: pytest.FixtureRequest) -> str:
    """The directory of each test dataset. The edge-case dataset also applies the stress-test session settings."""
    if request.param == "awkward":
        request.getfixturevalue("unfriendly")
    return request.getfixturevalue(f"{request.param}_folder")
