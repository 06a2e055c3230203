"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shirepulse.queries.inputs import new_warehouse
from shirepulse.session import build_session
from shirepulse.sources.catalog import Catalog
from shirepulse.storage.scratch import scratch_scope
from shirepulse.storage.warehouse import Warehouse
from tests import odd_tables
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        # Retry a failed task once, as a cluster would after losing an executor.
        "local[*, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    with scratch_scope():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty input tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a directory of input tables from raw rows, map features and landing area files."""

    def write_input_tables(raw=(), features=(), files=()) -> str:
        registered_ids = sorted({file["dataset_id"] for file in files} - {"stray"})
        return write_tables(
            tmp_path_factory.mktemp("tables"),
            raw_estimates=raw,
            county_boundaries=features,
            snapshot_pages=[file for file in files if "file_name" in file],
            snapshot_manifests=[file for file in files if "file_name" not in file],
            dataset_registry=[
                {"dataset_id": dataset_id, "dataset_name": dataset_id.title()}
                for dataset_id in registered_ids
            ],
        )

    return write_input_tables


@pytest.fixture(scope="session")
def catalog() -> Catalog:
    return Catalog.standard()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return new_warehouse(spark)
