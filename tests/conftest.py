from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgersift.runtime import build_session
from ledgersift.sources.schemas import SCHEMAS
from ledgersift.sources.tables import SourceTables
from ledgersift.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Test jobs are too short to amortize the cost of the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Use a zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("ledgersift tests", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return str(write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds source tables from rows given as dicts.

    Omitted columns are null and omitted tables are empty.
    """

    def build_tables(**tables: list[dict]) -> SourceTables:
        data_dir = tmp_path_factory.mktemp("tables")
        for name in SCHEMAS:
            write_table(data_dir / f"{name}.parquet", name, tables.pop(name, []))
        assert not tables
        return SourceTables(spark, str(data_dir))

    return build_tables


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
