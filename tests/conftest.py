from __future__ import annotations

import decimal
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import make_edge_case_rows
from tests.warehouse import Warehouse
from treemill.session import build_session

decimal.getcontext().prec = 60


def pytest_addoption(parser):
    parser.addoption(
        "--warehouses",
        default="awkward,empty,sf0.001",
        help="what to run the queries on: awkward, empty, or folders in TEST_DATA_DIR",
    )
    parser.addoption(
        "--conf", action="append", default=[], help="a Spark setting, as key=value"
    )


def pytest_generate_tests(metafunc):
    if "warehouse" in metafunc.fixturenames:
        names = metafunc.config.getoption("warehouses").split(",")
        metafunc.parametrize("warehouse", names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    """Create a case-insensitive, non-UTC session to catch results that depend on either setting.

    Failed tasks are retried once, and ``viewfs://cluster/data`` simulates cluster storage.
    """
    cluster_storage = tmp_path_factory.mktemp("cluster").as_uri()
    settings = {
        "spark.hadoop.fs.viewfs.mounttable.cluster.link./data": cluster_storage,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.caseSensitive": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test tables are tiny, so favor fast JIT compilation and few tasks over peak throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    settings.update(setting.split("=", 1) for setting in pytestconfig.getoption("conf"))
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def warehouse(request, tmp_path_factory):
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    if request.param not in ("awkward", "empty"):
        return Warehouse(str(data_dir / request.param))
    warehouse_dir = tmp_path_factory.mktemp(request.param)
    for name, rows in make_edge_case_rows().items():
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        table = pa.Table.from_pylist(rows if request.param == "awkward" else [], schema)
        pq.write_table(table, warehouse_dir / f"{name}.parquet")
    return Warehouse(str(warehouse_dir))


@pytest.fixture
def run(spark, warehouse):
    """Run a query on the warehouse under test."""
    return lambda query: query(spark, warehouse.path)
