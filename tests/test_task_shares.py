"""Tests that table writes are distributed across tasks unless the table is small."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.warehouse import assert_rows
from treemill.jobs import ingest
from treemill.jobs.backfill import EvolvingTables
from treemill.plans.feeds import ORDER_LAYOUT, ORDER_TAGS
from treemill.plans.mapping import TableSpec
from treemill.session import USE_ALL_CORES, scoped_settings
from treemill.sinks.parquet import FILE_SIZE_SETTINGS

MAIN_TABLE = TableSpec("main", {"id": "record_id", "order": "_OrderID"})
ORDER_COUNT = 4000


@pytest.fixture
def orders(spark, monkeypatch):
    """Return sample orders and lower the size thresholds so their tables don't count as small."""
    monkeypatch.setattr(ingest, "_MAX_UNSHUFFLED_BYTES", 0)
    monkeypatch.setitem(
        FILE_SIZE_SETTINGS,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "1k",
    )
    xml_expr = """concat('<Order OrderID="', id, '" Via="', id % 2, '">',
        '<Tags><Tag>t</Tag></Tags></Order>')"""
    return spark.range(ORDER_COUNT).selectExpr(
        "id AS record_id", "'f' AS source_file", f"{xml_expr} AS record_xml"
    )


def assert_balanced_across_tasks(folder, total_rows):
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in folder.glob("*.parquet")
    ]
    assert sum(rows_per_file) == total_rows and max(rows_per_file) <= total_rows / 2


def test_load_distributes_each_table_across_tasks(orders, tmp_path):
    report = ingest.load_records(
        orders, ORDER_LAYOUT, [MAIN_TABLE, ORDER_TAGS], str(tmp_path)
    )
    assert_rows(report.tables["main"].rows, [(n, n) for n in range(ORDER_COUNT)])
    assert_balanced_across_tasks(tmp_path / "main", ORDER_COUNT)
    assert_balanced_across_tasks(tmp_path / "tags_table", ORDER_COUNT)


def test_backfill_updates_all_rows_of_multi_task_loads(spark, orders, tmp_path):
    tables = EvolvingTables(spark, str(tmp_path), ORDER_LAYOUT)
    evolved_spec = replace(MAIN_TABLE, columns=MAIN_TABLE.columns | {"via": "_Via"})
    tables.append(orders.filter("record_id < 3000"), [MAIN_TABLE])
    tables.append(orders.filter("record_id >= 3000"), [evolved_spec])
    assert_balanced_across_tasks(tmp_path / "main/load_no=1", 3000)
    tables.backfill(orders, evolved_spec)
    expected = [(n, n, str(n % 2), 1 if n < 3000 else 2) for n in range(ORDER_COUNT)]
    assert_rows(tables.read("main"), expected)


@pytest.mark.parametrize("size_is_known", [True, False])
def test_backfill_scales_beyond_session_shuffle_partitions(
    spark, orders, tmp_path, size_is_known
):
    tables = EvolvingTables(spark, str(tmp_path), ORDER_LAYOUT)
    tables.append(orders.filter("record_id < 3000"), [MAIN_TABLE])
    records_df = (
        orders if size_is_known else spark.createDataFrame(orders.rdd, orders.schema)
    )
    overrides = {
        **USE_ALL_CORES,
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, overrides):
        settings_before = spark.conf.getAll
        tables.backfill(
            records_df,
            replace(MAIN_TABLE, columns=MAIN_TABLE.columns | {"via": "_Via"}),
        )
        assert spark.conf.getAll == settings_before
    assert_balanced_across_tasks(tmp_path / "main/load_no=1", 3000)
    assert_rows(tables.read("main"), [(n, n, str(n % 2), 1) for n in range(3000)])
