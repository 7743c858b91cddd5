"""Tests for the output visible to downstream readers after reruns, backfills and compaction."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from tests.warehouse import assert_rows, collect_rows
from treemill.frames import local_frame
from treemill.jobs import backfill, ingest, maintenance, split
from treemill.jobs.discover import ingest_with_inferred_schema
from treemill.jobs.gate import gate_records
from treemill.jobs.mappings import MappedTable, write_mapped_tables
from treemill.plans.feeds import LAYOUTS, ORDER_LAYOUT, ORDER_TAGS
from treemill.plans.layout import Layout, LayoutError
from treemill.plans.mapping import TableSpec
from treemill.plans.xsd import build_xsd
from treemill.session import scoped_settings
from treemill.sinks.parquet import write_partitioned, write_table
from treemill.sinks.xml_files import write_chunks

MAIN_TABLE = TableSpec(
    "main", {"id": "record_id", "at": "ingestion_timestamp", "order": "_OrderID"}
)


@pytest.fixture
def orders(spark):
    xml_expr = """concat('<Order OrderID="', id, '" Via="', id % 2, '">',
        '<Tags><Tag>t</Tag></Tags></Order>')"""
    return spark.range(12, numPartitions=6).selectExpr(
        "id AS record_id", "'f' AS source_file", f"{xml_expr} AS record_xml"
    )


def list_visible_names(folder):
    return sorted(path.name for path in Path(folder).glob("[!._]*"))


def test_split_rerun_archives_stale_chunks(spark, tmp_path):
    (tmp_path / "a.xml").write_text(
        "<Orders>" + '<Order OrderID="1"/>' * 6 + "</Orders>"
    )
    split.split_files(spark, f"{tmp_path}/a.xml", f"{tmp_path}/out", "Order", 1)
    (tmp_path / "out/a/part-00009.xml").write_text("<Mine/>")
    split.split_files(spark, f"{tmp_path}/a.xml", f"{tmp_path}/out", "Order", 3)
    assert list_visible_names(tmp_path / "out/a") == [
        f"part-0000{n}.xml" for n in (1, 2, 9)
    ]
    reader = spark.read.format("xml").options(rowTag="Order", recursiveFileLookup=True)
    assert reader.load(f"{tmp_path}/out").count() == 6
    assert len(list(tmp_path.glob("out/_superseded/*/a/*.xml"))) == 4


def test_inferred_schema_ingest_archives_stale_tables(spark, tmp_path):
    (tmp_path / "out/mine_table").mkdir(parents=True)
    for xml in ("<R><T>1</T><T>2</T></R>", "<R><U>1</U></R>"):
        (tmp_path / "a.xml").write_text(xml)
        ingest_with_inferred_schema(spark, f"{tmp_path}/a.xml", f"{tmp_path}/out", "R")
    assert list_visible_names(tmp_path / "out") == ["main_table", "mine_table"]


def test_table_removed_from_mapping_is_archived(spark, orders, tmp_path):
    for specs in ([MAIN_TABLE, ORDER_TAGS], [MAIN_TABLE]):
        tables = [MappedTable("m", "Order", spec, None) for spec in specs]
        write_mapped_tables(spark, tables, LAYOUTS, {"Order": orders}, str(tmp_path))
    assert list_visible_names(tmp_path / "m") == ["main"]


@pytest.mark.parametrize("limit", [None, "MAX_BROADCAST_IDS", "MAX_BROADCAST_CHUNKS"])
def test_repack_shuffles_xml_payload_once(
    spark, orders, tmp_path, monkeypatch, capsys, limit
):
    def explain_and_write(df, folder):
        df.explain()
        return write_chunks(df, folder)

    monkeypatch.setattr(split, "write_chunks", explain_and_write)
    if limit:
        monkeypatch.setattr(split, limit, 0)
    # Add a synthetic corrupt record.
    records_df = orders.union(spark.sql("SELECT -1, 'f', '<Order>'"))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assignments_df = split.repack_by_size(
            records_df, str(tmp_path), "Order", "Orders", 200
        )
    shuffle_count = len(re.findall(r"\bExchange ", capsys.readouterr().out))
    assert shuffle_count == 1 or limit == "MAX_BROADCAST_CHUNKS"
    for record_id, _, chunk_no in assignments_df.collect():
        assert (
            f'OrderID="{record_id}"'
            in (tmp_path / f"part-{chunk_no:05d}.xml").read_text()
        )
    assert (
        sum(path.read_text().count("\n  <Order") for path in tmp_path.glob("*.xml"))
        == 12
    )


@pytest.mark.parametrize("unshuffled_bytes", [0, 10**9])
def test_load_from_many_splits_avoids_small_files(
    orders, tmp_path, monkeypatch, unshuffled_bytes
):
    monkeypatch.setattr(ingest, "_MAX_UNSHUFFLED_BYTES", unshuffled_bytes)
    report = ingest.load_records(
        orders, ORDER_LAYOUT, [MAIN_TABLE, ORDER_TAGS], str(tmp_path)
    )
    assert report.tables["tags_table"].row_count == 12
    assert len(list(tmp_path.glob("tags_table/*.parquet"))) == 1


def test_compaction_preserves_partition_directories(spark, tmp_path):
    df = spark.range(40, numPartitions=5).selectExpr(
        "id", "if(id % 2 = 0, '007', NULL) AS zone"
    )
    writer = df.selectExpr("*", "'a/b' AS kind").write.partitionBy("zone", "kind")
    writer.parquet(f"{tmp_path}/a")
    report = maintenance.compact_table(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    assert (report.files_before, report.files_after) == (10, 2)
    assert list_visible_names(tmp_path / "b") == list_visible_names(tmp_path / "a")
    assert_rows(report.table.rows, [(*row, "a/b") for row in collect_rows(df)])
    with pytest.raises(ValueError):
        maintenance.compact_table(spark, f"{tmp_path}/a", f"{tmp_path}/a/inside")


def test_reload_processes_partitions_in_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(maintenance, "PARTITIONS_PER_STEP", 2)
    existing_rows = [(1, 1), (2, None)]
    late_rows = [(3, 1), (4, 2), (5, None)]
    write_partitioned(
        local_frame(spark, existing_rows, "id int, day int"), str(tmp_path), ["day"]
    )
    incoming_df = local_frame(spark, late_rows, "id int, day int")
    maintenance.reload_partitions(str(tmp_path), incoming_df, "day", "id")
    assert_rows(spark.read.parquet(str(tmp_path)), existing_rows + late_rows)


def test_interrupted_backfill_preserves_existing_data(
    spark, orders, tmp_path, monkeypatch
):
    def fail_after_partial_write(df, path):
        if "load_no=" not in path:
            return write_table(df, path)
        write_table(df.limit(1), path)
        raise InterruptedError

    tables = backfill.EvolvingTables(spark, str(tmp_path), ORDER_LAYOUT)
    evolved_spec = replace(MAIN_TABLE, columns=MAIN_TABLE.columns | {"via": "_Via"})
    tables.append(orders.filter("record_id < 8"), [MAIN_TABLE, ORDER_TAGS])
    tables.append(orders.filter("record_id >= 8"), [evolved_spec, ORDER_TAGS])
    rows_before = collect_rows(tables.read("main"))
    tag_files = set(tmp_path.glob("tags_table/*/*"))
    assert [via is None for *_, via, _ in sorted(rows_before)] == [True] * 8 + [
        False
    ] * 4

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "write_table", fail_after_partial_write)
        tables.backfill(orders, evolved_spec)
    for _ in range(2):
        tables.backfill(orders, evolved_spec)
    assert_rows(
        tables.read("main"),
        [(*row[:3], str(row[0] % 2), row[4]) for row in rows_before],
    )
    assert set(tmp_path.glob("tags_table/*/*")) == tag_files


def test_xsd_validation_uses_updated_schema_and_rejects_invalid_schema(
    orders, tmp_path
):
    xsd_path = tmp_path / "order.xsd"
    output = f"{tmp_path}/out"
    for type_name, valid_count in (("int", 12), ("date", 0)):
        fields = {"_OrderID": "bigint", "_Via": type_name, "Tags": {"Tag": ["string"]}}
        xsd_path.write_text(build_xsd(Layout.of("Order", fields)))
        report = gate_records(orders, "Order", str(xsd_path), output)
        assert report.counts == {
            "valid": valid_count,
            "invalid": 12 - valid_count,
            "corrupt": 0,
        }
    xsd_path.write_text("<schema/>")
    with pytest.raises(LayoutError, match="no usable XML Schema"):
        gate_records(orders, "Order", str(xsd_path), output)
    assert list_visible_names(output) == ["verdict=invalid"]
