"""Tests for job output on storage, including after reruns and failures."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import model
from tests.warehouse import assert_rows, collect_rows
from treemill.frames import local_frame
from treemill.jobs import end_to_end, maintenance
from treemill.jobs.discover import ingest_with_inferred_schema
from treemill.jobs.export import export_tables
from treemill.jobs.generate import write_generated_orders
from treemill.jobs.ingest import ingest_files
from treemill.jobs.normalize import write_list_tables
from treemill.jobs.quarantine import load_strictly, quarantine
from treemill.jobs.split import split_files
from treemill.jobs.validate import ValidationError
from treemill.operators.extract import shred
from treemill.operators.inference import find_unknown_fields
from treemill.plans.feeds import (
    ORDER_LAYOUT,
    ORDER_TABLES,
    TRANSACTION_LAYOUT,
    TRANSACTIONS,
)
from treemill.plans.mapping import MappingError, TableSpec, mapping_to_json
from treemill.sinks.catalog import register_external_table
from treemill.sinks.parquet import try_write_tables, write_partitioned, write_table
from treemill.sinks.xml_files import write_chunks
from treemill.sources.framing import read_xml_records
from treemill.sources.native import scan_chunks

THREE_ORDERS = """<Orders><Order OrderID="1"><Tags><Tag>a</Tag><Tag>b</Tag></Tags></Order>
    <Order OrderID="2"><Notes/></Order><Order OrderID="N/A"/></Orders>"""


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.xml").write_text(THREE_ORDERS)
    return str(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def mapping(tmp_path):
    (tmp_path / "mapping.json").write_text(mapping_to_json(ORDER_TABLES))
    return str(tmp_path / "mapping.json")


def row_counts(tables):
    return {name: table.rows.count() for name, table in tables.items()}


def test_ingest_rerun_overwrites_previous_output(spark, inbox, output, mapping):
    ingest_files(spark, inbox, output, "Order", mapping)
    report = ingest_files(
        spark, f"file://{inbox}", f"file://{output}", "Order", mapping, files=1
    )
    assert row_counts(report.tables) == {
        "main_table": 3,
        "order_item_table": 3,
        "tags_table": 4,
    }
    assert len(list(Path(output).glob("*/*.snappy.parquet"))) == 3


def test_invalid_mapping_writes_no_output(spark, inbox, output, mapping):
    Path(mapping).write_text(
        json.dumps({"a": [{"column": "n", "source": "Notes"}], "b": []})
    )
    with pytest.raises(MappingError):
        ingest_files(spark, inbox, output, "Order", mapping)
    assert not Path(output).exists()


@pytest.mark.parametrize("target", ["", "/a.xml", "/.."])
def test_write_table_does_not_overwrite_non_table_paths(spark, inbox, target):
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), inbox + target)
    assert Path(inbox, "a.xml").read_text() == THREE_ORDERS


def test_mapping_does_not_require_declared_layout(spark, inbox, output, mapping):
    Path(mapping).write_text(json.dumps({"tags": [{"column": "tag", "source": "Tag"}]}))
    assert_rows(
        ingest_files(spark, inbox, output, "Tags", mapping).frames()["tags"], zip("ab")
    )


def test_reader_ignores_stale_chunks_from_previous_split(spark, inbox, output):
    split_files(spark, inbox, output, "Order", records_per_chunk=1)
    report = split_files(spark, inbox, output, "Order", records_per_chunk=2)
    assert (report.record_count, report.chunk_count, report.records_per_chunk) == (
        3,
        2,
        1.5,
    )
    assert read_xml_records(spark, output, "Order").count() == 3


def test_reader_rejects_chunks_from_incomplete_run(spark, inbox, output):
    split_files(spark, inbox, output, "Order")
    failing_df = spark.range(1).selectExpr(
        "'a' AS file_name",
        "'<R>' AS root_start_tag",
        "string(raise_error('made up')) AS record_xml",
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write_chunks(failing_df, output)
    with pytest.raises(FileNotFoundError, match="did not finish"):
        read_xml_records(spark, output, "Order")


def test_scan_chunks_supports_native_reader_options(spark, inbox, output):
    split_files(spark, inbox, output, "Order", records_per_chunk=2)
    inferred_df = scan_chunks(spark, output, "Order").select("_OrderID", "Notes")
    assert_rows(inferred_df, [("1", None), ("2", None), ("N/A", None)])
    schema = ORDER_LAYOUT.select("_OrderID").schema
    assert_rows(
        scan_chunks(spark, output, "Order", schema, mode="DROPMALFORMED"), [(1,), (2,)]
    )


def test_malformed_chunk_aborts_pipeline(spark, inbox, output, monkeypatch):
    def split_and_corrupt(*args, **kwargs):
        report = split_files(*args, **kwargs)
        chunk_path = Path(output, "chunks/a/part-00001.xml")
        chunk_path.write_text(chunk_path.read_text().replace("</Tags>", "</Gone>"))
        return report

    monkeypatch.setattr(end_to_end, "split_files", split_and_corrupt)
    with pytest.raises(ValidationError, match="malformed chunks"):
        end_to_end.split_load_and_validate(
            spark, inbox, output, ORDER_LAYOUT, ORDER_TABLES
        )
    assert not Path(output, "tables").exists()


def test_feed_without_top_level_lists_writes_only_main_table(spark, inbox, output):
    report = ingest_with_inferred_schema(
        spark, inbox, output, "Order", keep_structs=True
    )
    assert row_counts(report.tables.written) == {"main_table": 3}
    assert "Tags_Tag" in report.tables.written["main_table"].rows.columns


def test_quarantine_and_strict_load_count_rejected_records(spark, tmp_path):
    # The corruption in these records is synthetic.
    texts = ["<Transaction/>", "<Transaction>", '<Transaction Timestamp="soon"/>']
    records_df = local_frame(
        spark, enumerate(texts), "record_id bigint, record_xml string"
    )
    for _ in range(2):
        report = quarantine({TRANSACTIONS: records_df}, f"{tmp_path}/sorted")
    assert report.corrupt_counts == {"transaction": 1}
    assert_rows(report.passed.select("record_id"), [(0,), (2,)])

    spec = TableSpec("t", {"record_id": "record_id"})
    table, dropped_count = load_strictly(
        records_df, TRANSACTION_LAYOUT, spec, f"{tmp_path}/strict"
    )
    assert (collect_rows(table.rows), dropped_count) == ([(0,)], 2)


def test_failed_table_write_does_not_block_other_tables(spark, output):
    failing_df = spark.range(1).select(
        F.raise_error("made up for the test").cast("int").alias("a")
    )
    writers = {
        "broken": lambda path: write_table(failing_df, path),
        "fine": lambda path: write_table(spark.range(2), path),
    }
    result = try_write_tables(spark, writers, output)
    assert (row_counts(result.written), list(result.failed)) == (
        {"fine": 2},
        ["broken"],
    )


def test_list_tables_contain_element_fields(spark, output):
    xml = '<R><Box No="1"><Lid><Hue>red</Hue></Lid><Pin>a</Pin><Pin>b</Pin></Box><Box/></R>'
    records_df = local_frame(spark, [(7, xml)], "record_id bigint, record_xml string")
    tables = write_list_tables(records_df, "R", output).written
    boxes_df = tables["Box"].rows.select("element_no", "_No", "Lid_Hue")
    assert_rows(boxes_df, [(1, "1", "red"), (2, None, None)])
    pins_df = tables["Box.Pin"].rows.select("parent_path", "parent_no", "element_value")
    assert_rows(pins_df, [("Box", 1, "a"), ("Box", 1, "b")])


def test_generated_orders_populate_all_layout_fields(spark, tmp_path, output, mapping):
    first_run, second_run = (
        write_generated_orders(
            spark, str(tmp_path / name), 25, 3, 2, records_per_file=10
        )
        for name in "ab"
    )
    assert_rows(
        first_run.rows.select("sha256"), collect_rows(second_run.rows.select("sha256"))
    )
    tables = ingest_files(spark, str(tmp_path / "a"), output, "Order", mapping).frames()
    assert [df.dropna().count() for df in tables.values()] == [25, 75, 50]
    records_df = read_xml_records(spark, str(tmp_path / "a"), "Order")
    received_df = records_df.selectExpr(
        "record_xml", "'s' AS sender", "now() AS received_at"
    )
    assert find_unknown_fields(received_df, ORDER_LAYOUT).isEmpty()


def test_xml_export_round_trip_preserves_values(spark, output):
    spec = TableSpec(
        "t", {"id": "_TransactionID", "at": "_Timestamp", "note": "OptionalField"}
    )
    timestamp = datetime(2024, 3, 10, 10, 30, 0, 123456, UTC)
    rows = [(f"{n}\t\r\n", timestamp, f" <{n}> &\r\n\t'more'") for n in range(25)]
    tables = {"t": local_frame(spark, rows, "id string, at timestamp, note string")}
    export_tables(
        TRANSACTION_LAYOUT, [spec], tables, output, "Ledger", {"By": "a&b"}, 2
    )
    roots = [model.parse_file(path.read_text()) for path in Path(output).glob("*.xml")]
    assert all(
        root.attributes == {"By": "a&b"} and len(root.children()) <= 2 for root in roots
    )
    assert_rows(
        shred(read_xml_records(spark, output, "Transaction"), TRANSACTION_LAYOUT, spec),
        rows,
    )


def test_compaction_produces_files_of_target_size(spark, tmp_path, output):
    df = spark.range(40_000).selectExpr("id", "md5(string(id)) AS text")
    source = write_table(df, str(tmp_path / "source"), files=20)
    report = maintenance.compact_table(
        spark, source.path, output, min_file_bytes=200_000
    )
    assert 1 < report.files_after <= report.bytes_before / 200_000
    assert (
        max(path.stat().st_size for path in Path(output).glob("*.parquet"))
        < 4 * 200_000
    )
    assert_rows(report.table.rows, collect_rows(source.rows))
    with pytest.raises(ValueError):
        maintenance.compact_table(spark, source.path, str(tmp_path))


def test_interrupted_partition_reload_recovers_on_next_run(spark, output, monkeypatch):
    schema = "id int, day int"
    write_partitioned(
        local_frame(spark, [(1, 1), (2, 2), (3, None)], schema), output, ["day"]
    )
    unaffected_files = set(Path(output, "day=1").iterdir())

    def fail_after_partial_write(df, *args, **kwargs):
        write_partitioned(df.filter("id = 4"), *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintenance, "write_partitioned", fail_after_partial_write)
        maintenance.reload_partitions(
            output, local_frame(spark, [(4, 2)], schema), "day", "id"
        )
    incoming_df = local_frame(spark, [(4, 2), (5, None)], schema)
    maintenance.reload_partitions(output, incoming_df, "day", "id")
    assert_rows(
        spark.read.parquet(output), [(1, 1), (2, 2), (3, None), (4, 2), (5, None)]
    )
    assert set(Path(output, "day=1").iterdir()) == unaffected_files


def test_dropping_external_table_preserves_data_files(spark, output):
    write_partitioned(
        spark.range(4).selectExpr("id", "int(id % 2) AS side"), output, ["side"]
    )
    for _ in range(2):
        register_external_table(spark, "sides", output)
    assert_rows(spark.sql("SELECT id FROM sides WHERE side = 1"), [(1,), (3,)])
    spark.sql("DROP TABLE sides")
    assert spark.read.parquet(output).count() == 4


def test_register_external_table_does_not_replace_managed_table(spark, output):
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, "managed", output)
