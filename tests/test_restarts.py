"""Tests for failure recovery in incremental and streaming jobs."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from tests.warehouse import assert_rows, collect_rows, check_and_drop_key
from treemill.commits import CommitLog
from treemill.frames import local_frame
from treemill.jobs.incremental import IncrementalTables
from treemill.jobs.split import split_files
from treemill.jobs.upsert import OrderStore
from treemill.plans.feeds import ORDER_LAYOUT
from treemill.plans.mapping import TableSpec
from treemill.sources import framing, spans
from treemill.sources.files import list_files
from treemill.sources.spans import read_span
from treemill.sources.tables import RECORDS_SCHEMA, SCHEMAS
from treemill.streaming.files import load_arriving_files
from treemill.streaming.keyed_table import KeyedTable
from treemill.streaming.records import deduplicate_stream
from treemill.streaming.runner import process_available

TABLES = [
    TableSpec("orders", {"id": "record_id", "order_id": "_OrderID"}),
    TableSpec("tags", {"id": "record_id", "tag": "Tags.Tag"}),
]
FEBRUARY, MARCH = (datetime(2024, month, 1, tzinfo=UTC) for month in (2, 3))


def order_xml(order_id, tag):
    return f'<Order OrderID="{order_id}"><Tags><Tag>{tag}</Tag></Tags></Order>'


def stop(*_, **__):
    raise InterruptedError


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def assert_loaded(spark, tables, expected):
    joined_df = tables.read(spark, "orders").join(
        tables.read(spark, "tags"), ["id", "load_no"]
    )
    assert_rows(check_and_drop_key(joined_df, "id"), expected)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    (tmp_path / "in box" / "a%20.xml").write_text(order_xml(1, "a"))
    return tmp_path / "in box"


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path, monkeypatch):
    def fail_on_first_attempt(span):
        if span["span_no"] > 8 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "failed").touch()
            raise OSError("made up for the test")
        return read_span(span)

    records_xml = "".join(order_xml(n, f"tag {n}") for n in range(3000))
    (tmp_path / "a.xml").write_text(f"<Orders>{records_xml}</Orders>")
    monkeypatch.setattr(framing, "read_span", fail_on_first_attempt)
    monkeypatch.setattr(framing, "_BATCH_BYTES", 1000)
    monkeypatch.setattr(spans, "MAX_BLOCK_BYTES", 10_000)
    report = split_files(spark, f"{tmp_path}/a.xml", f"{tmp_path}/chunks", "Order", 700)
    assert_rows(
        report.chunks.rows.select("record_count"), zip([700, 700, 700, 700, 200])
    )
    tables = IncrementalTables(str(tmp_path / "tables"), ORDER_LAYOUT, TABLES)
    assert (
        tables.load_new(list_files(spark, f"{tmp_path}/a.xml").rows).records_read
        == 3000
    )
    assert_loaded(spark, tables, [(1, n, f"tag {n}") for n in range(3000)])
    assert (tmp_path / "failed").exists()


def test_uncommitted_load_is_invisible_and_overwritten_on_retry(spark, inbox, tmp_path):
    tables = IncrementalTables(str(tmp_path / "tables"), ORDER_LAYOUT, TABLES)
    tables.load_new(list_files(spark, str(inbox)).rows)
    (inbox / "b.xml").write_text(order_xml(2, "b"))
    files_df = list_files(spark, str(inbox)).rows
    tables.write(tables.begin(files_df), TABLES[:1])
    assert tables.read(spark, "orders").count() == 1

    assert tables.load_new(files_df).records_read == 1
    mtimes_before = get_file_mtimes(tmp_path / "tables")
    assert tables.load_new(files_df) is None
    assert get_file_mtimes(tmp_path / "tables") == mtimes_before
    assert_loaded(spark, tables, [(1, 1, "a"), (2, 2, "b")])


def test_file_batch_replay_is_idempotent(spark, inbox, tmp_path, monkeypatch):
    tables = IncrementalTables(str(tmp_path / "tables"), ORDER_LAYOUT, TABLES)
    original_commit = tables.commit
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "commit", lambda *args: stop(original_commit(*args)))
        load_arriving_files(spark, f"file://{inbox}", tables)
    (inbox / "b.xml").write_text(order_xml(2, "b"))
    load_arriving_files(spark, f"file://{inbox}", tables)
    assert_loaded(spark, tables, [(1, 1, "a"), (2, 2, "b")])
    assert tables.load_new(list_files(spark, str(inbox)).rows) is None


def test_late_arriving_files_with_old_mtime_are_loaded(spark, inbox, tmp_path):
    tables = IncrementalTables(str(tmp_path / "tables"), ORDER_LAYOUT, TABLES)
    load_arriving_files(spark, str(inbox), tables)
    (inbox / "b.xml").write_text(order_xml(2, "b"))
    os.utime(inbox / "b.xml", (1, 1))
    load_arriving_files(spark, str(inbox), tables)
    assert_loaded(spark, tables, [(1, 1, "a"), (2, 2, "b")])


def test_polling_loads_files_as_they_arrive(spark, inbox, tmp_path):
    def wait_for_load(load_no):
        deadline = time.monotonic() + 120
        while tables.load_count < load_no:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    tables = IncrementalTables(str(tmp_path / "tables"), ORDER_LAYOUT, TABLES)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            load_arriving_files, spark, str(inbox), tables, poll_seconds=1
        )
        try:
            wait_for_load(1)
            (tmp_path / "b.xml").write_text(order_xml(2, "b"))
            (tmp_path / "b.xml").rename(inbox / "b.xml")
            wait_for_load(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()
    assert_loaded(spark, tables, [(1, 1, "a"), (2, 2, "b")])


def test_stream_deduplication_emits_rows_once_after_batch_replay(spark, tmp_path):
    rows_by_batch = {}

    def append_and_process(values, after_batch=lambda: None):
        def capture_batch(batch_df, batch_no):
            rows_by_batch[batch_no] = sorted(collect_rows(batch_df))
            after_batch()

        local_frame(spark, zip(values), "n int").write.parquet(
            str(tmp_path / "in"), "append"
        )
        stream_df = spark.readStream.schema("n int").parquet(str(tmp_path / "in"))
        process_available(
            deduplicate_stream(stream_df), str(tmp_path), capture_batch, "update"
        )

    append_and_process([1, 1, 2])
    with pytest.raises(StreamingQueryException):
        append_and_process([2, 3, 3], after_batch=stop)
    del rows_by_batch[1]
    append_and_process([1, 3, 4])
    assert rows_by_batch == {0: [(1,), (2,)], 1: [(3,)], 2: [(4,)]}


def test_keyed_table_keeps_latest_rows_across_snapshots(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["key"], snapshot_every=2)
    batches = [[(None, 0), (1, 0)], [(1, 1), (2, 1)], [(None, 2)], [(3, 3)]]
    for batch_no in (0, 1, 2, 2, 3):
        table.upsert(
            local_frame(spark, batches[batch_no], "key int, value int"), batch_no
        )
    assert_rows(table.read(spark), [(None, 2), (1, 1), (2, 1), (3, 3)])


def test_batch_upserted_but_not_checkpointed_is_counted_once(spark, tmp_path):
    def append_and_process(table):
        spark.range(2).write.parquet(str(tmp_path / "in"), "append")
        stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "in"))
        return table.follow(stream_df.groupBy("id").count())

    class FailAfterUpsertTable(KeyedTable):
        def upsert(self, changes, batch_no):
            stop(super().upsert(changes, batch_no))

    with pytest.raises(StreamingQueryException):
        append_and_process(FailAfterUpsertTable(str(tmp_path), ["id"]))
    assert_rows(
        append_and_process(KeyedTable(str(tmp_path), ["id"])).read(spark),
        [(0, 2), (1, 2)],
    )


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def make_batch(*texts, first_id=0):
        rows = [(n, "s", "f", 1, MARCH, xml) for n, xml in enumerate(texts, first_id)]
        return local_frame(spark, rows, RECORDS_SCHEMA)

    def assert_tags(expected):
        main = store.read("main_table")
        tags = store.read("tags_table")
        joined = main.join(
            check_and_drop_key(tags, "child_id"), main.id == tags.parent_id, "full"
        )
        assert_rows(
            check_and_drop_key(joined, "id").select("order_id", "tag"), expected
        )

    order_rows = [
        (10, FEBRUARY, "f", 1),
        (11, FEBRUARY, "f", 2),
        (12, FEBRUARY, "f", None),
    ]
    tag_rows = [
        (1, 10, "old"),
        (2, 11, "kept"),
        (3, 12, "no order id"),
        (4, 99, "no parent"),
    ]
    initial_tables = {
        "main_table": local_frame(spark, order_rows, SCHEMAS["stored_orders"]),
        "order_item_table": local_frame(spark, [], SCHEMAS["stored_items"]),
        "tags_table": local_frame(spark, tag_rows, SCHEMAS["stored_tags"]),
    }
    store = OrderStore(spark, str(tmp_path), initial_tables)
    batch_1 = make_batch(
        order_xml(1, "new"), order_xml(3, "added"), order_xml("N/A", "x"), "<Order>"
    )
    assert store.merge(batch_1)
    assert_rows(
        store.read("set_aside_records").select("reason"),
        zip(["no_order_id", "corrupt"]),
    )
    assert_rows(
        store.read("set_aside_tags_table").select("tag"),
        zip(["no order id", "no parent"]),
    )
    assert not store.merge(batch_1)

    batch_2 = make_batch(order_xml(3, "revised"), first_id=4)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit", stop)
        store.merge(batch_2)
    assert_tags([(1, "new"), (2, "kept"), (3, "added")])
    assert store.merge(batch_2)
    assert_tags([(1, "new"), (2, "kept"), (3, "revised")])
