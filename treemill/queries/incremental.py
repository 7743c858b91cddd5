"""Incremental and streaming loads. Each is stopped and restarted to simulate production use."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.functions.convert import convert
from treemill.jobs.incremental import LOADED_FILES_TABLE, IncrementalTables
from treemill.jobs.upsert import OrderStore
from treemill.operators.family import with_child_counts
from treemill.operators.joins import join_skewed
from treemill.plans import feeds
from treemill.plans.feeds import (
    ORDER_ITEMS,
    ORDER_LAYOUT,
    ORDER_MAIN,
    ORDER_TAGS,
    ORDERS,
)
from treemill.queries.inputs import file_id, restore_files, read_standard_tables
from treemill.queries.loads import count_order_rows
from treemill.sources.files import list_files
from treemill.sources.reading import PLAIN_UTF8
from treemill.sources.tables import read_intake, read_records, read_table
from treemill.staging import new_folder
from treemill.streaming import records as streams
from treemill.streaming.files import load_arriving_files
from treemill.streaming.replay import replay

SECOND_BATCH_START = datetime(2024, 3, 16, tzinfo=UTC)


def stream_order_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the order files into three tables in two runs and return items joined to orders.

    The second run resumes where the first stopped, and the result matches a single batch load.
    """
    item_spec = replace(ORDER_ITEMS, positions=("item_no",))
    folder = new_folder(spark, "file-stream")
    specs = ORDER_MAIN, item_spec, ORDER_TAGS
    tables = IncrementalTables(f"{folder}/tables", ORDER_LAYOUT, specs, PLAIN_UTF8)
    for batch in _split_into_batches(spark, sf_dir):
        load_arriving_files(spark, restore_files(batch, f"{folder}/inbox"), tables)
    main = tables.read(spark, ORDER_MAIN.name)
    items = tables.read(spark, item_spec.name)
    orders = main.selectExpr("id AS parent_id", "source_file", "order_id")
    joined = join_skewed(items, orders, ["parent_id"], "item_no", "inner")
    return joined.select("source_file", "order_id", "item_no", *item_spec.paths())


def resume_file_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the order files in three runs, interrupting the second once; return one row per file.

    The partial write must leave no data behind, and the third run is a no-op.
    """
    folder = new_folder(spark, "resumed")
    tables = IncrementalTables(
        f"{folder}/tables", ORDER_LAYOUT, feeds.ORDER_TABLES, PLAIN_UTF8
    )
    first_batch, second_batch = _split_into_batches(spark, sf_dir)
    tables.load_new(
        list_files(spark, restore_files(first_batch, f"{folder}/inbox")).rows
    )

    all_files = list_files(spark, restore_files(second_batch, f"{folder}/inbox")).rows
    if interrupted_load := tables.begin(all_files):
        tables.write(interrupted_load, [ORDER_MAIN])
    tables.load_new(all_files)
    tables.load_new(all_files)

    loaded_tables = {
        table.name: tables.read(spark, table.name) for table in tables.tables
    }
    loaded_files = tables.read(spark, LOADED_FILES_TABLE).select(file_id(), "load_no")
    return loaded_files.join(
        count_order_rows(loaded_tables, file_id()), "file_id", "left"
    ).fillna(0)


def upsert_new_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the order feed into the stored tables and return one row per merged order.

    ``change_kind`` indicates whether an order was ``kept``, ``updated`` or ``inserted``.
    """
    store = OrderStore(
        spark, new_folder(spark, "merged"), read_standard_tables(spark, sf_dir)
    )
    store.merge(read_records(spark, sf_dir, ORDERS))
    children = {
        count_col: store.read(table.name).filter(~F.col("is_placeholder"))
        for count_col, table in (("item_count", ORDER_ITEMS), ("tag_count", ORDER_TAGS))
    }
    return with_child_counts(store.read(ORDER_MAIN.name), children).select(
        *(
            "order_id",
            "origin",
            "origin_id",
            "change_kind",
            "order_date",
            "status",
            "customer_id",
        ),
        convert("payment_amount", feeds.MONEY).alias("payment_amount"),
        *children,
    )


def stream_latest_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the order feed into a table of each order's latest version.

    Versions are ranked by received time, not arrival order, so late data cannot replace newer rows.
    """
    folder = new_folder(spark, "latest-orders")
    job = partial(streams.update_latest_orders, folder=f"{folder}/table")
    return replay(read_intake(spark, sf_dir, ORDERS), f"{folder}/inbox", job).read(
        spark
    )


def stream_unique_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the raw transaction feed into a deduplicated table with one row per version.

    Resent records are dropped regardless of formatting, while a changed amount or time adds a row.
    """
    folder = new_folder(spark, "unique-transactions")
    job = partial(streams.append_unique_transactions, folder=f"{folder}/tables")
    replay(read_intake(spark, sf_dir, feeds.TRANSACTIONS), f"{folder}/inbox", job)
    return spark.read.parquet(f"{folder}/tables/{streams.TRANSACTIONS}").drop(
        "batch_no"
    )


def stream_feed_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the order feed into running counts of bad records per day and sender.

    This exposes a sender's broken export while its records are still arriving.
    """
    folder = new_folder(spark, "feed-quality")
    job = partial(streams.update_feed_quality, folder=f"{folder}/table")
    return replay(read_intake(spark, sf_dir, ORDERS), f"{folder}/inbox", job).read(
        spark
    )


def stream_evolving_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the catalog feed, tracking when each field path first appeared and became an array.

    This shows the date from which schema drift has caused a fixed layout to lose values.
    """
    folder = new_folder(spark, "field-history")
    catalog = feeds.CATALOG
    job = partial(
        streams.update_field_history, folder=f"{folder}/table", row_tag=catalog.row_tag
    )
    return replay(read_intake(spark, sf_dir, catalog), f"{folder}/inbox", job).read(
        spark
    )


def _split_into_batches(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, sf_dir, "order_files")
    is_first_batch = F.col("received_at") < SECOND_BATCH_START
    return files.filter(is_first_batch), files.filter(~is_first_batch)
