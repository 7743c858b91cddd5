"""End-to-end loads from XML to tables, including corrupt record handling."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampType

from treemill import storage
from treemill.frames import local_frame, union_all
from treemill.jobs.backfill import EvolvingTables
from treemill.jobs.discover import ingest_with_inferred_schema
from treemill.jobs.end_to_end import PARENT_RULE, split_load_and_validate
from treemill.jobs.envelopes import Envelope, load_with_envelopes
from treemill.jobs.gate import gate_records
from treemill.jobs.ingest import (
    CORRUPT_TABLE,
    ingest_files,
    load_records,
    stage_records,
)
from treemill.jobs.mappings import (
    MappedTable,
    check_mappings,
    get_valid_tables,
    write_mapped_tables,
)
from treemill.jobs.quarantine import load_strictly, quarantine
from treemill.jobs.repair import repair_records
from treemill.operators.family import with_child_counts
from treemill.plans import feeds
from treemill.plans.feeds import FEEDS, LAYOUTS, ORDER_LAYOUT, ORDER_TABLES, ORDERS
from treemill.plans.mapping import MAIN_TABLE, TableSpec, mapping_to_json
from treemill.plans.xsd import build_xsd
from treemill.queries.inputs import file_id, restore_files
from treemill.sinks.parquet import WrittenTable
from treemill.sources.files import list_files, name_matches
from treemill.sources.reading import PLAIN_UTF8, Reading
from treemill.sources.tables import read_records, read_table
from treemill.staging import new_folder

FIRST_CHUNKS_GLOB = "part-0000[1-5].xml"
REQUIRED_COLUMNS = ("order_id", "order_date", "customer_id")
REQUIRED_PATHS = ("_OrderID", "Customer", "Customer._CustomerID")

# Fields that senders added to their orders, and the date from which the mapping includes them.
ADDED_COLUMNS = {
    "channel": "_Channel",
    "delivery_carrier": "Delivery._Carrier",
    "delivery_slot": "Delivery.Slot",
}
SCHEMA_CHANGE_START = datetime(2024, 3, 25, tzinfo=UTC)

ORDER_ENVELOPE = Envelope(
    from_root={
        "export_source": "_Source",
        "export_version": "_Version",
        "exported_at": "_Exported",
        "header_contact": "OrderHeader.Contact",
    },
    from_wrappers={"group_no": "OrderGroup._No"},
    types={"exported_at": TimestampType(), "group_no": IntegerType()},
)


def ingest_orders_by_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all order files into three tables using the standard mapping; return the main table.

    Every record gets a row with a generated ``id``. Corrupt records become rows of nulls so that
    row counts always reconcile with the input.
    """
    inputs = restore_files(read_table(spark, sf_dir, "order_files"))
    output = new_folder(spark, "orders")
    mapping_path = _write_standard_mapping(output)
    report = ingest_files(
        spark, inputs, output, ORDERS.row_tag, mapping_path, reading=PLAIN_UTF8
    )
    return report.tables[MAIN_TABLE].rows


def ingest_by_discovered_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the catalog files with an inferred schema; return each output column's non-null count.

    Useful for initial profiling of a new feed. ``filled_count`` is null for columns that remain
    nested.
    """
    inputs = restore_files(read_table(spark, sf_dir, "catalog_files"))
    output = new_folder(spark, "catalog")
    report = ingest_with_inferred_schema(spark, inputs, output, feeds.CATALOG.row_tag)
    column_stats = [
        (table_name, column_name, table.row_count, non_null_count)
        for table_name, table in report.tables.written.items()
        for column_name, non_null_count in table.metrics.items()
    ]
    schema = (
        "table_name string, column_name string, row_count bigint, filled_count bigint"
    )
    return local_frame(spark, column_stats, schema)


def split_ingest_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split, load and validate the order files; return output counts per input file.

    Only well-formed files are ``accepted``; malformed files load no rows and report zero counts.
    """
    inputs = restore_files(read_table(spark, sf_dir, "order_files"))
    output = new_folder(spark, "run")
    run = split_load_and_validate(
        spark,
        inputs,
        output,
        ORDER_LAYOUT,
        ORDER_TABLES,
        REQUIRED_COLUMNS,
        reading=PLAIN_UTF8,
    )
    load_stats = count_order_rows(
        run.load.frames(),
        file_id(),
        F.count_if(F.isnull("customer_id")).alias("null_customer_rows"),
        _payment_total(),
    )
    chunk_counts = run.split.chunks.rows.groupBy(file_id()).agg(
        F.count("*").alias("chunk_count")
    )
    # Orphan rows cannot be attributed to a file, so every row reports the total for the run.
    parent_checks = run.checks.rows.filter(F.col("rule_name") == PARENT_RULE)
    orphan_count = parent_checks.agg(F.sum("bad_rows")).scalar()
    count_cols = (
        "chunk_count",
        "main_rows",
        "item_rows",
        "tag_rows",
        "null_customer_rows",
    )
    return (
        run.split.inputs.select(file_id(), F.col("well_formed").alias("accepted"))
        .join(chunk_counts, "file_id", "left")
        .join(load_stats, "file_id", "left")
        .select(
            "file_id",
            "accepted",
            *count_cols,
            orphan_count.alias("orphan_rows"),
            "payment_total",
        )
        .fillna(0, count_cols)
    )


def load_file_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each order in well-formed files with its file's root attributes, contact and group.

    Loading by row tag alone drops these values because they are outside the record elements.
    """
    inputs = restore_files(read_table(spark, sf_dir, "order_files"))
    output = new_folder(spark, "envelopes")
    spec = TableSpec("orders", {"order_id": "_OrderID"})
    written = load_with_envelopes(
        spark, inputs, output, ORDER_LAYOUT, spec, ORDER_ENVELOPE, PLAIN_UTF8
    )
    return written.rows.select(file_id(), "*").drop("source_file")


def backfill_added_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load orders before and after columns are added to the mapping, then backfill the first load.

    The values match a single load with the new mapping, while existing IDs and ingestion
    timestamps are preserved.
    """
    records = read_records(spark, sf_dir, ORDERS)
    is_before_change = F.col("received_at") < SCHEMA_CHANGE_START
    main, items, tags = ORDER_TABLES
    evolved_main = replace(main, columns=main.columns | ADDED_COLUMNS)
    tables = EvolvingTables(spark, new_folder(spark, "evolving"), ORDER_LAYOUT)
    tables.append(records.filter(is_before_change), ORDER_TABLES)
    tables.append(records.filter(~is_before_change), [evolved_main, items, tags])
    tables.backfill(records, evolved_main)
    orders = with_child_counts(
        tables.read(main.name), {"item_rows": tables.read(items.name)}
    )
    return orders.selectExpr(
        "id AS record_id",
        "load_no",
        "ingestion_timestamp",
        "order_id",
        *ADDED_COLUMNS,
        "item_rows",
    )


def validate_against_xsd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each order record against its layout's XSD, marking it valid, invalid or corrupt.

    This is stricter than a load: unknown fields, out-of-order elements and unparsable values fail.
    """
    folder = new_folder(spark, "gate")
    storage.write_text(f"{folder}/order.xsd", build_xsd(ORDER_LAYOUT, REQUIRED_PATHS))
    records = read_records(spark, sf_dir, ORDERS)
    report = gate_records(
        records, ORDERS.row_tag, f"{folder}/order.xsd", f"{folder}/records"
    )
    return report.records.select("record_id", "sender", "verdict", "reason")


def ingest_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the transaction feed into a typed main table and a tag table; return the main table.

    Duplicate intake rows are loaded once, and corrupt records become rows of nulls.
    """
    records = read_records(spark, sf_dir, feeds.TRANSACTIONS)
    output = new_folder(spark, "bank")
    report = load_records(
        records, feeds.TRANSACTION_LAYOUT, feeds.TRANSACTION_TABLES, output
    )
    return report.tables[feeds.TRANSACTION_MAIN.name].rows


def ingest_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load patients, visits and prescriptions; return the patients with their child row counts.

    The counts come from the written child tables, where an empty array produces one row of nulls.
    """
    records = read_records(spark, sf_dir, feeds.PATIENTS)
    output = new_folder(spark, "patients")
    report = load_records(records, feeds.PATIENT_LAYOUT, feeds.PATIENT_TABLES, output)
    patients, visits, prescriptions = report.frames().values()
    children = {
        "visit_rows": visits,
        "prescription_rows": prescriptions.withColumnRenamed("record_id", "parent_id"),
    }
    return with_child_counts(patients, children, key="record_id")


def trial_run_on_first_chunks(
    spark: SparkSession, sf_dir: str, pattern: str = FIRST_CHUNKS_GLOB
) -> DataFrame:
    """Load only the chunks matching ``pattern`` into a separate folder; return one row per chunk.

    This is a cheap smoke test: the selected chunks produce exactly the same rows as they would in
    a full load.
    """
    records = read_records(spark, sf_dir, ORDERS).filter(
        name_matches("source_file", pattern)
    )
    output = new_folder(spark, "trial")
    tables = load_records(
        records, ORDER_LAYOUT, ORDER_TABLES, output, keep_corrupt=True
    ).frames()
    corrupt = (
        tables[CORRUPT_TABLE]
        .groupBy("source_file")
        .agg(F.count("*").alias("corrupt_rows"))
    )
    return (
        count_order_rows(tables, F.col("source_file"))
        .join(corrupt, "source_file", "left")
        .select("source_file", "main_rows", "corrupt_rows", "item_rows", "tag_rows")
        .fillna(0)
    )


def stage_nested_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the order feed into a nested, typed staging table, retaining corrupt records' raw XML.

    Downstream extractions can read individual columns instead of reparsing the XML.
    """
    records = read_records(spark, sf_dir, ORDERS).select("record_id", "record_xml")
    return stage_records(records, ORDER_LAYOUT, new_folder(spark, "nested-orders")).rows


def quarantine_corrupt_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the corrupt records from all feeds and return them.

    Only malformed XML is quarantined; records with type mismatches are not.
    """
    records = {feed: read_records(spark, sf_dir, feed) for feed in FEEDS}
    return quarantine(records, new_folder(spark, "quarantine")).quarantined.select(
        "feed", "record_id", "source_file", "record_no", "record_xml", "reason"
    )


def repair_corrupt_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair the corrupt records from all feeds so they can be released from quarantine.

    Unrecoverable records have a ``piece_no`` of 0 and no ``repaired_xml``.
    """
    return union_all(
        repair_records(
            read_records(spark, sf_dir, feed), feed.row_tag, feed.layout
        ).select(
            F.lit(feed.name).alias("feed"),
            "record_id",
            "piece_no",
            "reason",
            "repaired_xml",
        )
        for feed in FEEDS
    )


def drop_malformed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load only well-formed transactions whose timestamp and amount, if present, can be parsed.

    Intended for consumers that would rather drop a row than treat an unparsable amount as a
    missing value.
    """
    columns = feeds.TRANSACTION_MAIN.select(
        "record_id",
        "transaction_id",
        "transaction_time",
        "amount",
        "currency",
        "account_number",
    )
    spec = TableSpec("transactions", columns)
    records = read_records(spark, sf_dir, feeds.TRANSACTIONS)
    output = new_folder(spark, "strict")
    written, _ = load_strictly(records, feeds.TRANSACTION_LAYOUT, spec, output)
    return written.rows


def validate_mapping_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each table in the user mappings and report why any cannot be loaded.

    No records are read, so typos are caught before the cluster processes any data.
    """
    return check_mappings(read_table(spark, sf_dir, "mapping_files"), LAYOUTS)


def run_mapping_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every valid table in the user mappings; return each column's non-null count.

    Invalid tables are logged and skipped, so one user's mistake does not block the others.
    """
    tables = get_valid_tables(read_table(spark, sf_dir, "mapping_files"), LAYOUTS)
    column_stats = [
        (
            table.mapping_name,
            table.spec.name,
            name,
            column_no,
            written.row_count,
            non_null_count,
        )
        for table, written in zip(tables, _write_mapped_output(spark, sf_dir, tables))
        for column_no, (name, non_null_count) in enumerate(written.metrics.items(), 1)
    ]
    schema = """mapping_name string, table_name string, column_name string, column_no int,
        row_count bigint, filled_count bigint"""
    return local_frame(spark, column_stats, schema)


def add_missing_business_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each user mapping's main order table with ``order_id``; return one row per column.

    The business key is needed to join with other systems, so it is appended to any table that
    lacks it.
    """
    originals = [
        table
        for table in get_valid_tables(
            read_table(spark, sf_dir, "mapping_files"), LAYOUTS
        )
        if table.row_tag == ORDERS.row_tag
        and table.spec.name == MAIN_TABLE
        and not table.list_path
    ]
    keyed = [
        replace(table, spec=table.spec.with_key("order_id", "_OrderID"))
        for table in originals
    ]
    column_stats = [
        (
            table.mapping_name,
            n,
            name,
            source,
            name not in old.spec.columns,
            written.metrics[name],
        )
        for old, table, written in zip(
            originals, keyed, _write_mapped_output(spark, sf_dir, keyed)
        )
        for n, (name, source) in enumerate(table.spec.columns.items(), 1)
    ]
    schema = """mapping_name string, column_no int, column_name string, source_path string,
        added boolean, filled_count bigint"""
    return local_frame(spark, column_stats, schema)


def run_cross_storage_load(
    spark: SparkSession, inputs: str, chunks: str, output: str
) -> DataFrame:
    """Split and load restored order files across storage backends; return one row per chunk."""
    run = split_load_and_validate(
        spark,
        inputs,
        output,
        ORDER_LAYOUT,
        ORDER_TABLES,
        reading=PLAIN_UTF8,
        chunks_folder=chunks,
    )
    id_range = F.min("order_id").alias("min_order_id"), F.max("order_id").alias(
        "max_order_id"
    )
    chunk_stats = count_order_rows(run.load.frames(), F.col("source_file"), *id_range)
    chunk_name = F.substring_index("source_file", "/", -1).alias("chunk_name")
    uri = F.concat(F.lit(f"{storage.qualify_path(chunks)}/"), "source_file")
    return chunk_stats.select(file_id(), chunk_name, "*").withColumn("source_file", uri)


def load_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of UTF-8 order files (any extension or compression); return a row per file."""
    output = new_folder(spark, "landed")
    mapping_path = _write_standard_mapping(output)
    options = Reading(own_encodings=False)
    report = ingest_files(
        spark, folder, output, ORDERS.row_tag, mapping_path, reading=options
    )
    load_stats = count_order_rows(
        report.frames(), F.col("source_file"), _payment_total()
    )
    listing = list_files(spark, folder, options.pattern)
    loaded_files = listing.rows.selectExpr("source_file", "false AS skipped")
    all_files = loaded_files.union(listing.skipped.selectExpr("source_file", "true"))
    file_stats = all_files.join(load_stats, "source_file", "left")
    file_stats = file_stats.fillna(0, ["main_rows", "item_rows", "tag_rows"])
    return file_stats.withColumnRenamed("source_file", "file_name")


def count_order_rows(
    tables: Mapping[str, DataFrame], group_by: Column, *aggs: Column
) -> DataFrame:
    """Count main, item and tag rows, grouped by a main table column, with any extra ``aggs``."""
    main, items, tags = (tables[table.name] for table in ORDER_TABLES)
    orders_with_counts = with_child_counts(main, {"item_rows": items, "tag_rows": tags})
    return orders_with_counts.groupBy(group_by).agg(
        F.count("*").alias("main_rows"),
        F.sum("item_rows").alias("item_rows"),
        F.sum("tag_rows").alias("tag_rows"),
        *aggs,
    )


def _payment_total() -> Column:
    return F.sum("payment_amount").cast("decimal(38,2)").alias("payment_total")


def _write_standard_mapping(folder: str) -> str:
    storage.write_text(f"{folder}/_mapping.json", mapping_to_json(ORDER_TABLES))
    return f"{folder}/_mapping.json"


def _write_mapped_output(
    spark: SparkSession, sf_dir: str, tables: list[MappedTable]
) -> list[WrittenTable]:
    row_tags = {table.row_tag for table in tables}
    records = {
        f.row_tag: read_records(spark, sf_dir, f)
        for f in FEEDS
        if f.row_tag in row_tags
    }
    return write_mapped_tables(
        spark, tables, LAYOUTS, records, new_folder(spark, "mapped")
    )
