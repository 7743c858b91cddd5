"""Partitioning, file sizing, catalog registration and XML export for loaded tables."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.functions.sql import to_columns
from treemill.jobs.export import export_tables
from treemill.jobs.maintenance import compact_table, reload_partitions
from treemill.plans.feeds import ORDER_LAYOUT, ORDER_ROOT, ORDER_TABLES, UNKNOWN
from treemill.queries.inputs import read_standard_tables
from treemill.queries.reports import with_region
from treemill.sinks.catalog import preview_folder, register_external_table
from treemill.sinks.parquet import (
    build_file_report,
    write_partitioned,
    write_table,
    write_tables,
)
from treemill.sources.tables import read_table
from treemill.staging import new_folder

LATE_DATA_START = datetime(2024, 2, 22, tzinfo=UTC)
SMALL_FILE_COUNT = 200
MAIN_TABLE_FILE_COUNT = 8
MAX_ROWS_PER_FILE = 5000


def write_partitioned_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stored orders partitioned by date and region; return one row per partition.

    This enables partition pruning on either column. Unmapped states go to the ``UNKNOWN`` region.
    """
    orders = read_table(spark, sf_dir, "stored_orders")
    enriched_orders = with_region(orders, sf_dir).select(*orders.columns, "region_name")
    partition_cols = ["order_date", "region_name"]
    path = new_folder(spark, "partitioned")
    write_partitioned(
        enriched_orders.fillna({"region_name": UNKNOWN}), path, partition_cols
    )
    written = spark.read.schema(enriched_orders.schema).parquet(path)
    # Spark stores empty partition values as null. No null regions were written, so restore "".
    return (
        written.fillna({"region_name": ""})
        .groupBy(partition_cols)
        .agg(*_partition_metrics())
    )


ORDERS_PER_DATE_AND_REGION_SQL = """
SELECT order_date, coalesce(region_name, 'UNKNOWN') AS region_name,
       count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM stored_orders LEFT JOIN state_regions ON state_code = shipping_state GROUP BY ALL
"""


def reload_late_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write earlier loads partitioned by date, then merge in late data; return one row per date.

    Only partitions with late-arriving rows are ``rewritten``; all other files are left untouched.
    """
    orders = read_table(spark, sf_dir, "stored_orders")
    path = new_folder(spark, "by-date")
    is_late = F.col("ingestion_timestamp") >= LATE_DATA_START
    write_partitioned(
        orders.filter(~is_late).dropDuplicates(["id"]), path, ["order_date"]
    )
    reload_partitions(path, orders.filter(is_late), "order_date", "id")
    merged = spark.read.schema(orders.schema).parquet(path)
    row_count, *id_range = _partition_metrics()
    late_count = F.count_if(is_late)
    return merged.groupBy("order_date").agg(
        row_count,
        late_count.alias("arrived_rows"),
        (late_count > 0).alias("rewritten"),
        *id_range,
    )


ORDERS_PER_RELOADED_DATE_SQL = """
SELECT order_date, count(*) AS row_count,
       count(*) FILTER (ingestion_timestamp >= TIMESTAMPTZ '2024-02-22 00:00:00+00')
           AS arrived_rows,
       arrived_rows > 0 AS rewritten, min(id) AS min_id, max(id) AS max_id
FROM (SELECT DISTINCT * FROM stored_orders) GROUP BY order_date
"""


def compact_small_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the items as many small files, compact them, and return rows with their new file names.

    Opening a small file costs more than reading it. Compaction does not change the rows.
    """
    folder = new_folder(spark, "compaction")
    items = read_table(spark, sf_dir, "stored_items")
    fragmented = write_table(items, f"{folder}/scattered", files=SMALL_FILE_COUNT)
    compacted = compact_table(spark, fragmented.path, f"{folder}/compacted").table
    return compacted.rows.select("*", "_metadata.file_name")


def write_with_row_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the tags as gzip Parquet with a per-file row limit; return rows with their file names.

    Intended for downstream systems that load an entire file into memory.
    """
    tags = read_table(spark, sf_dir, "stored_tags")
    path = new_folder(spark, "tags")
    written = write_table(
        tags, path, compression="gzip", max_rows_per_file=MAX_ROWS_PER_FILE
    )
    return written.rows.select("*", "_metadata.file_name")


def output_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the three order tables with a fixed file count and return output file statistics.

    ``files_out_of_range`` counts files outside 128 to 512 MB, showing if the count needs tuning.
    """
    tables = read_standard_tables(spark, sf_dir)
    folder = new_folder(spark, "tables")
    written = write_tables(tables, folder, files=MAIN_TABLE_FILE_COUNT)
    return build_file_report({name: table.rows for name, table in written.items()})


def register_external_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the three order tables as external tables and count their rows per status in SQL.

    Registration copies no data. Names get a run ID suffix to avoid replacing existing tables.
    """
    written = write_tables(
        read_standard_tables(spark, sf_dir), new_folder(spark, "external")
    )
    run_id = uuid.uuid4().hex[:8]
    table_names = {name: f"{name}_{run_id}" for name in written}
    for name, table in written.items():
        register_external_table(spark, table_names[name], table.path)
    return spark.sql(
        """
        WITH statuses AS (SELECT id, any_value(status) AS status
                          FROM IDENTIFIER(:main_table) GROUP BY id),
             items AS (SELECT parent_id AS id, count(DISTINCT child_id) AS item_count
                       FROM IDENTIFIER(:order_item_table) GROUP BY parent_id),
             tags AS (SELECT parent_id AS id, count(DISTINCT child_id) AS tag_count
                      FROM IDENTIFIER(:tags_table) GROUP BY parent_id)
        SELECT /*+ MERGE(items, tags) */ status, count(*) AS order_count,
               coalesce(sum(item_count), 0) AS item_count, coalesce(sum(tag_count), 0) AS tag_count
        FROM statuses LEFT JOIN items USING (id) LEFT JOIN tags USING (id)
        GROUP BY status
        """,
        table_names,
    )


ROWS_PER_STATUS_SQL = """
SELECT status, count(*) AS order_count,
       sum((SELECT count(DISTINCT child_id) FROM stored_items WHERE parent_id = id))::BIGINT
           AS item_count,
       sum((SELECT count(DISTINCT child_id) FROM stored_tags WHERE parent_id = id))::BIGINT
           AS tag_count
FROM (SELECT DISTINCT id, status FROM stored_orders) GROUP BY status
"""


def preview_table_by_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the stored orders to a folder and preview ten rows by querying its path in SQL.

    This is a quick check that the output is readable and does not require a catalog.
    """
    written = write_table(
        read_table(spark, sf_dir, "stored_orders"), new_folder(spark, "preview")
    )
    return preview_folder(spark, written.path)


def export_orders_xml(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the three stored tables as order XML and return each order's record.

    The files can be reloaded with the standard mapping. Blank values and empty elements are omitted.
    """
    tables = read_standard_tables(spark, sf_dir)
    folder = new_folder(spark, "export")
    attributes = {"Source": "treemill"}
    return export_tables(
        ORDER_LAYOUT, ORDER_TABLES, tables, folder, ORDER_ROOT, attributes
    )


def _partition_metrics() -> list[Column]:
    return to_columns("count(*) AS row_count", "min(id) AS min_id", "max(id) AS max_id")
