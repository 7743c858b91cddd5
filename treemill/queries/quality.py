"""Data quality checks and profiling for raw feeds and loaded tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.frames import repartition_if_small, union_all
from treemill.jobs.validate import write_quality_report
from treemill.operators import family, profile
from treemill.operators.parse import parse_records
from treemill.plans.feeds import FEEDS, ORDER_LAYOUT, ORDERS, TEXT, Feed
from treemill.plans.layout import Layout
from treemill.plans.rules import build_order_rules
from treemill.queries.inputs import STORED_TABLES, read_stored_tables
from treemill.sources.tables import (
    read_intake,
    read_records,
    read_table,
    deduplicate_records,
)
from treemill.staging import new_folder

TOP_COUNT = 10
HOT_KEY_SHARE = 0.015


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check uniqueness, referential integrity and required fields; write one result per rule.

    Run this after each load. All stored rows are checked, so duplicates fail the unique key rules.
    """
    tables = read_stored_tables(spark, sf_dir)
    rules = build_order_rules(*STORED_TABLES)
    return write_quality_report(tables, rules, new_folder(spark, "quality")).rows


QUALITY_RESULTS_SQL = r"""
WITH orders_checked AS (
    SELECT 'stored_orders' AS table_name, count(*) AS total_rows,
           count(*) - count(DISTINCT id) AS unique_key,
           count(*) - count(order_id) AS order_id_filled,
           count(*) - count(order_date) AS order_date_filled,
           count(*) - count(customer_id) AS customer_id_filled,
           count(*) - count(*) FILTER (amount > 0 AND isfinite(amount)) AS amount_valid,
           count(*) FILTER (id NOT IN (SELECT parent_id FROM stored_items)) AS has_item_row
    FROM (SELECT *, TRY_CAST(regexp_extract(payment_amount,
              '^[ \t\r\n]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t\r\n]*$', 1
          ) AS DOUBLE) AS amount
          FROM stored_orders)
),
children_checked AS (
    SELECT 'stored_items' AS table_name, count(*) AS total_rows,
           count(*) - count(DISTINCT child_id) AS unique_key,
           count(*) FILTER (parent_id NOT IN (SELECT id FROM stored_orders)) AS parent_exists
    FROM stored_items
    UNION ALL
    SELECT 'stored_tags', count(*), count(*) - count(DISTINCT child_id),
           count(*) FILTER (parent_id NOT IN (SELECT id FROM stored_orders))
    FROM stored_tags
)
SELECT table_name, rule_name, bad_rows, total_rows, bad_rows = 0 AS passed
FROM (UNPIVOT (FROM orders_checked UNION ALL BY NAME FROM children_checked)
      ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME rule_name VALUE bad_rows)
"""


def load_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the source files and the main, item and tag rows for each previous load.

    If ``main_rows`` exceeds ``distinct_ids``, the load wrote duplicate rows.
    """
    orders, items, tags = read_stored_tables(spark, sf_dir).values()
    orders_by_id = orders.groupBy("id").agg(
        F.any_value("ingestion_timestamp").alias("ingestion_timestamp"),
        F.any_value("source_file").alias("source_file"),
        F.count("*").alias("copies"),
    )
    return (
        family.with_child_counts(orders_by_id, {"item_rows": items, "tag_rows": tags})
        .groupBy("ingestion_timestamp")
        .agg(
            F.count_distinct("source_file").alias("file_count"),
            F.sum("copies").alias("main_rows"),
            F.count("*").alias("distinct_ids"),
            F.sum("item_rows").alias("item_rows"),
            F.sum("tag_rows").alias("tag_rows"),
        )
    )


ROWS_PER_LOAD_SQL = """
WITH ids AS (SELECT DISTINCT id, ingestion_timestamp AS loaded FROM stored_orders)
SELECT ingestion_timestamp, count(DISTINCT source_file) AS file_count, count(*) AS main_rows,
       count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM stored_items JOIN ids ON parent_id = ids.id
        WHERE loaded = ingestion_timestamp) AS item_rows,
       (SELECT count(*) FROM stored_tags JOIN ids ON parent_id = ids.id
        WHERE loaded = ingestion_timestamp) AS tag_rows
FROM stored_orders GROUP BY ingestion_timestamp
"""


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total, non-null and null values for every column of the three stored tables.

    A column that is almost entirely null usually has the wrong source path in its mapping.
    """
    return profile.count_nulls(read_stored_tables(spark, sf_dir))


NULL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, total_rows, non_null_rows,
           total_rows - non_null_rows AS null_rows
    FROM (UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM {table})
          ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE non_null_rows)
    """ for table in STORED_TABLES)


def field_fill_by_sender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each declared order field's completeness per sender to trace the source of nulls."""
    return profile.field_completeness(
        read_records(spark, sf_dir, ORDERS), ORDER_LAYOUT, "sender"
    )


def orphan_children(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List parent IDs referenced by stored items or tags but missing from the main table.

    Joins silently drop these orphan rows. The result is empty if referential integrity holds.
    """
    return _check_child_tables(spark, sf_dir, family.orphans)


MISSING_PARENTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, parent_id, count(*) AS orphan_rows,
           min(child_id) AS first_child_id
    FROM {table} WHERE parent_id NOT IN (SELECT id FROM stored_orders) GROUP BY parent_id
    """ for table in STORED_TABLES[1:])


def children_per_parent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distributions of item counts and tag counts per stored order.

    ``parents_without_rows`` counts orders without even a placeholder, indicating lost child rows.
    """
    return _check_child_tables(spark, sf_dir, family.fan_out)


CHILDREN_PER_PARENT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, child_count, count(*) AS parent_count,
           count(*) FILTER (all_rows = 0) AS parents_without_rows
    FROM (SELECT count(DISTINCT child_id) FILTER ({is_not_placeholder}) AS child_count,
                 count(child_id) AS all_rows
          FROM stored_orders LEFT JOIN {table} ON parent_id = id GROUP BY id)
    GROUP BY child_count
    """
    for table, is_not_placeholder in {
        "stored_items": """coalesce(item_id, product_name, category, discount_type) IS NOT NULL
            OR coalesce(quantity, unit_price, discount_value, tax) IS NOT NULL""",
        "stored_tags": "tag IS NOT NULL",
    }.items()
)


def top_parents_by_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the ten parents with the most stored item rows.

    An unusually high count is an early sign of an incorrect explode or duplicate writes.
    """
    items = read_table(spark, sf_dir, "stored_items")
    item_counts = items.groupBy("parent_id").agg(F.count("*").alias("item_count"))
    return profile.top_rows(
        item_counts, [F.desc("item_count"), F.col("parent_id")], TOP_COUNT
    )


TOP_PARENTS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, parent_id))::INTEGER AS place,
       parent_id, count(*) AS item_count
FROM stored_items GROUP BY parent_id QUALIFY place <= 10
"""


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List duplicate ``id`` and ``order_id`` values in the stored orders.

    ``distinct_ids`` is 1 for a retried write and greater than 1 for a reloaded order.
    """
    return family.find_duplicate_keys(
        read_table(spark, sf_dir, "stored_orders"), "order_id"
    )


DUPLICATE_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_column, {key} AS key_value, count(*) AS row_count,
           count(DISTINCT id) AS distinct_ids,
           min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
    FROM stored_orders WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
    """ for key in ("id", "order_id"))

_KEY_COLUMNS = {
    "stored_orders": ["customer_id", "shipping_state"],
    "stored_items": ["item_id", "parent_id"],
}


def find_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List values of common join and partition keys that are frequent enough to cause data skew.

    Counts are approximate, and null is treated as a regular value.
    """
    keys = {
        name: read_table(spark, sf_dir, name).select(c)
        for name, c in _KEY_COLUMNS.items()
    }
    return profile.frequent_values(keys, HOT_KEY_SHARE)


def largest_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each feed's ten largest records, which are the most likely to cause memory pressure.

    Each record is parsed in full by a single task. ``source_file`` and ``record_no`` locate it.
    """
    order = [F.desc("byte_count"), F.col("record_id")]
    top_records = union_all(
        profile.top_rows(
            _sizes(spark, sf_dir, feed, "source_file", "record_no"), order, TOP_COUNT
        )
        for feed in FEEDS
    )
    return top_records.select(
        "feed", "place", "record_id", "source_file", "record_no", "byte_count"
    )


_RECORD_SIZES_SQL = " UNION ALL ".join(f"""
    SELECT DISTINCT '{feed.name}' AS feed, record_id, source_file, record_no,
           strlen(record_xml) AS byte_count
    FROM {feed.name}_records
    """ for feed in FEEDS)

LARGEST_RECORDS_SQL = f"""
SELECT feed,
       (row_number() OVER (PARTITION BY feed ORDER BY byte_count DESC, record_id))::INTEGER
           AS place,
       record_id, source_file, record_no, byte_count
FROM ({_RECORD_SIZES_SQL}) QUALIFY place <= 10
"""


def record_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each feed's record sizes to help tune chunk sizes and memory settings.

    Counts, totals and maximums are exact; quantiles are approximate.
    """
    sizes = union_all(_sizes(spark, sf_dir, feed) for feed in FEEDS)
    return profile.size_quantiles(sizes, "feed", "byte_count")


def estimate_distinct_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct business keys in each feed.

    Far fewer keys than rows indicates that senders frequently resend or update records.
    """

    def read_keys(feed: Feed) -> DataFrame:
        records = repartition_if_small(read_intake(spark, sf_dir, feed))
        parsed = parse_records(
            records, Layout.of(feed.row_tag, {feed.business_key: TEXT})
        )
        return parsed.select(
            F.lit(feed.name).alias("feed"), F.col(feed.business_key).alias("key")
        )

    return profile.estimate_distinct(union_all(map(read_keys, FEEDS)), "feed", "key")


def _check_child_tables(
    spark: SparkSession, sf_dir: str, check: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    (_, orders), *children = read_stored_tables(spark, sf_dir).items()
    return union_all(
        check(df, orders).select(F.lit(name).alias("table_name"), "*")
        for name, df in children
    )


def _sizes(spark: SparkSession, sf_dir: str, feed: Feed, *cols: str) -> DataFrame:
    size = F.octet_length("record_xml").cast("bigint").alias("byte_count")
    sizes = deduplicate_records(
        read_intake(spark, sf_dir, feed).select("record_id", *cols, size), feed
    )
    return sizes.withColumn("feed", F.lit(feed.name))
