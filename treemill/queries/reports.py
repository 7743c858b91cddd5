"""Queries that join orders to their child tables and to lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.functions.keys import salted_key
from treemill.operators.extract import shred_valid
from treemill.operators.family import (
    nest_children,
    payload_columns,
    aggregate_by_parent,
    drop_placeholders,
)
from treemill.operators.joins import join_lookup, join_skewed
from treemill.operators.parse import parse_valid_records
from treemill.operators.versions import keep_latest
from treemill.plans.feeds import CANCELLED, ORDER_LAYOUT, ORDER_MAIN, ORDERS, UNKNOWN
from treemill.plans.mapping import TableSpec
from treemill.queries.inputs import read_stored_tables
from treemill.sources.tables import read_records, read_table


def with_region(
    orders: DataFrame, warehouse_dir: str, row_id_col: str = "id"
) -> DataFrame:
    """Add ``state_name``, ``region_name`` and ``matched`` by joining on ``shipping_state``."""
    states = read_table(orders.sparkSession, warehouse_dir, "state_regions")
    lookup = states.selectExpr(
        "state_code AS shipping_state", "state_name", "region_name", "true AS matched"
    )
    return join_lookup(orders, lookup, "shipping_state", row_id_col).fillna(
        {"matched": False}
    )


def enrich_with_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each stored order with the name and region of its shipping state.

    ``matched`` distinguishes an unknown state from a known state that has no region.
    """
    columns = ("id", "order_id", "shipping_state")
    orders = read_table(spark, sf_dir, "stored_orders").select(*columns).distinct()
    return with_region(orders, sf_dir).select(
        *columns, "state_name", "region_name", "matched"
    )


ORDERS_WITH_REGION_SQL = """
SELECT DISTINCT id, order_id, shipping_state, state_name, region_name,
       state_code IS NOT NULL AS matched
FROM stored_orders LEFT JOIN state_regions ON state_code = shipping_state
"""


def join_skewed_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join valid orders to customer accounts, handling skew in the ``customer_id`` join key.

    Orders without an account are kept, with ``matched`` set to false.
    """
    columns = {"record_id": "record_id", **ORDER_MAIN.select("order_id", "customer_id")}
    records = read_records(spark, sf_dir, ORDERS)
    orders = shred_valid(records, ORDER_LAYOUT, TableSpec("orders", columns))
    accounts = read_table(spark, sf_dir, "customer_accounts").withColumn(
        "matched", F.lit(True)
    )
    joined = join_skewed(orders, accounts, ["customer_id"], "record_id", costly=True)
    return joined.select(*columns, "segment", "opened_on", "matched").fillna(
        {"matched": False}
    )


def salt_skewed_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Salt each stored order's customer key into ten buckets to reduce skew in later aggregations.

    The salt is a hash of the id, so the key is deterministic across runs.
    """
    orders = (
        read_table(spark, sf_dir, "stored_orders")
        .select("id", "customer_id")
        .distinct()
    )
    return orders.withColumn("salted_key", salted_key("customer_id", "id"))


def order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the item count, tag count, goods total and tax total of each stored order.

    Duplicates and placeholder rows are excluded. Each child table is aggregated separately to
    avoid join fan-out.
    """
    orders, items, tags = read_stored_tables(spark, sf_dir).values()
    amounts = drop_placeholders(items).select(
        "child_id", "parent_id", "quantity", "unit_price", "tax"
    )
    item_totals = aggregate_by_parent(
        amounts.distinct(),
        item_count=F.count("*"),
        goods_total=F.sum(F.col("quantity") * F.col("unit_price")),
        tax_total=F.sum("tax").cast("decimal(38,2)"),
    )
    tag_totals = aggregate_by_parent(
        drop_placeholders(tags), tag_count=F.count_distinct("child_id")
    )
    return (
        orders.select("id", "order_id")
        .dropDuplicates(["id"])
        .join(item_totals, "id", "left")
        .join(tag_totals, "id", "left")
        .select("id", "order_id", "item_count", "tag_count", "goods_total", "tax_total")
        .fillna(0, ["item_count", "tag_count"])
    )


_NON_EMPTY_CHILDREN_SQL = """
items AS (
    SELECT DISTINCT * FROM stored_items
    WHERE coalesce(item_id, product_name, category, discount_type) IS NOT NULL
       OR coalesce(quantity, unit_price, discount_value, tax) IS NOT NULL
),
tags AS (SELECT DISTINCT * FROM stored_tags WHERE tag IS NOT NULL)
"""

ORDER_TOTALS_SQL = f"""
WITH {_NON_EMPTY_CHILDREN_SQL}
SELECT id, order_id,
       (SELECT count(*) FROM items WHERE parent_id = id) AS item_count,
       (SELECT count(*) FROM tags WHERE parent_id = id) AS tag_count,
       (SELECT sum(quantity * unit_price::DECIMAL(28, 2)) FROM items WHERE parent_id = id)
           AS goods_total,
       (SELECT sum(tax) FROM items WHERE parent_id = id) AS tax_total
FROM (SELECT DISTINCT id, order_id FROM stored_orders)
"""


def renest_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild one nested row per stored order, with its customer, items and tags.

    Arrays preserve the source record's element order and exclude duplicates and placeholder rows.
    """
    orders, items, tags = read_stored_tables(spark, sf_dir).values()
    customer = F.struct("customer_id", "customer_name", "customer_email").alias(
        "customer"
    )
    nested = orders.dropDuplicates(["id"]).select("id", "order_id", "status", customer)
    nested = nest_children(
        nested, items, F.struct(*payload_columns(items)), "order_items"
    )
    return nest_children(nested, tags, F.col("tag"), "order_tags")


NESTED_ORDERS_SQL = f"""
WITH {_NON_EMPTY_CHILDREN_SQL}
SELECT id, order_id, status, struct_pack(customer_id, customer_name, customer_email) AS customer,
       coalesce((SELECT list(struct_pack(item_id, product_name, category, quantity, unit_price,
                                         discount_type, discount_value, tax) ORDER BY child_id)
                 FROM items WHERE parent_id = id), []) AS order_items,
       coalesce((SELECT list(tag ORDER BY child_id) FROM tags WHERE parent_id = id), [])
           AS order_tags
FROM (SELECT DISTINCT * FROM stored_orders)
"""


def revenue_by_region_and_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate revenue by region and category from raw XML, using each order's latest version.

    Cancelled orders are filtered out after deduplication, so a cancellation also excludes the
    order's earlier versions.
    """
    item_paths = (
        f"OrderItems.Item.{name}" for name in ("_Category", "_Quantity", "_UnitPrice")
    )
    layout = ORDER_LAYOUT.select(
        "_OrderID", "_Status", "ShippingAddress.State", *item_paths
    )
    versions = parse_valid_records(
        read_records(spark, sf_dir, ORDERS), layout
    ).selectExpr(
        "_OrderID AS order_id",
        "record_id",
        "received_at",
        "_Status AS status",
        "ShippingAddress.State AS shipping_state",
        "OrderItems.Item AS items",
    )
    versions = versions.dropna(subset="order_id")
    latest = keep_latest(versions, "order_id", ["received_at", "record_id"])
    orders = with_region(
        latest.filter(F.col("status") != CANCELLED), sf_dir, "order_id"
    )
    line_items = orders.select("order_id", "region_name", F.inline("items"))
    return line_items.groupBy(
        F.coalesce("region_name", F.lit(UNKNOWN)).alias("region_name"),
        F.coalesce("_Category", F.lit(UNKNOWN)).alias("category"),
    ).agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count("*").alias("item_count"),
        F.sum(F.col("_Quantity") * F.col("_UnitPrice")).alias("revenue"),
    )
