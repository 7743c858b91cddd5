"""Schemas and readers for the tables in a warehouse folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treemill.frames import repartition_if_small
from treemill.plans.feeds import FEEDS, Feed

RECORDS_SCHEMA = """record_id bigint, sender string, source_file string, record_no int,
    received_at timestamp, record_xml string"""

# Explicit schemas avoid the Spark job needed for schema inference.
SCHEMAS = {
    **{f"{feed.name}_records": RECORDS_SCHEMA for feed in FEEDS},
    "order_files": "file_id bigint, sender string, received_at timestamp, file_text string",
    "catalog_files": "file_id bigint, sender string, received_at timestamp, file_bytes binary",
    "stored_orders": """id bigint, ingestion_timestamp timestamp, source_file string,
        order_id bigint, order_date date, status string,
        customer_id string, customer_name string, customer_email string, customer_member_since date,
        payment_method string, payment_card_type string, payment_last_four string,
        payment_amount string, notes string,
        shipping_street string, shipping_city string, shipping_state string, shipping_zip string,
        shipping_country string,
        billing_street string, billing_city string, billing_state string, billing_zip string,
        billing_country string""",
    "stored_items": """child_id bigint, parent_id bigint, item_id string, product_name string,
        category string, quantity int, unit_price decimal(18,2), discount_type string,
        discount_value decimal(18,2), tax decimal(18,2)""",
    "stored_tags": "child_id bigint, parent_id bigint, tag string",
    "customer_accounts": "customer_id string, segment string, opened_on date",
    "state_regions": "state_code string, state_name string, region_name string",
    "mapping_files": "mapping_name string, row_tag string, mapping_json string",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, warehouse: str, table_name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{warehouse}/{table_name}.parquet"
    )


def read_intake(spark: SparkSession, warehouse: str, feed: Feed) -> DataFrame:
    """Read a feed's raw intake table, with one row per received record."""
    return read_table(spark, warehouse, f"{feed.name}_records")


def deduplicate_records(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop exact duplicates to keep one row per ``record_id``; only at-least-once feeds need this."""
    return df.distinct() if feed.at_least_once else df


def read_records(spark: SparkSession, warehouse: str, feed: Feed) -> DataFrame:
    """Read a feed's records for parsing, deduplicated and repartitioned if needed to use all cores."""
    return repartition_if_small(
        deduplicate_records(read_intake(spark, warehouse, feed), feed)
    )
