"""Queries for data cleaning, deduplication and duplicate classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from treemill.functions import convert
from treemill.functions.markup import escape
from treemill.functions.tree import canonicalize_record
from treemill.jobs.maintenance import deduplicate_table
from treemill.operators import profile
from treemill.operators.parse import parse_valid_records
from treemill.operators.versions import classify_duplicates, keep_first
from treemill.plans.feeds import CATALOG, MONEY, ORDER_LAYOUT, ORDERS, TEXT, UNKNOWN
from treemill.plans.layout import Layout
from treemill.sources.tables import read_records, read_table
from treemill.staging import new_folder

# In compact form, the opening tag ends at the first ">" and no value contains a literal quote.
_COMPACT_ORDER_ID = r'\A<Order(?: [^=>]++="[^"]*+")*? OrderID="([^"]*)"'


def clean_amounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return safely cast, zero-defaulted and stripped payment amounts, with a validity flag.

    Stripping non-numeric characters recovers amounts such as ``$1,204.50`` but drops the sign, so
    both conversions are returned.
    """
    amount_col = "payment_amount"
    orders = (
        read_table(spark, sf_dir, "stored_orders").select("id", amount_col).distinct()
    )
    return orders.select(
        "id",
        convert.convert(amount_col, MONEY).alias("safe_amount"),
        convert.convert_or_default(amount_col, MONEY, 0).alias("amount_or_zero"),
        convert.convert_digits(amount_col, MONEY).alias("stripped_amount"),
        convert.is_positive_number(amount_col).alias("is_valid"),
    )


CLEAN_AMOUNTS_SQL = r"""
WITH texts AS (
    SELECT DISTINCT id,
           regexp_extract(payment_amount,
               '^[ \t\r\n]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[ \t\r\n]*$', 1) AS number,
           regexp_extract(regexp_replace(payment_amount, '[^0-9.]', '', 'g'),
               '^(\d+\.?\d*|\.\d+)$') AS digits
    FROM stored_orders
)
SELECT id, TRY_CAST(number AS DECIMAL(18, 2)) AS safe_amount,
       coalesce(safe_amount, 0)::DECIMAL(18, 2) AS amount_or_zero,
       TRY_CAST(digits AS DECIMAL(18, 2)) AS stripped_amount,
       coalesce(TRY_CAST(number AS DOUBLE) > 0 AND isfinite(TRY_CAST(number AS DOUBLE)), false)
           AS is_valid
FROM texts
"""


def flags_and_defaults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive a flag from the catalog's ``IsActive``, and fill missing names, origins and stock.

    The output contains no nulls. Only the exact string ``true`` counts as active.
    """
    fields = {"Name": TEXT, "Origin": TEXT, "IsActive": TEXT, "Stock": IntegerType()}
    records = read_records(spark, sf_dir, CATALOG)
    return parse_valid_records(records, Layout.of(CATALOG.row_tag, fields)).select(
        "record_id",
        convert.is_true("IsActive").alias("is_active"),
        F.coalesce("Name", F.lit(UNKNOWN)).alias("entry_name"),
        F.coalesce("Origin", F.lit(UNKNOWN)).alias("origin"),
        F.zeroifnull("Stock").alias("stock"),
    )


def conversion_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every value in the order feed that a typed load would silently convert to null.

    Each row includes the location and raw value so that the producer can correct it.
    """
    return profile.conversion_failures(
        read_records(spark, sf_dir, ORDERS), ORDER_LAYOUT, "item_no"
    )


def escape_xml_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Escape each document's text for use in an XML element or attribute.

    Ampersands in existing entities are escaped too, so unescaping always restores the original.
    """
    documents = read_table(spark, sf_dir, "documents")
    return documents.select("doc_id", escape("text").alias("escaped"))


ESCAPED_TEXT_SQL = """
SELECT doc_id,
       text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
           .replace('"', '&quot;').replace('''', '&apos;') AS escaped
FROM documents
"""


def compact_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid order record in compact form, with its byte size before and after.

    Chunks store this canonical form, in which records that differ only in formatting are equal.
    """
    return _with_compact_xml(read_records(spark, sf_dir, ORDERS)).select(
        "record_id",
        "compact_xml",
        F.octet_length("record_xml").cast("bigint").alias("bytes_before"),
        F.octet_length("compact_xml").cast("bigint").alias("bytes_after"),
    )


def find_resent_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each subsequent record of an order as a duplicate or a revision of an earlier one.

    Records are compared in compact form, so indentation and comment changes are not revisions.
    """
    order_id = F.regexp_extract("compact_xml", _COMPACT_ORDER_ID, 1)
    compact_df = _with_compact_xml(read_records(spark, sf_dir, ORDERS))
    records = compact_df.withColumn("order_id", order_id).select(
        "record_id",
        "received_at",
        convert.convert("order_id", ORDER_LAYOUT.schema["_OrderID"].dataType).alias(
            "order_id"
        ),
        F.unhex(F.sha2("compact_xml", 256)).alias("content_hash"),
    )
    return classify_duplicates(records.dropna(subset="order_id"), "order_id")


def keep_first_per_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate stored orders to the earliest ingested row per order, with a version count.

    The row is kept as is: its nulls are not backfilled from later versions.
    """
    orders = read_table(spark, sf_dir, "stored_orders")
    return keep_first(orders, "order_id", "ingestion_timestamp", "id")


DEDUPLICATE_ORDERS_SQL = """
SELECT *, count(*) OVER versions AS version_count
FROM (SELECT DISTINCT * FROM stored_orders)
WINDOW versions AS (PARTITION BY order_id, CASE WHEN order_id IS NULL THEN id END)
QUALIFY row_number() OVER (versions ORDER BY ingestion_timestamp, id) = 1
"""


def drop_duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the stored items, removing duplicates caused by write retries.

    Otherwise identical items with different ``child_id`` values are legitimate and are kept.
    """
    items = read_table(spark, sf_dir, "stored_items")
    deduplicated, _ = deduplicate_table(items, "child_id", new_folder(spark, "items"))
    return deduplicated.rows


DISTINCT_ITEMS_SQL = "SELECT DISTINCT * FROM stored_items"


def _with_compact_xml(records: DataFrame) -> DataFrame:
    compact_xml = canonicalize_record("record_xml", ORDERS.row_tag)
    return records.withColumn("compact_xml", compact_xml).dropna(subset="compact_xml")
