"""Queries that extract individual tables from a feed's records using its layout."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from treemill.operators.extract import shred, shred_valid, with_stable_keys
from treemill.operators.parse import parse_records
from treemill.plans import feeds
from treemill.plans.feeds import ORDER_LAYOUT, ORDERS, PATIENT_LAYOUT, PATIENTS, TEXT
from treemill.plans.layout import Layout
from treemill.plans.mapping import TableSpec
from treemill.sources.tables import read_records


def order_items_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one typed row per order item, with its order's keys.

    An order without items gets a placeholder row with ``item_no`` 0, so an inner join with the
    main table drops no orders.
    """
    columns = {
        "parent_id": "record_id",
        "order_id": "_OrderID",
        **feeds.ORDER_ITEMS.columns,
    }
    table = TableSpec("order_items", columns, positions=("item_no",), row_id="child_id")
    return shred(read_records(spark, sf_dir, ORDERS), ORDER_LAYOUT, table)


def order_tags_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per order tag, or a placeholder row for an order without tags.

    The placeholder has ``tag_no`` 0, which distinguishes it from a tag that is present but empty.
    """
    table = replace(feeds.ORDER_TAGS, positions=("tag_no",))
    return shred(read_records(spark, sf_dir, ORDERS), ORDER_LAYOUT, table)


def transaction_tags_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per transaction tag, or a single row for an empty ``Tags`` element.

    Transactions without a ``Tags`` element are omitted to avoid unnecessary placeholder rows.
    """
    records = read_records(spark, sf_dir, feeds.TRANSACTIONS)
    return shred(records, feeds.TRANSACTION_LAYOUT, feeds.TRANSACTION_TAGS)


def patient_visits_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per visit, with its diagnosis code and text.

    A patient without visits gets a placeholder row. Visit IDs are not unique even within a patient,
    so rows are identified by ``visit_no``, the visit's position in the record.
    """
    return shred(
        read_records(spark, sf_dir, PATIENTS), PATIENT_LAYOUT, feeds.PATIENT_VISITS
    )


def visit_prescriptions_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per prescription, with placeholders for visits and patients without children.

    ``record_id`` and ``visit_no`` form the join key to visits. A missing level has position 0.
    """
    return shred(
        read_records(spark, sf_dir, PATIENTS),
        PATIENT_LAYOUT,
        feeds.PATIENT_PRESCRIPTIONS,
    )


def prescription_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one denormalized row per prescription, with its visit and patient fields.

    Analysts can query the result without joins and without filtering out placeholder rows.
    """
    columns = {
        "record_id": "record_id",
        "patient_id": "_PatientID",
        "date_of_birth": "_DateOfBirth",
        "visit_date": "Visits.Visit._VisitDate",
        "diagnosis_code": "Visits.Visit.Diagnosis._Code",
        "drug_name": "Visits.Visit.Prescriptions.Prescription._DrugName",
        "dosage": "Visits.Visit.Prescriptions.Prescription._Dosage",
    }
    table = TableSpec(
        "prescription_details", columns, positions=("visit_no", "prescription_no")
    )
    return shred_valid(read_records(spark, sf_dir, PATIENTS), PATIENT_LAYOUT, table)


def stable_row_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate deterministic surrogate keys for each order record and its items.

    Keys are hashes of a row's position in its chunk, so tables from different runs can be joined.
    """
    layout = ORDER_LAYOUT.select("OrderItems.Item._ItemID")
    parsed_df = parse_records(read_records(spark, sf_dir, ORDERS), layout)
    return with_stable_keys(parsed_df, "OrderItems.Item", "item_no").select(
        "record_id",
        "item_no",
        "row_key",
        "parent_key",
        "source_file",
        F.current_timestamp().alias("ingestion_timestamp"),
    )


def line_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per order item, with the exact product of its quantity and unit price.

    Placeholder rows are omitted. The total excludes discount and tax, and is null if either factor
    is missing or fails conversion.
    """
    columns = feeds.ORDER_ITEMS.select("item_id", "quantity", "unit_price")
    table = TableSpec(
        "lines", {"record_id": "record_id", **columns}, positions=("item_no",)
    )
    line_items = shred_valid(read_records(spark, sf_dir, ORDERS), ORDER_LAYOUT, table)
    return line_items.withColumn("line_total", F.col("quantity") * F.col("unit_price"))


def filter_loadable_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders that have an order ID, a customer ID and a status other than ``Cancelled``.

    Each record is evaluated independently, and the status is compared without normalization.
    """
    columns = feeds.ORDER_MAIN.select("order_id", "order_date", "customer_id", "status")
    required = ("order_id", "customer_id")
    table = TableSpec(
        "orders", {"record_id": "record_id", **columns}, required=required
    )
    orders = shred_valid(read_records(spark, sf_dir, ORDERS), ORDER_LAYOUT, table)
    return orders.filter(F.col("status") != feeds.CANCELLED)


def unify_order_layouts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return order items with status, product and category coalesced from attribute or element.

    Producers use either form. The attribute takes precedence, falling back to the element if null.
    """
    item_fields = {
        "_ProductName": TEXT,
        "ProductName": TEXT,
        "_Category": TEXT,
        "Category": TEXT,
    }
    order_fields = {"_OrderID": LongType(), "_Status": TEXT, "Status": TEXT}
    layout = Layout.of(
        ORDERS.row_tag, {**order_fields, "OrderItems": {"Item": [item_fields]}}
    )
    columns = {
        path.rpartition(".")[2]: path for path in ("record_id", *layout.leaves())
    }
    table = TableSpec("either_layout", columns, positions=("item_no",))
    return shred_valid(
        read_records(spark, sf_dir, ORDERS), layout, table, outer=True
    ).select(
        "record_id",
        "item_no",
        F.col("_OrderID").alias("order_id"),
        F.coalesce("_Status", "Status").alias("status"),
        F.coalesce("_ProductName", "ProductName").alias("product_name"),
        F.coalesce("_Category", "Category").alias("category"),
    )
