"""Tables maintained incrementally from a stream of ingested records.

These jobs use order-independent aggregations and no watermarks, so records can arrive arbitrarily
late, and neither batch boundaries nor restarts affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.operators.extract import shred, shred_valid
from treemill.operators.inference import field_history
from treemill.operators.parse import CORRUPT_RECORD, parse_records
from treemill.operators.versions import keep_latest
from treemill.plans.feeds import ORDER_LAYOUT, TRANSACTION_LAYOUT
from treemill.plans.mapping import TableSpec
from treemill.sources.tables import RECORDS_SCHEMA
from treemill.streaming.keyed_table import KeyedTable
from treemill.streaming.runner import build_landing_reader, process_available

TRANSACTIONS = "transactions"
QUARANTINE = "set_aside"

_ORDER_VERSION = TableSpec(
    "order_versions",
    {
        "order_id": "_OrderID",
        "record_id": "record_id",
        "received_at": "received_at",
        "order_date": "_OrderDate",
        "status": "_Status",
        "customer_id": "Customer._CustomerID",
        "payment_amount": "Payment._Amount",
    },
)
_TRANSACTION_COLUMNS = {
    "transaction_id": "_TransactionID",
    "transaction_time": "_Timestamp",
    "account_number": "Account._AccountNumber",
    "amount": "Amount._VALUE",
    "currency": "Amount._Currency",
    "transaction_type": "TransactionType",
}


def read_record_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream ingested records from Parquet files as they arrive in ``folder``."""
    return (
        build_landing_reader(spark, max_files_per_batch)
        .schema(RECORDS_SCHEMA)
        .parquet(folder)
    )


def update_latest_orders(records: DataFrame, folder: str) -> KeyedTable:
    """Maintain a table of each order's most recently received version and its version count."""
    versions_df = shred_valid(records, ORDER_LAYOUT, _ORDER_VERSION).dropna(
        subset="order_id"
    )
    latest_df = keep_latest(versions_df, "order_id", ["received_at", "record_id"])
    return KeyedTable(folder, ["order_id"]).follow(latest_df)


def update_feed_quality(records: DataFrame, folder: str) -> KeyedTable:
    """Maintain counts of corrupt and incomplete orders per UTC day and sender."""
    layout = ORDER_LAYOUT.select("_OrderID", "_OrderDate", "Customer._CustomerID")
    is_valid = F.isnull(CORRUPT_RECORD)
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("received_at") / 86_400).cast("int")
    )
    metrics_df = (
        parse_records(records, layout)
        .groupBy(utc_day.alias("received_day"), "sender")
        .agg(
            F.count("*").alias("record_count"),
            F.count(CORRUPT_RECORD).alias("corrupt_count"),
            F.count_if(is_valid & F.isnull("_OrderID")).alias("null_order_ids"),
            F.count_if(is_valid & F.isnull("Customer._CustomerID")).alias(
                "null_customer_ids"
            ),
            F.min("_OrderDate").alias("oldest_order_date"),
        )
    )
    return KeyedTable(folder, ["received_day", "sender"]).follow(metrics_df)


def update_field_history(records: DataFrame, folder: str, row_tag: str) -> KeyedTable:
    """Track when each field path in a schemaless feed first appeared and became an array."""
    return KeyedTable(folder, ["field_path"]).follow(field_history(records, row_tag))


def append_unique_transactions(records: DataFrame, folder: str) -> None:
    """Append deduplicated transaction versions to the :data:`TRANSACTIONS` table.

    Versions are compared by their parsed values, so formatting differences are ignored. Corrupt
    records and records without a transaction ID are deduplicated and written to :data:`QUARANTINE`.
    Both tables are partitioned by batch.
    """
    source_columns = {
        "record_id": "record_id",
        "text": "text",
        "corrupt": CORRUPT_RECORD,
    }
    table_spec = TableSpec(TRANSACTIONS, _TRANSACTION_COLUMNS | source_columns)
    parsed_df = shred(
        records.withColumn("text", F.col("record_xml")), TRANSACTION_LAYOUT, table_spec
    )
    is_invalid = F.isnull("transaction_id")
    versions_df = parsed_df.select(
        *_TRANSACTION_COLUMNS,
        F.when(is_invalid, F.col("record_id")).alias("record_id"),
        F.when(is_invalid, F.col("text")).alias("record_xml"),
        F.isnotnull("corrupt").alias("is_corrupt"),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = {
            TRANSACTIONS: batch_df.filter(~is_invalid).select(*_TRANSACTION_COLUMNS),
            QUARANTINE: batch_df.filter(is_invalid).select(
                "record_id", "record_xml", "is_corrupt"
            ),
        }
        batch_df.persist()
        try:
            for table_name, df in outputs.items():
                df.write.mode("overwrite").parquet(
                    f"{folder}/{table_name}/batch_no={batch_id}"
                )
        finally:
            batch_df.unpersist()

    process_available(deduplicate_stream(versions_df), folder, write_batch, "update")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once. Requires the ``update`` output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences are in the same batch.
    Spark checkpoints each batch's timestamp, so a retried batch produces the same rows.
    """
    batch_time = F.current_timestamp()
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    aggregated_df = (
        df.withColumn("batch_time", batch_time).groupBy(df.columns).agg(is_new)
    )
    return aggregated_df.filter("is_new").drop("is_new")
