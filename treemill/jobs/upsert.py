"""Upsert incoming orders into the existing order tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from treemill.commits import CommitLog
from treemill.frames import union_all
from treemill.functions.convert import convert
from treemill.operators.extract import extract_table
from treemill.operators.family import is_placeholder
from treemill.operators.joins import join_skewed
from treemill.operators.parse import CORRUPT_RECORD, parse_records
from treemill.plans.feeds import (
    ORDER_ITEMS,
    ORDER_LAYOUT,
    ORDER_MAIN,
    ORDER_TABLES,
    ORDER_TAGS,
)
from treemill.plans.mapping import MAIN_TABLE, TableSpec
from treemill.session import CASE_SENSITIVE, scoped_settings
from treemill.sinks.parquet import write_table, write_tables
from treemill.staging import scratch_folder

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

_CHILDREN = (ORDER_ITEMS, ORDER_TAGS)
_HISTORY_COLUMNS = ("origin", "origin_id", "change_kind")


class OrderStore:
    """The main, item and tag tables, deduplicated to one version of each order.

    The first merge starts from the ``initial`` tables, which come from regular loads and may
    contain duplicates. Merges are atomic for readers: each writes a new generation of all three
    tables and commits it last. Rejected rows are written next to the tables as ``set_aside_*``.

    Main rows record their lineage (``origin``, ``origin_id``) and the merge action applied
    (``change_kind``); child rows have a placeholder flag.
    """

    def __init__(self, spark: SparkSession, folder: str, initial: Tables) -> None:
        self._spark = spark
        self._folder = folder
        self._initial = initial
        self._commits = CommitLog(folder)

    @property
    def generation(self) -> int:
        """The number of merges that changed the tables."""
        return self._commits.count()

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest generation."""
        if self.generation:
            return self._spark.read.parquet(
                f"{self._folder}/generation-{self.generation}/{name}"
            )
        df = self._initial[name]
        if name == MAIN_TABLE:
            origin_exprs = ("'stored' AS origin", "id AS origin_id")
            return df.dropDuplicates(["id"]).selectExpr("*", *origin_exprs)
        return df.distinct().withColumn("is_placeholder", is_placeholder(df))

    def merge(self, records: DataFrame) -> bool:
        """Upsert the latest version of each order; return whether a new generation was committed.

        Orders are replaced in full, including child rows. The latest ``ingestion_timestamp`` or
        ``received_at`` takes precedence; ties prefer a feed record over a stored row, then the
        higher id. Merging the same records again is idempotent. Versions are selected using only
        key columns, so only the selected rows are shuffled.
        """
        generation = self.generation
        current = {table.name: self.read(table.name) for table in ORDER_TABLES}
        next_id = _next_available_id(current if generation else self._initial)
        with scratch_folder(self._spark) as scratch:
            feed_df = _stage_feed(records, f"{scratch}/feed")
            latest_versions = write_table(
                _select_latest_versions(current[MAIN_TABLE], feed_df, next_id),
                f"{scratch}/winners",
                metrics={"changed": F.count_if(F.col("change_kind") != "kept")},
            )
            changed_count = latest_versions.metrics["changed"]
            log.info(
                "%d of %d orders are new or updated",
                changed_count,
                latest_versions.row_count,
            )

            output_tables = {"set_aside_records": _rejected_feed_records(feed_df)}
            is_new_generation = changed_count > 0 or not generation
            if is_new_generation:
                output_tables |= _merge_tables(
                    current, feed_df, latest_versions.rows, next_id
                )
            if not generation:
                output_tables |= _rejected_initial_rows(self._initial)
            write_tables(output_tables, f"{self._folder}/generation-{generation + 1}")
        if is_new_generation:
            self._commits.commit(
                orders=latest_versions.row_count, changed=changed_count
            )
        return is_new_generation


def _next_available_id(tables: Tables) -> int:
    ids = union_all(
        df.selectExpr("id" if name == MAIN_TABLE else "child_id AS id")
        for name, df in tables.items()
    )
    return ids.selectExpr("greatest(max(id), 0) + 1").first()[0]


def _stage_feed(records: DataFrame, path: str) -> DataFrame:
    """Parse and stage the records once; those without an ``order_id`` keep their raw ``text``."""
    incoming_df = records.selectExpr(
        "record_id",
        "source_file",
        "received_at AS ingestion_timestamp",
        "record_xml",
        "record_xml AS text",
    )
    with scoped_settings(records.sparkSession, CASE_SENSITIVE):
        feed_df = (
            parse_records(incoming_df, ORDER_LAYOUT.as_text())
            .withColumn("order_id", convert("_OrderID", LongType()))
            .withColumn("text", F.when(F.isnull("order_id"), F.col("text")))
        )
        return write_table(feed_df, path, large_rows=True).rows


def _select_latest_versions(
    main_df: DataFrame, feed_df: DataFrame, next_id: int
) -> DataFrame:
    """Return the post-merge ``id``, ``origin_id`` and ``change_kind`` of each order."""
    common_columns = ("order_id", "ingestion_timestamp")
    stored_df = main_df.selectExpr(
        *common_columns, "origin = 'feed' AS from_feed", "origin_id", "id"
    )
    incoming_df = feed_df.selectExpr(
        *common_columns, "true AS from_feed", "record_id AS origin_id", "NULL AS id"
    )
    # A replayed record ties with its stored row; id breaks the tie, as only the stored row has one.
    precedence = F.struct("ingestion_timestamp", "from_feed", "origin_id", "id")
    return (
        stored_df.unionByName(incoming_df)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.max(precedence).alias("winner"), F.count("id").alias("stored_rows"))
        .selectExpr(
            f"coalesce(winner.id, monotonically_increasing_id() + {next_id}) AS id",
            "winner.origin_id",
            """CASE WHEN winner.id IS NOT NULL THEN 'kept'
                    WHEN stored_rows > 0 THEN 'updated'
                    ELSE 'inserted' END AS change_kind""",
        )
    )


def _merge_tables(
    current: Tables, feed_df: DataFrame, latest_versions: DataFrame, next_id: int
) -> Tables:
    """Build the three merged tables from the unchanged stored rows and the upserted records."""
    is_unchanged = F.col("change_kind") == "kept"
    unchanged_ids = latest_versions.filter(is_unchanged).select("id", "change_kind")
    upserts = (
        feed_df.withColumnRenamed("record_id", "origin_id")
        .join(latest_versions.filter(~is_unchanged), "origin_id")
        .withColumns({"record_id": F.col("id"), "origin": F.lit("feed")})
    )

    def extract_upserts(spec: TableSpec) -> DataFrame:
        stored_types = {
            field.name: field.dataType for field in current[spec.name].schema
        }
        return extract_table(upserts, replace(spec, types=stored_types))

    main_columns = ORDER_MAIN.columns | {name: name for name in _HISTORY_COLUMNS}
    unchanged_orders = current[MAIN_TABLE].drop("change_kind").join(unchanged_ids, "id")
    merged = {
        MAIN_TABLE: unchanged_orders.unionByName(
            extract_upserts(TableSpec(MAIN_TABLE, main_columns))
        )
    }

    unchanged_parent_ids = unchanged_ids.selectExpr("id AS parent_id")
    for spec in _CHILDREN:
        stored_df = current[spec.name]
        unchanged_children = join_skewed(
            stored_df, unchanged_parent_ids, ["parent_id"], "child_id", "semi"
        )
        new_children = extract_upserts(
            replace(spec, positions=("position",), row_id="child_id")
        ).withColumns(
            {
                "child_id": F.col("child_id") + next_id,
                "is_placeholder": F.col("position") == 0,
            }
        )
        merged[spec.name] = unchanged_children.unionByName(
            new_children.drop("position")
        ).select(stored_df.columns)
    return merged


def _rejected_feed_records(feed_df: DataFrame) -> DataFrame:
    return feed_df.filter("order_id IS NULL").selectExpr(
        "record_id",
        "source_file",
        "text AS record_xml",
        f"nvl2({CORRUPT_RECORD}, 'corrupt', 'no_order_id') AS reason",
    )


def _rejected_initial_rows(initial: Tables) -> Tables:
    """Return stored orders with a null order id, their child rows, and orphaned child rows."""
    main_df = initial[MAIN_TABLE]
    valid_parent_ids = (
        main_df.dropna(subset="order_id").selectExpr("id AS parent_id").distinct()
    )
    rejected = {
        f"set_aside_{MAIN_TABLE}": main_df.filter("order_id IS NULL").distinct()
    }
    for spec in _CHILDREN:
        children = initial[spec.name].distinct()
        unmatched_df = join_skewed(
            children, valid_parent_ids, ["parent_id"], "child_id", "anti"
        )
        rejected[f"set_aside_{spec.name}"] = unmatched_df
    return rejected
