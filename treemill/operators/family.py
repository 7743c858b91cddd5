"""Operators for a parent table keyed by ``id`` and child tables referencing it by ``parent_id``.

Retried writes may have left exact duplicate rows. A *placeholder* is the child row written for a
parent with no children: every column except ``child_id`` and ``parent_id`` is null. Children are
always aggregated to one row per parent before joining, so high fan-out cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treemill.frames import column

CHILD_KEYS = ("child_id", "parent_id")


def payload_columns(children: DataFrame) -> list[str]:
    """Return the names of a child table's non-key columns."""
    return [name for name in children.columns if name not in CHILD_KEYS]


def is_placeholder(children: DataFrame) -> Column:
    """Return a predicate matching placeholder rows, which represent empty arrays."""
    return F.least(
        F.lit(True), *(column(name).isNull() for name in payload_columns(children))
    )


def drop_placeholders(children: DataFrame) -> DataFrame:
    """Drop child rows whose payload columns are all null."""
    return children.filter(~is_placeholder(children))


def aggregate_by_parent(
    children: DataFrame, key: str = "id", **aggregates: Column
) -> DataFrame:
    """Aggregate children to one row per parent, with ``parent_id`` aliased to ``key``.

    The result grows with the parent table and is already partitioned by the join key, so a
    sort-merge hint prevents it from being broadcast. Spark underestimates its size because it
    assumes one element per array.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return children.groupBy(F.col("parent_id").alias(key)).agg(*agg_exprs).hint("merge")


def with_child_counts(
    parents: DataFrame, children: Mapping[str, DataFrame], key: str = "id"
) -> DataFrame:
    """Add each parent's row count per child table, in columns named by the keys of ``children``."""
    for name, child_df in children.items():
        parents = parents.join(
            aggregate_by_parent(child_df, key, **{name: F.count("*")}), key, "left"
        )
    return parents.fillna(0, list(children))


def nest_children(
    parents: DataFrame, children: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Collect ``value`` from each parent's children into an array ordered by ``child_id``.

    Placeholders and duplicate rows are dropped, and a parent with no children gets an empty array.
    Each array is bounded by the size of its source record.
    """
    sorted_children = F.sort_array(
        F.collect_set(F.struct("child_id", value.alias("value")))
    )
    arrays_df = aggregate_by_parent(
        drop_placeholders(children), **{output_col: sorted_children["value"]}
    )
    return parents.join(arrays_df, "id", "left").withColumn(
        output_col, F.coalesce(column(output_col), F.array())
    )


def orphans(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each unmatched ``parent_id`` with its ``orphan_rows`` count and ``first_child_id``."""
    child_stats = aggregate_by_parent(
        children, orphan_rows=F.count("*"), first_child_id=F.min("child_id")
    )
    unmatched_df = child_stats.join(parents.select("id").distinct(), "id", "anti")
    return unmatched_df.withColumnRenamed("id", "parent_id")


def fan_out(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the distribution of children per parent, excluding placeholders and duplicates.

    ``parents_without_rows`` counts parents that have neither children nor a placeholder.
    """
    flagged_df = children.select(
        *CHILD_KEYS, is_placeholder(children).alias("is_placeholder")
    )
    child_counts = aggregate_by_parent(
        flagged_df.distinct(), found=F.count_if(~F.col("is_placeholder"))
    )
    return (
        parents.select("id")
        .distinct()
        .join(child_counts, "id", "left")
        .groupBy(F.zeroifnull("found").alias("child_count"))
        .agg(
            F.count("*").alias("parent_count"),
            F.count_if(F.isnull("found")).alias("parents_without_rows"),
        )
    )


def find_duplicate_keys(parents: DataFrame, business_key: str) -> DataFrame:
    """Return the non-null ``id`` and business key values that occur in more than one row."""
    row_counts = parents.groupBy("id", business_key, "ingestion_timestamp").count()
    key_counts = row_counts.unpivot(
        ["ingestion_timestamp", "count"],
        ["id", business_key],
        "key_column",
        "key_value",
    )
    is_unique_id = (F.col("key_column") == "id") & (F.col("count") == 1)
    return (
        key_counts.filter(F.col("key_value").isNotNull() & ~is_unique_id)
        .groupBy("key_column", "key_value")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_ids"),
            F.min("ingestion_timestamp").alias("first_loaded"),
            F.max("ingestion_timestamp").alias("last_loaded"),
        )
        .filter(F.col("row_count") > 1)
    )
