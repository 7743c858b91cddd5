"""Parse records with an unknown schema into rows of XML elements and attributes."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treemill.functions.tree import record_nodes, record_paths
from treemill.operators.parse import RECORD_XML


def field_path(xpath: Column) -> Column:
    """Convert an XPath to a dotted field path, e.g. ``/Price/@Currency`` to ``Price._Currency``."""
    return F.translate(F.substr(xpath, F.lit(2)), "/@", "._")


def read_nodes(records: DataFrame, row_tag: str) -> DataFrame:
    """Replace each record's XML with a ``nodes`` array, dropping corrupt records.

    See :func:`treemill.functions.tree.record_nodes` for the node schema.
    """
    parsed_df = records.withColumn("nodes", record_nodes(RECORD_XML, row_tag))
    return parsed_df.drop(RECORD_XML).filter("nodes IS NOT NULL")


def explode_nodes(parsed_df: DataFrame) -> DataFrame:
    """Explode :func:`read_nodes` output into one row per node, with a 0-based ``node_no``."""
    nodes = parsed_df.selectExpr(
        "* EXCEPT (nodes)", "posexplode(nodes) AS (node_no, node)"
    )
    return nodes.selectExpr("* EXCEPT (node)", "node.*")


def explode_paths(records: DataFrame, row_tag: str) -> DataFrame:
    """Explode each well-formed record into one ``field_path, is_list`` row per path it contains."""
    return records.select("*", F.inline(record_paths(RECORD_XML, row_tag))).drop(
        RECORD_XML
    )


def list_attributes(records: DataFrame, row_tag: str) -> DataFrame:
    """Return every attribute of every element, numbered in document order within its record."""
    attributes = explode_nodes(read_nodes(records, row_tag)).filter(
        F.col("xpath").contains("@")
    )
    return attributes.select(
        "record_id",
        (F.col("node_no") + 1 - F.col("element_no")).alias("attribute_no"),
        "element_no",
        field_path(F.col("xpath")).alias("field_path"),
        F.col("value").alias("attribute_value"),
    )


def child_values(nodes: Column, tag: str, ignore_prefix: bool = False) -> Column:
    """Return the values of a record's direct children named ``tag``, in document order.

    A namespace prefix, declared or not, counts as part of the name unless ``ignore_prefix`` is set.
    """
    prefix_pattern = "(?:[^/@]*:)?" if ignore_prefix else ""
    pattern = rf"\A/{prefix_pattern}{re.escape(tag)}\z"
    return F.filter(nodes, lambda node: node["xpath"].rlike(pattern))["value"]


def unnest_records(
    records: DataFrame, row_tag: str, container_tag: str, fields: dict[str, str]
) -> DataFrame:
    """Flatten records recursively nested in ``container_tag`` elements into one table.

    Each entry gets a ``trail``, a materialized path of sibling positions such as ``1.3.2``, plus
    ``parent_trail``, ``depth`` and ``descendant_count``. ``fields`` maps extra output columns to
    the entry's own attributes (``@ID``) or child elements (``Name``; the last one if repeated).
    Requires a single shuffle on ``record_id``, regardless of nesting depth.
    """
    entry_pattern = rf"\A(?:/{re.escape(container_tag)}/{re.escape(row_tag)})*+"
    nodes = (
        explode_nodes(read_nodes(records.select("record_id", RECORD_XML), row_tag))
        .withColumn("field", F.regexp_replace("xpath", entry_pattern + "/?", ""))
        .filter(F.col("field").isin("", *fields.values()))
        .withColumn("depth", F.expr("cast(regexp_count(xpath, '/') div 2 AS int)"))
        .repartition("record_id")
    )
    # Forward-fill the lineage: a field belongs to the most recent entry at the same depth.
    depth_window = Window.partitionBy("record_id", "depth").orderBy("node_no")
    entry_lineage = F.when(F.col("field") == "", F.col("lineage"))
    entries = (
        nodes.withColumn(
            "entry", F.last(entry_lineage, ignorenulls=True).over(depth_window)
        )
        .groupBy("record_id", "entry", "depth")
        .agg(
            F.count("*").alias("node_count"),
            *(
                F.max_by(
                    "value", F.when(F.col("field") == field, F.col("node_no"))
                ).alias(name)
                for name, field in fields.items()
            ),
        )
    )

    # Build a closure table with one row per (entry, ancestor) pair, including the entry itself.
    # An ancestor's lineage is a prefix of the entry's.
    ancestors = entries.withColumn(
        "level", F.explode(F.sequence(F.lit(0), "depth"))
    ).withColumns(
        {
            "ancestor": F.expr("substring_index(entry, '/', 2 * level + 1)"),
            "ancestors_parent": F.expr(
                "substring_index(entry, '/', greatest(2 * level - 1, 0))"
            ),
        }
    )
    path_no = F.substring_index("ancestor", "/", -1).try_cast("int")
    sibling_window = Window.partitionBy(
        "record_id", "level", "ancestors_parent"
    ).orderBy(path_no)
    ancestors = ancestors.withColumns(
        {
            "place": F.dense_rank().over(sibling_window),
            "below": F.count("*").over(sibling_window.rangeBetween(0, 0)) - 1,
        }
    )
    hierarchy_df = ancestors.groupBy("record_id", "entry", "depth", *fields).agg(
        F.sort_array(F.collect_list(F.struct("level", "place")))["place"].alias(
            "places"
        ),
        F.max_by("below", "level").alias("descendant_count"),
    )
    positions = F.col("places").cast("array<string>")
    return hierarchy_df.select(
        "record_id",
        F.array_join(positions, ".").alias("trail"),
        F.nullif(F.array_join(F.slice(positions, 1, "depth"), "."), F.lit("")).alias(
            "parent_trail"
        ),
        "depth",
        *fields,
        "descendant_count",
    )
