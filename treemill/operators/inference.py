"""Infer a feed's schema from its records.

All per-path statistics are plain aggregates over nodes, so each task shuffles one row per path
regardless of how many records it reads, and the result is independent of record order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treemill.frames import repartition_if_small
from treemill.functions.convert import SPACE, convert_sql
from treemill.functions.sql import to_columns, matches
from treemill.operators.nodes import (
    explode_nodes,
    explode_paths,
    field_path,
    read_nodes,
)
from treemill.operators.parse import RECORD_XML
from treemill.plans.layout import (
    REST_FIELD,
    VALUE_FIELD,
    Layout,
    declared_name,
    parse_type_name,
)

# In order of precedence: a path is inferred as the first type that all its values convert to.
VALUE_TYPES = ("boolean", "bigint", "double", "date", "timestamp", "string")

# Spark cannot plan schemas that are much wider or deeper than this.
MAX_LAYOUT_PATHS = 20_000
MAX_LAYOUT_DEPTH = 64

# Numbers that round-trip without losing a sign or digit: no plus sign, no leading zeros, and at
# most 15 digits for a double.
_LOSSLESS_PATTERNS = {
    "bigint": r"(?:0|-?[1-9][0-9]*)",
    "double": r"-?(?!0[0-9])(?:\.?[0-9]){1,15}\.?(?:[eE][+-]?[0-9]{1,2})?",
}


def infer_fields(parsed_df: DataFrame, *group_by: str) -> DataFrame:
    """Infer metadata for each ``xpath``, at any depth, in the output of ``read_nodes``.

    Returns one row per path (and group, if given) with the dotted ``field_path``, ``is_list``
    (repeats under one parent), ``is_nested`` (has attributes or children), ``record_count``,
    ``value_type`` (all values convert to it) and ``load_type`` (all values convert losslessly).
    Both types are null if the path has no values.
    """
    nodes = explode_nodes(parsed_df).filter("node_no > 0")
    fields = nodes.groupBy(*group_by, "xpath").agg(
        *to_columns(
            "bool_or(is_repeat) AS is_list",
            "bool_or(is_nested) AS is_nested",
            "count_if(path_no = 1) AS record_count",
            "count_if(is_first) AS first_count",
            f"bit_and({_type_bitmask('value')}) AS type_bits",
        )
    )
    return fields.withColumns(
        {
            "field_path": field_path(F.col("xpath")),
            "value_type": _type_from_bitmask("type_bits"),
            "load_type": _type_from_bitmask(
                f"shiftright(type_bits, {len(VALUE_TYPES)})"
            ),
        }
    )


def merge_by_field_path(fields: DataFrame, *group_by: str) -> DataFrame:
    """Merge :func:`infer_fields` rows that share a ``field_path``, counting each record once."""
    return fields.groupBy(*group_by, "field_path").agg(
        F.bool_or("is_list").alias("is_list"),
        F.bool_or("is_nested").alias("is_nested"),
        F.sum("first_count").alias("record_count"),
        _type_from_bitmask("bit_and(type_bits)").alias("value_type"),
    )


def build_layout(fields: DataFrame, row_tag: str) -> Layout:
    """Build a layout that losslessly reads every value found by :func:`infer_fields`.

    If the feed exceeds the depth or path limit, the top two levels take priority, followed by the
    most frequent paths. Values of the remaining paths go into the layout's ``#rest`` field.
    """
    depth = F.regexp_count("xpath", F.lit("/"))
    # This sort order puts every parent before its children.
    sorted_fields = fields.orderBy(
        depth > MAX_LAYOUT_DEPTH, depth > 2, F.desc("record_count"), "xpath"
    )
    rows = sorted_fields.limit(MAX_LAYOUT_PATHS + 1).collect()
    selected_rows = [
        row
        for row in rows[:MAX_LAYOUT_PATHS]
        if row.xpath.count("/") <= MAX_LAYOUT_DEPTH
    ]
    parent_xpaths = {row.xpath.rpartition("/")[0] for row in selected_rows}
    struct_specs: dict[str, dict] = {"": {}}
    for row in sorted(selected_rows, key=lambda row: row.xpath):
        parent_xpath, _, node_name = row.xpath.rpartition("/")
        spec = row.load_type or "string"
        if row.is_nested:
            has_value_field = row.load_type or row.xpath not in parent_xpaths
            spec = struct_specs[row.xpath] = (
                {VALUE_FIELD: spec} if has_value_field else {}
            )
        struct_specs[parent_xpath][declared_name(node_name)] = (
            [spec] if row.is_list else spec
        )
    return Layout.of(
        row_tag,
        struct_specs[""] | ({REST_FIELD: "string"} if selected_rows != rows else {}),
    )


def infer_layout(records: DataFrame, row_tag: str) -> Layout:
    """Infer a layout from all records."""
    parsed_df = read_nodes(records.select(RECORD_XML), row_tag)
    return build_layout(infer_fields(parsed_df), row_tag)


def sample_fields(
    records: DataFrame, row_tag: str, fraction: float, seed: int = 1
) -> DataFrame:
    """Estimate a feed's field paths and their record counts by parsing only a sample."""
    paths = explode_paths(
        repartition_if_small(records.select(RECORD_XML).sample(fraction, seed)), row_tag
    )
    return paths.groupBy("field_path").agg(
        F.bool_or("is_list").alias("is_list"),
        F.round(F.count("*") / fraction).cast("bigint").alias("estimated_records"),
    )


def find_unknown_fields(records: DataFrame, layout: Layout) -> DataFrame:
    """Return paths not in the layout, with record and sender counts and first/last seen times."""
    paths = explode_paths(
        records.select("sender", "received_at", RECORD_XML), layout.row_tag
    )
    return (
        paths.filter(~F.col("field_path").isin(layout.paths()))
        .groupBy("field_path")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("sender").alias("sender_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def find_conflicting_fields(records: DataFrame, row_tag: str) -> DataFrame:
    """Return paths whose inferred type or ``is_list`` flag differs between source files."""
    parsed_df = read_nodes(records.select("source_file", RECORD_XML), row_tag)
    field_stats = (
        merge_by_field_path(infer_fields(parsed_df, "source_file"), "source_file")
        .groupBy("field_path")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if("is_list").alias("list_files"),
            F.sort_array(F.collect_set("value_type")).alias("types"),
        )
    )
    has_list_conflict = F.col("list_files").between(1, F.col("file_count") - 1)
    return field_stats.filter(has_list_conflict | (F.size("types") > 1)).select(
        "field_path",
        "file_count",
        "list_files",
        F.nullif(F.array_join("types", ","), F.lit("")).alias("value_types"),
    )


def field_history(records: DataFrame, row_tag: str) -> DataFrame:
    """Return when each path was first seen and first seen as an array. Supports streaming."""
    paths = explode_paths(
        records.select("record_id", "received_at", RECORD_XML), row_tag
    )
    return paths.groupBy("field_path").agg(
        F.count("*").alias("record_count"),
        F.min("received_at").alias("first_seen"),
        F.min(F.struct("received_at", "record_id"))["record_id"].alias(
            "first_record_id"
        ),
        F.min(F.when(F.col("is_list"), F.col("received_at"))).alias("list_since"),
    )


def _type_bitmask(value: str) -> str:
    """Return SQL for a bitmask of the types a value converts to; high bits mark lossless ones."""
    type_flags = {name: 1 << i for i, name in enumerate(VALUE_TYPES)}

    def build_mask_expr(name: str) -> str:
        lossless_mask = type_flags[name] << len(VALUE_TYPES) | type_flags[name]
        if name not in _LOSSLESS_PATTERNS:
            return str(lossless_mask)
        is_lossless = matches(
            value, rf"\A{SPACE}*+{_LOSSLESS_PATTERNS[name]}{SPACE}*+\z"
        )
        return f"if({is_lossless}, {lossless_mask}, {type_flags[name]})"

    branches = []
    for name in VALUE_TYPES:
        mask_expr = " | ".join(
            map(
                build_mask_expr,
                [name, "string", *(["double"] if name == "bigint" else [])],
            )
        )
        branches.append(
            f"WHEN {convert_sql(value, parse_type_name(name))} IS NOT NULL THEN {mask_expr}"
        )
    return f"CASE {' '.join(branches)} END"


def _type_from_bitmask(mask: str) -> Column:
    branches = (
        f"WHEN getbit({mask}, {i}) = 1 THEN '{name}'"
        for i, name in enumerate(VALUE_TYPES)
    )
    return F.expr(f"CASE {' '.join(branches)} END")
