"""Data profiling for raw records and loaded tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from treemill.frames import union_all
from treemill.functions.convert import fails_to_convert_sql
from treemill.functions.sql import to_columns, literal, quoted
from treemill.operators.parse import RECORD_XML, parse_valid_records
from treemill.plans.layout import Field, Layout
from treemill.storage import MB

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketches with 2^16 buckets estimate distinct counts with a standard error of 0.4%.
SKETCH_LOG_BUCKETS = 16
# Top-k sketches tracking this many values keep each count's error below 0.04% of all rows.
SKETCH_TRACKED_VALUES = 10_000


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return total, non-null and null counts for every column, in one scan per table."""

    def count_non_nulls(name: str, df: DataFrame) -> DataFrame:
        map_entries = ", ".join(f"{literal(c)}, count({quoted(c)})" for c in df.columns)
        return df.selectExpr(
            "count(*) AS total_rows", f"map({map_entries}) AS filled"
        ).selectExpr(
            f"{literal(name)} AS table_name",
            "total_rows",
            "explode(filled) AS (column_name, non_null_rows)",
        )

    return union_all(
        count_non_nulls(name, df) for name, df in tables.items()
    ).selectExpr(
        "table_name",
        "column_name",
        "total_rows",
        "non_null_rows",
        "total_rows - non_null_rows AS null_rows",
    )


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``place``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def count_by_size_bucket(
    files: DataFrame, group_by: str, min_bytes: int = 50 * MB, max_bytes: int = 100 * MB
) -> DataFrame:
    """Per group, count the files whose ``size`` is under, within or over a range."""
    size = F.col("size")
    bucket = (
        F.when(size < min_bytes, "under")
        .when(size > max_bytes, "over")
        .otherwise("within")
    )
    return files.groupBy(group_by, bucket.alias("size_band")).agg(
        F.count("*").alias("file_count"),
        F.sum(size).alias("total_bytes"),
        F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"),
    )


def size_quantiles(df: DataFrame, group_by: str, size_col: str) -> DataFrame:
    """Per group, return the exact row count, total and max size, and approximate size quantiles."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        size_col, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return df.groupBy(group_by).agg(
        F.count("*").alias("record_count"),
        F.sum(size_col).alias("total_bytes"),
        F.max(size_col).alias("max_bytes"),
        *(
            quantiles[i].alias(f"p{percentile}_bytes")
            for i, percentile in enumerate(percentiles)
        ),
    )


def estimate_distinct(df: DataFrame, group_by: str, key: str) -> DataFrame:
    """Per group, count rows and non-null keys, and estimate distinct keys with HyperLogLog."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(key, SKETCH_LOG_BUCKETS))
    return df.groupBy(group_by).agg(
        F.count("*").alias("row_count"),
        F.count(key).alias("keyed_rows"),
        F.least(estimate, F.count(key)).alias("distinct_keys"),
    )


def frequent_values(tables: Mapping[str, DataFrame], min_fraction: float) -> DataFrame:
    """Return the values, including null, that occur in at least ``min_fraction`` of rows.

    Every column of the given tables is profiled and reported as ``<table>.<column>``. One scan per
    table builds a fixed-size sketch per column, so no raw values are shuffled.
    """
    top_k = math.ceil(1 / min_fraction) + 1
    max_items_tracked = max(SKETCH_TRACKED_VALUES, top_k)

    def build_map_entry(table: str, name: str) -> str:
        top_k_expr = (
            f"approx_top_k(string({quoted(name)}), {top_k}, {max_items_tracked})"
        )
        null_count_expr = (
            f"struct(string(NULL) AS item, count_if({quoted(name)} IS NULL) AS count)"
        )
        counts_expr = f"array_append(filter({top_k_expr}, found -> found.item IS NOT NULL), {null_count_expr})"
        return f"{literal(f'{table}.{name}')}, {counts_expr}"

    def estimate_value_counts(table: str, df: DataFrame) -> DataFrame:
        map_entries = ", ".join(build_map_entry(table, name) for name in df.columns)
        return df.selectExpr(
            "count(*) AS table_rows", f"map({map_entries}) AS by_column"
        )

    return (
        union_all(estimate_value_counts(name, df) for name, df in tables.items())
        .selectExpr("table_rows", "explode(by_column) AS (key_column, counts)")
        .selectExpr(
            "key_column", "table_rows", "inline(counts) AS (key_value, estimated_rows)"
        )
        .filter(
            F.col("estimated_rows")
            >= F.greatest(F.col("table_rows") * min_fraction, F.lit(1))
        )
        .select("key_column", "key_value", "table_rows", "estimated_rows")
    )


def conversion_failures(
    records: DataFrame, layout: Layout, position_col: str
) -> DataFrame:
    """Return the path and raw text of each value that fails conversion and would load as null.

    ``position_col`` names the output column for the value's 1-based array position, or 0 outside
    arrays. For nested arrays, positions are numbered across the whole record.
    """
    typed_fields = {
        path: f for path, f in layout.leaves().items() if f.data_type != StringType()
    }
    untyped_df = parse_valid_records(records, layout.select(*typed_fields).as_text())

    def build_failures_expr(field: Field) -> str:
        target_type = field.data_type.simpleString().partition("(")[0]
        failure_struct = (
            f"struct(index + {int(bool(field.lists))} AS {quoted(position_col)},"
            f" {literal(field.path)} AS field_path, '{target_type}' AS target_type,"
            " text AS raw_value)"
        )
        is_invalid = fails_to_convert_sql("text", field.data_type)
        return f"transform({_field_values_expr(field)}, (text, index) -> if({is_invalid}, {failure_struct}, NULL))"

    failure_arrays = ", ".join(map(build_failures_expr, typed_fields.values()))
    return untyped_df.selectExpr(
        "record_id", f"inline(array_compact(concat({failure_arrays})))"
    )


def field_completeness(records: DataFrame, layout: Layout, group_by: str) -> DataFrame:
    """Per group and leaf field, count the well-formed records and those with a non-null value."""
    map_entries = ", ".join(
        f"{literal(path)}, count_if({_has_value(leaf)})"
        for path, leaf in layout.leaves().items()
    )
    return (
        parse_valid_records(records.select(group_by, RECORD_XML), layout.as_text())
        .groupBy(group_by)
        .agg(*to_columns("count(*) AS record_count", f"map({map_entries}) AS filled"))
        .selectExpr("*", "explode(filled) AS (field_path, filled_records)")
        .select(group_by, "field_path", "record_count", "filled_records")
    )


def _has_value(field: Field) -> str:
    if not field.lists:
        return f"{quoted(*field.names)} IS NOT NULL"
    return f"exists({_field_values_expr(field)}, text -> text IS NOT NULL)"


def _field_values_expr(field: Field) -> str:
    """Return SQL for a flat array of a field's values within one record."""
    expr = f"array({quoted(field.names[0])})"
    for depth in range(1, len(field.names) + 1):
        if field.names[:depth] in field.lists:
            expr = f"flatten(array_compact({expr}))"
        if depth < len(field.names):
            expr = f"{expr}.{quoted(field.names[depth])}"
    return expr
