"""Normalize a feed with an unknown schema into tables, regardless of its depth or width.

Values outside any list go to the wide table, and all others go to the list tables. Values remain
strings. Each job parses the records once and uses the staged result for both schema inference and
writing.

The feed's paths are stored in a separate table, and only the columns of the tables being written
are collected from it. A table with more than :data:`MAX_COLUMNS` paths gets columns for the most
common ones. The remaining values go to :data:`OTHER_VALUES`, an overflow map keyed by xpath.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from treemill.functions.sql import to_columns, literal, quoted
from treemill.operators.inference import infer_fields
from treemill.operators.joins import join_skewed
from treemill.operators.nodes import explode_nodes, field_path, read_nodes
from treemill.plans.layout import VALUE_FIELD
from treemill.plans.names import make_unique_names
from treemill.sinks.parquet import (
    WriteResult,
    WrittenTable,
    try_write_tables,
    write_table,
)
from treemill.sinks.superseded import archive_superseded_tables
from treemill.staging import scratch_folder, stage

MAX_COLUMNS = 1000
OTHER_VALUES = "other_values"

# The leading columns of every list table.
ELEMENT_COLUMNS = {
    "record_id": "bigint",
    "table_path": "string",
    "element_no": "int",
    "parent_path": "string",
    "parent_no": "int",
    "element_value": "string",
}

_TABLES_PER_BATCH = 256
_CELLS_AGG_SQL = "map_from_entries(collect_list((xpath, value))) AS cells"


@dataclass(frozen=True)
class WideTable:
    """The result of :func:`write_wide_table`."""

    table: WrittenTable
    columns: dict[str, str]
    """Maps each value column's name to its xpath."""
    fields: DataFrame
    """``xpath``, ``field_path`` and ``flat_name`` of every field, including overflow fields."""

    def cells(self) -> DataFrame:
        """Unpivot to one ``record_id, field_path, column_name, cell_value`` row per value.

        If a record has two xpaths with the same dotted path, the one that sorts last is used.
        """
        pairs = ", ".join(
            f"{literal(xpath)}, {quoted(name)}" for name, xpath in self.columns.items()
        )
        map_sql = f"cast(map({pairs}) AS map<string, string>)"
        if OTHER_VALUES in self.table.rows.columns:
            map_sql = f"map_concat({map_sql}, {OTHER_VALUES})"
        cells = self.table.rows.selectExpr(
            "record_id", f"explode({map_sql}) AS (xpath, cell_value)"
        )
        named_cells = join_skewed(
            cells.dropna(), self.fields, ["xpath"], "record_id", "inner"
        )
        if not self.fields.groupBy("field_path").count().filter("count > 1").isEmpty():
            agg_exprs = (
                f"max_by({name}, xpath) AS {name}"
                for name in ("flat_name", "cell_value")
            )
            named_cells = named_cells.groupBy("record_id", "field_path").agg(
                *to_columns(*agg_exprs)
            )
        return named_cells.selectExpr(
            "record_id", "field_path", "flat_name AS column_name", "cell_value"
        )


def write_wide_table(records: DataFrame, row_tag: str, path: str) -> WideTable:
    """Write one row per well-formed record, with a column for every value outside any list."""
    with scratch_folder(records.sparkSession) as scratch:
        parsed_df, fields = _parse_and_assign_tables(records, row_tag, scratch)
        fields = fields.filter("list_xpath = ''")
        tables = _columns_per_table(fields).collect()
        columns = _column_names(tables[0].columns if tables else (), ["record_id"])
        has_overflow = bool(tables) and tables[0].has_others
        if has_overflow:
            # With overflow, only the paths table identifies all the values outside any list.
            nodes = explode_nodes(parsed_df).dropna(subset="value")
            non_list_nodes = join_skewed(
                nodes, fields.select("xpath"), ["xpath"], "record_id", "semi"
            )
            cells_df = non_list_nodes.groupBy("record_id").agg(F.expr(_CELLS_AGG_SQL))
            df = parsed_df.select("record_id").join(cells_df, "record_id", "left")
        else:
            first_nodes_sql = (
                "filter(nodes, node -> node.path_no = 1 AND node.value IS NOT NULL)"
            )
            entries_sql = (
                f"transform({first_nodes_sql}, node -> (node.xpath, node.value))"
            )
            df = parsed_df.selectExpr(
                "record_id", f"map_from_entries({entries_sql}) AS cells"
            )
        table = write_table(
            df.selectExpr("record_id", *_cell_expressions(columns, has_overflow)), path
        )
    return WideTable(table, columns, fields.select("xpath", "field_path", "flat_name"))


def write_list_tables(
    records: DataFrame, row_tag: str, output_folder: str
) -> WriteResult:
    """Write one table, named by path, for each repeated element at any depth.

    Each row has a ``record_id``; the ``table_path`` and ``element_no`` that identify it within the
    record; the ``parent_path`` and ``parent_no`` that identify its enclosing list element; its own
    ``element_value``; and a column for each descendant value that is not in a nested list. All
    tables are populated with a single shuffle.
    """
    spark = records.sparkSession
    result = WriteResult({}, {})
    with scratch_folder(spark) as scratch:
        parsed_df, fields = _parse_and_assign_tables(records, row_tag, scratch)
        fields = fields.filter("list_xpath != ''")
        elements = _aggregate_list_elements(parsed_df, fields)
        elements.write.partitionBy("table_key").parquet(f"{scratch}/elements")
        staged_df = spark.read.schema(elements.schema).parquet(f"{scratch}/elements")
        tables = _columns_per_table(fields).orderBy("list_xpath").toLocalIterator()
        for batch in batched(tables, _TABLES_PER_BATCH):
            used_names = [*result.written, *result.failed]
            names = make_unique_names(
                (table.table_path for table in batch), used_names, exact=True
            )
            writes = {
                name: partial(_write_list_table, staged_df, table)
                for name, table in zip(names, batch)
            }
            batch_result = try_write_tables(spark, writes, output_folder)
            result = WriteResult(
                result.written | batch_result.written,
                result.failed | batch_result.failed,
            )
    archive_superseded_tables(output_folder, result.written.values())
    return result


def read_list_elements(spark: SparkSession, tables: WriteResult) -> DataFrame:
    """Read the :data:`ELEMENT_COLUMNS` of all written list tables in one scan."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ELEMENT_COLUMNS.items()
    )
    return spark.read.schema(schema).parquet(
        *(table.path for table in tables.written.values())
    )


def _parse_and_assign_tables(
    records: DataFrame, row_tag: str, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed nodes and the table assignment of every list path and value path.

    ``list_xpath`` is the nearest list at or above a path, and ``outer_xpath`` is the list enclosing
    that one; either is empty if there is none. ``flat_name`` is the flattened column name, such
    as ``Price__Currency`` or ``Price__VALUE``.
    """
    nodes = read_nodes(records.select("record_id", "record_xml"), row_tag)
    parsed_df = write_table(nodes, f"{scratch}/nodes", large_rows=True).rows
    inferred_fields = infer_fields(parsed_df).filter(
        "is_list OR value_type IS NOT NULL"
    )
    fields = write_table(inferred_fields, f"{scratch}/fields").rows

    list_paths = fields.filter("is_list").selectExpr(
        "xpath AS ancestor", "xpath AS list_xpath"
    )
    depths_sql = "sequence(1, regexp_count(xpath, '/'))"
    ancestor_sql = f"explode(transform({depths_sql}, n -> substring_index(xpath, '/', n + 1))) AS ancestor"
    relative_name_sql = "replace(substr(field_path, length(list_xpath) + 1), '.', '_')"
    assigned_fields = (
        join_skewed(
            fields.selectExpr("*", ancestor_sql), list_paths, ["ancestor"], "xpath"
        )
        .groupBy("xpath", "field_path", "is_nested", "record_count")
        .agg(F.sort_array(F.collect_list("list_xpath"), asc=False).alias("lists"))
        .selectExpr(
            "* EXCEPT (lists)",
            "coalesce(get(lists, 0), '') AS list_xpath",
            "coalesce(get(lists, 1), '') AS outer_xpath",
        )
        .selectExpr(
            "*",
            f"concat({relative_name_sql}, if(is_nested, '_{VALUE_FIELD}', '')) AS flat_name",
        )
    )
    return parsed_df, stage(assigned_fields)


def _columns_per_table(fields: DataFrame) -> DataFrame:
    """Return each table's ``columns``, with ``has_others`` set if it exceeds the column limit."""
    is_list_element = F.col("xpath") == F.col("list_xpath")
    frequency_window = Window.partitionBy("list_xpath").orderBy(
        is_list_element, F.desc("record_count"), "xpath"
    )
    is_within_limit = F.col("rank") <= MAX_COLUMNS
    column = F.when(is_within_limit & ~is_list_element, F.struct("xpath", "flat_name"))
    return (
        fields.withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= MAX_COLUMNS + 1)
        .groupBy("list_xpath")
        .agg(
            F.sort_array(F.collect_list(column)).alias("columns"),
            F.bool_or(~is_within_limit & ~is_list_element).alias("has_others"),
        )
        .withColumn("table_path", field_path(F.col("list_xpath")))
    )


def _aggregate_list_elements(parsed_df: DataFrame, fields: DataFrame) -> DataFrame:
    """Return one row per list element, with its parent keys and a ``cells`` map keyed by xpath."""
    outer_xpath = F.nullif("outer_xpath", F.lit(""))
    table_assignments = fields.select(
        "xpath",
        F.md5("list_xpath").alias("table_key"),
        F.regexp_count("list_xpath", F.lit("/")).alias("depth"),
        field_path(outer_xpath).alias("parent_path"),
        F.regexp_count(outer_xpath, F.lit("/")).alias("parent_depth"),
    )
    path_numbers = F.split("lineage", "/")
    return (
        join_skewed(
            explode_nodes(parsed_df), table_assignments, ["xpath"], "record_id", "inner"
        )
        .groupBy(
            "record_id",
            F.get(path_numbers, "depth").cast("int").alias("element_no"),
            "parent_path",
            F.get(path_numbers, "parent_depth").cast("int").alias("parent_no"),
            "table_key",
        )
        .agg(F.expr(_CELLS_AGG_SQL))
    )


def _write_list_table(elements: DataFrame, table: Row, path: str) -> WrittenTable:
    columns = {"element_value": table.list_xpath} | _column_names(
        table.columns, ELEMENT_COLUMNS
    )
    df = elements.filter(f"table_key = md5({literal(table.list_xpath)})").selectExpr(
        "record_id",
        f"{literal(table.table_path)} AS table_path",
        "element_no",
        "parent_path",
        "parent_no",
        *_cell_expressions(columns, table.has_others),
    )
    return write_table(df, path)


def _column_names(fields: list[Row], reserved_names: Iterable[str]) -> dict[str, str]:
    names = make_unique_names(
        (field.flat_name for field in fields), [*reserved_names, OTHER_VALUES]
    )
    return {name: field.xpath for name, field in zip(names, fields)}


def _cell_expressions(columns: dict[str, str], has_overflow: bool) -> list[str]:
    exprs = [
        f"cells[{literal(xpath)}] AS {quoted(name)}" for name, xpath in columns.items()
    ]
    if has_overflow:
        column_xpaths = ", ".join(map(literal, columns.values()))
        exprs.append(
            f"map_filter(cells, (xpath, _) -> xpath NOT IN ({column_xpaths})) AS {OTHER_VALUES}"
        )
    return exprs
