"""From nested rows to the flat tables that a mapping describes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treemill.functions.convert import convert_sql
from treemill.functions.keys import hash_key
from treemill.functions.sql import literal, quoted
from treemill.operators.parse import parse_records, parse_valid_records
from treemill.plans.layout import (
    Field,
    Layout,
    Names,
    enclosing_list_paths,
    iter_fields,
)
from treemill.plans.mapping import MappingError, TableSpec, build_string_layout


def extract_table(nested: DataFrame, table: TableSpec, outer: bool = True) -> DataFrame:
    """Select a table's sources from nested rows, exploding the lists that they lie in.

    The table has one row per element of the deepest of those lists, and values from outer levels
    repeat. With ``outer``, a record or element with nothing at the next level keeps one row, null
    below. Positions and the table's own key come right after the first column.
    """
    known = {field.path: field for field in iter_fields(nested.schema)}
    unknown = [source for source in table.columns.values() if source not in known]
    if unknown:
        raise MappingError(f"{table.name}: unknown sources {unknown}")
    fields = {
        f"value_{n}": known[source] for n, source in enumerate(table.columns.values())
    }
    lists = enclosing_list_paths(fields.values())
    if lists is None:
        raise MappingError(f"{table.name}: sources lie in unrelated lists")

    first, *others = (
        (name, _apply_type_and_default(key, field, table, name))
        for name, (key, field) in zip(table.columns, fields.items())
    )
    keys = [
        (name, f"position_{depth}") for depth, name in enumerate(table.positions, 1)
    ]
    if table.row_id:
        keys.append((table.row_id, "monotonically_increasing_id()"))
    output = dict([first, *keys, *others])
    if table.container:
        nested = nested.filter(f"{quoted(*known[table.container].names)} IS NOT NULL")
    rows = _explode_lists(nested, fields, lists, outer)
    for name in table.required:
        rows = rows.filter(f"{output[name]} IS NOT NULL")
    return rows.selectExpr(*output.values()).toDF(*output)


def shred(records: DataFrame, layout: Layout, table: TableSpec) -> DataFrame:
    """Parse only what one table needs and extract it; every record gives at least one row."""
    nested = parse_records(records, build_string_layout(layout, [table]))
    return extract_table(nested, table.typed_by(layout))


def shred_valid(
    records: DataFrame, layout: Layout, table: TableSpec, outer: bool = False
) -> DataFrame:
    """Like :func:`shred`, but corrupt records give no row, nor do empty lists unless ``outer``."""
    nested = parse_valid_records(records, build_string_layout(layout, [table]))
    return extract_table(nested, table.typed_by(layout), outer)


def with_stable_keys(nested: DataFrame, list_path: str, position: str) -> DataFrame:
    """Return one row per record, at ``position`` 0, and one per element of a list, with keys.

    ``row_key`` comes from ``source_file``, ``record_no`` and the position alone, so tables written
    by separate runs still link. ``parent_key`` is the record's key on its elements' rows.
    """
    last = F.zeroifnull(F.array_size(list_path))
    records = nested.withColumn(
        "parent_key", hash_key("source_file", "record_no", F.lit(0))
    )
    return records.withColumn(
        position, F.explode(F.sequence(F.lit(0), last))
    ).withColumns(
        {
            "row_key": hash_key("source_file", "record_no", position),
            "parent_key": F.when(F.col(position) > 0, F.col("parent_key")),
        }
    )


def _explode_lists(
    rows: DataFrame, fields: dict[str, Field], lists: tuple[Names, ...], outer: bool
) -> DataFrame:
    """Go down the lists, returning the fields under their keys and a ``position_<n>`` per list.

    Each level passes on only its chosen values, never the list that it came from, so a record with
    very many elements isn't copied once for each of them.
    """
    explode = "posexplode_outer" if outer else "posexplode"
    carried: list[str] = []
    for depth, (above, below) in enumerate(zip([(), *lists], [*lists, None])):
        level = {
            key: _path_expr(f.names, above)
            for key, f in fields.items()
            if len(f.lists) == depth
        }
        if above:
            level[f"position_{depth}"] = "coalesce(pos + 1, 0)"
        chosen = [*carried, *(f"{value} AS {key}" for key, value in level.items())]
        carried += level
        if below:
            rows = rows.selectExpr(*chosen, f"{_path_expr(below, above)} AS elements")
            chosen = [*carried, f"{explode}(elements) AS (pos, element)"]
        rows = rows.selectExpr(*chosen)
    return rows


def _path_expr(names: Names, exploded_list: Names) -> str:
    """Follow a path from the current element of a list, or from the row if there is no list."""
    return (
        quoted("element", *names[len(exploded_list) :])
        if exploded_list
        else quoted(*names)
    )


def _apply_type_and_default(
    value: str, field: Field, table: TableSpec, name: str
) -> str:
    """Apply a column's type and default. Here, past the explode, that runs in generated code."""
    data_type = table.types.get(name, field.data_type)
    if data_type != field.data_type:
        value = convert_sql(f"string({value})", data_type)
    if name in table.defaults:
        value = f"coalesce({value}, {convert_sql(literal(table.defaults[name]), data_type)})"
    return value
