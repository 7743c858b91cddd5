"""Serialize flat tables back to XML records by applying a mapping in reverse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, TimestampType

from treemill.functions.markup import escape_content_sql, element_sql
from treemill.functions.sql import literal, quoted
from treemill.operators.family import nest_children
from treemill.plans.layout import (
    OWN_TEXT,
    Field,
    Layout,
    Names,
    enclosing_list_paths,
    iter_fields,
    get_xpath_step,
)
from treemill.plans.mapping import MappingError, TableSpec

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def compose_records(
    layout: Layout, specs: Sequence[TableSpec], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``id`` and the compact ``record_xml`` for each id in the first table.

    The remaining tables are its child tables, one per list. Each column is written to its source
    path, in layout order. Blank values and the resulting empty elements are omitted.
    """
    parent_spec, *child_specs = specs
    fields = {field.names: field for field in iter_fields(layout.schema)}
    records = tables[parent_spec.name].dropDuplicates(["id"])
    xml_exprs = _xml_values_by_path(layout, parent_spec, records)
    for spec in child_specs:
        child_exprs = _xml_values_by_path(layout, spec, tables[spec.name])
        list_paths = enclosing_list_paths(fields[path] for path in child_exprs)
        if len(list_paths or ()) != 1:
            raise MappingError(
                f"{spec.name}: only a table of one top-level list can be exported"
            )
        child_xml = F.expr(
            _build_element(list_paths[0], fields[list_paths[0]].data_type, child_exprs)
        )
        records = nest_children(records, tables[spec.name], child_xml, f"#{spec.name}")
        xml_exprs[list_paths[0]] = f"array_join({quoted(f'#{spec.name}')}, '')"
    tag = layout.row_tag
    record_sql = _build_element((), layout.schema, xml_exprs, tag)
    empty_record_sql = literal(f"<{tag}></{tag}>")
    return records.selectExpr(
        "id", f"coalesce({record_sql}, {empty_record_sql}) AS record_xml"
    )


def _xml_values_by_path(
    layout: Layout, spec: TableSpec, df: DataFrame
) -> dict[Names, str]:
    """Return SQL for each mapped column's XML text, by path; numbers and dates need no escaping."""

    def build_value_sql(name: str, leaf: Field) -> str:
        match df.schema[name].dataType:
            case StringType():
                return escape_content_sql(
                    quoted(name), in_attribute=leaf.step.startswith("@")
                )
            case TimestampType():
                return f"date_format({quoted(name)}, {literal(_TIME_FORMAT)})"
        return f"string({quoted(name)})"

    leaves = layout.leaves()
    return {
        leaves[path].names: build_value_sql(name, leaves[path])
        for name, path in spec.paths().items()
    }


def _build_element(
    path: Names, data_type: DataType, xml_exprs: Mapping[Names, str], tag: str = ""
) -> str:
    """Build SQL for one element; ``xml_exprs`` holds its escaped values and serialized lists."""
    tag = tag or path[-1]
    if not isinstance(data_type, StructType):
        return element_sql(tag, {}, [xml_exprs[path]])
    attributes, children = {}, []
    for field in data_type:
        child_path = (*path, field.name)
        if not any(
            mapped_path[: len(child_path)] == child_path for mapped_path in xml_exprs
        ):
            continue
        step = get_xpath_step(field)
        if step == OWN_TEXT or isinstance(field.dataType, ArrayType):
            children.append(xml_exprs[child_path])
        elif step.startswith("@"):
            attributes[step.removeprefix("@")] = xml_exprs[child_path]
        else:
            children.append(_build_element(child_path, field.dataType, xml_exprs))
    return element_sql(tag, attributes, children)
