"""Enrich records with values from their file's envelope: the root, header and wrapper elements.

Root and header values are aggregated per file and joined to its spans, so records are never
shuffled, regardless of file size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from treemill.frames import Record, map_file_rows
from treemill.functions.markup import escape_string
from treemill.functions.tree import parse_attributes
from treemill.jobs.validate import filter_well_formed_spans
from treemill.operators.extract import shred
from treemill.operators.parse import parse_valid_records
from treemill.plans.layout import ATTRIBUTE_PREFIX, VALUE_FIELD, Layout
from treemill.plans.mapping import TableSpec
from treemill.sinks.parquet import WrittenTable, write_table
from treemill.sources.reading import Reading, open_files
from treemill.sources.spans import Spans, plan_spans
from treemill.sources.structure import Element, walk, with_ancestors

_FRAGMENTS_SCHEMA = "source_file string, name string, lineage array<bigint>, offset bigint, markup string"
_RECORDS_SCHEMA = "source_file string, record_no bigint, record_xml string, around map<string, string>"


@dataclass(frozen=True)
class Envelope:
    """The columns to extract from outside the records, mapped to their source paths."""

    from_root: Mapping[str, str] = field(default_factory=dict)
    """Paths from the root, such as ``_Version`` or ``Header.Contact``; uses the last occurrence."""
    from_wrappers: Mapping[str, str] = field(default_factory=dict)
    """Attributes of the nearest ancestor with a given name, such as ``Group._No``."""
    types: Mapping[str, DataType] = field(default_factory=dict)
    """Data types to cast columns to; other columns remain strings."""


def load_with_envelopes(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    layout: Layout,
    table: TableSpec,
    envelope: Envelope,
    reading: Reading = Reading(),
    block_bytes: int | None = None,
) -> WrittenTable:
    """Write ``source_file``, ``record_no``, the table's columns and the envelope columns.

    Only well-formed files are loaded; the others are listed in ``_inputs`` next to the table.
    Missing values and failed casts become null. If a file's root element is itself the record, all
    of its envelope columns are null.
    """
    row_tag = layout.row_tag
    spans = plan_spans(open_files(spark, input_path, reading), row_tag, block_bytes)
    spans = with_ancestors(filter_well_formed_spans(spans, f"{output_folder}/_inputs"))
    spans = spans.join_files(_extract_root_values(spans, envelope.from_root), "left")
    records = map_file_rows(
        spans.dealt(),
        lambda rows: (
            record for span in rows for record in _records(span, row_tag, envelope)
        ),
        _RECORDS_SCHEMA,
    )
    # XML names cannot start with "#", so these columns cannot collide with a layout field.
    audit_cols = {name: F.col(name) for name in ("source_file", "record_no")}
    envelope_names = *envelope.from_root, *envelope.from_wrappers
    envelope_cols = {name: F.col("around")[name] for name in envelope_names}
    passthrough_cols = [
        value.alias(f"#{name}") for name, value in (audit_cols | envelope_cols).items()
    ]
    audit_aliases, envelope_aliases = (
        {name: f"#{name}" for name in names} for names in (audit_cols, envelope_cols)
    )
    columns = audit_aliases | table.columns | envelope_aliases
    types = {**table.types, **envelope.types}
    enriched_spec = replace(table, columns=columns, types=types)
    output_df = shred(
        records.select("record_xml", *passthrough_cols), layout, enriched_spec
    )
    return write_table(output_df, f"{output_folder}/{table.name}")


def _extract_root_values(spans: Spans, sources: Mapping[str, str]) -> DataFrame:
    """Return a ``from_root`` map per file, reassembling each element's text before parsing it."""
    row_tag = spans.row_tag
    fragments_df = map_file_rows(
        spans.dealt(),
        lambda rows: (
            fragment for span in rows for fragment in _pieces(span, row_tag, sources)
        ),
        _FRAGMENTS_SCHEMA,
    )
    content_sql = "array_join(sort_array(collect_list((offset, markup))).markup, '')"
    elements_df = fragments_df.groupBy("source_file", "name", "lineage").agg(
        F.expr(f"concat('<v>', {content_sql}, '</v>') AS record_xml")
    )
    values_df = parse_valid_records(
        elements_df, Layout.of("v", {VALUE_FIELD: "string"})
    )
    last_value = F.max_by(VALUE_FIELD, "lineage").alias("value")
    last_values_df = values_df.groupBy("source_file", "name").agg(last_value)
    from_root = F.expr("map_from_entries(collect_list((name, value))) AS from_root")
    return last_values_df.groupBy("source_file").agg(from_root)


def _pieces(span: Record, row_tag: str, sources: Mapping[str, str]) -> Iterator[Record]:
    """Yield XML fragments of the requested values, with the offsets of their enclosing elements.

    Each element along the path yields an empty fragment, so a later header without the value
    overrides an earlier one that has it.
    """
    paths = {name: _split_path(source) for name, source in sources.items()}
    for event, stack in walk(span, row_tag):
        current_path = [element.name for element in stack[1:]]
        for name, (steps, attribute) in paths.items() if stack else ():
            depth = len(steps) + 1
            if event.kind == "open" and current_path == steps[: len(current_path)]:
                value = (
                    _get_attribute(stack[-1], attribute)
                    if current_path == steps
                    else None
                )
                markup = escape_string(value or "").replace("\r", "&#13;")
            elif (
                attribute is None
                and current_path[: len(steps)] == steps
                and len(stack) <= depth + 1
            ):
                # Anything other than the element's own text only separates text nodes.
                markup = (
                    event.markup
                    if event.kind == "text" and current_path == steps
                    else "<!---->"
                )
            else:
                continue
            path_offsets = [element.offset for element in stack[:depth]]
            yield dict(
                span, name=name, lineage=path_offsets, offset=event.start, markup=markup
            )


def _records(span: Record, row_tag: str, envelope: Envelope) -> Iterator[Record]:
    wrapper_paths = {
        name: _split_path(source) for name, source in envelope.from_wrappers.items()
    }
    record_no = span["records_before"]
    envelope_values = None
    for event, stack in walk(span, row_tag):
        if event.kind in ("open", "close"):
            envelope_values = None
        elif event.kind == "record":
            if envelope_values is None:
                nearest_ancestors = {element.name: element for element in stack}
                envelope_values = dict(span["from_root"] or ()) | {
                    name: _get_attribute(nearest_ancestors.get(steps[-1]), attribute)
                    for name, (steps, attribute) in wrapper_paths.items()
                }
            record_no += 1
            yield {
                **span,
                "record_no": record_no,
                "record_xml": event.markup,
                "around": envelope_values,
            }


def _split_path(source: str) -> tuple[list[str], str | None]:
    """Split a path into its element names and an optional trailing attribute."""
    *steps, last = source.split(".")
    if not last.startswith(ATTRIBUTE_PREFIX):
        return [*steps, last], None
    return steps, None if last == VALUE_FIELD else last.removeprefix(ATTRIBUTE_PREFIX)


def _get_attribute(element: Element | None, name: str | None) -> str | None:
    return parse_attributes(element.start_tag).get(name) if element and name else None
