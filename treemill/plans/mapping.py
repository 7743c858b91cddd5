"""Source-to-target mappings from record paths to table columns.

A mapping file is a JSON object from table names to lists of ``{"column": ..., "source": ...}``.
A source is the path of a leaf in the feed's layout, or one of :data:`AUDIT_SOURCES`. A table whose
sources are inside an array gets one row per array element.

An entry may also set a ``type`` that overrides the layout's, a ``default`` for values that are
missing or fail conversion, and ``"required": true`` to drop rows where the column is null.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql.types import DataType

from treemill.plans.layout import Layout, enclosing_list_paths, parse_type_name

MAIN_TABLE = "main_table"
AUDIT_SOURCES = ("record_id", "source_file", "ingestion_timestamp")
STATUS_OK = "ok"


class MappingError(ValueError):
    """Raised when a mapping or one of its tables cannot be loaded."""


@dataclass(frozen=True)
class TableSpec:
    """Specification of a target table: its ordered columns and their sources."""

    name: str
    columns: dict[str, str]
    positions: tuple[str, ...] = ()
    """Array position columns, outermost first. Positions are 1-based, or 0 for an empty array."""
    row_id: str | None = None
    """Name of the table's surrogate key column."""
    types: dict[str, DataType] = field(default_factory=dict)
    """Target data types by column name."""
    defaults: dict[str, str] = field(default_factory=dict)
    """Default strings that replace nulls, by column name; converted like any source value."""
    required: tuple[str, ...] = ()
    """Rows with a null in any of these columns are dropped."""
    container: str | None = None
    """Path of a struct enclosing some of the sources; records without it produce no rows."""

    @property
    def keeps_all_records(self) -> bool:
        """Whether every record produces at least one row."""
        return not (self.required or self.container)

    def select(self, *names: str) -> dict[str, str]:
        """Return the given columns and their sources, for reuse in another table spec."""
        return {name: self.columns[name] for name in names}

    def column_of(self, source: str) -> str | None:
        """Return the first column mapped from ``source``, or None."""
        return next(
            (name for name, path in self.columns.items() if path == source), None
        )

    def with_key(self, name: str, source: str) -> TableSpec:
        """Append a key column unless the table already has a column of that name."""
        if name in self.columns:
            return self
        return replace(self, columns={**self.columns, name: source})

    def typed_by(self, layout: Layout) -> TableSpec:
        """Apply the layout's data types to columns without an explicit type."""
        leaves = layout.leaves()
        layout_types = {
            n: leaves[path].data_type
            for n, path in self.paths().items()
            if path in leaves
        }
        return replace(self, types=layout_types | self.types)

    def paths(self) -> dict[str, str]:
        """Return paths by column, excluding audit sources, which shadow same-named elements."""
        return {
            name: path
            for name, path in self.columns.items()
            if path not in AUDIT_SOURCES
        }


class ValidationResult(NamedTuple):
    """Validation result for one table, or for the whole mapping if ``table_name`` is None."""

    table_name: str | None
    verdict: str
    list_path: str | None = None
    table: TableSpec | None = None


def build_string_layout(layout: Layout, tables: Iterable[TableSpec]) -> Layout:
    """Prune a layout to the fields the tables read, with every leaf typed as a string."""
    return layout.select(
        *(path for table in tables for path in table.paths().values())
    ).as_text()


def validate_mapping(
    mapping_json: str, layout: Layout | None
) -> list[ValidationResult]:
    """Validate each table's columns and sources against a layout, without reading any data.

    Mapping-level failures are ``bad_json`` or, without a layout, ``unknown_row_tag``. Otherwise
    each table gets the first applicable status: ``not_a_list``, ``empty``, ``bad_entry``,
    ``duplicate_column``, ``unknown_source``, ``unrelated_lists`` or ``ok``.
    """
    try:
        tables = json.loads(mapping_json, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        tables = None
    if not isinstance(tables, dict):
        return [ValidationResult(None, "bad_json")]
    if layout is None:
        return [ValidationResult(None, "unknown_row_tag")]
    return [_validate_table(name, entries, layout) for name, entries in tables.items()]


def parse_mapping(mapping_json: str, layout: Layout) -> list[TableSpec]:
    """Parse a mapping into table specs, or raise :class:`MappingError` listing all invalid ones."""
    results = validate_mapping(mapping_json, layout)
    errors = [
        f"{r.table_name or 'mapping'}: {r.verdict}"
        for r in results
        if r.verdict != STATUS_OK
    ]
    if errors:
        raise MappingError("; ".join(errors))
    entries = json.loads(mapping_json)
    return [
        _with_column_options(result.table, entries[result.table_name])
        for result in results
    ]


def mapping_to_json(tables: Iterable[TableSpec]) -> str:
    """Serialize the tables' column mappings to JSON."""

    def build_entry(table: TableSpec, name: str) -> dict[str, Any]:
        column_spec: dict[str, Any] = {"column": name, "source": table.columns[name]}
        if name in table.types:
            column_spec["type"] = table.types[name].simpleString()
        if name in table.defaults:
            column_spec["default"] = table.defaults[name]
        if name in table.required:
            column_spec["required"] = True
        return column_spec

    mapping = {
        table.name: [build_entry(table, name) for name in table.columns]
        for table in tables
    }
    return json.dumps(mapping, indent=2, ensure_ascii=False)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_valid_entry(entry: Any) -> bool:
    return isinstance(entry, dict) and all(
        isinstance(entry.get(key), str) for key in ("column", "source")
    )


def _validate_table(name: str, entries: Any, layout: Layout) -> ValidationResult:
    if not isinstance(entries, list):
        return ValidationResult(name, "not_a_list")
    if not entries:
        return ValidationResult(name, "empty")
    if not all(map(_is_valid_entry, entries)):
        return ValidationResult(name, "bad_entry")
    columns = {entry["column"]: entry["source"] for entry in entries}
    if len(columns) < len(entries):
        return ValidationResult(name, "duplicate_column")
    leaves = layout.leaves()
    paths = [source for source in columns.values() if source not in AUDIT_SOURCES]
    if any(path not in leaves for path in paths):
        return ValidationResult(name, "unknown_source")
    array_paths = enclosing_list_paths(leaves[path] for path in paths)
    if array_paths is None:
        return ValidationResult(name, "unrelated_lists")
    return ValidationResult(
        name,
        STATUS_OK,
        ".".join(array_paths[-1]) if array_paths else None,
        TableSpec(name, columns),
    )


def _with_column_options(table: TableSpec, entries: list[dict]) -> TableSpec:
    def get_option_values(key: str) -> dict[str, Any]:
        return {
            entry["column"]: entry[key]
            for entry in entries
            if entry.get(key) is not None
        }

    types = {
        name: parse_type_name(str(type_name))
        for name, type_name in get_option_values("type").items()
    }
    for name, data_type in types.items():
        if data_type is None or table.columns[name] in AUDIT_SOURCES:
            raise MappingError(
                f"{table.name}: {name} cannot have the type {get_option_values('type')[name]}"
            )
    defaults = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in get_option_values("default").items()
    }
    required = tuple(
        name for name, value in get_option_values("required").items() if value is True
    )
    return replace(table, types=types, defaults=defaults, required=required)
