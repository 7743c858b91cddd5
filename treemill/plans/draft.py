"""Generate a draft mapping from a layout as a starting point for manual editing."""

from __future__ import annotations

import re
from collections import defaultdict

from treemill.plans.layout import VALUE_FIELD, Field, Layout, Names
from treemill.plans.mapping import AUDIT_SOURCES, MAIN_TABLE, TableSpec
from treemill.plans.names import make_unique_names

_MAIN_KEYS = {
    "id": "record_id",
    "ingestion_timestamp": "ingestion_timestamp",
    "source_file": "source_file",
}
_CHILD_KEYS = {"parent_id": "record_id"}

_WORD_BOUNDARY = re.compile(r"[\W_]+|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def draft_tables(layout: Layout) -> list[TableSpec]:
    """Return specs for a main table and one child table per array, mapping each leaf field once.

    ``OrderItems.Item._UnitPrice`` becomes ``unit_price`` in ``order_items_item_table``. A top-level
    element whose name collides with an audit source cannot be mapped and is skipped.
    """
    leaves_by_array: dict[Names, list[Field]] = defaultdict(list, {(): []})
    for path, leaf in layout.leaves().items():
        if path not in AUDIT_SOURCES:
            leaves_by_array[leaf.lists[-1] if leaf.lists else ()].append(leaf)
    table_names = make_unique_names(
        f"{_snake_case(path)}_table" if path else MAIN_TABLE for path in leaves_by_array
    )
    return [
        TableSpec(name, _build_column_mapping(path, leaves)).typed_by(layout)
        for name, (path, leaves) in zip(table_names, leaves_by_array.items())
    ]


def _build_column_mapping(array_path: Names, leaves: list[Field]) -> dict[str, str]:
    def get_column_name(leaf: Field) -> str:
        relative_path = tuple(
            name for name in leaf.names[len(array_path) :] if name != VALUE_FIELD
        )
        return _snake_case(relative_path or array_path[-1:])

    keys = _CHILD_KEYS if array_path else _MAIN_KEYS
    column_names = make_unique_names(map(get_column_name, leaves), keys)
    return keys | {name: leaf.path for name, leaf in zip(column_names, leaves)}


def _snake_case(names: Names) -> str:
    return (
        "_".join(filter(None, _WORD_BOUNDARY.split("_".join(names)))).lower() or "value"
    )
