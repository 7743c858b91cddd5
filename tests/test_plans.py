"""Tests for layout, mapping and rule definitions and their JSON formats."""

import json

import pytest

from treemill.plans.draft import draft_tables
from treemill.plans.feeds import LAYOUTS, ORDER_LAYOUT, ORDER_TABLES
from treemill.plans.layout import Layout, LayoutError, parse_type_name
from treemill.plans.mapping import MappingError, mapping_to_json, parse_mapping
from treemill.plans.names import make_unique_names
from treemill.plans.rules import Rule, parse_rules


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_layout_json_round_trip(layout):
    assert Layout.from_json(layout.to_json()) == layout


@pytest.mark.parametrize(
    "fields",
    [[], {"a": "text"}, {"a": [["int"]]}, {"a": []}, {"a": "decimal(39,2)"}, {"a": 1}],
)
def test_rejects_invalid_layout(fields):
    with pytest.raises(LayoutError):
        Layout.from_json(json.dumps({"row_tag": "Row", "fields": fields}))


def test_layout_select_preserves_parent_paths():
    selected = ORDER_LAYOUT.select("Tags", "OrderItems.Item.Tax")
    assert list(selected.leaves()) == ["OrderItems.Item.Tax", "Tags.Tag"]


def test_mapping_json_round_trip():
    assert parse_mapping(mapping_to_json(ORDER_TABLES), ORDER_LAYOUT) == list(
        ORDER_TABLES
    )


def test_mapping_entries_support_type_default_and_required():
    entry = {"column": "gift", "source": "Notes", "type": "boolean", "default": False}
    [spec] = parse_mapping(
        json.dumps({"t": [entry | {"required": True}]}), ORDER_LAYOUT
    )
    assert spec.types == {"gift": parse_type_name("boolean")}
    assert (spec.defaults, spec.required) == ({"gift": "false"}, ("gift",))
    with pytest.raises(MappingError, match="cannot have the type"):
        parse_mapping(json.dumps({"t": [entry | {"type": "flag"}]}), ORDER_LAYOUT)


def test_mapping_error_lists_all_invalid_tables():
    mapping = {"a": [], "b": [{"column": "c", "source": "OrderID"}]}
    with pytest.raises(MappingError, match="a: empty; b: unknown_source"):
        parse_mapping(json.dumps(mapping), ORDER_LAYOUT)


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
def test_draft_mapping_is_valid_and_maps_each_leaf_once(layout):
    specs = draft_tables(layout)
    assert parse_mapping(mapping_to_json(specs), layout) == specs
    mapped_paths = [path for spec in specs for path in spec.paths().values()]
    assert sorted(mapped_paths) == sorted(layout.leaves())


def test_draft_mapping_uses_readable_names():
    _, items, tags = draft_tables(ORDER_LAYOUT)
    assert (items.name, list(tags.columns)) == (
        "order_items_item_table",
        ["parent_id", "tag"],
    )
    assert {"item_id", "unit_price", "discount_type", "discount"} < set(items.columns)


def test_make_unique_names_resolves_collisions():
    assert make_unique_names(["id", "ID", "x"], ["id"]) == ["id_", "ID__", "x"]
    assert make_unique_names(["id", "ID"], ["id"], exact=True) == ["id_", "ID"]


def test_parses_rules_from_json():
    entry = {"table": "t", "name": "has_a", "check": "filled", "column": "a"}
    assert parse_rules(json.dumps([entry])) == [Rule("t", "has_a", "filled", "a")]
