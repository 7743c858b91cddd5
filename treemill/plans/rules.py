"""Data quality rules for loaded tables."""

from __future__ import annotations

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A named data quality check on a single column.

    ``check`` determines when a row fails:

    * ``filled``: the value is null;
    * ``positive``: the value is null or not a positive number;
    * ``unique``: an earlier row has the same value;
    * ``found_in``: the value is not in ``other_column`` of ``other_table``.
    """

    table: str
    name: str
    check: str
    column: str
    other_table: str | None = None
    other_column: str | None = None


def parse_rules(rules_json: str) -> list[Rule]:
    """Parse a JSON array of objects with the fields of :class:`Rule`."""
    return [Rule(**entry) for entry in json.loads(rules_json)]


def build_order_rules(main_table: str, items_table: str, tags_table: str) -> list[Rule]:
    """Return the data quality rules for the three order tables, using the given table names."""
    return [
        Rule(main_table, "unique_key", "unique", "id"),
        Rule(main_table, "order_id_filled", "filled", "order_id"),
        Rule(main_table, "order_date_filled", "filled", "order_date"),
        Rule(main_table, "customer_id_filled", "filled", "customer_id"),
        Rule(main_table, "amount_valid", "positive", "payment_amount"),
        Rule(main_table, "has_item_row", "found_in", "id", items_table, "parent_id"),
        Rule(items_table, "unique_key", "unique", "child_id"),
        Rule(items_table, "parent_exists", "found_in", "parent_id", main_table, "id"),
        Rule(tags_table, "unique_key", "unique", "child_id"),
        Rule(tags_table, "parent_exists", "found_in", "parent_id", main_table, "id"),
    ]
