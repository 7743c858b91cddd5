"""Test helpers for reading warehouse tables as Python rows and comparing DataFrames with them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests import model

DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'
ROW_TAGS = {
    "order": "Order",
    "transaction": "Transaction",
    "patient": "Patient",
    "catalog": "Record",
}


class Warehouse:
    def __init__(self, path: str) -> None:
        self.path = path

    @cache
    def rows(self, table: str) -> list[SimpleNamespace]:
        arrow_table = pq.read_table(f"{self.path}/{table}.parquet")
        return [SimpleNamespace(**row) for row in arrow_table.to_pylist()]

    def distinct(self, table: str) -> list[SimpleNamespace]:
        return list(
            {tuple(vars(row).values()): row for row in self.rows(table)}.values()
        )

    @cache
    def records(self, feed: str) -> list[tuple[SimpleNamespace, model.Element]]:
        """Return each distinct record with its parsed element (empty and falsy if corrupt)."""
        rows = self.distinct(f"{feed}_records")
        return [
            (row, model.parse_record(row.record_xml, ROW_TAGS[feed])) for row in rows
        ]

    def sound(self, feed: str) -> list[tuple[SimpleNamespace, model.Element]]:
        return [(row, element) for row, element in self.records(feed) if element]

    @cache
    def order_files(self) -> list[SimpleNamespace]:
        """Return each file with its ``root``, raw record ``texts`` and parsed ``orders``."""
        files = []
        for row in self.rows("order_files"):
            texts = model.split_records(row.file_text, "Order")
            orders = [model.parse_record(text, "Order") for text in texts]
            root = model.parse_file(row.file_text)
            files.append(
                SimpleNamespace(**vars(row), root=root, texts=texts, orders=orders)
            )
        return files


def frozen(value):
    if isinstance(value, dict):
        return frozen(list(value.values()))
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    return [frozen(row) for row in df.toArrow().to_pylist()]


def assert_rows(df: DataFrame, expected_rows: Iterable) -> None:
    """Assert that the DataFrame has exactly these rows, including duplicates, in any order."""
    actual = Counter(collect_rows(df))
    expected = Counter(map(frozen, expected_rows))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def check_and_drop_key(df: DataFrame, key_column: str) -> DataFrame:
    """Check that a generated key is unique and never null, and drop it."""
    keys = [key for (key,) in collect_rows(df.select(key_column))]
    assert None not in keys and len(set(keys)) == len(keys)
    return df.drop(key_column)


def check_and_drop_load_time(df: DataFrame) -> DataFrame:
    """Check that all rows have the same non-null ingestion timestamp, and drop it."""
    timestamps = set(collect_rows(df.select("ingestion_timestamp")))
    assert len(timestamps) <= 1 and (None,) not in timestamps
    return df.drop("ingestion_timestamp")


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def enumerate_outer(elements: list[model.Element]) -> list[tuple[int, model.Element]]:
    """Enumerate elements from 1; for an empty list, return one placeholder at position 0."""
    return list(enumerate(elements, 1)) or [(0, model.Element())]


def sql_sum(values: Iterable):
    """Sum with SQL semantics: ignore nulls, and return null if there are no non-null values."""
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def order_values(order: model.Element) -> tuple:
    address_fields = ("Street", "City", "State", "ZipCode", "Country")
    return (
        order.value("_OrderID", "bigint"),
        order.value("_OrderDate", "date"),
        order.value("_Status"),
        *(order.value(f"Customer._{name}") for name in ("CustomerID", "Name", "Email")),
        order.value("Customer._MemberSince", "date"),
        *(
            order.value(f"Payment._{name}")
            for name in ("PaymentMethod", "CardType", "LastFourDigits")
        ),
        order.value("Payment._Amount", "decimal"),
        order.value("Notes"),
        *(
            order.value(f"{address_type}Address.{name}")
            for address_type in ("Shipping", "Billing")
            for name in address_fields
        ),
    )


def item_values(item: model.Element) -> tuple:
    return (
        *map(item.value, ("_ItemID", "_ProductName", "_Category")),
        item.value("_Quantity", "int"),
        item.value("_UnitPrice", "decimal"),
        item.value("Discount._Type"),
        item.value("Discount._VALUE", "decimal"),
        item.value("Tax", "decimal"),
    )


def line_total(item: model.Element):
    quantity = item.value("_Quantity", "int")
    price = item.value("_UnitPrice", "decimal")
    return None if quantity is None or price is None else quantity * price


def count_child_rows(orders: list[model.Element]) -> tuple[int, int]:
    """Count the rows that the orders produce in the item and tag tables."""
    paths = ("OrderItems.Item", "Tags.Tag")
    return tuple(
        sum(len(enumerate_outer(order.all(path))) for order in orders) for path in paths
    )


def profile_paths(
    records: list[tuple[SimpleNamespace, model.Element]],
) -> dict[str, SimpleNamespace]:
    """For each path, collect the rows containing it, the rows where it repeats, and its values."""
    profiles = defaultdict(
        lambda: SimpleNamespace(rows={}, list_rows={}, values=[], is_nested=False)
    )

    def add_occurrence(path, row, value):
        profiles[path].rows[row.record_id] = row
        profiles[path].values += [] if value is None else [value]

    for row, record in records:
        seen_siblings = set()
        for path, element, ancestors in [("", record, ()), *record.walk()]:
            for name in element.attributes:
                add_occurrence(
                    f"{path}._{name}".lstrip("."), row, element.value(f"_{name}")
                )
            if path:
                add_occurrence(path, row, element.value())
                profiles[path].is_nested |= bool(
                    element.attributes or element.children()
                )
                if (ancestors[-1], path) in seen_siblings:
                    profiles[path].list_rows[row.record_id] = row
                seen_siblings.add((ancestors[-1], path))
    return dict(profiles)


def order_versions(warehouse: Warehouse) -> dict[int, list]:
    """Group valid order records by order ID, with each group sorted by arrival time."""
    sorted_records = sorted(
        warehouse.sound("order"), key=lambda r: (r[0].received_at, r[0].record_id)
    )
    versions = group_by(
        sorted_records, lambda record: record[1].value("_OrderID", "bigint")
    )
    versions.pop(None, None)
    return versions


def group_children_by_parent(warehouse: Warehouse, table: str) -> dict[int, list]:
    """Group distinct child rows by parent ID, sorted by child ID and excluding placeholders."""
    rows = sorted(warehouse.distinct(table), key=lambda row: row.child_id)
    populated_rows = (
        row
        for row in rows
        if any(value is not None for value in list(vars(row).values())[2:])
    )
    return group_by(populated_rows, lambda row: row.parent_id)


def expected_chunks(
    text: str, row_tag: str, chunk_size: int
) -> list[tuple[str, int, str]]:
    """Return each chunk's name, record count and text, or an empty list for a malformed file."""
    root, chunks = model.parse_file(text), []
    records = [
        model.parse_record(record, row_tag)
        for record in model.split_records(text, row_tag)
        if root
    ]
    for n, start in enumerate(range(0, len(records), chunk_size), 1):
        lines = record_lines = [
            "  " + record.compact() for record in records[start : start + chunk_size]
        ]
        if root.name != row_tag:
            lines = [root.start_tag(), *record_lines, f"</{root.name}>"]
        chunks.append(
            (
                f"part-{n:05d}.xml",
                len(record_lines),
                "\n".join([DECLARATION, *lines, ""]),
            )
        )
    return chunks


def expected_outline(texts: Iterable[str]) -> list[tuple]:
    """Return the expected statistics for each element path, skipping malformed files."""
    sizes = defaultdict(list)
    sibling_counts = defaultdict(Counter)
    skip_pattern = rf"{model.IGNORED}|<!\[CDATA\[(?s:.*?)]]>"
    tag_regex = re.compile(
        rf"{skip_pattern}|(?P<end>{model.END_TAG.pattern})|{model.START_TAG.pattern}"
    )
    for file_no, text in enumerate(filter(model.parse_file, texts)):
        stack = [("", -1)]
        for tag in tag_regex.finditer(text):
            if start_tag := model.START_TAG.fullmatch(tag[0]):
                stack.append((f"{stack[-1][0]}/{start_tag[1]}", tag.start()))
            if tag["end"] or tag["empty"]:
                path, start_offset = stack.pop()
                sizes[path].append(len(text[start_offset : tag.end()].encode()))
                sibling_counts[path][file_no, stack[-1][1]] += 1
    max_occurs = {path: max(counts.values()) for path, counts in sibling_counts.items()}
    repeated_prefixes = tuple(f"{path}/" for path in max_occurs if max_occurs[path] > 1)
    return [
        (
            path,
            path.count("/"),
            len({file_no for file_no, _ in sibling_counts[path]}),
            len(path_sizes),
        )
        + (
            max_occurs[path],
            sum(path_sizes),
            max(path_sizes),
            max_occurs[path] > 1 and not path.startswith(repeated_prefixes),
        )
        for path, path_sizes in sizes.items()
    ]


def expected_envelopes(text: str) -> list[tuple]:
    """Return the position, ID and envelope fields of each order in a well-formed file."""
    root = model.parse_file(text)
    if root.name == "Order":
        return [(1, root.value("_OrderID", "bigint"), *[None] * 5)]
    file_metadata = (
        root.value("_Source"),
        root.value("_Version"),
        root.value("_Exported", "timestamp"),
    )
    rows = []
    for _, element, ancestors in root.walk():
        if element.name == "Order" and all(
            ancestor.name != "Order" for ancestor in ancestors
        ):
            group = [
                model.Element(),
                *(e for e in ancestors if e.name == "OrderGroup"),
            ][-1]
            envelope = (
                *file_metadata,
                root.value("OrderHeader.Contact"),
                group.value("_No", "int"),
            )
            rows.append((len(rows) + 1, element.value("_OrderID", "bigint"), *envelope))
    return rows
