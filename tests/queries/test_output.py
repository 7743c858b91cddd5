from collections import Counter

from tests import model
from tests.warehouse import assert_rows, frozen, group_children_by_parent, collect_rows
from treemill.queries import output


def _get_stored_rows(warehouse, table):
    return [frozen(vars(row)) for row in warehouse.rows(table)]


def test_compact_small_files(run, warehouse):
    result = run(output.compact_small_files)
    assert_rows(result.drop("file_name"), _get_stored_rows(warehouse, "stored_items"))
    assert len(set(collect_rows(result.select("file_name")))) <= 1


def test_write_with_row_limit(run, warehouse):
    result = run(output.write_with_row_limit)
    assert_rows(result.drop("file_name"), _get_stored_rows(warehouse, "stored_tags"))
    for (file_name,), row_count in Counter(
        collect_rows(result.select("file_name"))
    ).items():
        assert file_name.endswith(".gz.parquet") and row_count <= 5000


def test_output_file_report(run, warehouse):
    report = {row.table_name: row for row in run(output.output_file_report).collect()}
    expected = {
        "main_table": ("stored_orders", 8),
        "order_item_table": ("stored_items", 4),
        "tags_table": ("stored_tags", 4),
    }
    assert set(report) == set(expected)
    for name, (table, file_count) in expected.items():
        row, row_count = report[name], len(warehouse.rows(table))
        assert row.row_count == row_count
        assert (
            row.file_count == file_count
            if row_count >= 1000
            else row.file_count <= file_count
        )
        assert row.files_out_of_range == row.file_count
        assert bool(row_count) <= row.max_file_bytes <= row.total_bytes


def test_preview_table_by_path(run, warehouse):
    preview = collect_rows(run(output.preview_table_by_path))
    stored = _get_stored_rows(warehouse, "stored_orders")
    assert len(preview) == min(10, len(stored))
    assert Counter(preview) <= Counter(stored)


def _build_element(name, *content, **attributes):
    """Build an element without null or blank values; omit it if empty, unless it is an Order."""

    def sanitize(value):
        cleaned = (
            ""
            if value is None
            else "".join(c for c in str(value) if model.is_valid_xml_char(ord(c)))
        )
        return cleaned if cleaned.strip(model.SPACE) else ""

    attributes = {
        key: sanitize(value) for key, value in attributes.items() if sanitize(value)
    }
    content = [
        part
        for c in content
        if (part := c if isinstance(c, model.Element) else sanitize(c))
    ]
    return model.Element(
        name if attributes or content or name == "Order" else "", attributes, content
    )


def _build_address(order, address_type):
    suffixes = {
        "Street": "street",
        "City": "city",
        "State": "state",
        "ZipCode": "zip",
        "Country": "country",
    }
    parts = (
        _build_element(tag, getattr(order, f"{address_type.lower()}_{suffix}"))
        for tag, suffix in suffixes.items()
    )
    return _build_element(f"{address_type}Address", *parts)


def _build_item(item):
    return _build_element(
        "Item",
        _build_element("Discount", item.discount_value, Type=item.discount_type),
        _build_element("Tax", item.tax),
        ItemID=item.item_id,
        ProductName=item.product_name,
        Category=item.category,
        Quantity=item.quantity,
        UnitPrice=item.unit_price,
    )


def _build_order(order, items, tags):
    return _build_element(
        "Order",
        _build_element(
            "Customer",
            CustomerID=order.customer_id,
            Name=order.customer_name,
            Email=order.customer_email,
            MemberSince=order.customer_member_since,
        ),
        _build_address(order, "Shipping"),
        _build_address(order, "Billing"),
        _build_element("OrderItems", *map(_build_item, items)),
        _build_element(
            "Payment",
            PaymentMethod=order.payment_method,
            CardType=order.payment_card_type,
            LastFourDigits=order.payment_last_four,
            Amount=order.payment_amount,
        ),
        _build_element("Notes", order.notes),
        _build_element("Tags", *(_build_element("Tag", row.tag) for row in tags)),
        OrderID=order.order_id,
        OrderDate=order.order_date,
        Status=order.status,
    )


def _escape_whitespace(compact_xml):
    """Escape CRs, plus tabs and LFs in attribute values (the only quoted text in compact XML)."""
    parts = compact_xml.replace("\r", "&#13;").split('"')
    parts[1::2] = (
        value.replace("\t", "&#9;").replace("\n", "&#10;") for value in parts[1::2]
    )
    return '"'.join(parts)


def test_export_orders_xml(run, warehouse):
    items = group_children_by_parent(warehouse, "stored_items")
    tags = group_children_by_parent(warehouse, "stored_tags")
    expected = [
        (
            order.id,
            _escape_whitespace(
                _build_order(order, items[order.id], tags[order.id]).compact()
            ),
        )
        for order in warehouse.distinct("stored_orders")
    ]
    assert all(model.parse_record(text, "Order") for _, text in expected)
    assert_rows(run(output.export_orders_xml), expected)
