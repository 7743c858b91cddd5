from tests.warehouse import assert_rows, order_versions
from treemill.queries import cleaning


def test_flags_and_defaults(run, warehouse):
    expected = [
        (
            *(row.record_id, element.value("IsActive") == "true"),
            element.value("Name") or "UNKNOWN",
            element.value("Origin") or "UNKNOWN",
            element.value("Stock", "int") or 0,
        )
        for row, element in warehouse.sound("catalog")
    ]
    assert_rows(run(cleaning.flags_and_defaults), expected)


def test_conversion_failures(run, warehouse):
    order_field_types = {
        "_OrderID": "bigint",
        "_OrderDate": "date",
        "Customer._MemberSince": "date",
        "Payment._Amount": "decimal",
    }
    item_field_types = {
        "_Quantity": "int",
        "_UnitPrice": "decimal",
        "Discount._VALUE": "decimal",
        "Tax": "decimal",
    }
    expected = [
        (
            row.record_id,
            item_no,
            f"OrderItems.Item.{path}" if item_no else path,
            data_type,
            element.value(path),
        )
        for row, order in warehouse.sound("order")
        for item_no, element in enumerate([order, *order.all("OrderItems.Item")])
        for path, data_type in (
            item_field_types if item_no else order_field_types
        ).items()
        if element.value(path) is not None and element.value(path, data_type) is None
    ]
    assert_rows(run(cleaning.conversion_failures), expected)


def test_compact_records(run, warehouse):
    expected = [
        (
            row.record_id,
            order.compact(),
            len(row.record_xml.encode()),
            len(order.compact().encode()),
        )
        for row, order in warehouse.sound("order")
    ]
    assert_rows(run(cleaning.compact_records), expected)


def test_find_resent_records(run, warehouse):
    expected = []
    for order_id, ((first_row, first_order), *later_versions) in order_versions(
        warehouse
    ).items():
        record_id_by_xml = {first_order.compact(): first_row.record_id}
        for row, order in later_versions:
            duplicate_of = record_id_by_xml.get(order.compact())
            change_type = "revised" if duplicate_of is None else "resent"
            expected.append(
                (
                    row.record_id,
                    order_id,
                    first_row.record_id,
                    duplicate_of,
                    change_type,
                )
            )
            record_id_by_xml.setdefault(order.compact(), row.record_id)
    assert_rows(run(cleaning.find_resent_records), expected)
