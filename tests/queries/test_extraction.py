from hashlib import sha256

from tests.warehouse import (
    assert_rows,
    item_values,
    line_total,
    enumerate_outer,
    order_values,
    check_and_drop_key,
    check_and_drop_load_time,
)
from treemill.queries import extraction

ITEMS = "OrderItems.Item"
VISITS = "Visits.Visit"
PRESCRIPTIONS = "Prescriptions.Prescription"


def test_order_items_table(run, warehouse):
    expected = [
        (row.record_id, item_no, order.value("_OrderID", "bigint"), *item_values(item))
        for row, order in warehouse.records("order")
        for item_no, item in enumerate_outer(order.all(ITEMS))
    ]
    assert_rows(
        check_and_drop_key(run(extraction.order_items_table), "child_id"), expected
    )


def test_order_tags_table(run, warehouse):
    expected = [
        (row.record_id, tag_no, tag.value())
        for row, order in warehouse.records("order")
        for tag_no, tag in enumerate_outer(order.all("Tags.Tag"))
    ]
    assert_rows(run(extraction.order_tags_table), expected)


def test_transaction_tags_table(run, warehouse):
    expected = [
        (row.record_id, tag_no, transaction.value("_TransactionID"), tag.value())
        for row, transaction in warehouse.sound("transaction")
        if transaction.last("Tags")
        for tag_no, tag in enumerate_outer(transaction.all("Tags.Tag"))
    ]
    assert_rows(
        check_and_drop_key(run(extraction.transaction_tags_table), "child_id"), expected
    )


def test_patient_visits_table(run, warehouse):
    expected = [
        (
            *(
                row.record_id,
                visit_no,
                patient.value("_PatientID"),
                visit.value("_VisitID"),
            ),
            visit.value("_VisitDate", "date"),
            *map(visit.value, ("Diagnosis._Code", "Diagnosis._VALUE")),
        )
        for row, patient in warehouse.records("patient")
        for visit_no, visit in enumerate_outer(patient.all(VISITS))
    ]
    assert_rows(
        check_and_drop_key(run(extraction.patient_visits_table), "child_id"), expected
    )


def test_visit_prescriptions_table(run, warehouse):
    fields = ("_DrugName", "_Dosage", "_Frequency")
    expected = [
        (
            row.record_id,
            visit_no,
            prescription_no,
            visit.value("_VisitID"),
            *map(prescription.value, fields),
        )
        for row, patient in warehouse.records("patient")
        for visit_no, visit in enumerate_outer(patient.all(VISITS))
        for prescription_no, prescription in enumerate_outer(visit.all(PRESCRIPTIONS))
    ]
    assert_rows(
        check_and_drop_key(run(extraction.visit_prescriptions_table), "child_id"),
        expected,
    )


def test_prescription_details(run, warehouse):
    expected = [
        (
            row.record_id,
            visit_no,
            prescription_no,
            patient.value("_PatientID"),
            patient.value("_DateOfBirth", "date"),
            *(visit.value("_VisitDate", "date"), visit.value("Diagnosis._Code")),
            *map(prescription.value, ("_DrugName", "_Dosage")),
        )
        for row, patient in warehouse.sound("patient")
        for visit_no, visit in enumerate(patient.all(VISITS), 1)
        for prescription_no, prescription in enumerate(visit.all(PRESCRIPTIONS), 1)
    ]
    assert_rows(run(extraction.prescription_details), expected)


def test_stable_row_keys(run, warehouse):
    def compute_row_key(row, item_no):
        return sha256(
            f"{row.source_file}|{row.record_no}|{item_no}".encode()
        ).hexdigest()

    expected = [
        (
            row.record_id,
            item_no,
            compute_row_key(row, item_no),
            compute_row_key(row, 0) if item_no else None,
            row.source_file,
        )
        for row, order in warehouse.records("order")
        for item_no in range(len(order.all(ITEMS)) + 1)
    ]
    assert_rows(check_and_drop_load_time(run(extraction.stable_row_keys)), expected)


def test_line_totals(run, warehouse):
    expected = [
        (
            row.record_id,
            item_no,
            item.value("_ItemID"),
            *item_values(item)[3:5],
            line_total(item),
        )
        for row, order in warehouse.sound("order")
        for item_no, item in enumerate(order.all(ITEMS), 1)
    ]
    assert_rows(run(extraction.line_totals), expected)


def test_filter_loadable_orders(run, warehouse):
    expected = []
    for row, order in warehouse.sound("order"):
        order_id, order_date, status, customer_id = order_values(order)[:4]
        if None not in (order_id, customer_id, status) and status != "Cancelled":
            expected.append((row.record_id, order_id, order_date, customer_id, status))
    assert_rows(run(extraction.filter_loadable_orders), expected)


def test_unify_order_layouts(run, warehouse):
    def get_attribute_or_child_text(element, name):
        return element.value(f"_{name}") or element.value(name)

    expected = [
        (
            *(
                row.record_id,
                item_no,
                order.value("_OrderID", "bigint"),
                get_attribute_or_child_text(order, "Status"),
            ),
            *(
                get_attribute_or_child_text(item, "ProductName"),
                get_attribute_or_child_text(item, "Category"),
            ),
        )
        for row, order in warehouse.sound("order")
        for item_no, item in enumerate_outer(order.all(ITEMS))
    ]
    assert_rows(run(extraction.unify_order_layouts), expected)
