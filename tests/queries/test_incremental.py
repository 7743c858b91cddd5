from datetime import UTC, datetime

from tests import model
from tests.warehouse import (
    assert_rows,
    count_child_rows,
    group_by,
    item_values,
    enumerate_outer,
    order_values,
    order_versions,
    profile_paths,
    group_children_by_parent,
)
from treemill.queries import incremental


def _summary(order):
    """Return the order's date, status, customer ID and payment amount."""
    return (*order_values(order)[1:4], order.value("Payment._Amount", "decimal"))


def test_stream_order_files(run, warehouse):
    expected = [
        (
            f"{file.file_id}.xml",
            order.value("_OrderID", "bigint"),
            item_no,
            *item_values(item),
        )
        for file in warehouse.order_files()
        for order in file.orders
        for item_no, item in enumerate_outer(order.all("OrderItems.Item"))
    ]
    assert_rows(run(incremental.stream_order_files), expected)


def test_resume_file_load(run, warehouse):
    second_load_start = datetime(2024, 3, 16, tzinfo=UTC)
    expected = [
        (
            file.file_id,
            1 + (file.received_at >= second_load_start),
            len(file.orders),
            *count_child_rows(file.orders),
        )
        for file in warehouse.order_files()
    ]
    assert_rows(run(incremental.resume_file_load), expected)


def test_upsert_new_orders(run, warehouse):
    items = group_children_by_parent(warehouse, "stored_items")
    tags = group_children_by_parent(warehouse, "stored_tags")
    expected, loaded_at = {}, {}
    for o in sorted(
        warehouse.distinct("stored_orders"), key=lambda o: (o.ingestion_timestamp, o.id)
    ):
        values = (
            o.order_date,
            o.status,
            o.customer_id,
            model.convert(o.payment_amount, "decimal"),
        )
        expected[o.order_id] = (
            "stored",
            o.id,
            "kept",
            *values,
            len(items[o.id]),
            len(tags[o.id]),
        )
        loaded_at[o.order_id] = o.ingestion_timestamp
    for order_id, (*_, (row, order)) in order_versions(warehouse).items():
        if row.received_at >= loaded_at.get(order_id, row.received_at):
            change_type = "updated" if order_id in loaded_at else "inserted"
            counts = (len(order.all("OrderItems.Item")), len(order.all("Tags.Tag")))
            expected[order_id] = (
                "feed",
                row.record_id,
                change_type,
                *_summary(order),
                *counts,
            )
    expected.pop(None, None)
    assert_rows(
        run(incremental.upsert_new_orders),
        [(key, *row) for key, row in expected.items()],
    )


def test_stream_latest_orders(run, warehouse):
    expected = [
        (
            order_id,
            row.record_id,
            row.received_at,
            *_summary(order),
            len(earlier_versions) + 1,
        )
        for order_id, (*earlier_versions, (row, order)) in order_versions(
            warehouse
        ).items()
    ]
    assert_rows(run(incremental.stream_latest_orders), expected)


def test_stream_unique_transactions(run, warehouse):
    expected = {
        (
            *(
                transaction.value("_TransactionID"),
                transaction.value("_Timestamp", "timestamp"),
            ),
            *(
                transaction.value("Account._AccountNumber"),
                transaction.value("Amount._VALUE", "decimal"),
            ),
            *(
                transaction.value("Amount._Currency"),
                transaction.value("TransactionType"),
            ),
        )
        for _, transaction in warehouse.sound("transaction")
        if transaction.value("_TransactionID")
    }
    assert_rows(run(incremental.stream_unique_transactions), expected)


def test_stream_feed_quality(run, warehouse):
    expected = []
    groups = group_by(
        warehouse.records("order"), lambda r: (r[0].received_at.date(), r[0].sender)
    )
    for key, records in groups.items():
        values = [order_values(order) for _, order in records if order]
        null_counts = (sum(row[n] is None for row in values) for n in (0, 3))
        min_order_date = min((row[1] for row in values if row[1]), default=None)
        expected.append(
            (
                *key,
                len(records),
                len(records) - len(values),
                *null_counts,
                min_order_date,
            )
        )
    assert_rows(run(incremental.stream_feed_quality), expected)


def test_stream_evolving_schema(run, warehouse):
    expected = [
        (
            *(path, len(profile.rows)),
            *min((row.received_at, row.record_id) for row in profile.rows.values()),
            min((row.received_at for row in profile.list_rows.values()), default=None),
        )
        for path, profile in profile_paths(warehouse.sound("catalog")).items()
    ]
    assert_rows(run(incremental.stream_evolving_schema), expected)
