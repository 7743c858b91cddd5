import math
from collections import Counter

from tests.warehouse import (
    assert_rows,
    group_by,
    line_total,
    order_versions,
    collect_rows,
    sql_sum,
)
from treemill.queries import reports


def test_join_skewed_customers(run, warehouse):
    accounts = {
        a.customer_id: (a.segment, a.opened_on, True)
        for a in warehouse.rows("customer_accounts")
    }
    expected = []
    for row, order in warehouse.sound("order"):
        customer_id = order.value("Customer._CustomerID")
        account = accounts.get(customer_id, (None, None, False))
        expected.append(
            (row.record_id, order.value("_OrderID", "bigint"), customer_id, *account)
        )
    assert_rows(run(reports.join_skewed_customers), expected)


def test_salt_skewed_keys(run, warehouse):
    result = run(reports.salt_skewed_keys)
    assert_rows(
        result.drop("salted_key"),
        [(o.id, o.customer_id) for o in warehouse.distinct("stored_orders")],
    )
    for customer_id, rows in group_by(collect_rows(result), lambda row: row[1]).items():
        counts = Counter(key for _, _, key in rows)
        salted_keys = (
            [None]
            if customer_id is None
            else [f"{customer_id}_{salt}" for salt in range(10)]
        )
        assert set(counts) <= set(salted_keys)
        assert all(
            abs(counts[key] - len(rows) / len(salted_keys))
            <= 2 * math.sqrt(len(rows)) + 3
            for key in salted_keys
        )


def test_revenue_by_region_and_category(run, warehouse):
    regions = {
        state.state_code: state.region_name for state in warehouse.rows("state_regions")
    }
    line_items = []
    for order_id, (*_, (_, order)) in order_versions(warehouse).items():
        if order.value("_Status") not in (None, "Cancelled"):
            region = regions.get(order.value("ShippingAddress.State"))
            for item in order.all("OrderItems.Item"):
                key = (
                    "UNKNOWN" if region is None else region,
                    item.value("_Category") or "UNKNOWN",
                )
                line_items.append((key, order_id, line_total(item)))
    expected = [
        (
            *key,
            len({line[1] for line in group}),
            len(group),
            sql_sum(line[2] for line in group),
        )
        for key, group in group_by(line_items, lambda line: line[0]).items()
    ]
    assert_rows(run(reports.revenue_by_region_and_category), expected)
