from bisect import bisect_left, bisect_right
from collections import Counter

from tests.warehouse import ROW_TAGS, assert_rows, group_by, collect_rows
from treemill.plans.feeds import ORDER_LAYOUT
from treemill.queries import quality


def _group_by_feed(result, warehouse):
    metrics_by_feed = {feed: metrics for feed, *metrics in collect_rows(result)}
    assert set(metrics_by_feed) == {
        feed for feed in ROW_TAGS if warehouse.records(feed)
    }
    return metrics_by_feed.items()


def test_field_fill_by_sender(run, warehouse):
    def has_value(order, path):
        for list_path in ("OrderItems.Item", "Tags.Tag"):
            if path.startswith(list_path):
                subpath = path.removeprefix(list_path).lstrip(".") or "_VALUE"
                return any(element.value(subpath) for element in order.all(list_path))
        return order.value(path) is not None

    expected = [
        (
            sender,
            path,
            len(records),
            sum(has_value(order, path) for _, order in records),
        )
        for sender, records in group_by(
            warehouse.sound("order"), lambda r: r[0].sender
        ).items()
        for path in ORDER_LAYOUT.leaves()
    ]
    assert_rows(run(quality.field_fill_by_sender), expected)


def test_find_hot_keys(run, warehouse):
    hot_keys = {
        (name, value): counts
        for name, value, *counts in collect_rows(run(quality.find_hot_keys))
    }
    key_columns = [
        "orders.customer_id",
        "orders.shipping_state",
        "items.item_id",
        "items.parent_id",
    ]
    for name in (f"stored_{name}" for name in key_columns):
        table, column = name.split(".")
        values = [getattr(row, column) for row in warehouse.rows(table)]
        for value, count in Counter(values).items():
            counts = hot_keys.pop((name, None if value is None else str(value)), None)
            if counts is None:
                assert count < 0.02 * len(values)
            else:
                assert count >= 0.01 * len(values) and counts[0] == len(values)
                assert abs(counts[1] - count) <= 0.005 * len(values)
    assert not hot_keys


def test_record_size_quantiles(run, warehouse):
    for feed, metrics in _group_by_feed(run(quality.record_size_quantiles), warehouse):
        sizes = sorted(
            len(row.record_xml.encode()) for row, _ in warehouse.records(feed)
        )
        assert metrics[:3] == [len(sizes), sum(sizes), sizes[-1]]
        for quantile, size in zip((0.5, 0.9, 0.99), metrics[3:], strict=True):
            assert size in sizes
            assert bisect_left(sizes, size) <= (quantile + 0.005) * len(sizes)
            assert bisect_right(sizes, size) >= (quantile - 0.005) * len(sizes)


def test_estimate_distinct_keys(run, warehouse):
    key_paths = {
        "order": "_OrderID",
        "transaction": "_TransactionID",
        "patient": "_PatientID",
        "catalog": "_ID",
    }
    for feed, (row_count, non_null_count, estimate) in _group_by_feed(
        run(quality.estimate_distinct_keys), warehouse
    ):
        key_by_record_id = {
            row.record_id: element.value(key_paths[feed])
            for row, element in warehouse.records(feed)
        }
        keys = [
            key_by_record_id[row.record_id] for row in warehouse.rows(f"{feed}_records")
        ]
        distinct_count = len(set(keys) - {None})
        assert (row_count, non_null_count) == (len(keys), len(keys) - keys.count(None))
        assert (
            abs(estimate - distinct_count) <= max(2, 0.03 * distinct_count)
            and estimate <= non_null_count
        )
