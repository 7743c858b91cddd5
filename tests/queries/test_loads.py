import json
import re

from tests import model
from tests.warehouse import (
    ROW_TAGS,
    assert_rows,
    count_child_rows,
    expected_envelopes,
    group_by,
    enumerate_outer,
    order_values,
    sql_sum,
    check_and_drop_key,
    check_and_drop_load_time,
)
from treemill.plans.feeds import LAYOUTS
from treemill.plans.layout import iter_fields
from treemill.queries import loads

AUDIT_COLUMNS = ("record_id", "source_file", "ingestion_timestamp")
LIST_PATHS = (
    "OrderItems.Item",
    "Tags.Tag",
    "Visits.Visit",
    "Visits.Visit.Prescriptions.Prescription",
)


def test_ingest_orders_by_mapping(run, warehouse):
    expected = [
        (f"{file.file_id}.xml", *order_values(order))
        for file in warehouse.order_files()
        for order in file.orders
    ]
    assert_rows(
        check_and_drop_load_time(
            check_and_drop_key(run(loads.ingest_orders_by_mapping), "id")
        ),
        expected,
    )


def _profile_children(parents):
    """Yield (name, occurrences, is_repeated, is_scalar) for each child name under ``parents``."""
    children = group_by(
        (child for parent in parents for child in parent.children()), lambda c: c.name
    )
    for name, occurrences in children.items():
        is_repeated = any(len(parent.children(name)) > 1 for parent in parents)
        yield name, occurrences, is_repeated, not any(
            e.attributes or e.children() for e in occurrences
        )


def _count_non_null(elements, getter):
    return sum(getter(element) is not None for element in elements)


def _child_value_getter(name):
    return lambda parent: (parent.children(name) or [model.Element()])[-1].value()


def _count_non_null_attributes(elements):
    names = {f"_{name}" for element in elements for name in element.attributes}
    return {
        name: _count_non_null(elements, lambda element: element.value(name))
        for name in names
    }


def test_ingest_by_discovered_schema(run, warehouse):
    texts = (
        model.decode_file(file.file_bytes)[1] or ""
        for file in warehouse.rows("catalog_files")
    )
    records = [
        model.parse_record(r, "Record")
        for text in texts
        for r in model.split_records(text, "Record")
    ]
    tables = {"main_table": (len(records), _count_non_null_attributes(records))}
    for name, elements, is_repeated, is_scalar in _profile_children(records):
        if is_scalar and not is_repeated:
            tables["main_table"][1][name] = _count_non_null(
                elements, model.Element.value
            )
        elif is_repeated:
            columns = _count_non_null_attributes(elements)
            for child, _, child_is_repeated, child_is_scalar in _profile_children(
                elements
            ):
                is_countable = child_is_scalar and not child_is_repeated
                columns[child] = (
                    _count_non_null(elements, _child_value_getter(child))
                    if is_countable
                    else None
                )
            if is_scalar or _count_non_null(elements, model.Element.value):
                columns["value" if is_scalar else "_VALUE"] = _count_non_null(
                    elements, model.Element.value
                )
            tables[f"{name}_table"] = (
                sum(len(enumerate_outer(r.children(name))) for r in records),
                columns,
            )
    expected = [
        (t, c, row_count, non_null)
        for t, (row_count, counts) in tables.items()
        for c, non_null in counts.items()
    ]
    assert_rows(run(loads.ingest_by_discovered_schema), expected)


def test_split_ingest_validate(run, warehouse):
    expected = []
    for file in warehouse.order_files():
        orders = file.orders if file.root else []
        counts = (-(-len(orders) // 1000), len(orders), *count_child_rows(orders))
        null_customer_count = sum(
            order.value("Customer._CustomerID") is None for order in orders
        )
        payment_total = sql_sum(
            order.value("Payment._Amount", "decimal") for order in orders
        )
        expected.append(
            (
                file.file_id,
                bool(file.root),
                *counts,
                null_customer_count,
                0,
                payment_total,
            )
        )
    assert_rows(run(loads.split_ingest_validate), expected)


def test_load_file_envelopes(run, warehouse):
    files = warehouse.rows("order_files")
    expected = [
        (file.file_id, *row)
        for file in files
        for row in expected_envelopes(file.file_text)
    ]
    assert_rows(run(loads.load_file_envelopes), expected)


def test_backfill_added_columns(run, warehouse):
    expected = [
        (row.record_id, 1 + (row.received_at >= loads.SCHEMA_CHANGE_START))
        + (
            order.value("_OrderID", "bigint"),
            *map(order.value, loads.ADDED_COLUMNS.values()),
        )
        + count_child_rows([order])[:1]
        for row, order in warehouse.records("order")
    ]
    result = run(loads.backfill_added_columns)
    assert_rows(result.drop("ingestion_timestamp"), expected)
    load_times = sorted(
        result.select("ingestion_timestamp", "load_no").distinct().collect()
    )
    assert [load_no for _, load_no in load_times] == sorted(
        {row[1] for row in expected}
    )


def _conforms_to_layout(element, fields, prefix=""):
    """Validate an element against the layout fields under ``prefix``, using XML Schema rules."""

    def matches_type(text, field):
        type_name = field.data_type.simpleString().partition("(")[0]
        if type_name == "decimal":
            return re.fullmatch(
                r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text.strip(model.SPACE)
            )
        return type_name == "string" or model.convert(text, type_name) is not None

    field = fields.get(f"{prefix}_VALUE") or fields.get(prefix[:-1])
    attributes = {f"{prefix}_{name}": text for name, text in element.attributes.items()}
    children = [(prefix + child.name, child) for child in element.children()]
    if "VALUE" in element.attributes or not {*attributes, *dict(children)} <= set(
        fields
    ):
        return False
    positions = [list(fields).index(path) for path, _ in children]
    non_list_paths = [path for path, _ in children if path not in LIST_PATHS]
    return (
        (
            matches_type(element.value() or "", field)
            if field and field.is_leaf
            else element.value() is None
        )
        and all(matches_type(text, fields[path]) for path, text in attributes.items())
        and (positions, len(non_list_paths))
        == (sorted(positions), len(set(non_list_paths)))
        and all(
            _conforms_to_layout(child, fields, f"{path}.") for path, child in children
        )
    )


def test_validate_against_xsd(run, warehouse):
    fields = {field.path: field for field in iter_fields(LAYOUTS["Order"].schema)}
    expected = []
    for row, order in warehouse.records("order"):
        customer = order.last("Customer")
        has_ids = "OrderID" in order.attributes and "CustomerID" in customer.attributes
        is_valid = has_ids and _conforms_to_layout(order, fields)
        verdict = "valid" if is_valid else "invalid" if order else "corrupt"
        expected.append(
            (row.record_id, row.sender, verdict, None if is_valid else True)
        )
    result = run(loads.validate_against_xsd)
    assert_rows(result.withColumn("reason", result.reason != ""), expected)


def test_ingest_transactions(run, warehouse):
    expected = [
        (
            row.record_id,
            e.value("_TransactionID"),
            e.value("_Timestamp", "timestamp"),
            *map(e.value, ("Account._AccountNumber", "Account._AccountType")),
            e.value("Amount._VALUE", "decimal"),
            *map(e.value, ("Amount._Currency", "TransactionType", "Merchant.Name")),
            *map(
                e.value, ("Merchant.MerchantID", "Merchant.Category", "OptionalField")
            ),
        )
        for row, e in warehouse.records("transaction")
    ]
    assert_rows(run(loads.ingest_transactions), expected)


def test_ingest_patients(run, warehouse):
    expected = []
    for row, patient in warehouse.records("patient"):
        visits = enumerate_outer(patient.all("Visits.Visit"))
        prescription_count = sum(
            len(enumerate_outer(v.all("Prescriptions.Prescription"))) for _, v in visits
        )
        personal_info = map(
            patient.last("PersonalInfo").value, ("FirstName", "LastName", "Gender")
        )
        keys = (
            row.record_id,
            patient.value("_PatientID"),
            patient.value("_DateOfBirth", "date"),
        )
        expected.append((*keys, *personal_info, len(visits), prescription_count))
    assert_rows(run(loads.ingest_patients), expected)


def test_trial_run_on_first_chunks(run, warehouse):
    expected = []
    for name, records in group_by(
        warehouse.records("order"), lambda r: r[0].source_file
    ).items():
        if name.rpartition("/")[2] in [f"part-0000{n}.xml" for n in range(1, 6)]:
            orders = [order for _, order in records]
            expected.append(
                (
                    name,
                    len(orders),
                    sum(not o for o in orders),
                    *count_child_rows(orders),
                )
            )
    assert_rows(run(loads.trial_run_on_first_chunks), expected)


def _extract_nested_value(element, path, data_type):
    if data_type.typeName() == "array":
        return [
            _extract_nested_value(e, "", data_type.elementType)
            for e in element.all(path)
        ] or None
    if data_type.typeName() == "struct":
        nested = element.last(path)
        return (
            [_extract_nested_value(nested, f.name, f.dataType) for f in data_type]
            if nested
            else None
        )
    return element.value(path or "_VALUE", data_type.simpleString().partition("(")[0])


def test_stage_nested_orders(run, warehouse):
    expected = [
        (
            row.record_id,
            *(
                _extract_nested_value(order, field.name, field.dataType)
                for field in LAYOUTS["Order"].schema
            ),
            None if order else row.record_xml,
        )
        for row, order in warehouse.records("order")
    ]
    assert_rows(run(loads.stage_nested_orders), expected)


def test_quarantine_corrupt_records(run, warehouse):
    expected = [
        (feed, row.record_id, row.source_file, row.record_no, row.record_xml, True)
        for feed in ROW_TAGS
        for row, element in warehouse.records(feed)
        if not element
    ]
    result = run(loads.quarantine_corrupt_records)
    assert_rows(result.withColumn("reason", result.reason != ""), expected)


def test_repaired_records_are_well_formed(run, warehouse):
    fragments = group_by(
        run(loads.repair_corrupt_records).collect(), lambda r: (r.feed, r.record_id)
    )
    for feed, row_tag in ROW_TAGS.items():
        for row in (row for row, element in warehouse.records(feed) if not element):
            repaired = [
                fragment
                for fragment in fragments.pop((feed, row.record_id))
                if fragment.piece_no
            ]
            assert all(
                model.parse_record(fragment.repaired_xml, row_tag)
                for fragment in repaired
            )
            assert len(repaired) >= len(model.split_records(row.record_xml, row_tag))
    assert not fragments


def test_drop_malformed_records(run, warehouse):
    field_types = {"_Timestamp": "timestamp", "Amount._VALUE": "decimal"}
    expected = [
        (
            row.record_id,
            e.value("_TransactionID"),
            *(e.value(path, type_name) for path, type_name in field_types.items()),
            *map(e.value, ("Amount._Currency", "Account._AccountNumber")),
        )
        for row, e in warehouse.sound("transaction")
        if all(
            e.value(path) is None or e.value(path, type_name) is not None
            for path, type_name in field_types.items()
        )
    ]
    assert_rows(run(loads.drop_malformed_records), expected)


def _get_list_paths(sources):
    return [
        path
        for path in LIST_PATHS
        if any(f"{source}.".startswith(f"{path}.") for source in sources)
    ]


def _expected_verdict(entries, row_tag):
    if not isinstance(entries, list):
        return "not_a_list"
    if not entries:
        return "empty"
    for entry in entries:
        column_spec = entry if isinstance(entry, dict) else {}
        if {type(column_spec.get("column")), type(column_spec.get("source"))} != {str}:
            return "bad_entry"
    if len({entry["column"] for entry in entries}) < len(entries):
        return "duplicate_column"
    sources = {entry["source"] for entry in entries}
    if sources - {*AUDIT_COLUMNS, *LAYOUTS[row_tag].leaves()}:
        return "unknown_source"
    return (
        "unrelated_lists"
        if len({path[0] for path in _get_list_paths(sources)}) > 1
        else "ok"
    )


def _validate_mapped_tables(warehouse):
    """Yield (mapping, table name, verdict, columns) per table; columns is empty if invalid."""
    for mapping in warehouse.rows("mapping_files"):
        try:
            tables = json.loads(mapping.mapping_json, parse_constant=int).items()
        except (ValueError, AttributeError):
            yield mapping, None, "bad_json", {}
            continue
        if mapping.row_tag not in LAYOUTS:
            yield mapping, None, "unknown_row_tag", {}
            continue
        for name, entries in tables:
            verdict = _expected_verdict(entries, mapping.row_tag)
            columns = (
                {e["column"]: e["source"] for e in entries} if verdict == "ok" else {}
            )
            yield mapping, name, verdict, columns


def _count_rows_and_values(warehouse, row_tag, sources):
    """Return a mapped table's row count and the non-null count for each source path."""
    rows = [{"": record} for _, record in warehouse.records(row_tag.lower())]
    parent_prefix = ""
    for path in _get_list_paths(sources):
        subpath = path.removeprefix(parent_prefix)
        rows = [
            {**row, f"{path}.": e}
            for row in rows
            for _, e in enumerate_outer(row[parent_prefix].all(subpath))
        ]
        parent_prefix = f"{path}."

    def is_non_null(row, source):
        base_path = max(
            (prefix for prefix in row if f"{source}.".startswith(prefix)), key=len
        )
        return (
            source in AUDIT_COLUMNS
            or row[base_path].value(source[len(base_path) :] or "_VALUE") is not None
        )

    return len(rows), {
        source: sum(is_non_null(row, source) for row in rows) for source in sources
    }


def test_validate_mapping_files(run, warehouse):
    expected = [
        (
            mapping.mapping_name,
            name,
            verdict,
            max(_get_list_paths(columns.values()), default=None),
        )
        for mapping, name, verdict, columns in _validate_mapped_tables(warehouse)
    ]
    assert_rows(run(loads.validate_mapping_files), expected)


def test_run_mapping_files(run, warehouse):
    expected = []
    for mapping, name, verdict, columns in _validate_mapped_tables(warehouse):
        if verdict == "ok":
            row_count, non_null_counts = _count_rows_and_values(
                warehouse, mapping.row_tag, columns.values()
            )
            for n, (column, source) in enumerate(columns.items(), 1):
                expected.append(
                    (
                        mapping.mapping_name,
                        name,
                        column,
                        n,
                        row_count,
                        non_null_counts[source],
                    )
                )
    assert_rows(run(loads.run_mapping_files), expected)


def test_add_missing_business_key(run, warehouse):
    expected = []
    for mapping, name, verdict, mapped_columns in _validate_mapped_tables(warehouse):
        if (mapping.row_tag, name, verdict) == (
            "Order",
            "main_table",
            "ok",
        ) and not _get_list_paths(mapped_columns.values()):
            columns = {
                **mapped_columns,
                "order_id": mapped_columns.get("order_id", "_OrderID"),
            }
            _, non_null_counts = _count_rows_and_values(
                warehouse, "Order", columns.values()
            )
            for n, (column, source) in enumerate(columns.items(), 1):
                expected.append(
                    (
                        mapping.mapping_name,
                        n,
                        column,
                        source,
                        column not in mapped_columns,
                        non_null_counts[source],
                    )
                )
    assert_rows(run(loads.add_missing_business_key), expected)
