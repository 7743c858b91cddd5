import math
from collections import Counter

from tests import model
from tests.warehouse import assert_rows, group_by, profile_paths
from treemill.plans.feeds import ORDER_LAYOUT
from treemill.queries import schemas


def test_infer_record_schema(run, warehouse):
    expected = [
        (
            path,
            bool(profile.list_rows),
            profile.is_nested,
            len(profile.rows),
            model.infer_type(profile.values),
        )
        for path, profile in profile_paths(warehouse.sound("catalog")).items()
    ]
    assert_rows(run(schemas.infer_record_schema), expected)


def test_drafted_mapping_covers_every_value_once(run, warehouse):
    expected = [
        (
            path + "._VALUE" * profile.is_nested,
            model.infer_lossless_type(profile.values),
            len(profile.rows),
        )
        for path, profile in profile_paths(warehouse.sound("catalog")).items()
        if (profile.values or not profile.is_nested) and path != "record_id"
    ]
    result = run(schemas.draft_mapping_file)
    assert_rows(result.select("source_path", "value_type", "record_count"), expected)
    assert result.select("table_name", "column_name").distinct().count() == len(
        expected
    )


def test_infer_schema_sampled(run, warehouse):
    profiles = profile_paths(warehouse.sound("order"))
    estimates = {
        row.field_path: row for row in run(schemas.infer_schema_sampled).collect()
    }
    frequent_paths = {
        path for path, profile in profiles.items() if len(profile.rows) >= 200
    }
    assert frequent_paths <= set(estimates) <= set(profiles)
    for path, estimate in estimates.items():
        record_count = len(profiles[path].rows)
        list_count = len(profiles[path].list_rows)
        assert (
            abs(estimate.estimated_records - record_count)
            <= 20 * math.sqrt(record_count) + 10
        )
        assert list_count > 0 if estimate.is_list else list_count < 200


def test_detect_schema_drift(run, warehouse):
    expected = []
    for path, profile in profile_paths(warehouse.sound("order")).items():
        if path not in ORDER_LAYOUT.paths():
            timestamps = [row.received_at for row in profile.rows.values()]
            senders = {row.sender for row in profile.rows.values()} - {None}
            expected.append(
                (path, len(timestamps), len(senders), min(timestamps), max(timestamps))
            )
    assert_rows(run(schemas.detect_schema_drift), expected)


def test_schema_conflicts_between_files(run, warehouse):
    records_by_file = group_by(
        warehouse.sound("catalog"), lambda record: record[0].source_file
    )
    path_profiles = [
        pair
        for records in records_by_file.values()
        for pair in profile_paths(records).items()
    ]
    expected = []
    for path, pairs in group_by(path_profiles, lambda pair: pair[0]).items():
        list_count = sum(bool(profile.list_rows) for _, profile in pairs)
        types = sorted(
            {model.infer_type(profile.values) for _, profile in pairs} - {None}
        )
        if 0 < list_count < len(pairs) or len(types) > 1:
            expected.append((path, len(pairs), list_count, ",".join(types) or None))
    assert_rows(run(schemas.schema_conflicts_between_files), expected)


def _list_paths(warehouse):
    return {
        path
        for path, profile in profile_paths(warehouse.sound("catalog")).items()
        if profile.list_rows
    }


def test_discover_child_tables(run, warehouse):
    list_paths, expected = _list_paths(warehouse), []
    for row, record in warehouse.sound("catalog"):
        counts, positions = Counter(), {}
        for path, element, ancestors in record.walk():
            if path in list_paths:
                counts[path] += 1
                positions[element] = (path, counts[path])
                parent = next(
                    (positions[a] for a in reversed(ancestors) if a in positions),
                    (None, None),
                )
                expected.append(
                    (row.record_id, *positions[element], *parent, element.value())
                )
    assert_rows(run(schemas.discover_child_tables), expected)


def test_auto_main_table(run, warehouse):
    list_paths = _list_paths(warehouse)
    profiles = profile_paths(warehouse.sound("catalog"))
    expected = []
    for row, record in warehouse.sound("catalog"):
        list_elements = set()
        for path, element, ancestors in [("", record, ()), *record.walk()]:
            if path in list_paths or list_elements.intersection(ancestors):
                list_elements.add(element)
                continue
            attributes = {
                f"{path}._{name}".lstrip("."): element.value(f"_{name}")
                for name in element.attributes
            }
            for field, value in {**attributes, path: element.value()}.items():
                if field and value is not None:
                    column = (
                        field.replace(".", "_") + "__VALUE" * profiles[field].is_nested
                    )
                    expected.append((row.record_id, field, column, value))
    assert_rows(run(schemas.auto_main_table), expected)


def test_unnest_nested_records(run, warehouse):
    def flatten(entry, path, parent_path):
        children = [
            e
            for container in entry.children("Components")
            for e in container.children("Record")
        ]
        descendants = [
            row
            for n, e in enumerate(children, 1)
            for row in flatten(e, f"{path}.{n}", path)
        ]
        return [
            (
                path,
                parent_path,
                path.count("."),
                entry.value("_ID"),
                entry.value("Name"),
                len(descendants),
            ),
            *descendants,
        ]

    expected = [
        (row.record_id, *entry)
        for row, record in warehouse.sound("catalog")
        for entry in flatten(record, "1", None)
    ]
    assert_rows(run(schemas.unnest_nested_records), expected)


def test_capture_attributes(run, warehouse):
    expected = []
    for row, record in warehouse.sound("catalog"):
        attributes = [
            (element_no, f"{path}._{name}".lstrip("."), element.value(f"_{name}"))
            for element_no, (path, element, _) in enumerate(
                [("", record, ()), *record.walk()], 1
            )
            for name in element.attributes
        ]
        expected += [
            (row.record_id, n, *attribute) for n, attribute in enumerate(attributes, 1)
        ]
    assert_rows(run(schemas.capture_attributes), expected)


def test_read_prefixed_names(run, warehouse):
    expected = []
    for row, record in warehouse.sound("catalog"):
        grades = [
            c.value() for c in record.children() if c.name.rpartition(":")[2] == "Grade"
        ]
        exact_matches = map(record.value, ("Grade", "ext:Grade", "aux:Grade"))
        expected.append(
            (row.record_id, *exact_matches, grades[-1] if grades else None, len(grades))
        )
    assert_rows(run(schemas.read_prefixed_names), expected)


def test_flatten_nested_fields(run, warehouse):
    expected = [
        (
            *(row.record_id, e.value("_ID", "bigint"), e.value("Name")),
            *(
                e.value("Package.Size.Width._Unit"),
                e.value("Package.Size.Width", "int"),
            ),
            *(
                e.value("Package.Size.Height._Unit"),
                e.value("Package.Size.Height", "int"),
            ),
            e.value("Package.Stackable"),
            [(link.value("_Href"),) for link in e.all("Links.Link")] or None,
        )
        for row, e in warehouse.sound("catalog")
    ]
    assert_rows(run(schemas.flatten_nested_fields), expected)


def test_strip_attribute_prefix(run, warehouse):
    expected = [
        (
            *(e.value("_ID", "bigint"), e.value("_Name"), e.value("_Rev", "int")),
            *(e.value("Name"), e.value("Code"), row.record_id),
        )
        for row, e in warehouse.sound("catalog")
    ]
    result = run(schemas.strip_attribute_prefix)
    assert result.columns == ["ID", "Name_attr", "Rev", "Name", "Code", "record_id"]
    assert_rows(result, expected)
