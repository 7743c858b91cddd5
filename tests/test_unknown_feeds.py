"""Tests that loads with an inferred layout preserve every value, regardless of feed structure."""

import json

import pytest

from tests.warehouse import assert_rows, collect_rows
from treemill.frames import local_frame
from treemill.jobs import normalize
from treemill.jobs.discover import ingest_with_inferred_schema
from treemill.jobs.freeze import freeze_schema
from treemill.operators import inference
from treemill.operators.parse import parse_valid_records
from treemill.plans.layout import REST_FIELD, Layout


@pytest.fixture
def records_of(spark):
    return lambda *texts: local_frame(
        spark, enumerate(texts), "record_id long, record_xml string"
    )


def test_values_and_unusual_names_round_trip(spark, tmp_path):
    nested_xml = "<d>" * 71 + "core" + "</d>" * 71
    (tmp_path / "a.xml").write_text(
        f"""<R ID="1"><_ID>2</_ID><Zip>01234</Zip><Big>12345678901234567891</Big><Sum>1.50</Sum>
        <P VALUE="1">own</P><P VALUE="2"/><_x>1</_x><_x>2</_x>{nested_xml}</R>"""
    )
    report = ingest_with_inferred_schema(
        spark, f"{tmp_path}/a.xml", f"{tmp_path}/out", "R"
    )
    tables = {name: table.rows for name, table in report.tables.written.items()}
    main_row = tables["main_table"].first()
    assert (main_row["_ID"], main_row["_ID_"], main_row.Sum) == (1, 2, 1.5)
    assert (main_row.Zip, main_row.Big) == ("01234", "12345678901234567891")
    assert json.loads(main_row[REST_FIELD]) == {"/d" * 71: ["core"]}
    assert_rows(tables["P_table"].select("_VALUE", "_VALUE_"), [("own", 1), (None, 2)])
    assert_rows(tables["_x_table"].select("value"), [(1,), (2,)])
    assert Layout.from_json(report.layout.to_json()) == report.layout


def test_files_are_not_reread_after_record_extraction(spark, tmp_path, monkeypatch):
    source = tmp_path / "a.xml"
    source.write_text('<Rs><R ID="1"/><R ID="2"/></Rs>')

    def truncate_source_and_infer(records, row_tag):
        source.write_text("")
        return inference.infer_layout(records, row_tag)

    monkeypatch.setattr(
        "treemill.jobs.discover.infer_layout", truncate_source_and_infer
    )
    report = ingest_with_inferred_schema(spark, str(source), f"{tmp_path}/out", "R")
    assert_rows(report.tables.written["main_table"].rows.select("_ID"), [(1,), (2,)])


def test_colliding_field_paths_are_reported_once(records_of, tmp_path):
    records_df = records_of(
        '<R ID="1"><_ID>2</_ID><A.B>x</A.B><A><B>y</B></A></R>', '<R ID="3"/>'
    )
    fields_df = inference.merge_by_field_path(
        freeze_schema(records_df, "R", f"{tmp_path}/schema").fields
    )
    assert_rows(
        fields_df.select("field_path", "record_count"),
        [("_ID", 2), ("A.B", 1), ("A", 1)],
    )
    wide = normalize.write_wide_table(records_df, "R", f"{tmp_path}/wide")
    keys_df = wide.cells().select("record_id", "field_path")
    assert_rows(keys_df, [(0, "_ID"), (0, "A.B"), (1, "_ID")])
    assert {"1", "2", "x", "y"} < set(min(collect_rows(wide.table.rows)))


def test_values_beyond_path_and_column_limits_are_preserved(
    spark, records_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(normalize, "MAX_COLUMNS", 5)
    monkeypatch.setattr(inference, "MAX_LAYOUT_PATHS", 5)
    elements = "".join(f"<n{n}>{n}</n{n}>" for n in range(12_500))
    records_df = records_of(
        f"<R>{elements}<L>own{elements}</L><L/></R>", "<R><n77>common</n77></R>"
    )

    frozen = freeze_schema(records_df, "R", f"{tmp_path}/schema")
    assert inference.merge_by_field_path(frozen.fields).count() == 25_001
    first, second = (
        parse_valid_records(records_df, frozen.layout).orderBy("record_id").collect()
    )
    assert (len(json.loads(first[REST_FIELD])), second.n77) == (25_001 - 5, "common")

    wide = normalize.write_wide_table(records_df, "R", f"{tmp_path}/wide")
    assert "n77" in wide.columns and wide.cells().count() == 12_501
    list_df = (
        normalize.write_list_tables(records_df, "R", f"{tmp_path}/lists")
        .written["L"]
        .rows
    )
    overflow_df = list_df.selectExpr("element_value", "size(other_values)")
    assert_rows(overflow_df, [("own", 12_495), (None, 0)])
