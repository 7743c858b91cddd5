"""Check parsing and type conversion against the reference model on random and handpicked inputs."""

from itertools import product
from random import Random

import pytest

from tests import model, random_xml
from tests.warehouse import assert_rows
from treemill.frames import local_frame
from treemill.functions import parser_limits, records
from treemill.functions.convert import convert
from treemill.functions.sql import literal
from treemill.functions.tree import compact, record_parse_error
from treemill.operators.parse import parse_records
from treemill.plans.layout import Layout, parse_type_name
from treemill.session import scoped_settings

RECORDS = [random_xml.record(Random(n)) for n in range(4000)]

ENTRY = {"_Kind": "string", "_VALUE": "string", "Note": "string"}
LAYOUT = Layout.of(
    "Row",
    {
        "_Id": "int",
        "_Note": "string",
        "Note": "string",
        "p:Note": ["string"],
        "List": {"Entry": [ENTRY]},
    },
)


def fields(xml):
    row = model.parse_record(xml, "Row")
    entries = [[entry.value(name) for name in ENTRY] for entry in row.all("List.Entry")]
    return (
        *(row.value("_Id", "int"), row.value("_Note"), row.value("Note")),
        [note.value() for note in row.all("p:Note")] or None,
        [entries or None] if row.last("List") else None,
        None if row else xml,
    )


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_parsed_random_records_match_reference_model(spark, case_sensitive):
    raw_df = local_frame(spark, zip(RECORDS, RECORDS), "text string, record_xml string")
    with scoped_settings(spark, {"spark.sql.caseSensitive": case_sensitive}):
        assert_rows(
            parse_records(raw_df, LAYOUT), [(xml, *fields(xml)) for xml in RECORDS]
        )


def test_fallback_parse_rejects_corrupt_records(spark, monkeypatch):
    for module in (parser_limits, records):
        monkeypatch.setattr(module, "MIN_REFUSED_BYTES", 0)
    monkeypatch.setattr(parser_limits, "MAX_DEPTH", 1)
    raw_df = local_frame(spark, zip(RECORDS, RECORDS), "text string, record_xml string")
    assert_rows(parse_records(raw_df, LAYOUT), [(xml, *fields(xml)) for xml in RECORDS])


def test_wide_and_deeply_nested_records_parse_unless_corrupt(spark):
    attrs = "".join(f' a{n}="{n}"' for n in range(1100))
    long_text = "é" * 600_000
    deep_xml = "<d>" * 1100 + "core" + "</d>" * 1100
    valid_cases = {
        f"""<Row{attrs} Id='1' Note="a&#10;b\r\n]]>&lt;"><Note>n</Note></Row>""": "a\nb ]]><",
        f'<Row Id="1" Note=" "><Other{attrs}/>{deep_xml}<Note>n</Note></Row>': None,
        f'<Row Id="1" Note="{long_text}"><Note{attrs}>n</Note></Row>': long_text,
    }
    # The corruption and the injected parser wrapper tags are synthetic.
    corrupt_cases = [
        f'<Row{attrs} a7=""/>',
        f"<Row>{deep_xml.replace('core</d>', '</e>')}</Row>",
    ]
    corrupt_cases += [
        f"<Row>{deep_xml.replace('core', '&')}</Row>",
        '<Row Id="4"/></_.-><Row></Row>',
    ]
    raw_df = local_frame(
        spark, zip([*valid_cases, *corrupt_cases]), "record_xml string"
    )
    validated_df = raw_df.withColumn(
        "passes", record_parse_error("record_xml", "Row").isNull()
    )
    parsed_df = parse_records(validated_df, LAYOUT)
    assert_rows(
        parsed_df.selectExpr(
            "passes", "_corrupt_record IS NULL", "_Id", "_Note", "Note"
        ),
        [(True, True, 1, note, "n") for note in valid_cases.values()]
        + [(False, False, None, None, None)] * len(corrupt_cases),
    )


def test_compacted_random_records_match_reference_model():
    for xml in RECORDS:
        row = model.parse_record(xml, "Row")
        assert compact(xml, "Row") == (row.compact() if row else None)


_NUMBERS = product(
    ["", "+", "-", " \n"],
    [
        "",
        "0",
        "007",
        "2147483648",
        "9999999999999999",
        "9223372036854775808",
        "0" * 50 + "1",
        "٣",
    ],
    ["", ".", ".5", ".005", ".995", ".004" + "9" * 50, ",5"],
    ["", "e", "e2", "E-2", "e+400", "e-400", "d", " ", "\x7f"],
)
_TIMES = product(
    [
        "2024-02-29",
        "2023-02-29",
        "2024-3-1",
        "0001-01-02",
        "1582-10-10",
        "0000-01-01",
        "2024",
    ],
    [
        "",
        "T",
        " 01:02:03",
        "T02:30:00",
        "T24:00:00",
        "T23:59:60",
        "T01:02:03.1234567",
        "T01:02:03.5",
    ],
    [
        "",
        "Z",
        "z",
        "+01:00",
        "-00:30",
        "+18:00",
        "+23:59",
        "+24:00",
        "+01:60",
        "+0100",
        "\t",
    ],
)
VALUES = [
    None,
    "NaN",
    "Infinity",
    " TRUE",
    "yes",
    "falſe",
    *map("".join, [*_NUMBERS, *_TIMES]),
]


@pytest.mark.parametrize(
    "name", ["boolean", "int", "bigint", "double", "decimal(18,2)", "date", "timestamp"]
)
def test_convert_accepts_only_valid_formats(spark, name):
    raw_df = local_frame(spark, zip(VALUES), "text string")
    base_type = name.partition("(")[0]
    converted_df = raw_df.select(
        "text", convert("text", parse_type_name(name)).alias("value")
    )
    assert_rows(
        converted_df, [(text, model.convert(text, base_type)) for text in VALUES]
    )


def test_sql_literal_preserves_special_characters(spark):
    text = "it's \\n ${env:HOME} \\u0041 % _ \n"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
