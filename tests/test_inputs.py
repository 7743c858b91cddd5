"""Test encodings, compression, corrupt files and non-local storage using synthetic inputs."""

import bz2
import gzip
import lzma
from pathlib import Path
from random import Random

import pytest

from tests import model, random_xml
from tests.odd_tables import ORDERS_WITH_ENVELOPE
from tests.warehouse import (
    assert_rows,
    expected_envelopes,
    expected_outline,
    collect_rows,
)
from treemill import storage
from treemill.jobs.end_to_end import split_load_and_validate
from treemill.jobs.envelopes import load_with_envelopes
from treemill.jobs.ingest import ingest_files
from treemill.jobs.outline import outline_files
from treemill.jobs.repair import repair_files
from treemill.jobs.split import split_files
from treemill.plans.feeds import ORDER_LAYOUT
from treemill.plans.mapping import TableSpec, mapping_to_json
from treemill.queries.loads import ORDER_ENVELOPE
from treemill.sources import blocks, spans

BODY = '<Orders><Order OrderID="1"><Notes>Müller</Notes></Order></Orders>'
NOTES_TABLE = TableSpec(
    "notes", {"file": "source_file", "id": "_OrderID", "notes": "Notes"}
)


def encode_with_declaration(encoding, padding=1, body=BODY):
    return f'<?xml version="1.0"{" " * padding}encoding="{encoding}"?>{body}'.encode(
        encoding
    )


@pytest.fixture
def land(tmp_path):
    def write_files(files):
        (tmp_path / "inbox").mkdir()
        for name, content in files.items():
            data = content.encode() if isinstance(content, str) else content
            (tmp_path / "inbox" / name).write_bytes(data)
        return str(tmp_path / "inbox")

    return write_files


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def load(spark, tmp_path, output):
    (tmp_path / "mapping.json").write_text(mapping_to_json([NOTES_TABLE]))
    mapping_path = f"{tmp_path}/mapping.json"
    return lambda input_dir: ingest_files(
        spark, input_dir, output, "Order", mapping_path, keep_corrupt=True
    )


def test_every_file_is_loaded_or_reported_as_skipped(land, load):
    truncated = gzip.compress(BODY.encode())[:-6]
    report = load(
        land(
            {
                "a.gz": truncated,
                "b": encode_with_declaration("UTF-16"),
                "_c.xml": BODY,
                ".d.xml": BODY,
            }
        )
    )
    assert_rows(report.frames()["notes"], [("a.gz", 1, "Müller"), ("b", 1, "Müller")])
    reasons = dict(collect_rows(report.skipped_files.rows))
    assert set(reasons) == {"a.gz", "_c.xml", ".d.xml"} and "damaged" in reasons["a.gz"]


@pytest.fixture
def lost_end_tags(land, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_RANGE_BYTES", 50_000)
    monkeypatch.setattr(spans, "MAX_BLOCK_BYTES", 10_000)
    records = [
        f'<Order OrderID="{n}"><Order/><Notes>{n}</Notes></Order>' for n in range(3000)
    ]
    for n in (2, 1500):
        records[n] = f'<Order OrderID="{n}"><Notes>{n}</Notes>'
    records[2000:] = (f'<Order OrderID="{n}"/>' for n in range(2000, 6000))
    return land(
        {"large.xml": f"<Orders>{''.join(records)}</Orders>", "small.xml": BODY}
    )


def test_missing_end_tag_in_large_file_yields_one_corrupt_row(lost_end_tags, load):
    tables = load(lost_end_tags).frames()
    large_file_rows = [
        ("large.xml", 0, "0"),
        ("large.xml", 1, "1"),
        ("large.xml", None, None),
    ]
    assert_rows(tables["notes"], [*large_file_rows, ("small.xml", 1, "Müller")])
    [(text,)] = collect_rows(tables["corrupt_records"].select("_corrupt_record"))
    size = Path(lost_end_tags, "large.xml").stat().st_size
    assert text.startswith('<Order OrderID="2">') and text.endswith(f"to byte {size}]")


def test_repair_recovers_records_after_missing_end_tag_in_parallel(
    spark, lost_end_tags, output
):
    report = repair_files(
        spark, lost_end_tags, output, "Order", "Orders", ORDER_LAYOUT, 700
    )
    counts_df = report.select("outcome", "repaired_records", "loadable_records")
    assert_rows(counts_df, [("repaired", 2, 6000), ("intact", 0, 1)])
    chunks = [
        model.parse_file(path.read_text())
        for path in sorted(Path(output).glob("*/*.xml"))
    ]
    assert [len(chunk.children()) for chunk in chunks] == [700] * 8 + [400]
    actual = [
        (o.value("_OrderID", "int"), o.value("Notes"))
        for c in chunks
        for o in c.children()
    ]
    assert actual == [(n, str(n) if n < 2000 else None) for n in range(6000)]
    assert len(list(Path(output, "_records").glob("*.parquet"))) > 1


def test_repair_preserves_characters_in_declared_encoding(spark, land, output):
    truncated = BODY.removesuffix("</Orders>")
    input_dir = land(
        {
            "a.xml": encode_with_declaration("ISO-8859-1", body=truncated),
            "b.xml": truncated.encode("latin-1"),
        }
    )
    report = repair_files(spark, input_dir, output, "Order", "Orders")
    assert_rows(
        report.select("source_file", "lost_characters"), [("a.xml", 0), ("b.xml", 1)]
    )
    assert "Müller" in Path(output, "a/part-00001.xml").read_text()


def test_split_and_load_on_session_configured_filesystem(spark, output):
    input_dir = "viewfs://cluster/data/landing"
    chunks_dir = "viewfs://cluster/data/chunks"
    for name in ("a.xml", "deep/b.xml"):
        storage.write_text(f"{input_dir}/{name}", BODY)
    result = split_load_and_validate(
        spark, input_dir, output, ORDER_LAYOUT, [NOTES_TABLE], chunks_folder=chunks_dir
    )
    expected = [(f"{name}/part-00001.xml", 1, "Müller") for name in ("a", "deep/b")]
    assert_rows(result.load.frames()["notes"], expected)
    assert "Müller" in storage.read_text(f"{chunks_dir}/a/part-00001.xml")
    assert sorted(storage.list_folder(input_dir)) == [
        ("a.xml", len(BODY.encode())),
        ("deep", None),
    ]


def test_outline_is_independent_of_block_size(spark, land, output):
    texts = {f"{n}.xml": random_xml.document(Random(n)) for n in range(100)} | {
        "e": ORDERS_WITH_ENVELOPE
    }
    result = outline_files(spark, land(texts), output, block_bytes=40)
    assert_rows(result, expected_outline(texts.values()))


def test_envelopes_are_independent_of_block_size(spark, land, output):
    input_dir = land({"a": ORDERS_WITH_ENVELOPE.encode("utf-16")})
    table = TableSpec("t", {"id": "_OrderID"})
    result = load_with_envelopes(
        spark, input_dir, output, ORDER_LAYOUT, table, ORDER_ENVELOPE, block_bytes=10
    )
    assert_rows(
        result.rows.drop("source_file"), expected_envelopes(ORDERS_WITH_ENVELOPE)
    )
