"""Test that parallel file reads produce the same results as sequential reads."""

from random import Random

import pytest

from tests import model, random_xml
from tests.warehouse import assert_rows
from treemill.jobs.split import split_files
from treemill.sources import blocks
from treemill.sources.files import list_files
from treemill.sources.framing import read_xml_records
from treemill.sources.lint import lint_files
from treemill.sources.spans import plan_spans, read_span

TEXTS = {f"{n}.xml": random_xml.document(Random(n)) for n in range(300)}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("random-files")
    for name, text in TEXTS.items():
        (path / name).write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("block_bytes", [10, 97, 700, None])
def test_records_are_independent_of_block_size(spark, folder, block_bytes):
    expected = [
        (name, n, record)
        for name, text in TEXTS.items()
        for n, record in enumerate(model.split_records(text, "Row"), 1)
    ]
    assert_rows(
        read_xml_records(spark, folder, "Row", block_bytes=block_bytes), expected
    )


@pytest.mark.parametrize("block_bytes", [10, 97, 700, None])
def test_lint_results_are_independent_of_block_size(spark, folder, block_bytes):
    expected = []
    for name, text in TEXTS.items():
        records = [
            model.parse_record(record, "Row")
            for record in model.split_records(text, "Row")
        ]
        corrupt_positions = [n for n, record in enumerate(records, 1) if not record]
        counts = (
            len(records),
            len(corrupt_positions),
            min(corrupt_positions, default=None),
        )
        expected.append((name, bool(model.parse_file(text)), *counts))
    lint_df = lint_files(plan_spans(list_files(spark, folder), "Row", block_bytes))
    columns = [
        "source_file",
        "well_formed",
        "record_count",
        "corrupt_count",
        "first_corrupt_no",
    ]
    assert_rows(lint_df.select(columns), expected)


def test_split_preserves_record_order_for_single_and_multi_block_files(
    spark, folder, tmp_path
):
    report = split_files(
        spark, folder, str(tmp_path), "Row", records_per_chunk=3, block_bytes=700
    )
    expected = {}
    for name, text in TEXTS.items():
        records = (
            model.split_records(text, "Row") if (root := model.parse_file(text)) else []
        )
        lines = [
            f"  {model.parse_record(record, 'Row').compact()}\n" for record in records
        ]
        for n, start in enumerate(range(0, len(lines), 3), 1):
            header = f'<?xml version="1.0" encoding="UTF-8"?>\n{root.start_tag()}\n'
            chunk_path = tmp_path / name.removesuffix(".xml") / f"part-{n:05d}.xml"
            expected[chunk_path] = (
                f"{header}{''.join(lines[start : start + 3])}</Rows>\n".encode()
            )
    assert {
        path: path.read_bytes() for path in tmp_path.glob("*/part-*.xml")
    } == expected
    assert report.chunk_count == report.chunks.count == len(expected)


@pytest.mark.parametrize("codec", ["utf-16-le", "utf-16-be"])
def test_large_file_is_split_in_source_encoding(spark, tmp_path, codec):
    records = [random_xml.element(Random(n)) for n in range(60)]
    (tmp_path / "a.xml").write_bytes(
        f"{model.BOM}<Rows>{''.join(records)}</Rows>".encode(codec)
    )
    records_df = read_xml_records(spark, str(tmp_path), "Row", block_bytes=301)
    assert_rows(records_df, [("a.xml", n, text) for n, text in enumerate(records, 1)])


def test_large_file_is_partitioned_evenly_across_cores(spark, tmp_path):
    (tmp_path / "a.xml").write_text("<Rows>" + "<Row>x</Row>" * 20_000 + "</Rows>")
    records_df = read_xml_records(
        spark, str(tmp_path / "a.xml"), "Row", block_bytes=1000
    )
    partition_counts = (
        records_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in partition_counts)
        < 1.5 * 20_000 / spark.sparkContext.defaultParallelism
    )


def test_invalid_byte_corrupts_only_its_record(spark, tmp_path):
    (tmp_path / "a.xml").write_bytes(b"<Rows><Row/><Row>\xff</Row><Row/></Rows>")
    result = lint_files(plan_spans(list_files(spark, str(tmp_path)), "Row")).first()
    assert (result.record_count, result.corrupt_count, result.first_corrupt_no) == (
        3,
        1,
        2,
    )


def test_lint_skips_content_of_oversized_unclosed_record(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_RANGE_BYTES", 50_000)
    (tmp_path / "a.xml").write_text(
        "<Rows><Row/><Row>" + "<Row>x</Row>" * 20_000 + "</Rows>"
    )
    result = lint_files(
        plan_spans(list_files(spark, str(tmp_path)), "Row", 10_000)
    ).first()
    assert (result.well_formed, result.record_count, result.first_corrupt_no) == (
        False,
        2,
        2,
    )


def test_oversized_record_raises_error(tmp_path, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_RANGE_BYTES", 10)
    with pytest.raises(ValueError, match="deeper row tag"):
        read_span({"path": tmp_path.as_uri(), "start": 0, "end": 11, "codec": "utf-8"})
