"""Tests for Python worker memory usage when writing large files."""

import gzip
import tracemalloc

import pytest
from pyspark.sql import functions as F
from treemill.frames import local_frame, map_file_rows
from treemill.sinks import xml_files
from treemill.storage import MB


@pytest.mark.parametrize("options", [{}, {"gzipped": True}], ids=["plain", "gzipped"])
def test_large_file_is_written_with_bounded_memory(
    spark, tmp_path, monkeypatch, options
):
    peak_bytes = spark.sparkContext.accumulator(0)

    def map_with_memory_tracing(df, func, schema):
        def traced_func(records):
            tracemalloc.start()
            yield from func(records)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return map_file_rows(df, traced_func, schema)

    monkeypatch.setattr(xml_files, "map_file_rows", map_with_memory_tracing)
    content_expr = "repeat(concat('<é>', id, '</é>'), 4000000) AS content"
    files_df = spark.range(1, numPartitions=1).selectExpr(
        "'large' AS file_name", content_expr
    )
    xml_files.write_whole_files(files_df, str(tmp_path), **options)
    written = (tmp_path / "large").read_bytes()
    assert (
        gzip.decompress(written) if options else written
    ) == "<é>0</é>".encode() * 4_000_000
    assert 0 < peak_bytes.value < 10 * MB


def test_chunked_write_reassembles_files_despite_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(xml_files, "_PIECE_BYTES", 4)
    contents = {
        f"{n}{suffix}": bytes(range(n)) for n in range(10) for suffix in (".xml", ".gz")
    }
    duplicated_df = local_frame(
        spark, sorted([*contents.items()] * 2), "file_name string, content binary"
    )
    xml_files.write_whole_files(
        duplicated_df, str(tmp_path), F.col("file_name").endswith(".gz")
    )
    decoders = {".xml": bytes, ".gz": gzip.decompress}
    assert {
        p.name: decoders[p.suffix](p.read_bytes()) for p in tmp_path.iterdir()
    } == contents
