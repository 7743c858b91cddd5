"""Split XML files of any size into records."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from treemill.frames import Record
from treemill.sources.reading import Reading, open_files
from treemill.sources.row_tags import find_records
from treemill.sources.spans import (
    Spans,
    decode,
    plan_spans,
    read_span,
    truncate_span_tail,
)
from treemill.storage import MB

# An unclosed record extends to the end of its file. Above this size its text is truncated and notes
# the omitted byte range; the record is known to be corrupt without reading the rest.
MAX_TAIL_BYTES = 64 * MB

_BATCH_BYTES = 1 * MB


def read_xml_records(
    spark: SparkSession,
    path: str,
    row_tag: str,
    reading: Reading = Reading(),
    block_bytes: int | None = None,
) -> DataFrame:
    """Read a file or folder as ``source_file, record_no, record_xml``."""
    return frame_spans(
        plan_spans(open_files(spark, path, reading), row_tag, block_bytes)
    )


def frame_spans(
    spans: Spans,
    keep_columns: Sequence[str] = ("source_file",),
    transform: Callable[[str], str | None] = str,
    mark_undecodable: bool = False,
    max_tail_bytes: int = MAX_TAIL_BYTES,
) -> DataFrame:
    """Return one row per record with its span's ``keep_columns``, ``record_no`` and ``record_xml``.

    A record is an outermost element matching the row tag, at any depth; the file need not be
    well-formed. Records are numbered from 1 across the file and emitted in order within each span.
    Their text is unchanged unless ``transform`` is given, which avoids a separate UDF that would
    serialize all text to Python again. With ``mark_undecodable``, a span that cannot be decoded
    produces a single row with null ``record_no`` and ``record_xml``.
    """
    row_tag = spans.row_tag
    columns = list(keep_columns)

    def iter_records(span: Record) -> Iterator[tuple[int | None, str | None]]:
        truncated = truncate_span_tail(span, max_tail_bytes)
        # A single emoji makes Python store the entire string at four bytes per character, so scan
        # UTF-8 as one character per byte and decode each record separately.
        is_bytewise = span["codec"] == "utf-8" and not mark_undecodable
        tag = row_tag.encode().decode("latin-1") if is_bytewise else row_tag
        text, is_valid = read_span(
            {**truncated, "codec": "latin-1"} if is_bytewise else truncated
        )
        if mark_undecodable and not (is_valid and span["is_supported"]):
            yield None, None
            return
        if truncated["end"] < span["end"]:
            text += f"[never closed; goes on from byte {truncated['end']} to byte {span['end']}]"
        records = (text[start:end] for start, end in find_records(text, tag))
        if is_bytewise:
            records = (
                decode(record.encode("latin-1"), "utf-8")[0] for record in records
            )
        yield from enumerate(map(transform, records), span["records_before"] + 1)

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffer_size = [], 0
            for index, span in enumerate(batch.to_pylist()):
                for record_no, text in iter_records(span):
                    buffer.append((index, record_no, text))
                    buffer_size += len(text or "")
                    if buffer_size >= _BATCH_BYTES:
                        yield _with_records(batch.select(columns), buffer)
                        buffer, buffer_size = [], 0
            if buffer:
                yield _with_records(batch.select(columns), buffer)

    schema = StructType([spans.rows.schema[name] for name in columns])
    schema.add("record_no", "long").add("record_xml", "string")
    return spans.dealt().mapInArrow(extract_records, schema)


def _with_records(
    span_batch: pa.RecordBatch, found: list[tuple[int, int, str]]
) -> pa.RecordBatch:
    span_indices, record_numbers, texts = zip(*found)
    return (
        span_batch.take(np.array(span_indices))
        .append_column("record_no", pa.array(record_numbers, pa.int64()))
        .append_column("record_xml", pa.array(texts, pa.string()))
    )
