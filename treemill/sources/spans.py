"""Split XML files into *spans*: byte ranges that can be read independently.

Spark's XML source reads each file in a single task. Here, a fast parallel scan of each large file
(see :mod:`treemill.sources.blocks`) first finds an offset outside all records in each block. Spans
run from one such offset to the next. No XML is shuffled, and the resulting records do not depend
on the block size.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treemill.frames import Record, map_file_rows
from treemill.sources import blocks
from treemill.sources.files import FileListing, compute_task_count
from treemill.staging import checkpoint
from treemill.storage import MB

MIN_BLOCK_BYTES = 4 * MB
MAX_BLOCK_BYTES = 32 * MB

SUBSTITUTE_CHAR = "\x1a"

# Column defaults for files that ``prepare_files`` has not inspected.
_UTF8_FILE_DEFAULTS = {
    "encoding_name": "'UTF-8'",
    "codec": "'utf-8'",
    "is_supported": "true",
    "doctype": "cast(NULL AS array<bigint>)",
}


@dataclass(frozen=True)
class Spans:
    """The spans of a set of files; each file is fully covered by one or more spans.

    A file that fits in one block is *whole*: it has a single span, so one task can process it
    without a shuffle. Larger files are *divided*.
    """

    rows: DataFrame
    """The columns of a readable file, plus ``span_no, start, end, records_before, is_whole``.

    If a divided file ends in an unclosed record or section, its last span also has an offset
    ``swallowed_from``, after which all text is known to belong to that record or section.
    """
    row_tag: str
    whole_tasks: int
    divided_tasks: int

    @property
    def tasks(self) -> int:
        """The number of partitions that :meth:`dealt` produces."""
        return self.whole_tasks + self.divided_tasks

    def whole_files(self) -> Spans:
        """Return the spans of files that fit in one block."""
        return replace(self, rows=self.rows.filter("is_whole"), divided_tasks=0)

    def divided_files(self) -> Spans | None:
        """Return the spans of files larger than one block, or None if there are no such files."""
        if not self.divided_tasks:
            return None
        return replace(self, rows=self.rows.filter("NOT is_whole"), whole_tasks=0)

    def dealt(self) -> DataFrame:
        """Repartition the rows for reading, distributing each file's spans round-robin over tasks."""
        return _distribute_to_tasks(self.rows, "span_no", self.tasks)

    def join_files(self, files: DataFrame, how: str = "inner") -> Spans:
        """Filter or enrich the spans by joining a DataFrame with one row per ``source_file``."""
        return replace(self, rows=self.rows.join(files, "source_file", how))


def plan_spans(
    files: FileListing,
    row_tag: str,
    block_bytes: int | None = None,
    recover: bool = False,
) -> Spans:
    """Split listed files into spans; files are read as UTF-8 unless they have a ``codec``.

    With ``recover``, an unclosed record extends only to the end of its own span.
    """
    spark = files.rows.sparkSession
    columns = files.rows.columns
    metadata_exprs = (
        name if name in columns else f"{sql} AS {name}"
        for name, sql in _UTF8_FILE_DEFAULTS.items()
    )
    files_df = files.rows.selectExpr("source_file", "path", "size", *metadata_exprs)
    target_bytes = files.total_bytes // (4 * spark.sparkContext.defaultParallelism)
    block_bytes = block_bytes or min(
        MAX_BLOCK_BYTES, max(MIN_BLOCK_BYTES, target_bytes)
    )
    # Round up to an even size so that no block starts in the middle of a UTF-16 code unit.
    block_bytes += block_bytes % 2

    whole_df = files_df.filter(f"size <= {block_bytes}").selectExpr(
        "*",
        "0L AS span_no",
        "0L AS start",
        "size AS end",
        "0L AS records_before",
        "bigint(NULL) AS swallowed_from",
        "true AS is_whole",
    )
    if files.largest_bytes <= block_bytes:
        return Spans(whole_df, row_tag, files.tasks, 0)
    large_files = FileListing.of(files_df.filter(f"size > {block_bytes}"))
    whole_bytes = files.total_bytes - large_files.total_bytes
    whole_tasks = compute_task_count(
        spark, files.count - large_files.count, whole_bytes
    )
    divided_tasks = compute_task_count(
        spark, large_files.total_bytes // block_bytes, large_files.total_bytes
    )
    divided_df = _split_into_spans(
        large_files.rows, row_tag, block_bytes, divided_tasks, recover
    )
    spans_df = whole_df.unionByName(divided_df.selectExpr("*", "false AS is_whole"))
    return Spans(spans_df, row_tag, whole_tasks, divided_tasks)


def read_span(span: Record) -> tuple[str, bool]:
    """Return a span's text, and whether all its bytes were valid in the file's encoding."""
    return decode(blocks.read_range(span, span["start"], span["end"]), span["codec"])


def decode(data: bytes, codec: str) -> tuple[str, bool]:
    """Decode bytes, returning the text and whether all bytes were valid.

    Invalid bytes become U+001A, which XML forbids, so only the record containing them is corrupt.
    """
    try:
        return data.decode(codec), True
    except UnicodeDecodeError:
        codecs.register_error(
            "treemill.substitute", lambda error: (SUBSTITUTE_CHAR, error.end)
        )
        return data.decode(codec, "treemill.substitute"), False


def truncate_span_tail(span: Record, max_bytes: int) -> Record:
    """Truncate an oversized span shortly after the start of its unclosed record or section, if any."""
    is_oversized = span["end"] - span["start"] > min(max_bytes, blocks.MAX_RANGE_BYTES)
    return (
        {**span, "end": span["swallowed_from"]}
        if is_oversized and span["swallowed_from"]
        else span
    )


def _distribute_to_tasks(df: DataFrame, number: str, num_tasks: int) -> DataFrame:
    partition_id = F.expr(f"int(pmod(hash(source_file) + {number}, {num_tasks}))")
    return df.repartitionById(num_tasks, partition_id)


def _split_into_spans(
    files: DataFrame, row_tag: str, block_bytes: int, num_tasks: int, recover: bool
) -> DataFrame:
    block_no_sql = f"explode(sequence(0, (size - 1) div {block_bytes})) AS block_no"
    scans_df = map_file_rows(
        _distribute_to_tasks(
            files.selectExpr("*", block_no_sql), "block_no", num_tasks
        ),
        lambda rows: (blocks.scan_block(block, row_tag, block_bytes) for block in rows),
        blocks.SCANS_SCHEMA,
    )
    # A file's scans are shuffled to one task, but that is only about 30,000 small rows per terabyte.
    sorted_df = scans_df.repartition("source_file").sortWithinPartitions(
        "source_file", "block_no"
    )
    build_spans = blocks.chain_damaged_blocks if recover else blocks.chain_blocks
    return checkpoint(map_file_rows(sorted_df, build_spans, blocks.SPANS_SCHEMA))
