"""Split XML into small, well-formed chunk files."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.frames import repartition_if_small
from treemill.functions.markup import start_tag
from treemill.functions.records import is_sound
from treemill.functions.tree import compact
from treemill.jobs.ingest import write_skipped_files
from treemill.operators.running_total import with_exclusive_running_total
from treemill.sinks.parquet import WrittenTable, write_table
from treemill.sinks.xml_files import chunk_name, repartition_by_chunk, write_chunks
from treemill.sources.files import FileListing, compute_task_count
from treemill.sources.framing import frame_spans
from treemill.sources.lint import lint_files
from treemill.sources.reading import Reading, open_files
from treemill.sources.spans import Spans, plan_spans
from treemill.staging import stage
from treemill.storage import MB

log = logging.getLogger(__name__)

RECORDS_PER_CHUNK = 1000
TARGET_CHUNK_BYTES = 50 * MB

# Broadcast thresholds for chunk id ranges (64 MB for 200 TB of data) and corrupt record ids.
MAX_BROADCAST_CHUNKS = 4_000_000
MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class SplitReport:
    """A summary of the inputs and outputs of :func:`split_files`."""

    inputs: DataFrame
    """One row per input file, as returned by :func:`treemill.sources.lint.lint_files`."""
    chunks: FileListing
    """The manifest of the chunks."""
    rejected_files: int
    record_count: int
    chunk_count: int

    @property
    def records_per_chunk(self) -> float | None:
        return self.record_count / self.chunk_count if self.chunk_count else None


def split_files(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    row_tag: str,
    records_per_chunk: int = RECORDS_PER_CHUNK,
    block_bytes: int | None = None,
    reading: Reading = Reading(),
) -> SplitReport:
    """Split each well-formed file ``<name>.xml`` into ``<name>/part-00001.xml`` and so on.

    Records keep their order and are written in compact form under the file's own root tag, in
    UTF-8. Undecodable and malformed files give no chunk; the table ``_inputs`` beside the chunks
    says which of the two each is.

    A small file goes from its task straight to its chunks. A large one is read by many tasks, which
    know each record's number, so its records are shuffled once, evenly, by chunk.
    """
    if records_per_chunk < 1:
        raise ValueError("records_per_chunk must be at least 1")
    files = open_files(spark, input_path, reading)
    write_skipped_files(files, output_folder)
    spans = plan_spans(files, row_tag, block_bytes)
    totals = split_totals(records_per_chunk)
    inputs = write_table(lint_files(spans), f"{output_folder}/_inputs", metrics=totals)

    def read_chunk_records(file_spans: Spans) -> DataFrame:
        compact_record = partial(compact, row_tag=row_tag)
        records = frame_spans(
            file_spans, ["source_file", "root_start_tag"], compact_record
        )
        return records.withColumn("file_name", chunk_file_for_record(records_per_chunk))

    root = enclosing_root(row_tag).alias("root_start_tag")
    valid_spans = spans.join_files(
        inputs.rows.filter("well_formed").select("source_file", root)
    )
    records = read_chunk_records(valid_spans.whole_files())
    if large_file_spans := valid_spans.divided_files():
        shuffled_df = repartition_by_chunk(
            read_chunk_records(large_file_spans),
            large_file_spans.divided_tasks,
            "record_no",
        )
        records = records.unionByName(shuffled_df)
    report = SplitReport(
        inputs.rows, write_chunks(records, output_folder), **inputs.metrics
    )
    if report.rejected_files:
        log.warning(
            "%d files are not well-formed; see %s", report.rejected_files, inputs.path
        )
    log.info(
        "%d records in %d chunks, %s per chunk",
        report.record_count,
        report.chunk_count,
        report.records_per_chunk,
    )
    return report


def split_totals(records_per_chunk: int) -> dict[str, Column]:
    """Return aggregates over linted files that count rejected files, output records and chunks."""
    valid_record_count = F.when(F.col("well_formed"), F.col("record_count"))
    return {
        "rejected_files": F.count_if(~F.col("well_formed")),
        "record_count": F.zeroifnull(F.sum(valid_record_count)),
        "chunk_count": F.zeroifnull(
            F.sum(F.ceil(valid_record_count / records_per_chunk))
        ),
    }


def enclosing_root(row_tag: str) -> Column:
    """Return a linted file's root start tag, or null if the root is itself a record."""
    return F.when(F.col("root_name") != row_tag, F.col("root_start_tag"))


def chunk_folder(source_file: Column | str) -> Column:
    """Return the folder of an input file's chunks: ``a`` for ``a.xml``, and ``a~`` for ``a``."""
    return F.regexp_replace(F.concat(source_file, F.lit("~")), r"(?<!~)\.xml~\z", "")


def chunk_folder_from_path(chunk_file: Column | str) -> Column:
    """Return :func:`chunk_folder` for the input file that a chunk came from."""
    return F.regexp_replace(chunk_file, r"/[^/]*\z", "")


def chunk_file_for_record(records_per_chunk: int) -> Column:
    """Return the chunk file for a record with ``source_file`` and ``record_no``."""
    chunk_no = F.expr(f"(record_no - 1) div {int(records_per_chunk)} + 1")
    return F.concat_ws("/", chunk_folder("source_file"), chunk_name(chunk_no))


def repack_by_size(
    records: DataFrame,
    output_folder: str,
    row_tag: str,
    root_tag: str,
    target_bytes: int = TARGET_CHUNK_BYTES,
) -> DataFrame:
    """Write well-formed records, in ``record_id`` order, into chunks of about ``target_bytes``.

    Records are never split: each is assigned to a chunk by its starting byte offset. The
    ``_records`` table next to the chunks flags the corrupt records that were dropped. Returns
    ``record_id``, ``record_bytes`` and ``chunk_no`` for the written records. Only ids and sizes are
    globally sorted; the XML is shuffled once, by chunk.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be at least 1")
    sizes = write_table(
        repartition_if_small(records).select(
            "record_id",
            F.expr("bigint(octet_length(record_xml)) AS record_bytes"),
            is_sound("record_xml", row_tag).alias("is_sound"),
        ),
        f"{output_folder}/_records",
        metrics={
            "corrupt": F.count_if(~F.col("is_sound")),
            "bytes": F.sum("record_bytes"),
        },
    )
    log.info(
        "%d corrupt records are left out; see %s", sizes.metrics["corrupt"], sizes.path
    )

    offsets = with_exclusive_running_total(
        sizes.rows.filter("is_sound"), "record_id", "record_bytes", "start"
    )
    chunk_no_sql = f"start div {target_bytes} + 1 AS chunk_no"
    chunk_assignments = stage(
        offsets.selectExpr("record_id", "record_bytes", chunk_no_sql)
    )
    total_bytes = sizes.metrics["bytes"] or 0
    if total_bytes // target_bytes < MAX_BROADCAST_CHUNKS:
        chunked_df = _drop_corrupt_records(records, sizes, row_tag).withColumn(
            "chunk_no", _lookup_chunk_by_id(chunk_assignments)
        )
    else:
        chunked_df = records.join(chunk_assignments, "record_id")
    root = F.lit(start_tag(root_tag))
    chunked_df = chunked_df.withColumns(
        {"file_name": chunk_name(F.col("chunk_no")), "root_start_tag": root}
    )
    task_count = compute_task_count(
        records.sparkSession, total_bytes // target_bytes, total_bytes
    )
    write_chunks(
        repartition_by_chunk(chunked_df, task_count, "record_id"), output_folder
    )
    return chunk_assignments


def _drop_corrupt_records(
    records: DataFrame, sizes: WrittenTable, row_tag: str
) -> DataFrame:
    """Drop corrupt records without a shuffle, reparsing if there are too many ids to broadcast."""
    if sizes.metrics["corrupt"] > MAX_BROADCAST_IDS:
        return records.filter(is_sound("record_xml", row_tag))
    corrupt_ids = sizes.rows.filter("NOT is_sound").select("record_id")
    return records.join(F.broadcast(corrupt_ids), "record_id", "anti")


def _lookup_chunk_by_id(chunk_assignments: DataFrame) -> Column:
    """Look up a record's chunk by binary search over each chunk's minimum record id."""
    lower_bounds = (
        chunk_assignments.groupBy("chunk_no")
        .agg(F.min("record_id"))
        .toArrow()
        .sort_by("chunk_no")
    )
    sc = chunk_assignments.sparkSession.sparkContext
    broadcast_bounds = sc.broadcast(
        [values.to_numpy() for values in lower_bounds.columns]
    )

    @F.arrow_udf("bigint")
    def find_chunk(ids: pa.Array) -> pa.Array:
        chunk_numbers, min_ids = broadcast_bounds.value
        return pa.array(
            chunk_numbers[np.searchsorted(min_ids, ids.to_numpy(), "right") - 1]
        )

    return find_chunk("record_id")
