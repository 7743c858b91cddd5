"""Writers for XML files with custom file names, which Spark's built-in writers don't support.

Tasks stream rows into files, so no file is held in memory. Each run ends by writing a manifest,
which :func:`treemill.sources.files.list_files` uses to list the folder. A rerun overwrites files
with the same name and archives the previous run's remaining files so that readers skip them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treemill import raw_files, storage
from treemill.frames import Record, map_file_rows, repartition_if_small
from treemill.functions.keys import row_index_in_partition
from treemill.functions.markup import DECLARATION
from treemill.session import scoped_settings
from treemill.sinks.parquet import write_table
from treemill.sinks.superseded import back_up_manifest, archive_superseded_chunks
from treemill.sources.files import MANIFEST, MANIFEST_SCHEMA, FileListing, read_manifest

_PIECE_BYTES = 256 * 1024

_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * storage.MB),
    # Without whole-stage codegen, explode would copy the entire content for each output row.
    "spark.sql.codegen.wholeStage": "true",
}


def chunk_name(chunk_number: Column) -> Column:
    """Format a chunk number as a file name, e.g. ``part-00001.xml`` for 1."""
    return F.format_string("part-%05d.xml", chunk_number)


def assign_chunk_names(records_per_chunk: int) -> Column:
    """Assign rows to chunks named ``part-<partition>-<chunk>.xml`` without a shuffle.

    Row order must be deterministic so that a retried task writes the same files.
    """
    chunk_number = F.floor(row_index_in_partition() / records_per_chunk) + 1
    return F.format_string(
        "part-%05d-%05d.xml", F.spark_partition_id() + 1, chunk_number
    )


def repartition_by_chunk(
    records: DataFrame, num_partitions: int, *order_by: str
) -> DataFrame:
    """Repartition by ``file_name`` and sort within partitions; bounded file sizes limit skew."""
    return records.repartition(num_partitions, "file_name").sortWithinPartitions(
        "file_name", *order_by
    )


def write_chunks(records: DataFrame, folder: str) -> FileListing:
    """Write records to well-formed UTF-8 XML files, one record per line, and return the manifest.

    ``records`` must have ``file_name`` (may contain slashes), ``record_xml`` and ``root_start_tag``
    (null if the file's only record is the root element). Each file's rows must be contiguous
    within one partition, as they are after :func:`repartition_by_chunk`.
    """
    folder = raw_files.register_storage_path(folder)

    def write_partition(rows: Iterator[Record]) -> Iterator[Record]:
        for (file_name, root), group in groupby(
            rows, itemgetter("file_name", "root_start_tag")
        ):
            entry = {"source_file": file_name, "record_count": 0}
            file_stats = write_file(
                f"{folder}/{file_name}", _iter_chunk_lines(root, group, entry)
            )
            yield entry | file_stats

    lines = records.selectExpr(
        "file_name", "root_start_tag", "binary(record_xml) AS text"
    )
    entries = map_file_rows(lines, write_partition, MANIFEST_SCHEMA)
    back_up_manifest(folder)
    manifest = write_table(
        entries, f"{folder}/{MANIFEST}", metrics=FileListing.totals()
    )
    archive_superseded_chunks(folder, manifest.rows)
    return FileListing(read_manifest(records.sparkSession, folder), **manifest.metrics)


def write_whole_files(
    files: DataFrame, folder: str, gzipped: Column | bool = False
) -> None:
    """Add one file per row to ``folder``, using ``file_name`` and text or binary ``content``.

    Content is streamed to Python workers in small batches, so their memory use is independent of
    file size. Files for which ``gzipped`` is true are compressed as they are written.
    """
    folder = raw_files.register_storage_path(folder)
    storage.create_folder(folder)

    def write_partition(rows: Iterator[Record]) -> Iterator[Record]:
        for first_row in rows:
            pieces = (
                row["piece"]
                for row in chain([first_row], islice(rows, first_row["last_piece_no"]))
            )
            path = f"{folder}/{first_row['file_name']}"
            yield write_file(
                path, _compress_gzip(pieces) if first_row["gzipped"] else pieces
            )

    contents = repartition_if_small(files).select(
        "file_name",
        F.lit(gzipped).alias("gzipped"),
        F.expr("binary(content) AS content"),
    )
    with scoped_settings(files.sparkSession, _SMALL_BATCH_SETTINGS):
        file_sizes = map_file_rows(
            _split_file_content(contents), write_partition, "size bigint"
        )
        file_sizes.write.save(format="noop", mode="append")


def write_file(path: str, pieces: Iterable[bytes]) -> Record:
    """Write one file from within a task and return its ``size`` and ``sha256``."""
    digest = hashlib.sha256()
    with raw_files.create_file(path) as stream:
        for piece in pieces:
            stream.write(piece)
            digest.update(piece)
        return {"size": stream.tell(), "sha256": digest.hexdigest()}


def _split_file_content(files: DataFrame) -> DataFrame:
    """Explode content into ordered ``piece`` rows without a shuffle; empty files yield one row."""
    last_piece_expr = (
        f"greatest(length(content) - 1, 0) div {_PIECE_BYTES} AS last_piece_no"
    )
    # Referencing content inside the explode makes Spark fetch it once rather than once per piece.
    offsets_expr = (
        f"explode(sequence(1, greatest(length(content), 1), {_PIECE_BYTES})) AS start"
    )
    exploded = files.selectExpr("*", last_piece_expr).selectExpr("*", offsets_expr)
    pieces = exploded.selectExpr(
        "*", f"substring(content, start, {_PIECE_BYTES}) AS piece"
    )
    return pieces.drop("content", "start")


def _compress_gzip(pieces: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
    yield from map(compressor.compress, pieces)
    yield compressor.flush()


def _iter_chunk_lines(
    root: str | None, rows: Iterator[Record], entry: Record
) -> Iterator[bytes]:
    """Yield a chunk's lines, incrementing ``record_count`` in its manifest ``entry`` in place."""
    yield f"{DECLARATION}\n".encode()
    if root:
        yield f"{root}\n".encode()
    for row in rows:
        entry["record_count"] += 1
        yield b"  %b\n" % row["text"]
    if root:
        tag_name, _, _ = root[1:-1].partition(" ")
        yield f"</{tag_name}>\n".encode()
