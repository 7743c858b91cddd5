"""Streaming ingestion of XML files from a landing folder."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from treemill import raw_files
from treemill.frames import local_frame
from treemill.jobs.incremental import IncrementalTables
from treemill.sources.files import FILES_SCHEMA
from treemill.streaming.runner import build_landing_reader, process_available

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def load_arriving_files(
    spark: SparkSession,
    input_folder: str,
    tables: IncrementalTables,
    max_files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> None:
    """Load every file that has arrived since the last run into all tables, exactly once.

    The stream contains only file paths and sizes. Each micro-batch is an incremental load, which
    parallelizes reads even within a single large file and commits its tables atomically. If
    ``poll_seconds`` is set, the job keeps polling the folder.
    """
    folder = raw_files.register_storage_path(input_folder)
    pattern = tables.reading.pattern
    reader = (
        build_landing_reader(spark, max_files_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    files_df = reader.load(
        folder, pathGlobFilter=pattern, recursiveFileLookup=True
    ).select(
        F.substr("path", F.lit(len(folder) + 2)).alias("source_file"),
        "path",
        F.col("length").alias("size"),
    )
    process_available(
        files_df,
        tables.folder,
        lambda batch_df, _: tables.load_new(batch_df),
        poll_seconds=poll_seconds,
    )
    if not tables.load_count:
        # No files have arrived yet. Run an empty load so the tables exist for downstream readers.
        tables.load_new(local_frame(spark, [], FILES_SCHEMA))
