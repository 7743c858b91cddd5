"""Table maintenance: compaction, deduplication and partition reloads."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill import storage
from treemill.commits import CommitLog
from treemill.jobs.validate import require_equal
from treemill.session import scoped_settings
from treemill.sinks.parquet import (
    DATA_FILE_GLOB,
    MIN_FILE_BYTES,
    PARTITION_GLOB,
    WrittenTable,
    build_file_report,
    write_partitioned,
    write_table,
)

log = logging.getLogger(__name__)

# The number of partitions a reload merges and overwrites per batch.
PARTITIONS_PER_STEP = 10_000

# Inferring partition values as numbers or dates could change their formatting on rewrite.
_PARTITIONS_AS_TEXT = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


@dataclass(frozen=True)
class CompactionReport:
    """A compacted table, with the number of files and bytes before and after."""

    table: WrittenTable
    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


def compact_table(
    spark: SparkSession, source: str, target: str, min_file_bytes: int = MIN_FILE_BYTES
) -> CompactionReport:
    """Compact small Parquet files into a new folder, targeting twice ``min_file_bytes`` per file.

    An unpartitioned table is not shuffled: the scan bin-packs small files into tasks by size, and
    each task writes one file. This also preserves any existing clustering. A partitioned table
    keeps its partitioning and is rebalanced so each partition has as few files as its size allows.
    """
    source_uri, target_uri = (
        f"{storage.qualify_path(path)}/" for path in (source, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError("the compacted table needs a folder of its own")
    compaction_settings = {
        "spark.sql.files.maxPartitionBytes": str(2 * min_file_bytes),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(3 * min_file_bytes),
    }
    partition_depth = 0
    while storage.count_entries(
        source, "/".join([PARTITION_GLOB] * (partition_depth + 1))
    ):
        partition_depth += 1
    with scoped_settings(spark, _PARTITIONS_AS_TEXT):
        source_df = spark.read.parquet(source)
    source_stats = build_file_report({source: source_df}).first()
    with scoped_settings(spark, compaction_settings):
        if partition_depth:
            write_partitioned(source_df, target, source_df.columns[-partition_depth:])
            compacted_df = spark.read.schema(source_df.schema).parquet(target)
            table = WrittenTable(target, compacted_df, compacted_df.count(), {})
        else:
            max_files = max(1, math.ceil(source_stats.total_bytes / min_file_bytes))
            table = write_table(source_df.coalesce(max_files), target)
    require_equal("rows after compaction", table.row_count, source_stats.row_count)
    files_after = storage.count_entries(
        target, "/".join([*[PARTITION_GLOB] * partition_depth, DATA_FILE_GLOB])
    )
    stats = (
        source_stats.file_count,
        source_stats.total_bytes,
        files_after,
        table.total_bytes,
    )
    log.info("compacted %d files of %d bytes into %d files of %d bytes", *stats)
    return CompactionReport(table, *stats)


def deduplicate_table(
    rows: DataFrame, key: str, target: str
) -> tuple[WrittenTable, int]:
    """Write a table deduplicated by surrogate key; return it and the number of rows removed."""
    table = write_table(rows.dropDuplicates([key]), target)
    duplicate_count = rows.count() - table.row_count
    log.info("%d repeated rows removed, %d kept", duplicate_count, table.row_count)
    return table, duplicate_count


def reload_partitions(
    path: str, late_df: DataFrame, partition_by: str, key: str
) -> None:
    """Merge late-arriving rows into a table, reading and overwriting only the affected partitions.

    Rows are deduplicated by ``key``, so the same input can safely be reapplied. Overwriting a
    folder is not atomic, so the merged partitions are first staged in ``_reload``. If the previous
    reload was interrupted, it is completed from the staged data before the table is read.
    """
    spark = late_df.sparkSession
    commit_log = CommitLog(f"{path}/_reload")
    merged_path = f"{path}/_reload/merged"

    def read_table(folder: str) -> DataFrame:
        return spark.read.schema(late_df.schema).parquet(folder)

    def overwrite_partitions() -> None:
        write_partitioned(
            read_table(merged_path), path, [partition_by], keep_other_partitions=True
        )
        commit_log.commit(is_pending=False)

    if commit_log.latest().get("is_pending"):
        overwrite_partitions()

    affected_partitions = late_df.select(partition_by).distinct().toLocalIterator()
    for values in batched((row[0] for row in affected_partitions), PARTITIONS_PER_STEP):
        is_affected = F.col(partition_by).isin(
            [value for value in values if value is not None]
        )
        if None in values:
            is_affected |= F.col(partition_by).isNull()
        merged_df = (
            late_df.unionByName(read_table(path))
            .filter(is_affected)
            .dropDuplicates([key])
        )
        write_table(merged_df, merged_path)
        commit_log.commit(is_pending=True)
        overwrite_partitions()
        log.info("%d partitions replaced", len(values))
