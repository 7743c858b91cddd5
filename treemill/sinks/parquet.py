"""Parquet table writers and output file statistics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from treemill import storage
from treemill.frames import column, estimated_bytes, union_all
from treemill.functions.sql import literal
from treemill.session import USE_ALL_CORES, run_concurrently, scoped_settings
from treemill.storage import MB, encode_folder_name

log = logging.getLogger(__name__)

DEFAULT_COMPRESSION = "snappy"
MIN_FILE_BYTES = 128 * MB
MAX_FILE_BYTES = 512 * MB

# Rebalancing sizes partitions by shuffle bytes; the Parquet output is a half to a third of that.
# Parallelism takes priority once each partition reaches the minimum size. Partitions only grow
# beyond that when all cores are in use, up to the maximum file size.
FILE_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(MAX_FILE_BYTES),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(32 * MB),
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
}

# Readers decode thousands of rows per batch, but a batch never spans row groups. When a row can be
# megabytes in size, small row groups are needed for a batch to fit in memory.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 * MB,
    "parquet.page.size.row.check.min": 10,
}

# Globs matching a table's data files and partition folders.
DATA_FILE_GLOB = "part-*.parquet"
PARTITION_GLOB = "[^._]*=*"
_DATA_OR_PARTITION_GLOB = f"{{{DATA_FILE_GLOB},{PARTITION_GLOB}}}"


@dataclass(frozen=True)
class WrittenTable:
    """A stored table and the metrics collected while writing it."""

    path: str
    rows: DataFrame
    row_count: int
    metrics: dict[str, Any]

    @property
    def total_bytes(self) -> int:
        """The total size of the table's files in bytes."""
        return estimated_bytes(self.rows)


@dataclass(frozen=True)
class WriteResult:
    """The successfully written tables and the error for each failed write."""

    written: dict[str, WrittenTable]
    failed: dict[str, Exception]


def write_table(
    rows: DataFrame,
    path: str,
    *,
    files: int | None = None,
    compression: str = DEFAULT_COMPRESSION,
    max_rows_per_file: int | None = None,
    large_rows: bool = False,
    metrics: Mapping[str, Column] | None = None,
) -> WrittenTable:
    """Write a Parquet table, overwriting any existing table at ``path``.

    ``files`` repartitions the rows evenly into that many files, which costs a shuffle; otherwise
    each task writes its own. ``large_rows`` uses small row groups, for rows that each hold a whole
    record. ``metrics`` are aggregates observed during the write, with no extra scan.
    """
    validate_overwrite_path(path)
    metrics = metrics or {}
    observation = Observation()
    aggregates = [F.count("*"), *metrics.values()]
    observed_df = (rows.repartition(files) if files else rows).observe(
        observation,
        *(aggregate.alias(str(i)) for i, aggregate in enumerate(aggregates)),
    )
    writer = observed_df.write.mode("overwrite").option("compression", compression)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if large_rows:
        writer = writer.options(**SMALL_ROW_GROUP_OPTIONS)
    writer.parquet(path)
    observed_values = observation.get
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    metric_values = {name: observed_values[str(i)] for i, name in enumerate(metrics, 1)}
    return WrittenTable(path, written_df, observed_values["0"], metric_values)


def write_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    files: int | None = None,
    partition: str = "",
    compression: str = DEFAULT_COMPRESSION,
) -> dict[str, WrittenTable]:
    """Write tables concurrently, each to its own subfolder or to one ``partition`` within it.

    ``files`` sets the first table's file count; the remaining (child) tables get half as many.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    writers = {}
    for i, (name, df) in enumerate(tables.items()):
        path = f"{folder}/{encode_folder_name(name)}/{partition}".rstrip("/")
        file_count = get_child_file_count(files) if i else files
        writers[name] = partial(
            write_table, df, path, files=file_count, compression=compression
        )
    return run_concurrently(spark, writers)


def try_write_tables(
    spark: SparkSession,
    writers: Mapping[str, Callable[[str], WrittenTable]],
    folder: str,
) -> WriteResult:
    """Call each writer with its table's subfolder; a failed write doesn't stop the others."""
    failed = {}

    def try_write(name: str) -> WrittenTable | None:
        try:
            return writers[name](f"{folder}/{encode_folder_name(name)}")
        except (PySparkException, Py4JJavaError) as error:
            log.error("table %s could not be written: %s", name, error)
            failed[name] = error
            return None

    results = run_concurrently(
        spark, {name: partial(try_write, name) for name in writers}
    )
    return WriteResult(
        {name: table for name, table in results.items() if table}, failed
    )


def get_child_file_count(files: int | None) -> int | None:
    """Return a child table's file count, given the main table's count in ``files``."""
    return files and max(1, files // 2)


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    keep_other_partitions: bool = False,
) -> None:
    """Write a table partitioned by ``partition_by``, using static or dynamic partition overwrite.

    Rebalancing produces one file per small partition and splits large partitions across tasks.
    """
    validate_overwrite_path(path)
    mode = "dynamic" if keep_other_partitions else "static"
    with scoped_settings(rows.sparkSession, USE_ALL_CORES):
        writer = rows.hint("rebalance", *map(column, partition_by)).write.mode(
            "overwrite"
        )
        writer.options(
            compression=DEFAULT_COMPRESSION, partitionOverwriteMode=mode
        ).parquet(path, partitionBy=list(partition_by))


def write_partitioned_records(
    records: DataFrame,
    path: str,
    partition_by: Sequence[str],
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    """Write whole records to a few partitions without a shuffle; return the table and metrics."""
    validate_overwrite_path(path)
    spark = records.sparkSession
    observation = Observation()
    observed_df = records.observe(
        observation, *(agg.alias(name) for name, agg in metrics.items())
    )
    writer = observed_df.write.options(
        partitionOverwriteMode="static", **SMALL_ROW_GROUP_OPTIONS
    )
    # Each task writes only a few files, so use concurrent writers to avoid sorting its rows.
    with scoped_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}):
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return spark.read.schema(records.schema).parquet(path), observation.get


def validate_overwrite_path(path: str) -> None:
    """Raise FileExistsError if ``path`` contains non-table data that an overwrite would delete."""
    if not storage.exists(path):
        return
    visible_count, table_entry_count = (
        storage.count_entries(path, p) for p in ("[^._]*", _DATA_OR_PARTITION_GLOB)
    )
    if visible_count > table_entry_count or storage.is_file(path):
        raise FileExistsError(f"{path} holds something other than a table")


def build_file_report(
    tables: Mapping[str, DataFrame],
    min_bytes: int = MIN_FILE_BYTES,
    max_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Report row, file and byte counts per table, and how many files are outside the size range."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        file_stats = df.groupBy("_metadata.file_path", "_metadata.file_size").count()
        return file_stats.selectExpr(
            f"{literal(name)} AS table_name",
            "zeroifnull(sum(count)) AS row_count",
            "count(*) AS file_count",
            "zeroifnull(sum(file_size)) AS total_bytes",
            "zeroifnull(max(file_size)) AS max_file_bytes",
            f"count_if(file_size NOT BETWEEN {min_bytes} AND {max_bytes}) AS files_out_of_range",
        )

    return union_all(summarize_table(name, df) for name, df in tables.items())
