"""List folders of XML files as DataFrames with one row per file."""

from __future__ import annotations

import logging
import math
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from itertools import batched, chain, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill import raw_files, storage
from treemill.frames import Record, local_frame, map_file_rows
from treemill.staging import new_folder, stage
from treemill.storage import MB

log = logging.getLogger(__name__)

FILES_SCHEMA = "source_file string, path string, size bigint"
MANIFEST = "_manifest"
MANIFEST_SCHEMA = "source_file string, size bigint, record_count bigint, sha256 string"

_MIN_TASK_BYTES = 256 * 1024
_MAX_TASK_BYTES = 128 * MB
_OPEN_COST_BYTES = 32 * 1024
# A directory level with more folders than this is listed in parallel on the executors.
_MAX_SEQUENTIAL_FOLDERS = 32

# Maximum number of entries held in memory; longer listings are staged one page at a time.
_ENTRIES_PER_PAGE = 50_000

_ENTRIES_SCHEMA = f"{FILES_SCHEMA}, reason string"
_REASON_HIDDEN = "the name begins with an underscore or a dot"
_REASON_NO_MATCH = "the name does not match the pattern"


class _ListingEntry(NamedTuple):
    source_file: str
    path: str
    size: int | None
    reason: str | None = None

    @property
    def is_visible_folder(self) -> bool:
        return self.size is None and not self.reason


@dataclass(frozen=True)
class FileListing:
    """A set of files, with the size statistics used to partition reads."""

    rows: DataFrame
    """``source_file, path, size``; ``source_file`` is the folder-relative path and the unique key."""
    count: int
    total_bytes: int
    largest_bytes: int
    left_out: DataFrame | None = None

    @classmethod
    def of(cls, rows: DataFrame) -> FileListing:
        """Build a listing from a DataFrame with one row per file, computing its statistics."""
        return cls(rows, *rows.agg(*cls.totals().values()).first())

    @staticmethod
    def totals() -> dict[str, Column]:
        """Return the aggregate expressions for the statistics, so a write can collect them."""
        return {
            "count": F.expr("count(*)"),
            "total_bytes": F.expr("zeroifnull(sum(size))"),
            "largest_bytes": F.expr("zeroifnull(max(size))"),
        }

    def filter(self, condition: Column | str) -> FileListing:
        """Filter the files, keeping the existing statistics as upper bounds."""
        return replace(self, rows=self.rows.filter(condition))

    @property
    def skipped(self) -> DataFrame:
        """The ``source_file`` and ``reason`` of every skipped entry in the folder."""
        if self.left_out is None:
            return local_frame(
                self.rows.sparkSession, [], "source_file string, reason string"
            )
        return self.left_out

    @property
    def tasks(self) -> int:
        """The number of tasks to read the files with."""
        return compute_task_count(self.rows.sparkSession, self.count, self.total_bytes)


def compute_task_count(spark: SparkSession, files: int, total_bytes: int) -> int:
    """Return a task count that keeps tasks short and, given enough input, fills whole waves."""
    cores = spark.sparkContext.defaultParallelism
    cost_bytes = total_bytes + files * _OPEN_COST_BYTES
    waves = math.ceil(cost_bytes / (_MAX_TASK_BYTES * cores))
    return max(1, min(waves * cores, cost_bytes // _MIN_TASK_BYTES))


def list_files(spark: SparkSession, path: str, pattern: str = "*.xml") -> FileListing:
    """List a single file, or recursively list a folder's files whose base names match ``pattern``.

    Empty files are included; hidden files are skipped, as in Spark. A chunk folder is listed from
    its manifest, which holds the files of the latest completed run.
    """
    folder = raw_files.register_storage_path(path)
    if not storage.exists(folder):
        raise FileNotFoundError(f"there is no file or folder {folder}")
    if (size := raw_files.file_size(folder)) is not None:
        return _build_in_memory_listing(
            spark, [_ListingEntry(posixpath.basename(folder), folder, size)]
        )
    if storage.exists(f"{folder}/{MANIFEST}"):
        return FileListing.of(
            read_manifest(spark, folder).filter(name_matches("source_file", pattern))
        )

    list_folder = (
        raw_files.list_folder if raw_files.is_local(folder) else storage.list_folder
    )
    leaf_entries, prefixes = [], [""]
    while prefixes:
        level_entries = chain(
            *(_entries(list_folder, folder, prefix, pattern) for prefix in prefixes)
        )
        page = [
            *leaf_entries,
            *islice(level_entries, _ENTRIES_PER_PAGE - len(leaf_entries)),
        ]
        prefixes = [
            f"{entry.source_file}/" for entry in page if entry.is_visible_folder
        ]
        if len(page) == _ENTRIES_PER_PAGE or len(prefixes) > _MAX_SEQUENTIAL_FOLDERS:
            return _build_distributed_listing(
                spark, chain(page, level_entries), folder, pattern
            )
        leaf_entries = [entry for entry in page if not entry.is_visible_folder]
    return _build_in_memory_listing(spark, leaf_entries)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that Treemill wrote to a folder, with ``record_count`` and ``sha256``."""
    if not storage.count_entries(f"{folder}/{MANIFEST}", "*.parquet"):
        raise FileNotFoundError(f"the run that wrote {folder} did not finish")
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")
    prefix = F.lit(f"{raw_files.register_storage_path(folder)}/")
    return manifest_df.withColumn("path", F.concat(prefix, "source_file"))


def name_matches(path: str, pattern: str) -> Column:
    """Check whether a path column's base name matches a glob such as ``part-0000[1-5].xml``."""
    wildcards = {"*": "[^/]*", "?": "[^/]"}

    def translate_glob_token(token: re.Match) -> str:
        if len(token[0]) > 1:
            return token[0].replace("[!", "[^/", 1)
        return wildcards.get(token[0]) or re.escape(token[0])

    name_regex = re.sub(r"(?s)\[[^]]+]|.", translate_glob_token, pattern)
    return F.col(path).rlike(rf"(?:\A|/){name_regex}\z")


def _entries(
    list_folder: Callable, folder: str, prefix: str, pattern: str
) -> Iterator[_ListingEntry]:
    for name, size in list_folder(f"{folder}/{prefix}"):
        is_included = size is None or fnmatchcase(name, pattern)
        reason = (
            _REASON_HIDDEN
            if name.startswith((".", "_"))
            else None if is_included else _REASON_NO_MATCH
        )
        yield _ListingEntry(prefix + name, f"{folder}/{prefix}{name}", size, reason)


def _build_in_memory_listing(
    spark: SparkSession, entries: list[_ListingEntry]
) -> FileListing:
    files = sorted(entry[:3] for entry in entries if not entry.reason)
    skipped = [(entry.source_file, entry.reason) for entry in entries if entry.reason]
    _warn_unmatched_files(sum(reason == _REASON_NO_MATCH for _, reason in skipped))
    skipped_df = (
        local_frame(spark, skipped, "source_file string, reason string")
        if skipped
        else None
    )
    rows = local_frame(spark, files, FILES_SCHEMA)
    sizes = [size for _, _, size in files]
    return FileListing(rows, len(sizes), sum(sizes), max(sizes, default=0), skipped_df)


def _build_distributed_listing(
    spark: SparkSession, entries: Iterable[_ListingEntry], folder: str, pattern: str
) -> FileListing:
    """Stage the entries as Parquet and recursively list any folders on the executors."""

    def list_recursively(rows: Iterator[Record]) -> Iterator[Record]:
        for row in rows:
            stack = [row["source_file"]]
            while stack:
                for entry in _entries(
                    raw_files.list_folder, folder, f"{stack.pop()}/", pattern
                ):
                    if entry.is_visible_folder:
                        stack.append(entry.source_file)
                    else:
                        yield entry._asdict()

    path = new_folder(spark, "listing")
    for page in batched(entries, _ENTRIES_PER_PAGE):
        local_frame(spark, page, _ENTRIES_SCHEMA).coalesce(1).write.parquet(
            path, mode="append"
        )
    staged_df = spark.read.schema(_ENTRIES_SCHEMA).parquet(path)
    is_folder = F.expr("size IS NULL AND reason IS NULL")
    folders_df = staged_df.filter(is_folder).repartition(
        spark.sparkContext.defaultParallelism
    )
    descendants_df = stage(map_file_rows(folders_df, list_recursively, _ENTRIES_SCHEMA))
    entries_df = staged_df.filter(~is_folder).union(descendants_df)
    _warn_unmatched_files(
        entries_df.filter(F.col("reason") == _REASON_NO_MATCH).count()
    )
    listing = FileListing.of(entries_df.filter("reason IS NULL").drop("reason"))
    return replace(
        listing, left_out=entries_df.select("source_file", "reason").dropna()
    )


def _warn_unmatched_files(count: int) -> None:
    if count:
        log.warning(
            "%d files are left out, because their names do not match the pattern", count
        )
