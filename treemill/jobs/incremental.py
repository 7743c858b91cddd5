"""Load files incrementally, processing only new files on each run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from treemill.commits import CommitLog
from treemill.functions.keys import interleaved_id
from treemill.jobs.ingest import LoadReport, load_records
from treemill.plans.layout import Layout
from treemill.plans.mapping import TableSpec
from treemill.sinks.parquet import write_table
from treemill.sources.files import FILES_SCHEMA, FileListing
from treemill.sources.framing import frame_spans
from treemill.sources.reading import Reading, prepare_files
from treemill.sources.spans import plan_spans
from treemill.storage import encode_folder_name

log = logging.getLogger(__name__)

LOADED_FILES_TABLE = "loaded_files"


@dataclass(frozen=True)
class PendingLoad:
    """An uncommitted load: its number, its files, and the first available record ID."""

    number: int
    files: FileListing
    first_id: int


class IncrementalTables:
    """Tables to which each load appends one partition, ``load_no=<n>``.

    :data:`LOADED_FILES_TABLE` is partitioned the same way and tracks the loaded file names. A load
    becomes visible to :meth:`read` only once it is committed. If it fails before that, the next
    load reuses its number and overwrites its partitions, leaving no duplicate or orphaned rows.
    Only one load may run at a time.
    """

    def __init__(
        self,
        folder: str,
        layout: Layout,
        tables: Sequence[TableSpec],
        reading: Reading = Reading(),
    ) -> None:
        if any(table.name == LOADED_FILES_TABLE for table in tables):
            raise ValueError(f"the table name {LOADED_FILES_TABLE} is reserved")
        self.folder = folder
        self.layout = layout
        self.tables = tables
        self.reading = reading
        self._commits = CommitLog(folder)

    @property
    def load_count(self) -> int:
        """The number of committed loads."""
        return self._commits.count()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the committed rows of a table or :data:`LOADED_FILES_TABLE`, with ``load_no``."""
        reader = (
            spark.read.schema(f"{FILES_SCHEMA}, load_no int")
            if name == LOADED_FILES_TABLE
            else spark.read
        )
        df = reader.parquet(f"{self.folder}/{encode_folder_name(name)}")
        return df.filter(f"load_no <= {self.load_count}")

    def load_new(self, files: DataFrame) -> LoadReport | None:
        """Load the listed files not already loaded, matching by name; a no-op if there are none."""
        pending = self.begin(files)
        if pending is None:
            log.info("no new files")
            return None
        report = self.write(pending, self.tables)
        self.commit(pending, report)
        return report

    def begin(self, files: DataFrame) -> PendingLoad | None:
        """Register new files in :data:`LOADED_FILES_TABLE`; the first load runs even if empty."""
        last_load_no, first_id = self.load_count, 0
        if last_load_no:
            files = files.join(
                self.read(files.sparkSession, LOADED_FILES_TABLE), "source_file", "anti"
            )
            first_id = self._commits.latest()["next_id"]
            if files.isEmpty():
                return None
        path = f"{self.folder}/{LOADED_FILES_TABLE}/load_no={last_load_no + 1}"
        manifest = write_table(
            files.hint("rebalance"), path, metrics=FileListing.totals()
        )
        return PendingLoad(
            last_load_no + 1, FileListing(manifest.rows, **manifest.metrics), first_id
        )

    def write(self, load: PendingLoad, tables: Sequence[TableSpec]) -> LoadReport:
        """Write the load's partition for each of the given tables."""
        spans = plan_spans(prepare_files(load.files, self.reading), self.layout.row_tag)
        record_id = interleaved_id(spans.tasks) + load.first_id
        records = frame_spans(spans).withColumn("record_id", record_id)
        partition = f"load_no={load.number}"
        return load_records(
            records, self.layout, tables, self.folder, partition=partition
        )

    def commit(self, load: PendingLoad, report: LoadReport) -> None:
        """Make a load visible in all tables atomically."""
        if load.number != self.load_count + 1:
            raise RuntimeError(f"another run has committed load {load.number}")
        next_id = (
            load.first_id
            if report.last_record_id is None
            else report.last_record_id + 1
        )
        self._commits.commit(
            next_id=next_id, files=load.files.count, records=report.records_read
        )
