"""Schema evolution for mapped tables, with backfill of new columns into earlier loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from treemill.commits import CommitLog
from treemill.frames import column, estimated_bytes
from treemill.jobs.ingest import LoadReport, load_records
from treemill.jobs.validate import require_equal
from treemill.operators.extract import shred
from treemill.plans.layout import Layout
from treemill.plans.mapping import MappingError, TableSpec
from treemill.session import scoped_settings, get_shuffle_settings
from treemill.sinks.parquet import write_table
from treemill.storage import encode_folder_name

log = logging.getLogger(__name__)


class EvolvingTables:
    """Tables partitioned by ``load_no=<n>``, where each load uses the mapping current at the time.

    Source fields missing from the layout are read as strings. Only one load or backfill may run
    at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: Layout) -> None:
        self._spark = spark
        self._folder = folder
        self._layout = layout
        self._loads = CommitLog(folder)
        self._journal = CommitLog(f"{folder}/_backfill")
        self._widened_path = f"{folder}/_backfill/widened"

    def read(self, name: str) -> DataFrame:
        """Read all committed loads with a merged schema. Columns missing from a load are null."""
        df = self._spark.read.parquet(
            f"{self._folder}/{encode_folder_name(name)}", mergeSchema=True
        )
        return df.filter(f"load_no <= {self._loads.count()}")

    def append(self, records: DataFrame, tables: Sequence[TableSpec]) -> LoadReport:
        """Append a load from a DataFrame with columns ``record_id, source_file, record_xml``."""
        partition = f"load_no={self._loads.count() + 1}"
        layout = self._layout_for(tables)
        report = load_records(
            records, layout, tables, self._folder, partition=partition
        )
        self._loads.commit(records=report.records_read)
        return report

    def backfill(self, records: DataFrame, table: TableSpec) -> None:
        """Backfill missing columns in each partition of a main table from its source records.

        Only the matching records are parsed, and only for the new fields. IDs, audit columns and
        all other values are preserved, and no other table is modified. Overwriting a partition is
        not atomic, so the result is staged first and an interrupted overwrite is recovered from
        staging on the next run. Shuffle partitions scale with input size to bound join task size.
        """
        join_key = table.column_of("record_id")
        layout = self._layout_for([table])
        leaves = layout.leaves()
        if join_key is None or any(
            leaves[path].lists for path in table.paths().values()
        ):
            raise MappingError(
                f"{table.name}: a backfill needs one row and the id of each record"
            )
        self._finish_pending()
        for load_no in range(1, self._loads.count() + 1):
            partition = f"{encode_folder_name(table.name)}/load_no={load_no}"
            partition_df = self._spark.read.parquet(f"{self._folder}/{partition}")
            missing_columns = [
                name for name in table.paths() if name not in partition_df.columns
            ]
            if not missing_columns:
                continue
            ids_df = partition_df.select(column(join_key).alias("record_id"))
            source_df = records.select("record_id", "record_xml").join(
                ids_df, "record_id", "semi"
            )
            columns = table.select(join_key, *missing_columns)
            backfill_spec = replace(table, columns=columns, required=(), row_id=None)
            backfill_df = shred(source_df, layout, backfill_spec).dropDuplicates(
                [join_key]
            )
            input_bytes = estimated_bytes(records) + estimated_bytes(partition_df)
            with scoped_settings(
                self._spark, get_shuffle_settings(self._spark, input_bytes)
            ):
                staged = write_table(
                    partition_df.join(backfill_df, join_key, "left"), self._widened_path
                )
            require_equal(
                f"rows of {partition}", staged.row_count, partition_df.count()
            )
            self._journal.commit(pending=partition)
            self._finish_pending()
            log.info(
                "%s: %s filled in for %d rows",
                partition,
                missing_columns,
                staged.row_count,
            )

    def _layout_for(self, tables: Sequence[TableSpec]) -> Layout:
        return self._layout.with_text_fields(
            path for t in tables for path in t.paths().values()
        )

    def _finish_pending(self) -> None:
        if partition := self._journal.latest().get("pending"):
            write_table(
                self._spark.read.parquet(self._widened_path),
                f"{self._folder}/{partition}",
            )
            self._journal.commit(pending=None)
