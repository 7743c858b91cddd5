"""Ingest XML into the Parquet tables defined by a mapping."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill import storage
from treemill.operators.extract import extract_table
from treemill.operators.inference import infer_layout
from treemill.operators.parse import CORRUPT_RECORD, parse_records
from treemill.plans.feeds import LAYOUTS
from treemill.plans.layout import Layout
from treemill.plans.mapping import (
    MappingError,
    TableSpec,
    parse_mapping,
    build_string_layout,
)
from treemill.session import CASE_SENSITIVE, scoped_settings
from treemill.sinks.parquet import (
    DEFAULT_COMPRESSION,
    FILE_SIZE_SETTINGS,
    WrittenTable,
    write_table,
    write_tables,
)
from treemill.sources.files import FileListing
from treemill.sources.framing import frame_spans
from treemill.sources.reading import Reading, open_files
from treemill.sources.spans import plan_spans
from treemill.staging import scratch_folder

log = logging.getLogger(__name__)

CORRUPT_TABLE = "corrupt_records"
SKIPPED_FILES = "_skipped_files"

# Up to this size, processing a staged table in a single task is faster than shuffling it.
_MAX_UNSHUFFLED_BYTES = 8 * storage.MB


@dataclass(frozen=True)
class LoadReport:
    """The record counts and output tables of a load."""

    records_read: int
    corrupt_records: int
    last_record_id: int | None
    tables: dict[str, WrittenTable]
    skipped_files: WrittenTable | None = None
    """The ``source_file`` and ``reason`` for each skipped input file, if any."""

    def frames(self) -> dict[str, DataFrame]:
        """Return the written tables as DataFrames, keyed by table name."""
        return {name: table.rows for name, table in self.tables.items()}


def ingest_files(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    row_tag: str,
    mapping_path: str,
    files: int | None = None,
    *,
    layout: Layout | None = None,
    infer: bool = False,
    reading: Reading = Reading(),
    keep_corrupt: bool = False,
    compression: str = DEFAULT_COMPRESSION,
) -> LoadReport:
    """Load XML files of any size into one Parquet folder per table in a mapping file.

    Records are parsed with ``layout``, falling back to the row tag's built-in layout. If neither
    exists or ``infer`` is set, a first pass infers one from all records. An invalid table spec
    raises ``MappingError`` before anything is written. Malformed files are loaded too, and a
    corrupt record becomes a row of nulls. Skipped files are listed in :data:`SKIPPED_FILES`.
    """
    mapping_json = storage.read_text(mapping_path)
    listing = open_files(spark, input_path, reading)
    records = frame_spans(plan_spans(listing, row_tag))
    layout = layout or LAYOUTS.get(row_tag)
    if infer or layout is None:
        layout = infer_layout(records, row_tag)
    report = load_records(
        with_record_ids(records),
        layout,
        parse_mapping(mapping_json, layout),
        output_folder,
        files,
        keep_corrupt=keep_corrupt,
        compression=compression,
    )
    return replace(report, skipped_files=write_skipped_files(listing, output_folder))


def write_skipped_files(listed: FileListing, output_folder: str) -> WrittenTable | None:
    """Write the skipped files report if this run skipped any or an earlier report exists."""
    path = f"{output_folder}/{SKIPPED_FILES}"
    if listed.left_out is None and not storage.exists(path):
        return None
    return write_table(listed.skipped, path)


def with_record_ids(records: DataFrame) -> DataFrame:
    """Add a unique ``record_id``; stage the result before using it for multiple tables."""
    return records.withColumn("record_id", F.monotonically_increasing_id())


def stage_records(records: DataFrame, layout: Layout, path: str) -> WrittenTable:
    """Parse records once into nested Parquet, so each extraction reads only its own columns."""
    metrics = {"corrupt": F.count(CORRUPT_RECORD), "last_id": F.max("record_id")}
    with scoped_settings(records.sparkSession, CASE_SENSITIVE):
        staged = write_table(
            parse_records(records, layout), path, large_rows=True, metrics=metrics
        )
    log.info(
        "%d records read, %d of them corrupt",
        staged.row_count,
        staged.metrics["corrupt"],
    )
    return staged


def stage_for_tables(
    records: DataFrame, layout: Layout, tables: Sequence[TableSpec], path: str
) -> WrittenTable:
    """Stage the fields required by ``tables``, with a shared ``ingestion_timestamp``."""
    audited_df = records.select(
        "record_id",
        "source_file",
        F.current_timestamp().alias("ingestion_timestamp"),
        "record_xml",
    )
    return stage_records(audited_df, build_string_layout(layout, tables), path)


def load_records(
    records: DataFrame,
    layout: Layout,
    tables: Sequence[TableSpec],
    output_folder: str,
    files: int | None = None,
    *,
    partition: str = "",
    keep_corrupt: bool = False,
    compression: str = DEFAULT_COMPRESSION,
) -> LoadReport:
    """Write tables from ``record_id, source_file, record_xml`` rows, overwriting earlier output.

    The XML is parsed once regardless of the number of tables. Staging also materializes the IDs and
    ingestion timestamp, so the tables stay consistent across task retries. With ``keep_corrupt``,
    the raw text of corrupt records goes to an additional table, :data:`CORRUPT_TABLE`. If ``files``
    is not set, small tables get one file, medium tables up to about one per core, and large tables
    get files of a few hundred megabytes each.
    """
    if keep_corrupt and any(table.name == CORRUPT_TABLE for table in tables):
        raise MappingError(f"the table name {CORRUPT_TABLE} is reserved")
    spark = records.sparkSession
    with scratch_folder(spark) as scratch, scoped_settings(spark, CASE_SENSITIVE):
        staged = stage_for_tables(records, layout, tables, f"{scratch}/nested")
        table_dfs = {
            table.name: extract_table(staged.rows, table.typed_by(layout))
            for table in tables
        }
        if keep_corrupt:
            corrupt_df = staged.rows.select("record_id", "source_file", CORRUPT_RECORD)
            table_dfs[CORRUPT_TABLE] = corrupt_df.dropna(subset=CORRUPT_RECORD)
        if not files:
            table_dfs = {
                name: _repartition_by_size(df, staged) for name, df in table_dfs.items()
            }
        with scoped_settings(spark, FILE_SIZE_SETTINGS):
            written_tables = write_tables(
                table_dfs, output_folder, files, partition, compression
            )
    for name, table in written_tables.items():
        log.info("%s: %d rows in %s", name, table.row_count, table.path)
    corrupt_records = staged.metrics["corrupt"]
    last_record_id = staged.metrics["last_id"]
    return LoadReport(staged.row_count, corrupt_records, last_record_id, written_tables)


def _repartition_by_size(rows: DataFrame, staged: WrittenTable) -> DataFrame:
    is_small = staged.total_bytes <= _MAX_UNSHUFFLED_BYTES
    return rows.coalesce(1) if is_small else rows.hint("rebalance")
