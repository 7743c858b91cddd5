"""Ingest files without a mapping, deriving the output tables from the inferred schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, StructField, StructType

from treemill.functions.sql import quoted
from treemill.jobs.ingest import SKIPPED_FILES, with_record_ids
from treemill.operators.inference import infer_layout
from treemill.operators.joins import join_skewed
from treemill.operators.parse import CORRUPT_RECORD, parse_records
from treemill.operators.reshape import flatten_structs
from treemill.plans.layout import REST_FIELD, Layout
from treemill.plans.mapping import AUDIT_SOURCES, MAIN_TABLE
from treemill.plans.names import make_unique_names
from treemill.session import CASE_SENSITIVE, scoped_settings
from treemill.sinks.parquet import (
    WriteResult,
    WrittenTable,
    try_write_tables,
    get_child_file_count,
    write_table,
)
from treemill.sinks.superseded import archive_superseded_tables
from treemill.sources.files import FileListing
from treemill.sources.framing import frame_spans
from treemill.sources.reading import Reading, open_files
from treemill.sources.spans import plan_spans
from treemill.staging import scratch_folder

log = logging.getLogger(__name__)

# XML names cannot start with "#", so audit columns nested here cannot collide with a data field.
_AUDIT_COLUMN = "#audit"


@dataclass(frozen=True)
class DiscoveryReport:
    """The result of :func:`ingest_with_inferred_schema`."""

    tables: WriteResult
    """Each table's ``metrics`` hold the non-null count per data column, or None if it is nested."""
    layout: Layout
    corrupt_records: int
    skipped_files: WrittenTable


def ingest_with_inferred_schema(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    row_tag: str,
    files: int | None = None,
    keep_structs: bool = False,
    reading: Reading = Reading(),
) -> DiscoveryReport:
    """Load XML files, each in its own encoding, using a schema inferred from all records.

    ``main_table`` holds the records' attributes and scalar children, the raw text of corrupt
    records and, with ``keep_structs``, the flattened structs. Each repeated child ``N`` becomes
    ``N_table``; a failed child table write is reported and doesn't stop the others. Values nested
    too deeply for a column go to the main table's ``#rest``. Skipped and undecodable files are
    listed in ``_skipped_files``, and stale tables from an earlier run are archived.
    """
    listing = open_files(spark, input_path, reading)
    with scratch_folder(spark) as scratch, scoped_settings(spark, CASE_SENSITIVE):
        records, skipped = _stage_raw_records(listing, row_tag, scratch, output_folder)
        layout = infer_layout(records, row_tag)
        fields = [
            f
            for f in layout.schema
            if keep_structs or not isinstance(f.dataType, StructType)
        ]
        array_fields = [
            field for field in fields if isinstance(field.dataType, ArrayType)
        ]
        main_columns = [
            field.name for field in fields if not isinstance(field.dataType, ArrayType)
        ]
        audited_df = with_record_ids(records).withColumn(
            "ingestion_timestamp", F.current_timestamp()
        )
        audited_df = audited_df.select(
            F.struct(*AUDIT_SOURCES).alias(_AUDIT_COLUMN), "record_xml"
        )

        parsed_df = parse_records(audited_df, Layout(row_tag, StructType(fields)))
        metrics = {"corrupt": F.count(CORRUPT_RECORD)}
        staged = write_table(
            parsed_df, f"{scratch}/nested", large_rows=True, metrics=metrics
        )
        writers = {MAIN_TABLE: partial(_write_main, staged.rows, main_columns, files)}
        names = make_unique_names(
            (f"{field.name}_table" for field in array_fields), writers, exact=True
        )
        for name, field in zip(names, array_fields):
            writers[name] = partial(
                _write_child, staged.rows, field, get_child_file_count(files)
            )
        tables = try_write_tables(spark, writers, output_folder)
    if MAIN_TABLE in tables.failed:
        raise tables.failed[MAIN_TABLE]
    archive_superseded_tables(output_folder, tables.written.values())

    counts = staged.row_count, staged.metrics["corrupt"], skipped.row_count
    log.info("%d records read, %d of them corrupt; %d files skipped", *counts)
    return DiscoveryReport(tables, layout, staged.metrics["corrupt"], skipped)


def _stage_raw_records(
    listing: FileListing, row_tag: str, scratch: str, output_folder: str
) -> tuple[DataFrame, WrittenTable]:
    """Stage records from decodable files for inference and parsing, and report skipped files."""
    raw_df = frame_spans(plan_spans(listing, row_tag), mark_undecodable=True)
    staged_df = write_table(raw_df, f"{scratch}/framed", large_rows=True).rows
    undecodable_df = staged_df.filter("record_no IS NULL").selectExpr(
        "source_file", "'the file cannot be decoded' AS reason"
    )
    skipped_df = undecodable_df.distinct().union(listing.skipped)
    skipped = write_table(skipped_df, f"{output_folder}/{SKIPPED_FILES}")
    records = join_skewed(staged_df, skipped.rows, ["source_file"], "record_no", "anti")
    return records, skipped


def _write_main(
    nested: DataFrame, names: list[str], files: int | None, path: str
) -> WrittenTable:
    keys = {name: quoted(_AUDIT_COLUMN, name) for name in AUDIT_SOURCES} | {
        CORRUPT_RECORD: CORRUPT_RECORD
    }
    values = {name: quoted(name) for name in names}
    if REST_FIELD in values:
        keys[REST_FIELD] = values.pop(REST_FIELD)
    main_df = _select_keys_and_values(nested, keys, values)
    return _write_with_value_counts(flatten_structs(main_df), len(keys), path, files)


def _write_child(
    nested: DataFrame, field: StructField, files: int | None, path: str
) -> WrittenTable:
    element_type = field.dataType.elementType
    if isinstance(element_type, StructType):
        values = {name: quoted("element", name) for name in element_type.names}
    else:
        values = {"value": "element"}
    keys = {
        "parent_id": quoted(_AUDIT_COLUMN, "record_id"),
        "ingestion_timestamp": quoted(_AUDIT_COLUMN, "ingestion_timestamp"),
        "child_id": "monotonically_increasing_id()",
    }
    exploded_df = nested.selectExpr(
        quoted(_AUDIT_COLUMN), f"explode_outer({quoted(field.name)}) AS element"
    )
    return _write_with_value_counts(
        _select_keys_and_values(exploded_df, keys, values), len(keys), path, files
    )


def _select_keys_and_values(
    df: DataFrame, keys: dict[str, str], values: dict[str, str]
) -> DataFrame:
    """Select the key and value columns, renaming the key column on a name collision."""
    names = [*make_unique_names(keys, values), *values]
    return df.selectExpr(*keys.values(), *values.values()).toDF(*names)


def _write_with_value_counts(
    df: DataFrame, key_count: int, path: str, files: int | None
) -> WrittenTable:
    def count_non_null(field: StructField) -> str:
        return (
            f"count({quoted(field.name)})"
            if isinstance(field.dataType, AtomicType)
            else "NULL"
        )

    metrics = {
        field.name: F.expr(count_non_null(field)) for field in df.schema[key_count:]
    }
    return write_table(df, path, files=files, metrics=metrics)
