"""Run many users' mappings in one job, with a single pass over each feed."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.frames import Record, column, map_file_rows
from treemill.jobs.ingest import stage_for_tables
from treemill.operators.extract import extract_table
from treemill.plans.layout import Layout
from treemill.plans.mapping import STATUS_OK, TableSpec, validate_mapping
from treemill.session import CASE_SENSITIVE, run_concurrently, scoped_settings
from treemill.sinks.parquet import WrittenTable, write_table
from treemill.sinks.superseded import archive_superseded_tables
from treemill.staging import scratch_folder
from treemill.storage import encode_folder_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MappedTable:
    """A validated table definition from one user's mapping."""

    mapping_name: str
    row_tag: str
    spec: TableSpec
    list_path: str | None


def check_mappings(mappings: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Validate ``mapping_name, row_tag, mapping_json`` rows and return one result per table."""

    def validate_rows(rows: Iterator[Record]) -> Iterator[Record]:
        for row in rows:
            for result in validate_mapping(
                row["mapping_json"], layouts.get(row["row_tag"])
            ):
                yield {**row, **result._asdict()}

    schema = "mapping_name string, table_name string, verdict string, list_path string"
    return map_file_rows(mappings, validate_rows, schema)


def get_valid_tables(
    mappings: DataFrame, layouts: Mapping[str, Layout]
) -> list[MappedTable]:
    """Return the tables that pass validation, and log each skipped table with the reason."""
    sorted_df = mappings.select("mapping_name", "row_tag", "mapping_json").orderBy(
        "mapping_name"
    )
    valid_tables = []
    for name, row_tag, mapping_json in sorted_df.toLocalIterator():
        for result in validate_mapping(mapping_json, layouts.get(row_tag)):
            if result.verdict == STATUS_OK:
                valid_tables.append(
                    MappedTable(name, row_tag, result.table, result.list_path)
                )
            else:
                table_label = (
                    "all tables" if result.table_name is None else result.table_name
                )
                log.warning("%s: skipping %s (%s)", name, table_label, result.verdict)
    return valid_tables


def write_mapped_tables(
    spark: SparkSession,
    tables: Sequence[MappedTable],
    layouts: Mapping[str, Layout],
    feeds: Mapping[str, DataFrame],
    output_folder: str,
) -> list[WrittenTable]:
    """Write each table, with its values as strings, to ``<mapping>/<table>`` in the output folder.

    ``feeds`` maps each row tag to its records. Results are returned in the order of ``tables``, and
    their ``metrics`` hold the non-null count of each column. Tables left over from an earlier run
    are archived as superseded.
    """

    def stage_feed(row_tag: str, scratch: str) -> DataFrame:
        specs = [table.spec for table in tables if table.row_tag == row_tag]
        path = f"{scratch}/{encode_folder_name(row_tag)}"
        return stage_for_tables(feeds[row_tag], layouts[row_tag], specs, path).rows

    def write(table: MappedTable, parsed_df: DataFrame) -> WrittenTable:
        path = f"{output_folder}/{encode_folder_name(table.mapping_name)}/{encode_folder_name(table.spec.name)}"
        non_null_counts = {name: F.count(column(name)) for name in table.spec.columns}
        return write_table(
            extract_table(parsed_df, table.spec), path, metrics=non_null_counts
        )

    with scratch_folder(spark) as scratch, scoped_settings(spark, CASE_SENSITIVE):
        staged = run_concurrently(
            spark, {tag: partial(stage_feed, tag, scratch) for tag in feeds}
        )
        writes = {
            i: partial(write, table, staged[table.row_tag])
            for i, table in enumerate(tables)
        }
        written = list(run_concurrently(spark, writes).values())
    archive_superseded_tables(output_folder, written)
    return written
