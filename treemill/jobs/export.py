"""Export loaded tables back to XML."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treemill.functions.markup import start_tag
from treemill.jobs.split import RECORDS_PER_CHUNK
from treemill.jobs.validate import verify_chunks
from treemill.operators.compose import compose_records
from treemill.plans.layout import Layout
from treemill.plans.mapping import TableSpec
from treemill.session import USE_ALL_CORES, scoped_settings
from treemill.sinks.parquet import write_table
from treemill.sinks.xml_files import assign_chunk_names, write_chunks
from treemill.sources.spans import plan_spans


def export_tables(
    layout: Layout,
    specs: Sequence[TableSpec],
    tables: Mapping[str, DataFrame],
    output_folder: str,
    root_tag: str,
    root_attributes: Mapping[str, str] | None = None,
    records_per_file: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Write a main table and its child tables as reloadable XML files; return ``id, record_xml``.

    The records are first materialized in ``_records`` and then split into files in that table's
    fixed order, so task retries are idempotent. The files are read back to verify the record count.
    """
    xml_df = compose_records(layout, specs, tables)
    with scoped_settings(xml_df.sparkSession, USE_ALL_CORES):
        staged = write_table(xml_df, f"{output_folder}/_records", large_rows=True)
    chunked_df = staged.rows.select(
        assign_chunk_names(records_per_file).alias("file_name"),
        "record_xml",
        F.lit(start_tag(root_tag, root_attributes)).alias("root_start_tag"),
    )
    files = write_chunks(chunked_df, output_folder)
    verify_chunks(plan_spans(files, layout.row_tag), staged.row_count)
    return staged.rows
