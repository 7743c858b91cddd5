"""Infer a feed's schema once and save it, so later loads can use an explicit schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from treemill import storage
from treemill.operators.inference import infer_fields, build_layout
from treemill.operators.nodes import read_nodes
from treemill.plans.draft import draft_tables
from treemill.plans.layout import Layout
from treemill.plans.mapping import TableSpec, mapping_to_json
from treemill.sinks.parquet import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FrozenSchema:
    """The schema inferred and saved by :func:`freeze_schema`."""

    fields: DataFrame
    """One row per path, as returned by :func:`treemill.operators.inference.infer_fields`."""
    layout: Layout
    tables: list[TableSpec]


def freeze_schema(records: DataFrame, row_tag: str, output_folder: str) -> FrozenSchema:
    """Write the table ``fields``, a ``layout.json`` and a draft ``mapping.json`` for some records.

    The two files are all that :func:`treemill.jobs.ingest.ingest_files` needs. With them, a load
    reads the XML only once, and its columns don't change with what a delivery happens to hold.
    """
    nodes_df = read_nodes(records.select("record_xml"), row_tag)
    fields = write_table(infer_fields(nodes_df), f"{output_folder}/fields")
    layout = build_layout(fields.rows, row_tag)
    tables = draft_tables(layout)
    storage.write_text(f"{output_folder}/layout.json", layout.to_json())
    storage.write_text(f"{output_folder}/mapping.json", mapping_to_json(tables))
    log.info(
        "%d paths in %d tables; see %s", fields.row_count, len(tables), output_folder
    )
    return FrozenSchema(fields.rows, layout, tables)
