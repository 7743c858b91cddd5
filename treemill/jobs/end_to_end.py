"""End-to-end pipeline: split raw files, load the chunks, and validate tables against the input."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from treemill.jobs.ingest import LoadReport, load_records, with_record_ids
from treemill.jobs.split import RECORDS_PER_CHUNK, SplitReport, split_files
from treemill.jobs.validate import (
    QualityReport,
    ValidationError,
    require_equal,
    verify_chunks,
    write_quality_report,
)
from treemill.plans.layout import Layout
from treemill.plans.mapping import TableSpec
from treemill.plans.rules import Rule
from treemill.sources.framing import frame_spans
from treemill.sources.reading import Reading
from treemill.sources.spans import plan_spans

log = logging.getLogger(__name__)

PARENT_RULE = "parent_exists"


@dataclass(frozen=True)
class RunReport:
    """The reports from each stage of a pipeline run."""

    split: SplitReport
    load: LoadReport
    checks: QualityReport
    table_bytes: dict[str, int]


def split_load_and_validate(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    layout: Layout,
    tables: Sequence[TableSpec],
    required: Sequence[str] = (),
    records_per_chunk: int = RECORDS_PER_CHUNK,
    files: int | None = None,
    reading: Reading = Reading(),
    chunks_folder: str | None = None,
) -> RunReport:
    """Write ``chunks``, ``tables`` and ``checks`` from the well-formed input files.

    The first of ``tables`` is the main table. A malformed chunk, missing row or orphaned child row
    indicates a pipeline error and raises ``ValidationError``. Nulls in the main table's
    ``required`` columns are a source data issue, so they are only reported. With ``chunks_folder``,
    the input, chunks and tables can each use a different storage system.
    """
    chunks_folder = chunks_folder or f"{output_folder}/chunks"
    split_report = split_files(
        spark,
        input_path,
        chunks_folder,
        layout.row_tag,
        records_per_chunk,
        reading=reading,
    )
    chunk_spans = plan_spans(split_report.chunks, layout.row_tag)
    verify_chunks(chunk_spans, split_report.record_count)

    records = with_record_ids(frame_spans(chunk_spans))
    load_report = load_records(
        records, layout, tables, f"{output_folder}/tables", files
    )
    main = tables[0].name
    require_equal("records loaded", load_report.records_read, split_report.record_count)
    if tables[0].keeps_all_records:
        require_equal(
            f"rows of {main}",
            load_report.tables[main].row_count,
            split_report.record_count,
        )

    not_null_rules = [Rule(main, f"{c}_filled", "filled", c) for c in required]
    key_rules = _integrity_rules(tables)
    checks = write_quality_report(
        load_report.frames(), [*not_null_rules, *key_rules], f"{output_folder}/checks"
    )
    if violations := [
        f"{rule.table}.{rule.name}" for rule in checks.failed if rule in key_rules
    ]:
        raise ValidationError(f"the tables don't link up: {', '.join(violations)}")

    table_bytes = {
        name: table.total_bytes for name, table in load_report.tables.items()
    }
    log.info("bytes per table: %s", table_bytes)
    return RunReport(split_report, load_report, checks, table_bytes)


def _integrity_rules(tables: Sequence[TableSpec]) -> list[Rule]:
    """Build uniqueness and referential integrity rules for the record ID columns."""
    main, *children = tables
    primary_key = main.column_of("record_id")
    if not primary_key:
        return []
    rules = [Rule(main.name, "unique_key", "unique", primary_key)]
    for child in children:
        foreign_key = child.column_of("record_id")
        if foreign_key and main.keeps_all_records:
            rules.append(
                Rule(
                    child.name,
                    PARENT_RULE,
                    "found_in",
                    foreign_key,
                    main.name,
                    primary_key,
                )
            )
        if foreign_key and child.keeps_all_records:
            name = f"has_row_in_{child.name}"
            rules.append(
                Rule(main.name, name, "found_in", primary_key, child.name, foreign_key)
            )
    return rules
