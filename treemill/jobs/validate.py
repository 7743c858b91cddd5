"""Validation of input files, job output, and loaded tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.operators.quality import check_rules
from treemill.plans.rules import Rule
from treemill.sinks.parquet import WrittenTable, write_table
from treemill.sources.lint import lint_files
from treemill.sources.reading import Reading, open_files
from treemill.sources.spans import Spans, plan_spans

log = logging.getLogger(__name__)


class ValidationError(RuntimeError):
    """Raised when a job's output does not match its input."""


@dataclass(frozen=True)
class QualityReport:
    """The persisted results of :func:`check_rules` and the rules that failed."""

    rows: DataFrame
    failed: list[Rule]


def require_equal(label: str, actual: int, expected: int) -> None:
    """Raise :class:`ValidationError` if the actual and expected counts differ."""
    if actual != expected:
        raise ValidationError(f"{label}: expected {expected}, found {actual}")


def write_lint_report(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    row_tag: str,
    read_options: Reading = Reading(),
) -> tuple[DataFrame, int]:
    """Write the :func:`lint_files` results and return them with the number of malformed files."""
    report = _write_well_formedness_report(
        plan_spans(open_files(spark, input_path, read_options), row_tag), report_path
    )
    return report.rows, report.metrics["malformed"]


def filter_well_formed_spans(spans: Spans, report_path: str) -> Spans:
    """Write a lint report for all files and return the spans of the well-formed ones."""
    report_df = _write_well_formedness_report(spans, report_path).rows
    return spans.join_files(report_df.filter("well_formed"), "semi")


def verify_chunks(chunks: Spans, expected_records: int) -> None:
    """Read back written chunks and verify their well-formedness and total record count."""
    malformed_count, record_count = (
        lint_files(chunks)
        .agg(F.count_if(~F.col("well_formed")), F.sum("record_count"))
        .first()
    )
    require_equal("malformed chunks", malformed_count, 0)
    require_equal("records in the chunks", record_count or 0, expected_records)


def write_quality_report(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule], report_path: str
) -> QualityReport:
    """Evaluate data quality rules and write one result per rule."""
    failures = F.expr(
        "to_json(collect_list(if(passed, NULL, array(table_name, rule_name))))"
    )
    results_df = check_rules(tables, rules).coalesce(1)
    report = write_table(results_df, report_path, metrics={"failures": failures})
    failed_keys = json.loads(report.metrics["failures"])
    failed_rules = [rule for rule in rules if [rule.table, rule.name] in failed_keys]
    for rule in failed_rules:
        log.warning("%s breaks the rule %s", rule.table, rule.name)
    log.info(
        "%d of %d rules hold; see %s",
        len(rules) - len(failed_rules),
        len(rules),
        report_path,
    )
    return QualityReport(report.rows, failed_rules)


def _write_well_formedness_report(spans: Spans, report_path: str) -> WrittenTable:
    malformed_count = F.count_if(~F.col("well_formed"))
    report = write_table(
        lint_files(spans), report_path, metrics={"malformed": malformed_count}
    )
    log.info(
        "%d of %d files are not well-formed",
        report.metrics["malformed"],
        report.row_count,
    )
    return report
