"""Evaluate data quality rules against loaded tables."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from treemill.frames import local_frame, union_all
from treemill.functions.convert import is_positive_number_sql
from treemill.functions.sql import to_columns, literal, quoted
from treemill.plans.rules import Rule

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Row-level checks, each mapped to a function that builds the SQL predicate for a violation.
_ROW_CHECKS = {
    "filled": lambda expr: f"{expr} IS NULL",
    "positive": lambda expr: f"NOT {is_positive_number_sql(f'string({expr})')}",
}
_COUNTS_SCHEMA = (
    "table_name string, rule_name string, bad_rows bigint, total_rows bigint"
)


def check_rules(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return ``table_name, rule_name, bad_rows, total_rows, passed`` for every rule.

    Row-level rules share one scan per table, and key rules share one shuffle per key type. A rule
    that cannot be evaluated, e.g. because its column is missing, fails with null counts without
    affecting the other rules.
    """
    rules_by_table = defaultdict(list)
    rules_by_key_type = defaultdict(list)
    error_results = []
    for rule in rules:
        try:
            data_type = _common_type(tables, rule)
        except (KeyError, AnalysisException) as error:
            log.error(
                "rule %s of %s cannot be evaluated: %r", rule.name, rule.table, error
            )
            error_results.append((rule.table, rule.name, None, None))
            continue
        if rule.check in _ROW_CHECKS:
            rules_by_table[rule.table].append(rule)
        else:
            rules_by_key_type[data_type].append(rule)

    spark = next(iter(tables.values())).sparkSession
    result_dfs = [
        local_frame(spark, error_results, _COUNTS_SCHEMA),
        *(
            _check_rows(tables[name], row_rules)
            for name, row_rules in rules_by_table.items()
        ),
        *(
            _check_keys(tables, key_rules, key_type)
            for key_type, key_rules in rules_by_key_type.items()
        ),
    ]
    return union_all(result_dfs).selectExpr("*", "bad_rows <=> 0 AS passed")


def _referenced_columns(rule: Rule) -> list[tuple[str, str]]:
    """Return the ``(table, column)`` pairs a rule reads, starting with the column being checked."""
    if rule.check == "found_in" and rule.other_table and rule.other_column:
        return [(rule.table, rule.column), (rule.other_table, rule.other_column)]
    if rule.check == "unique" or rule.check in _ROW_CHECKS:
        return [(rule.table, rule.column)]
    raise KeyError(rule.check)


def _common_type(tables: Tables, rule: Rule) -> str:
    column_dfs = (
        tables[name].selectExpr(f"{quoted(c)} AS value")
        for name, c in _referenced_columns(rule)
    )
    return union_all(column_dfs).dtypes[0][1]


def _check_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    violation_exprs = {
        rule: _ROW_CHECKS[rule.check](quoted(rule.column)) for rule in rules
    }
    return _aggregate_rule_counts(
        df, {rule: (f"count_if({violation_exprs[rule]})", "count(*)") for rule in rules}
    )


def _check_keys(tables: Tables, rules: Sequence[Rule], key_type: str) -> DataFrame:
    """Check uniqueness and referential integrity by counting each key's occurrences per column.

    No join is needed, so hot keys cannot cause skew.
    """
    columns = list(
        dict.fromkeys(column for rule in rules for column in _referenced_columns(rule))
    )
    keys_df = union_all(
        tables[table].selectExpr(
            f"try_cast({quoted(name)} AS {key_type}) AS key", f"{i} AS origin"
        )
        for i, (table, name) in enumerate(columns)
    )
    occurrence_exprs = (
        f"count_if(origin = {i}) AS rows_{i}" for i in range(len(columns))
    )

    def build_count_exprs(rule: Rule) -> tuple[str, str]:
        count_col, *ref_count_cols = (
            f"rows_{columns.index(column)}" for column in _referenced_columns(rule)
        )
        bad_rows_expr = (
            f"if(key IS NULL OR {ref_count_cols[0]} = 0, {count_col}, 0)"
            if ref_count_cols
            else f"greatest({count_col} - 1, 0)"
        )
        return f"zeroifnull(sum({bad_rows_expr}))", f"zeroifnull(sum({count_col}))"

    key_counts = keys_df.groupBy("key").agg(*to_columns(*occurrence_exprs))
    return _aggregate_rule_counts(
        key_counts, {rule: build_count_exprs(rule) for rule in rules}
    )


def _aggregate_rule_counts(
    df: DataFrame, count_exprs: Mapping[Rule, tuple[str, str]]
) -> DataFrame:
    """Evaluate the ``bad_rows`` and ``total_rows`` aggregates, returning one row per rule."""
    result_structs = ", ".join(
        f"struct({literal(rule.table)} AS table_name, {literal(rule.name)} AS rule_name,"
        f" {bad_rows_expr} AS bad_rows, {total_rows_expr} AS total_rows)"
        for rule, (bad_rows_expr, total_rows_expr) in count_exprs.items()
    )
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results)"
    )
