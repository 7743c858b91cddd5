"""Parse raw XML records into nested, typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from treemill.functions.records import (
    convert_field_sql,
    has_conversion_error_sql,
    parse_well_formed_sql,
)
from treemill.functions.sql import quoted
from treemill.functions.tree import unmapped_values
from treemill.plans.layout import REST_FIELD, Layout

RECORD_XML = "record_xml"
CORRUPT_RECORD = "_corrupt_record"

_RAW = quoted("#raw")


def parse_records(
    records: DataFrame, layout: Layout, strict: bool = False
) -> DataFrame:
    """Replace ``record_xml`` with the layout's fields and ``_corrupt_record``, keeping every row.

    A corrupt record has nulls in all parsed fields and its raw XML in ``_corrupt_record``. A value
    that fails type conversion becomes null without affecting the rest of the record; with
    ``strict``, the whole record is treated as corrupt.
    """
    corrupt_record_expr = f"if({_RAW} IS NULL, {RECORD_XML}, NULL) AS {CORRUPT_RECORD}"
    parsed_df = _with_raw_struct(records, layout, "explode_outer", strict)
    return parsed_df.selectExpr(*_output_exprs(records, layout), corrupt_record_expr)


def parse_valid_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Replace ``record_xml`` with the layout's fields, dropping corrupt records."""
    return _with_raw_struct(records, layout, "explode").selectExpr(
        *_output_exprs(records, layout)
    )


def _with_raw_struct(
    records: DataFrame, layout: Layout, explode_fn: str, strict: bool = False
) -> DataFrame:
    """Add the parsed record as a ``#raw`` struct column.

    Exploding parses each record once; a plain column would be re-parsed by every downstream filter.
    """
    case_sensitive = (
        records.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    parse_expr = parse_well_formed_sql(RECORD_XML, layout, case_sensitive)
    if strict:
        parse_expr = f"filter({parse_expr}, record -> NOT {has_conversion_error_sql('record', layout.schema)})"
    if REST_FIELD in layout.schema.names:
        unmapped_expr = unmapped_values(RECORD_XML, layout.row_tag, layout.xpaths())
        records = records.withColumn(REST_FIELD, unmapped_expr)
    return records.selectExpr("*", f"{explode_fn}({parse_expr}) AS {_RAW}")


def _output_exprs(records: DataFrame, layout: Layout) -> list[str]:
    def build_field_expr(field: StructField) -> str:
        return (
            quoted(REST_FIELD)
            if field.name == REST_FIELD
            else convert_field_sql(_RAW, field)
        )

    return [
        *(quoted(name) for name in records.columns if name != RECORD_XML),
        *(
            f"{build_field_expr(field)} AS {quoted(field.name)}"
            for field in layout.schema
        ),
    ]
