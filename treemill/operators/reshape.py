"""Rename and flatten the columns of nested DataFrames. Each operator is a single projection."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from treemill.functions.sql import quoted
from treemill.operators.parse import CORRUPT_RECORD
from treemill.plans.layout import ATTRIBUTE_PREFIX, VALUE_FIELD, Names
from treemill.plans.names import make_unique_names


def flatten_structs(nested_df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into columns named ``parent_child``, leaving arrays intact."""

    def iter_leaf_paths(schema: StructType, parent_path: Names = ()) -> Iterator[Names]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, (*parent_path, field.name))
            else:
                yield (*parent_path, field.name)

    paths = list(iter_leaf_paths(nested_df.schema))
    output_names = make_unique_names(map(separator.join, paths), exact=True)
    return nested_df.selectExpr(*(quoted(*path) for path in paths)).toDF(*output_names)


def strip_attribute_prefix(df: DataFrame, suffix: str = "_attr") -> DataFrame:
    """Strip the leading underscore from attribute columns and move them to the front.

    ``suffix`` is appended to any name that would collide, case-insensitively, with another column.
    """
    reserved = (VALUE_FIELD, CORRUPT_RECORD)
    attr_columns = [
        c for c in df.columns if c.startswith(ATTRIBUTE_PREFIX) and c not in reserved
    ]
    other_columns = [name for name in df.columns if name not in attr_columns]
    stripped_names = (name.removeprefix(ATTRIBUTE_PREFIX) for name in attr_columns)
    output_names = [
        *make_unique_names(stripped_names, other_columns, suffix),
        *other_columns,
    ]
    return df.selectExpr(*map(quoted, [*attr_columns, *other_columns])).toDF(
        *output_names
    )
