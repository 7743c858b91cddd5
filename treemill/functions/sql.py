"""Helpers for quoting identifiers and string literals in Spark SQL.

Expressions that grow with the layout are built as SQL strings and passed to Spark in one call.
With the ``Column`` API, each expression node costs several JVM round trips, which adds up to
seconds for a typical layout and minutes for a wide one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to columns for methods like ``agg`` that do not accept strings."""
    return [F.expr(expr) for expr in exprs]


def quoted(*names: str) -> str:
    """Return a backtick-quoted reference to a column or nested field."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def literal(text: str) -> str:
    """Return a SQL string literal, escaped to prevent Spark's ``${variable}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def matches(text: str, pattern: str) -> str:
    """Return a SQL predicate that searches the expression ``text`` for a regex match."""
    return f"rlike({text}, {literal(pattern)})"
