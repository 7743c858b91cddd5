"""Strict conversion of strings to typed values.

Spark's casts accept many malformed values (``1d``, ``NaN``, ``2024``, ``2024-1-5 x``) and parse
timestamps in the session time zone. These functions require the trimmed string to match the
type's format and be within its range. Invalid input returns null instead of raising an error.

``text`` is always a column name or another SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

from treemill.functions.sql import literal, matches

WHITE_SPACE = " \t\r\n"
SPACE = r"[ \t\r\n]"

_BOOLEAN = r"(?i:true|false)"
_INTEGER = r"[+-]?[0-9]++"
_PLAIN_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = _PLAIN_NUMBER + r"(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME = _DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_UTC_TIME = _LOCAL_TIME + "Z?"
_OFFSET_TIME = _LOCAL_TIME + r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"


def convert(text: str, data_type: DataType) -> Column:
    """Convert a string to ``data_type``.

    Decimals are rounded half away from zero. Timestamps without a time zone are treated as UTC.
    """
    return F.expr(convert_sql(text, data_type))


def convert_or_default(text: str, data_type: DataType, default: object) -> Column:
    """Convert a string, falling back to ``default`` if it is null or invalid."""
    return F.coalesce(convert(text, data_type), F.lit(default).cast(data_type))


def convert_digits(text: str, data_type: DataType) -> Column:
    """Convert a string like ``$1,204.50``, keeping only digits and dots. Signs are dropped."""
    return convert(f"regexp_replace({text}, '[^0-9.]', '')", data_type)


def is_positive_number(text: str) -> Column:
    """Check whether a string is a number greater than zero. Never returns null."""
    return F.expr(is_positive_number_sql(text))


def is_true(text: str) -> Column:
    """Check whether a string is exactly ``true``. Never returns null."""
    return F.expr(text).eqNullSafe("true")


def convert_sql(text: str, data_type: DataType) -> str:
    """Return the SQL expression for :func:`convert`."""
    sql_type = (
        "timestamp_ltz"
        if isinstance(data_type, TimestampType)
        else data_type.simpleString()
    )
    if isinstance(data_type, StringType):
        return text
    branches = (
        f"WHEN {_matches_format(text, pattern)} THEN try_cast({cast_input} AS {sql_type})"
        for pattern, cast_input in _cast_inputs_by_format(text, data_type).items()
    )
    return f"CASE {' '.join(branches)} END"


def is_positive_number_sql(text: str) -> str:
    """Return the SQL expression for :func:`is_positive_number`."""
    return f"coalesce({convert_sql(text, DoubleType())} > 0, false)"


def fails_to_convert_sql(text: str, data_type: DataType) -> str:
    """Return a SQL predicate that is true if a non-null value would convert to null."""
    return f"({text} IS NOT NULL AND {convert_sql(text, data_type)} IS NULL)"


def blank_to_null_sql(text: str) -> str:
    """Return SQL that maps empty or whitespace-only strings to null and leaves others untrimmed."""
    # Whitespace sorts before "!", so the comparison short-circuits the regex for most values.
    return f"if({text} >= '!' OR {matches(text, f'[^{WHITE_SPACE}]')}, {text}, NULL)"


def _matches_format(text: str, pattern: str) -> str:
    return matches(text, rf"\A{SPACE}*+{pattern}{SPACE}*+\z")


def _cast_inputs_by_format(text: str, data_type: DataType) -> dict[str, str]:
    """Map each format regex accepted for ``data_type`` to the SQL expression to cast."""
    magnitude = f"abs(try_cast({text} AS double))"
    match data_type:
        case BooleanType():
            return {_BOOLEAN: text}
        case IntegralType():
            return {_INTEGER: text}
        case DoubleType():
            return {_NUMBER: f"if({magnitude} < double('infinity'), {text}, NULL)"}
        case DecimalType(scale=scale):
            # The cast rejects 0e99 and is very slow on 1e-999999999, so check the magnitude first.
            rounds_to_zero = f"{magnitude} < 1e-{scale + 1}"
            in_range = f"{magnitude} < 1e39"
            scientific = (
                f"CASE WHEN {rounds_to_zero} THEN '0' WHEN {in_range} THEN {text} END"
            )
            return {_PLAIN_NUMBER: text, _NUMBER: scientific}
        case DateType():
            return {_DATE: text}
        case TimestampType():
            # The cast rejects UTC offsets beyond 18 hours, so subtract the offset explicitly.
            trimmed = f"btrim({text}, {literal(WHITE_SPACE + 'Z')})"
            local = f"try_cast(concat(left({trimmed}, length({trimmed}) - 6), 'Z') AS timestamp_ltz)"
            offset = f"try_cast(right({trimmed}, 6) AS INTERVAL HOUR TO MINUTE)"
            return {
                _UTC_TIME: f"concat({trimmed}, 'Z')",
                _OFFSET_TIME: f"{local} - {offset}",
            }
    raise TypeError(f"text cannot be converted to {data_type.simpleString()}")
