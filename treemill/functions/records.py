"""Parse XML records against a layout using Spark's built-in ``from_xml``.

A record is *well-formed* if it is a single well-formed element matching the row tag, optionally
surrounded by whitespace. A *value* is the untrimmed text of an attribute or the direct text of an
element, and is null if missing or blank. Enforcing this requires four ``from_xml`` workarounds:

* It stops after the first element. Wrapping the record in an envelope forces a full parse.
* It returns an element's inner markup as text. Selecting ``_VALUE`` returns only the text.
* It matches names case-insensitively. In the rare records where this could cause a collision,
  all names that are not in the layout are renamed first.
* It rejects very wide or deeply nested records. Large records are rewritten and retried.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from treemill.functions.convert import (
    SPACE,
    blank_to_null_sql,
    convert_sql,
    fails_to_convert_sql,
)
from treemill.functions.parser_limits import MIN_REFUSED_BYTES, fit_to_parser_limits_sql
from treemill.functions.sql import literal, matches, quoted
from treemill.plans.layout import OWN_TEXT, Layout, LayoutError, get_xpath_step

# Envelope element name and attribute field prefix. Records containing it also trigger renaming.
_RESERVED_PREFIX = "_.-"
_CORRUPT_RECORD_COLUMN = "#fault"
_PARSER_OPTIONS = f"""map('ignoreSurroundingSpaces', 'false', 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}',
    'wildcardColName', '#none', 'attributePrefix', '{_RESERVED_PREFIX}', 'valueTag', '{OWN_TEXT}')"""

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_UP_TO_NEXT_TAG = r">(?:[^<]++|<!\[CDATA\[.*?]]>|<!--.*?-->|<\?.*?\?>)*+"
_NAME_END = r"[ \t\r\n/>=]"

# Characters that are illegal in XML but accepted by the parser.
_NON_CHARACTERS = "\ufffe\uffff"


def is_sound(xml: str, row_tag: str) -> Column:
    """Check whether the ``xml`` column contains a well-formed record. Never returns null."""
    return F.expr(f"size({parse_well_formed_sql(xml, Layout.of(row_tag, {}))}) = 1")


def parse_well_formed_sql(
    xml: str, layout: Layout, case_sensitive: bool = False
) -> str:
    """Return SQL that parses a record into an array of one raw struct, or empty if corrupt.

    ``case_sensitive`` must match the session's ``spark.sql.caseSensitive``. Pass the array
    element to :func:`convert_field_sql` for type conversion.
    """
    tag = layout.row_tag
    records_type = f"array<{_raw_type(layout.schema)}>"
    attempt_xml = (
        f"if(attempt = 1, body, {fit_to_parser_limits_sql('body', _RESERVED_PREFIX)})"
    )
    wrapped_xml = (
        f"concat('<{_RESERVED_PREFIX}>', {attempt_xml}, '</{_RESERVED_PREFIX}>')"
    )
    schema = f"{quoted(tag)} {records_type}, {quoted(_CORRUPT_RECORD_COLUMN)} string"
    parsed = f"from_xml({wrapped_xml}, {literal(schema)}, {_PARSER_OPTIONS})"
    has_one_valid_record = f"envelope.{quoted(_CORRUPT_RECORD_COLUMN)} IS NULL AND size(envelope.{quoted(tag)}) = 1"
    records = f"flatten(filter(array({parsed}), envelope -> {has_one_valid_record}).{quoted(tag)})"
    attempts = f"if(octet_length(body) < {MIN_REFUSED_BYTES}, array(1), array(1, 2))"
    parse_with_retry = f"""aggregate({attempts}, cast(array() AS {records_type}),
        (found, attempt) -> if(size(found) = 0, {records}, found))"""
    body = _rename_conflicting_names(xml, layout, case_sensitive)
    candidates = f"if({_passes_prechecks(xml, tag)}, array({body}), array())"
    return f"flatten(transform({candidates}, body -> {parse_with_retry}))"


def convert_field_sql(parent: str, field: StructField) -> str:
    """Return SQL that recursively converts a field of a raw struct to its declared type."""
    return _value_sql(
        f"{parent}.{_raw_name(field)}", get_xpath_step(field), field.dataType
    )


def has_conversion_error_sql(
    raw: str, data_type: DataType, xpath_step: str = ""
) -> str:
    """Return a SQL predicate that is true if any value in a raw record fails type conversion."""
    if isinstance(data_type, ArrayType):
        element_has_error = has_conversion_error_sql(
            "element", data_type.elementType, xpath_step
        )
        return f"coalesce(exists({raw}, element -> {element_has_error}), false)"
    if isinstance(data_type, StructType):
        non_string_fields = [
            field for field in data_type if field.dataType != StringType()
        ]
        checks = (
            has_conversion_error_sql(
                f"{raw}.{_raw_name(f)}", f.dataType, get_xpath_step(f)
            )
            for f in non_string_fields
        )
        return f"({' OR '.join(checks) or 'false'})"
    return fails_to_convert_sql(_value_sql(raw, xpath_step, StringType()), data_type)


def _value_sql(raw: str, xpath_step: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        return f"transform({raw}, element -> {_value_sql('element', xpath_step, data_type.elementType)})"
    if isinstance(data_type, StructType):
        struct_args = ", ".join(
            f"{literal(field.name)}, {convert_field_sql(raw, field)}"
            for field in data_type
        )
        return f"if({raw} IS NULL, NULL, named_struct({struct_args}))"
    if xpath_step == OWN_TEXT:
        return convert_sql(f"array_join({raw}, '')", data_type)
    if xpath_step.startswith("@"):
        return convert_sql(
            blank_to_null_sql(raw) if data_type == StringType() else raw, data_type
        )
    return _value_sql(f"{raw}.{quoted(OWN_TEXT)}", OWN_TEXT, data_type)


def _raw_name(field: StructField) -> str:
    return quoted(get_xpath_step(field).replace("@", _RESERVED_PREFIX))


def _raw_type(data_type: DataType, xpath_step: str = "") -> str:
    """Return DDL that reads attributes as strings and element text as arrays of non-blank nodes."""
    if isinstance(data_type, ArrayType):
        return f"array<{_raw_type(data_type.elementType, xpath_step)}>"
    if isinstance(data_type, StructType):
        fields = (
            f"{_raw_name(f)}: {_raw_type(f.dataType, get_xpath_step(f))}"
            for f in data_type
        )
        return f"struct<{', '.join(fields)}>"
    if xpath_step == OWN_TEXT:
        return "array<string>"
    return (
        "string"
        if xpath_step.startswith("@")
        else f"struct<{quoted(OWN_TEXT)}: array<string>>"
    )


def _passes_prechecks(xml: str, row_tag: str) -> str:
    """Return SQL for checks the parser skips: an enclosing row tag and no illegal characters."""
    tag = re.escape(row_tag)
    self_closing = rf"(?:{SPACE}(?:[^>\"'/]++|{_QUOTED})*+)?/>"
    with_end_tag = rf"(?:{SPACE}|>)(?s:.*)</{tag}{SPACE}*+>"
    prefix = literal(f"<{row_tag} ")
    suffix = literal(f"</{row_tag}>")
    fast_check = f"startswith({xml}, {prefix}) AND endswith({xml}, {suffix})"
    regex_check = matches(
        xml, rf"\A{SPACE}*+<{tag}(?:{self_closing}|{with_end_tag}){SPACE}*+\z"
    )
    return f"({fast_check} OR {regex_check}) AND NOT ({_contains_any(xml, *_NON_CHARACTERS)})"


def _rename_conflicting_names(xml: str, layout: Layout, case_sensitive: bool) -> str:
    """Return SQL that appends a dot to all unknown names if any could collide with a layout field.

    Collisions come from case differences (``<notes>`` vs. ``Notes``) or the reserved prefix.
    Renaming does not affect well-formedness.
    """
    names = sorted(
        {xpath.rpartition("/")[2].removeprefix("@") for xpath in layout.xpaths()}
    )
    names_pattern = "|".join(map(re.escape, [layout.row_tag, *names]))
    may_conflict = _contains_any(xml, _RESERVED_PREFIX)
    if names and not case_sensitive:
        if len({name.lower() for name in names}) < len(names):
            raise LayoutError(
                "names that differ only in case need spark.sql.caseSensitive"
            )
        # Prefilter on the first letter so most words are not compared against every name.
        initials = re.escape("".join(sorted({name[0] for name in names})))
        word_start = rf"[< \t\r\n](?=[{initials}{initials.swapcase()}])"
        case_mismatch = (
            rf"(?!(?:{names_pattern}){_NAME_END})(?iu:{names_pattern}){_NAME_END}"
        )
        may_conflict += f" OR {matches(xml, word_start + case_mismatch)}"
    # Each match skips punctuation, quoted values, content and known names, and ends with a name.
    known_name = rf"(?:{names_pattern})(?={_NAME_END})"
    next_unknown = (
        rf"(?s)\G(?:[\s</=]++|{_QUOTED}|{_UP_TO_NEXT_TAG}|{known_name})*+[^\s</>=\"']++"
    )
    return f"if({may_conflict}, regexp_replace({xml}, {literal(next_unknown)}, '$0.'), {xml})"


def _contains_any(xml: str, *parts: str) -> str:
    return " OR ".join(f"contains({xml}, {literal(part)})" for part in parts)
