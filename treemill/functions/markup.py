"""Helpers for serializing columns to XML."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from treemill.functions.sql import literal, matches

DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# XML's five predefined entities. The ampersand must come first to avoid double escaping.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;"}

# Character references for whitespace that parsers normalize in element text and attributes.
_TEXT_REFERENCES = {"\r": "&#13;"}
_ATTRIBUTE_REFERENCES = {"\t": "&#9;", "\n": "&#10;", **_TEXT_REFERENCES}

# Regex character class for characters that are illegal in XML 1.0.
FORBIDDEN_CHARACTERS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"

# Matches an attribute value in a possibly malformed tag. An unescaped "<" is allowed except after
# a ">", where it more likely indicates a missing closing quote followed by the next tag.
QUOTED_VALUE = r""""[^">]*+[^"<]*+"|'[^'>]*+[^'<]*+'"""

_FORBIDDEN_OR_ALL_BLANK = rf"\A[\x00-\x20\ufffe\uffff]++\z|{FORBIDDEN_CHARACTERS}"
_SPECIAL_CHARACTERS = r"""[\x00-\x1f&<>"'\ufffe\uffff]"""


def escape(text: str) -> Column:
    """Escape ``& < > " '`` in a column for use as element text or an attribute value."""
    return F.expr(escape_sql(text))


def escape_string(text: str) -> str:
    """Escape a Python string using the same rules as :func:`escape`."""
    for character, entity in ENTITIES.items():
        text = text.replace(character, entity)
    return text


def start_tag(name: str, attributes: Mapping[str, str] | None = None) -> str:
    """Return a start tag with escaped, double-quoted attributes in the given order."""
    pairs = "".join(
        f' {key}="{escape_string(text)}"' for key, text in (attributes or {}).items()
    )
    return f"<{name}{pairs}>"


def escape_sql(text: str, entities: Mapping[str, str] = ENTITIES) -> str:
    """Return the SQL expression for :func:`escape`."""
    for character, entity in entities.items():
        text = f"replace({text}, {literal(character)}, {literal(entity)})"
    return text


def escape_content_sql(text: str, in_attribute: bool = False) -> str:
    """Return SQL that escapes text so it round-trips through an XML parser.

    Illegal characters are removed. The result is null if the remaining text is blank.
    """
    entities = ENTITIES | (_ATTRIBUTE_REFERENCES if in_attribute else _TEXT_REFERENCES)
    is_plain_text = f"{text} >= '!' AND NOT {matches(text, _SPECIAL_CHARACTERS)}"
    sanitized = (
        f"nullif(regexp_replace({text}, {literal(_FORBIDDEN_OR_ALL_BLANK)}, ''), '')"
    )
    return f"if({is_plain_text}, {text}, {escape_sql(sanitized, entities)})"


def element_sql(
    name: str, attributes: Mapping[str, str], children: Sequence[str]
) -> str:
    """Return SQL that builds an element from pre-escaped attributes and serialized children.

    Null inputs are skipped. The result is null if all inputs are null.
    """
    pairs = [
        f"""concat(' ', {literal(key)}, '="', {v}, '"')"""
        for key, v in attributes.items()
    ]
    concat_args = ", ".join([*pairs, "'>'", *children])
    opening = literal(f"<{name}")
    closing = literal(f"</{name}>")
    return f"concat({opening}, nullif(concat_ws('', {concat_args}), '>'), {closing})"
