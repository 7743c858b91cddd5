"""Repair corrupt XML records so they can be loaded."""

from __future__ import annotations

import html.entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column

from treemill.functions.convert import WHITE_SPACE
from treemill.functions.markup import (
    FORBIDDEN_CHARACTERS,
    QUOTED_VALUE,
    escape_string,
    start_tag,
)
from treemill.functions.tree import find_parse_error, make_record_udf
from treemill.plans.layout import Layout

Nesting = frozenset[tuple[str, str]]
Content = list[tuple[str | None, str]]

_REPAIRED_SCHEMA = "array<struct<record_xml: string, is_repaired: boolean>>"

_NAME = r"(?:[^\W\d]|:)[\w.:-]*+"
_TOKEN = re.compile(
    rf"""(?sx) <!--.*?(?:-->|\Z) | <\?.*?(?:\?>|\Z) | <!\[CDATA\[ (?P<cdata> .*? ) (?:]]>|\Z)
    | </ (?P<closes> {_NAME} ) \s*+ >
    | < (?P<opens> {_NAME} ) (?P<rest> (?: \s (?: {QUOTED_VALUE} | [^<>] )*+ | / )? ) >
    | (?: </? (?: {_NAME} (?: \s [^<]*+ | / )? )? | <![^<>]*+ ) \Z
    | (?P<text> <?[^<]*+ )"""
)
_ATTRIBUTE = re.compile(rf"""({_NAME})\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*))""")
_LAST_LINE_BREAK = re.compile(r"\r?\n[ \t]*\Z")
_ENTITY = re.compile(r"&(?:#([0-9]{1,7})|#x([0-9A-Fa-f]{1,6})|(\w+));")


@dataclass
class _OpenElement:
    name: str
    start_tag: str
    content: Content = field(default_factory=list)
    """``(name, markup)`` for each closed child, each preceded by a ``(None, text)`` entry."""

    def end_early(self, parent_name: str, nesting: Nesting) -> Content:
        """Infer the position of a missing end tag, then remove and return the content after it.

        The element ends before the first child that the layout does not nest under it and that
        either follows its text or belongs to its parent. The preceding line break is dropped.
        """
        end, has_value = len(self.content), False
        for i, (name, markup) in enumerate(self.content):
            if name is None:
                has_value |= bool(markup)
            elif (self.name, name) not in nesting and (
                has_value or (parent_name, name) in nesting
            ):
                end = i
                break
        (last_name, last_markup), siblings = self.content[end - 1], self.content[end:]
        self.content[end - 1 :] = [(last_name, _LAST_LINE_BREAK.sub("", last_markup))]
        return siblings

    def finished(self) -> tuple[str, str]:
        inner_xml = "".join(markup for _, markup in self.content)
        return self.name, f"{self.start_tag}{inner_xml}</{self.name}>"


def repair_record(
    xml: Column | str, row_tag: str, layout: Layout | None = None
) -> Column:
    """Return the well-formed records in a framed XML string, each with an ``is_repaired`` flag.

    Well-formed records are returned unchanged. For corrupt records, this escapes bare ``&`` and
    ``<``, decodes HTML entities, drops illegal characters and duplicate attributes, quotes
    attribute values and balances tags. An optional ``layout`` helps locate missing tags. Values
    truncated by the end of the input are dropped rather than guessed. The input for an unclosed
    record also contains the records that follow it, which are split out and returned as well.
    """
    nesting = layout.nesting() if layout else frozenset()
    return make_record_udf(
        lambda text: repair_string(text, row_tag, nesting), _REPAIRED_SCHEMA
    )(xml)


def repair_string(
    xml: str, row_tag: str, nesting: Nesting = frozenset()
) -> list[tuple[str, bool]]:
    """Repair a Python string using the same rules as :func:`repair_record`."""
    if not find_parse_error(xml, row_tag):
        return [(xml, False)]
    candidates = [
        (
            (_rebuild(record, nesting), True)
            if find_parse_error(record, row_tag)
            else (record, False)
        )
        for record in split_unclosed_records(xml, row_tag)
    ]
    return [
        (text, is_repaired)
        for text, is_repaired in candidates
        if not find_parse_error(text, row_tag)
    ]


def split_unclosed_records(xml: str, row_tag: str) -> list[str]:
    """Split XML into records, ending each unclosed record where the next one starts."""
    open_offsets: list[int] = []
    closed_spans: list[tuple[int, int]] = []
    for token in _TOKEN.finditer(xml):
        is_row_start = token["opens"] == row_tag
        if is_row_start:
            open_offsets.append(token.start())
        if open_offsets and (
            token["closes"] == row_tag or is_row_start and token[0].endswith("/>")
        ):
            start = open_offsets.pop()
            while closed_spans and closed_spans[-1][0] > start:
                closed_spans.pop()
            closed_spans.append((start, token.end()))
    ends = dict(closed_spans)
    starts = sorted([*ends, *open_offsets])
    return [
        xml[start : ends.get(start, end)]
        for start, end in zip(starts, [*starts[1:], None])
    ]


def _rebuild(xml: str, nesting: Nesting) -> str:
    stack = [_OpenElement("", "")]

    def close_element(end_tag_missing: bool = False) -> None:
        element, parent = stack.pop(), stack[-1]
        siblings = element.end_early(parent.name, nesting) if end_tag_missing else []
        parent.content += [element.finished(), *siblings]

    for text, token in _iter_tags(xml):
        start_name, end_name = token["opens"], token["closes"]
        if end_name and text and all(element.name != end_name for element in stack):
            # An unmatched end tag after text is either missing its start tag or misspelled.
            if (stack[-1].name, end_name) in nesting:
                stack.append(_OpenElement(end_name, start_tag(end_name)))
            elif len(stack) > 2:
                end_name = stack[-1].name
        stack[-1].content.append((None, escape_string(text)))
        if start_name:
            stack.append(
                _OpenElement(
                    start_name, start_tag(start_name, _parse_attributes(token["rest"]))
                )
            )
            end_name = start_name if token[0].endswith("/>") else None
        if any(element.name == end_name for element in stack):
            while stack[-1].name != end_name:
                close_element(end_tag_missing=True)
            close_element()
    while len(stack) > 1:
        close_element()
    return re.sub(
        FORBIDDEN_CHARACTERS, "", "".join(markup for _, markup in stack[0].content)
    )


def _iter_tags(xml: str) -> Iterator[tuple[str, re.Match]]:
    """Yield ``(preceding text, tag)`` pairs, skipping whitespace-only text nodes."""
    text_nodes = [""]
    for token in _TOKEN.finditer(xml):
        if token["opens"] or token["closes"]:
            yield "".join(text for text in text_nodes if text.strip(WHITE_SPACE)), token
            text_nodes = [""]
        elif token["text"] or token["cdata"] is not None:
            text_nodes[-1] += (
                _decode_entities(token["text"]) if token["text"] else token["cdata"]
            )
        else:
            text_nodes.append("")


def _parse_attributes(text: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for key, *values in _ATTRIBUTE.findall(text.removesuffix("/")):
        attributes.setdefault(key, _decode_entities("".join(values)))
    return attributes


def _decode_entities(text: str) -> str:
    def decode_entity(entity: re.Match) -> str:
        decimal, hexadecimal, name = entity.groups()
        if name:
            return html.entities.html5.get(f"{name};", entity[0])
        codepoint = int(decimal) if decimal else int(hexadecimal, 16)
        return (
            chr(codepoint)
            if codepoint <= 0x10FFFF and not 0xD800 <= codepoint <= 0xDFFF
            else ""
        )

    return _ENTITY.sub(decode_entity, text)
