"""Traverse the markup outside the records of well-formed files, span by span.

Each span needs its ancestors: the elements that are open at its start. To compute them, each span of
a divided file first reports how many earlier elements it closes and which elements it leaves open.
Only those few tags per span are processed sequentially in file order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import functions as F

from treemill.frames import Record, map_file_rows
from treemill.sources.lint import MARKUP
from treemill.sources.row_tags import find_records
from treemill.sources.spans import Spans, read_span
from treemill.staging import checkpoint

# Sentinel row tag that matches no element, so the entire file is treated as outside records.
NO_ROW_TAG = "#none"

_ANCESTORS_TYPE = "array<struct<name: string, offset: bigint, start_tag: string>>"
_SPAN_KEY_SCHEMA = "source_file string, span_no bigint"


class Element(NamedTuple):
    """An XML element, uniquely identified within its file by the byte offset of its start tag."""

    name: str
    offset: int
    start_tag: str


class Event(NamedTuple):
    """A parse event and its byte range; a self-closing tag emits both ``open`` and ``close``."""

    kind: str
    """``open``, ``close``, ``text``, ``record``, or ``other`` for comments and processing instructions."""
    markup: str
    start: int
    end: int
    name: str = ""


def with_ancestors(spans: Spans) -> Spans:
    """Add the ``ancestors`` column required by :func:`walk`."""
    divided = spans.divided_files()
    row_tag = spans.row_tag
    if not divided:
        return replace(
            spans,
            rows=spans.rows.withColumn("ancestors", F.lit(None).cast(_ANCESTORS_TYPE)),
        )
    deltas_df = map_file_rows(
        divided.dealt(),
        lambda rows: (_compute_stack_delta(span, row_tag) for span in rows),
        f"{_SPAN_KEY_SCHEMA}, closed int, opened {_ANCESTORS_TYPE}",
    )
    sorted_df = deltas_df.repartition("source_file").sortWithinPartitions(
        "source_file", "span_no"
    )
    ancestors_df = checkpoint(
        map_file_rows(
            sorted_df,
            _resolve_ancestors,
            f"{_SPAN_KEY_SCHEMA}, ancestors {_ANCESTORS_TYPE}",
        )
    )
    return replace(
        spans, rows=spans.rows.join(ancestors_df, ["source_file", "span_no"], "left")
    )


def walk(span: Record, row_tag: str) -> Iterator[tuple[Event, list[Element]]]:
    """Yield each event with the stack of open elements, root first and including its own element.

    The same list is yielded every time and is mutated in place during traversal.
    """
    stack = [Element(**ancestor) for ancestor in span["ancestors"] or ()]
    for event in _iter_events(span, row_tag):
        if event.kind == "open":
            stack.append(Element(event.name, event.start, event.markup))
        yield event, stack
        if event.kind == "close":
            stack.pop()


def _iter_events(span: Record, row_tag: str) -> Iterator[Event]:
    (text, _), position, offset = read_span(span), 0, span["start"]
    for start, end in (*find_records(text, row_tag), (len(text), len(text))):
        for token in MARKUP.finditer(text, position, start):
            markup, start_tag_name = token[0], token["opens"]
            byte_range = offset, (offset := offset + len(markup.encode(span["codec"])))
            if start_tag_name:
                yield Event("open", markup, *byte_range, start_tag_name)
            if token["closes"] or start_tag_name and markup.endswith("/>"):
                yield Event("close", markup, *byte_range)
            elif not start_tag_name:
                yield Event("text" if token["text"] else "other", markup, *byte_range)
        if record := text[start:end]:
            byte_range = offset, (offset := offset + len(record.encode(span["codec"])))
            yield Event("record", record, *byte_range)
        position = end


def _compute_stack_delta(span: Record, row_tag: str) -> Record:
    closed_count, open_elements = 0, []
    for event in _iter_events(span, row_tag):
        if event.kind == "open":
            open_elements.append(Element(event.name, event.start, event.markup))
        elif event.kind == "close" and open_elements:
            open_elements.pop()
        elif event.kind == "close":
            closed_count += 1
    return {**span, "closed": closed_count, "opened": open_elements}


def _resolve_ancestors(changes: Iterator[Record]) -> Iterator[Record]:
    for _, file_changes in groupby(changes, itemgetter("source_file")):
        stack = []
        for change in file_changes:
            yield {**change, "ancestors": stack}
            stack = stack[: len(stack) - change["closed"]] + change["opened"]
