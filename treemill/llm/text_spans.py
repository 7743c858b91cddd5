"""Positions in texts, as built-in expressions: finding matches, and replacing spans.

Positions count code points from 0, and a span's end is exclusive. Nothing here takes time that
grows with the square of a text's length or of its number of spans.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def find_matches(text: Column, pattern: str) -> Column:
    """List the leftmost non-overlapping matches of a pattern that never matches an empty text.

    Each has ``start``, ``end``, ``value``, and the texts ``before`` and ``after`` it up to the
    neighbouring matches.
    """

    def locate(values: Column, gaps: Column) -> Column:
        steps = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(steps, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda known_gaps: locate(values, known_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace spans that are sorted by ``start``; overlapping ones give way to their first."""

    def rebuild(wide: Column, reaches: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            # The decoder drops a leading byte order mark, so it gets one that is not the text's.
            mark = F.lit(codecs.BOM_UTF32_BE)
            marked = F.concat(mark, wide.substr(start * 4 + 1, (end - start) * 4))
            return F.decode(marked, "UTF-32")

        def up_to(span: Column, i: Column) -> Column:
            reach = F.zeroifnull(F.get(reaches, i - 1))
            replaced = F.concat(piece(reach, span["start"]), replacement(span))
            return F.when(span["start"] >= reach, replaced)

        rest = piece(F.array_max(reaches), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    # With four bytes to every code point, a piece is found without reading what precedes it.
    reaches = prefix_scan(spans["end"], F.greatest)
    rebuilt = let(
        F.encode(text, "UTF-32"), lambda wide: let(reaches, lambda r: rebuild(wide, r))
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine each of a list's non-negative numbers with all before it, by doubling strides."""

    def widen(partial: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            partial,
            lambda own, i: combine(
                own, F.coalesce(F.get(partial, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        last_power = F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_power), values, widen)

    return let(numbers, scan)
