"""Check that files are well-formed without requiring one task to read an entire file.

Each span validates its own records and the markup between them. Tags it cannot validate locally,
those left open or opened in an earlier span, are summarized in a short *outline*. Window functions
over each file's outlines then match those tags.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame

from treemill.frames import Record, map_file_rows
from treemill.functions.convert import SPACE, WHITE_SPACE
from treemill.functions.sql import to_columns
from treemill.functions.tree import compact, find_parse_error
from treemill.sources.row_tags import find_records, find_tokens
from treemill.sources.spans import Spans, read_span, truncate_span_tail

HAZARDS = (
    "self_closed_records",
    "nested_row_tags",
    "hidden_row_tags",
    "spaced_end_tags",
)

_COUNT_COLUMNS = ("record_count", "corrupt_count", *HAZARDS)
_FINDINGS_SCHEMA = f"""source_file string, encoding_name string, decodable boolean,
    span_no bigint, first_corrupt_no bigint,
    {", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)},
    is_intact boolean, outline array<struct<step: int, name: string, start_tag: string>>"""

_EQUALS = rf"{SPACE}*={SPACE}*"
_FILE_START = re.compile(
    rf"""\N{{BYTE ORDER MARK}}?(?:<\?xml{SPACE}+version{_EQUALS}(["'])1\.[0-9]+\1"""
    rf"""(?:{SPACE}+encoding{_EQUALS}(["'])[A-Za-z][A-Za-z0-9._-]*\2)?"""
    rf"""(?:{SPACE}+standalone{_EQUALS}(["'])(?:yes|no)\3)?{SPACE}*\?>)?"""
)
MARKUP = re.compile(
    r"""(?sx) <!--.*?(?:-->|\Z) | <\?.*?(?:\?>|\Z) | (?P<text> <!\[CDATA\[.*?(?:]]>|\Z) | [^<]++ )
    | </(?P<closes> [^\s<>]++ ) \s*+ >
    | <(?P<opens> [^\s/<>]++ ) (?: [^<>"']++ | "[^"<]*+" | '[^'<]*+' )*+ >"""
)

# An outline entry's ``step`` is 1 for a start tag and -1 for an end tag. This entry represents text
# or a second consecutive element, both of which are valid only inside the root element.
_CONTENT_TOKEN = (0, None, None)


def lint_files(spans: Spans) -> DataFrame:
    """Lint the files and return one result row per file.

    The columns are ``source_file``; ``encoding_name`` and whether the file is ``decodable`` with it;
    whether it is also ``well_formed``; ``record_count``, ``corrupt_count`` and ``first_corrupt_no``;
    ``root_name`` and the compacted ``root_start_tag``; and the counts of :data:`HAZARDS`, constructs
    that would break a naive text split. Hazard counts are exact for well-formed files.
    """
    root_sql = "get(filter(outline, tag -> tag.step > 0), 0)"
    results_df = _lint_spans(spans.whole_files()).selectExpr(
        "source_file",
        "encoding_name",
        "decodable",
        "is_intact AND outline.step = array(1, -1) AS well_formed",
        *_COUNT_COLUMNS,
        "first_corrupt_no",
        f"{root_sql}.name AS root_name",
        f"{root_sql}.start_tag AS root_start_tag",
    )
    divided = spans.divided_files()
    return (
        results_df.unionByName(_aggregate_findings(_lint_spans(divided)))
        if divided
        else results_df
    )


def _lint_spans(spans: Spans) -> DataFrame:
    row_tag = spans.row_tag
    return map_file_rows(
        spans.dealt(),
        lambda rows: (_lint_span(span, row_tag) for span in rows),
        _FINDINGS_SCHEMA,
    )


def _aggregate_findings(findings_df: DataFrame) -> DataFrame:
    """Match each end tag to the previous tag at the same depth and aggregate the counts per file.

    The windows hold only a few small rows per span, regardless of the number of records.
    """
    order_by = "ORDER BY span_no, pos"
    level_sql = f"sum(step) OVER (PARTITION BY source_file {order_by}) + int(step < 0)"
    level_window = f"PARTITION BY source_file, level, step = 0 {order_by}"
    open_name_sql = f"lag(if(step > 0, name, NULL)) OVER ({level_window})"
    tags_df = (
        findings_df.selectExpr(
            "* EXCEPT (outline)", "posexplode_outer(outline) AS (pos, tag)"
        )
        .selectExpr("* EXCEPT (tag)", "tag.*")
        .selectExpr("*", f"{level_sql} AS level")
        .selectExpr(
            "*",
            "step > 0 AND level = 1 AS is_root",
            "step = 0 AND level < 1 AS is_outside",
            f"step < 0 AND NOT name <=> {open_name_sql} AS is_stray",
        )
    )
    aggregates = to_columns(
        "min(encoding_name) AS encoding_name",
        "bool_and(decodable) AS decodable",
        """bool_and(is_intact) AND sum(step) = 0 AND count_if(is_root) = 1
           AND count_if(is_outside OR is_stray) = 0 AS well_formed""",
        *(
            f"sum({name}) FILTER (WHERE zeroifnull(pos) = 0) AS {name}"
            for name in _COUNT_COLUMNS
        ),
        "min(first_corrupt_no) AS first_corrupt_no",
        "min_by(name, (span_no, pos)) FILTER (WHERE step > 0) AS root_name",
        "min_by(start_tag, (span_no, pos)) FILTER (WHERE step > 0) AS root_start_tag",
    )
    return tags_df.groupBy("source_file").agg(*aggregates)


def _lint_span(span: Record, row_tag: str) -> Record:
    # An unclosed record or section is corrupt regardless of content, and may be too large for a task.
    text, is_valid = read_span(truncate_span_tail(span, 0))
    decodable = is_valid and span["is_supported"]
    position = _FILE_START.match(text).end() if span["start"] == 0 else 0
    gaps, corrupt_numbers = [], []
    for record_no, (start, end) in enumerate(find_records(text, row_tag), 1):
        if find_parse_error(text[start:end], row_tag):
            corrupt_numbers.append(span["records_before"] + record_no)
        gaps.append(text[position:start])
        position = end
    outline = _summarize_markup(f"<{row_tag}/>".join([*gaps, text[position:]]))
    return {
        **span,
        **_count_hazards(text, row_tag),
        "record_count": len(gaps),
        "corrupt_count": len(corrupt_numbers),
        "first_corrupt_no": min(corrupt_numbers, default=None),
        "decodable": decodable,
        "is_intact": decodable and outline is not None and not corrupt_numbers,
        "outline": outline,
    }


def _summarize_markup(fragment: str) -> list[tuple] | None:
    """Return a fragment's outline for cross-span checks, or None if no context can make it valid."""
    outline: list[tuple] = []
    open_tags: list[re.Match] = []
    unmatched_end_tags: list[str] = []
    level_start = 0
    for token in MARKUP.finditer(fragment):
        matched_tag = None
        if token["opens"]:
            open_tags.append(token)
        if token["closes"] and not open_tags:
            unmatched_end_tags.append(token["closes"])
            outline.append((-1, token["closes"], None))
            level_start = len(outline)
        elif token["closes"] or token["opens"] and token[0].endswith("/>"):
            matched_tag = open_tags.pop()
        if open_tags or outline[-1:] == [_CONTENT_TOKEN]:
            continue
        if matched_tag and len(outline) == level_start:
            outline += [_parse_start_tag(matched_tag), (-1, matched_tag["opens"], None)]
        elif matched_tag or (token["text"] or "").strip(WHITE_SPACE):
            outline.append(_CONTENT_TOKEN)

    prefix = "".join(f"<{name}>" for name in reversed(unmatched_end_tags))
    suffix = "".join(f"</{token['opens']}>" for token in reversed(open_tags))
    if find_parse_error(f"<span>{prefix}{fragment}{suffix}</span>", "span"):
        return None
    return outline + [_parse_start_tag(token) for token in open_tags]


def _parse_start_tag(token: re.Match) -> tuple:
    name = token["opens"]
    empty_element = (
        compact(token[0].removesuffix(">").removesuffix("/") + "/>", name) or ""
    )
    return 1, name, empty_element.removesuffix(f"</{name}>")


def _count_hazards(text: str, row_tag: str) -> dict[str, int]:
    counts = Counter(dict.fromkeys(HAZARDS, 0))
    depth = 0
    for token in find_tokens(text, row_tag):
        kind = token.lastgroup
        if kind == "section":
            counts["hidden_row_tags"] += (
                f"<{row_tag}" in token[0] or f"</{row_tag}" in token[0]
            )
        elif kind == "end":
            counts["spaced_end_tags"] += token[0] != f"</{row_tag}>"
            depth = max(depth - 1, 0)
        elif kind != "unclosed":
            counts["nested_row_tags"] += depth > 0
            counts["self_closed_records"] += depth == 0 and kind == "self_closed"
            depth += kind == "start"
    return counts
