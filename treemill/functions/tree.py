"""Reading records that have no layout.

``from_xml`` needs a schema and forgets document order, so these functions give each record to the
standard library's XML parser, in Arrow batches. All of them treat corrupt records as null.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from itertools import count
from typing import Any
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from treemill.functions.convert import WHITE_SPACE
from treemill.functions.markup import escape_string

_NODES_SCHEMA = """array<struct<
    xpath: string, element_no: int, path_no: int, lineage: string,
    is_repeat: boolean, is_nested: boolean, value: string, is_first: boolean>>"""
_XPATH = 0
_PATH_NO = 2
_LINEAGE = 3
_IS_NESTED = 5
_VALUE = 6

_PATHS_SCHEMA = "array<struct<field_path: string, is_list: boolean>>"

# As Python objects, results take many times their text's memory, so they move to Arrow this often.
_TEXT_PER_PART = 256 * 1024

_FIRST_NAME = re.compile(r"<([^\s/>]*)")


def record_nodes(xml: Column | str, row_tag: str) -> Column:
    """List a record's elements and attributes in document order, its own element first.

    Each has its ``xpath`` (empty, ``/Price`` or ``/Price/@Currency``); the ``element_no`` of its
    element; its ``path_no`` among the record's nodes with that path; its element's ``lineage``,
    the path numbers from the top down (``/1/3``); whether an earlier sibling has its name
    (``is_repeat``); whether it has attributes or children (``is_nested``); its ``value``; and
    whether it ``is_first`` with its dotted path, which ``/A.B`` and ``/A/B`` have in common.
    """
    return make_record_udf(lambda text: _parse_nodes(text, row_tag), _NODES_SCHEMA)(xml)


def record_paths(xml: Column | str, row_tag: str) -> Column:
    """List a record's distinct paths, each with whether it repeats under one parent."""
    return make_record_udf(lambda text: _parse_paths(text, row_tag), _PATHS_SCHEMA)(xml)


def unmapped_values(xml: Column | str, row_tag: str, known: frozenset[str]) -> Column:
    """Return a JSON object from each xpath that is not ``known`` to its values; null if empty."""

    def gather(text: str) -> str | None:
        values: dict[str, list[str]] = {}
        for node in _parse_nodes(text, row_tag) or ():
            if node[_VALUE] is not None and node[_XPATH] not in known:
                values.setdefault(node[_XPATH], []).append(node[_VALUE])
        return json.dumps(values, ensure_ascii=False) if values else None

    return make_record_udf(gather, "string")(xml)


def canonicalize_record(xml: Column | str, row_tag: str) -> Column:
    """Rewrite a record as its tags and text only, so that formatting no longer tells two apart.

    Comments, processing instructions and indentation go, CDATA becomes escaped text, attributes
    get double quotes and ``<a/>`` becomes ``<a></a>``.
    """
    return make_record_udf(lambda text: compact(text, row_tag), "string")(xml)


def record_parse_error(xml: Column | str, row_tag: str) -> Column:
    """Say what is wrong with a corrupt record and where; null for a sound one."""
    return make_record_udf(lambda text: find_parse_error(text, row_tag), "string")(xml)


def make_record_udf(
    function: Callable[[str], Any], result_ddl: str
) -> Callable[..., Column]:
    """Make an Arrow UDF from a function of one record's text.

    It is marked as nondeterministic only so that a filter on its result doesn't parse again.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def read_records(texts: pa.Array) -> pa.Array:
        parts, results, size = [], [], 0
        for text in texts.fill_null("").to_pylist():
            results.append(function(text))
            size += len(text)
            if size >= _TEXT_PER_PART:
                parts.append(pa.array(results, arrow_type))
                results, size = [], 0
        return pa.concat_arrays([*parts, pa.array(results, arrow_type)])

    return F.arrow_udf(read_records, result_type).asNondeterministic()


def find_parse_error(
    xml: str,
    row_tag: str,
    on_start: Callable | None = None,
    on_end: Callable | None = None,
    on_run: Callable | None = None,
) -> str | None:
    """Parse a record, reporting its tags and runs of text; return the fault, if it has one."""
    text = xml.strip(WHITE_SPACE)
    first = _FIRST_NAME.match(text)
    if not first or first[1] != row_tag:
        return f"does not begin with the element {row_tag}"
    data = text.encode()
    parser = expat.ParserCreate("UTF-8")
    parser.StartElementHandler, parser.EndElementHandler = on_start, on_end
    if on_run:
        # The buffer joins text, entities and CDATA until any other handler is called.
        parser.buffer_size, parser.buffer_text = len(data), True
        parser.CharacterDataHandler = on_run
        parser.CommentHandler = parser.ProcessingInstructionHandler = lambda *_: None
    try:
        parser.Parse(data, True)
    except expat.ExpatError as error:
        return str(error)
    return "markup follows the record" if text.endswith(("-->", "?>")) else None


def compact(xml: str, row_tag: str) -> str | None:
    """Do what :func:`compact_record` does to a Python string."""
    # Control characters, which no sound record holds, stand for < > " until the text is escaped.
    parts: list[str] = []

    def on_start(name: str, attributes: dict[str, str]) -> None:
        for key, text in attributes.items():
            name = f"{name} {key}=\3{text}\3"
        parts.append(f"\1{name}\2")

    def on_run(text: str) -> None:
        if text.strip(WHITE_SPACE):
            parts.append(text)

    if find_parse_error(
        xml, row_tag, on_start, lambda name: parts.append(f"\1/{name}\2"), on_run
    ):
        return None
    return (
        escape_string("".join(parts))
        .replace("\1", "<")
        .replace("\2", ">")
        .replace("\3", '"')
    )


def parse_attributes(start_tag: str) -> dict[str, str]:
    """Return the values of a start tag's attributes, without the blank ones."""
    found: dict[str, str] = {}
    element = start_tag.removesuffix(">").removesuffix("/") + "/>"
    find_parse_error(
        element, _FIRST_NAME.match(element)[1], lambda _, values: found.update(values)
    )
    return {name: text for name, text in found.items() if text.strip(WHITE_SPACE)}


def _parse_nodes(xml: str, row_tag: str) -> list[tuple] | None:
    nodes: list[list] = []
    open_elements: list[list] = []
    path_counts: dict[str, int] = {}
    last_parents: dict[str, list] = {}
    element_numbers = count(1)

    def on_start(name: str, attributes: dict[str, str]) -> None:
        element_no = next(element_numbers)
        xpath = ""
        lineage = ""
        path_no = 1
        is_repeat = False
        if open_elements:
            parent = open_elements[-1]
            parent[_IS_NESTED] = True
            xpath = f"{parent[_XPATH]}/{name}"
            path_no = path_counts[xpath] = path_counts.get(xpath, 0) + 1
            lineage = f"{parent[_LINEAGE]}/{path_no}"
            is_repeat, last_parents[xpath] = last_parents.get(xpath) is parent, parent
        node = [xpath, element_no, path_no, lineage, is_repeat, bool(attributes), None]
        nodes.append(node)
        open_elements.append(node)
        for key, text in attributes.items():
            below = f"{xpath}/@{key}"
            path_no = path_counts[below] = path_counts.get(below, 0) + 1
            value = text if text.strip(WHITE_SPACE) else None
            nodes.append([below, element_no, path_no, lineage, False, False, value])

    def on_run(text: str) -> None:
        if text.strip(WHITE_SPACE):
            open_elements[-1][_VALUE] = (open_elements[-1][_VALUE] or "") + text

    if find_parse_error(xml, row_tag, on_start, lambda _: open_elements.pop(), on_run):
        return None
    firsts: dict[str, int] = {}
    for place, node in enumerate(nodes):
        is_first = node[_PATH_NO] == 1
        if is_first:
            dotted = node[_XPATH].replace("/", ".").replace("@", "_")
            is_first = firsts.setdefault(dotted, place) == place
        node.append(is_first)
    return list(map(tuple, nodes))


def _parse_paths(xml: str, row_tag: str) -> list[tuple[str, bool]] | None:
    is_list: dict[str, bool] = {}
    open_elements: list[tuple[str, set[str]]] = []

    def on_start(name: str, attributes: dict[str, str]) -> None:
        prefix = ""
        if open_elements:
            above, siblings = open_elements[-1]
            path = above + name
            is_list[path] = name in siblings or is_list.get(path, False)
            siblings.add(name)
            prefix = path + "."
        open_elements.append((prefix, set()))
        for key in attributes:
            is_list.setdefault(f"{prefix}_{key}", False)

    if find_parse_error(xml, row_tag, on_start, lambda _: open_elements.pop()):
        return None
    return list(is_list.items())
