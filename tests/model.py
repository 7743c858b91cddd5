"""A slow, single-threaded reference implementation of the XML rules, used to verify the Spark jobs.

It shares no code with the library and uses no XML parser.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

SPACE = " \t\r\n"
S = f"[{SPACE}]"
NAME = r"(?:[^\W\d]|:)[\w.:-]*"
ATTRIBUTE = rf"""{S}+({NAME}){S}*={S}*("[^"<]*"|'[^'<]*')"""
START_TAG = re.compile(rf"<({NAME})((?:{ATTRIBUTE})*){S}*(?P<empty>/?)>")
END_TAG = re.compile(rf"</({NAME}){S}*>")
IGNORED = rf"<!--(?:[^-]|-[^-])*-->|<\?(?![xX][mM][lL](?:{S}|\?))(?:{NAME})(?:{S}(?:(?!\?>)[\s\S])*)?\?>"
DECLARATION = re.compile(
    rf"""<\?xml{S}+version{S}*={S}*(["'])1\.\d+\1({S}+encoding{S}*={S}*(["'])[A-Za-z][\w.-]*\3)?"""
    rf"""({S}+standalone{S}*={S}*(["'])(yes|no)\5)?{S}*\?>"""
)
BOM = "\N{BYTE ORDER MARK}"
NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}


class MalformedXmlError(Exception):
    pass


@dataclass(eq=False)
class Element:
    name: str = ""
    attributes: dict[str, str] = field(default_factory=dict)
    content: list = field(default_factory=list)

    def __bool__(self) -> bool:
        """Return False for an unnamed element, which represents a missing element."""
        return bool(self.name)

    def children(self, name: str | None = None) -> list[Element]:
        return [
            c for c in self.content if isinstance(c, Element) and name in (None, c.name)
        ]

    def all(self, path: str) -> list[Element]:
        parent_path, _, name = path.rpartition(".")
        return self.last(parent_path).children(name)

    def last(self, path: str) -> Element:
        return (self.all(path) or [Element()])[-1] if path else self

    def value(self, path: str = "_VALUE", kind: str = "string"):
        parent_path, _, name = path.rpartition(".")
        if name == "_VALUE":
            text = "".join(
                node for node in self.last(parent_path).content if isinstance(node, str)
            )
        elif name.startswith("_"):
            text = self.last(parent_path).attributes.get(name[1:], "")
        else:
            return self.last(path).value(kind=kind)
        return convert(text if text.strip(SPACE) else None, kind)

    def walk(self, ancestors: tuple = ()) -> Iterator[tuple[str, Element, tuple]]:
        """Yield (path, element, ancestors) for each descendant; ancestors start at this element."""
        for child in self.children():
            yield ".".join(e.name for e in (*ancestors, self, child)[1:]), child, (
                *ancestors,
                self,
            )
            yield from child.walk((*ancestors, self))

    def start_tag(self) -> str:
        attributes_xml = "".join(
            f' {key}="{escape(text)}"' for key, text in self.attributes.items()
        )
        return f"<{self.name}{attributes_xml}>"

    def compact(self) -> str:
        inner_xml = (
            escape(c) if isinstance(c, str) else c.compact() for c in self.content
        )
        return f"{self.start_tag()}{''.join(inner_xml)}</{self.name}>"


def escape(text: str) -> str:
    return text.translate(
        {ord(character): f"&{name};" for name, character in NAMED_ENTITIES.items()}
    )


def is_valid_xml_char(codepoint: int) -> bool:
    return (
        codepoint in (9, 10, 13)
        or 32 <= codepoint < 0xD800
        or 0xE000 <= codepoint < 0xFFFE
        or 0xFFFF < codepoint < 0x110000
    )


def _decode_entities(text: str) -> str:
    decoded, *parts = text.split("&")
    for part in parts:
        entity = re.match(
            r"(?:#([0-9]+)|#x([0-9a-fA-F]+)|(amp|lt|gt|quot|apos));", part
        )
        if not entity:
            raise MalformedXmlError
        codepoint = (
            int(entity[1])
            if entity[1]
            else int(entity[2], 16) if entity[2] else ord(NAMED_ENTITIES[entity[3]])
        )
        if not is_valid_xml_char(codepoint):
            raise MalformedXmlError
        decoded += chr(codepoint) + part[entity.end() :]
    return decoded


def _parse_element(text: str, pos: int) -> tuple[Element, int]:
    start_tag = START_TAG.match(text, pos)
    if not start_tag:
        raise MalformedXmlError
    attribute_pairs = re.findall(ATTRIBUTE, start_tag[2])
    element = Element(
        start_tag[1],
        {k: _decode_entities(re.sub(S, " ", v[1:-1])) for k, v in attribute_pairs},
    )
    if len(element.attributes) < len(attribute_pairs):
        raise MalformedXmlError
    pos, text_buffer = start_tag.end(), ""
    while not start_tag["empty"]:
        if char_data := re.compile(r"[^<]+").match(text, pos):
            if "]]>" in char_data[0]:
                raise MalformedXmlError
            text_buffer = text_buffer + _decode_entities(char_data[0])
            pos = char_data.end()
            continue
        if cdata := re.compile(r"(?s)<!\[CDATA\[(.*?)]]>").match(text, pos):
            text_buffer = text_buffer + cdata[1]
            pos = cdata.end()
            continue
        if text_buffer.strip(SPACE):
            element.content.append(text_buffer)
        text_buffer = ""
        if ignored := re.compile(IGNORED).match(text, pos):
            pos = ignored.end()
        elif end_tag := END_TAG.match(text, pos):
            if end_tag[1] != element.name:
                raise MalformedXmlError
            return element, end_tag.end()
        else:
            child, pos = _parse_element(text, pos)
            element.content.append(child)
    return element, pos


def _parse_single_element(text: str, padding_pattern: str) -> Element:
    if not all(is_valid_xml_char(ord(character)) for character in set(text)):
        return Element()
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    try:
        element, end = _parse_element(text, re.match(padding_pattern, text).end())
    except MalformedXmlError:
        return Element()
    return element if re.fullmatch(padding_pattern, text[end:]) else Element()


def parse_record(text: str, row_tag: str) -> Element:
    element = _parse_single_element(text, f"{S}*")
    return element if element.name == row_tag else Element()


def parse_file(text: str) -> Element:
    text = text.removeprefix(BOM)
    declaration = DECLARATION.match(text)
    return _parse_single_element(
        text[declaration.end() if declaration else 0 :], f"(?:{S}|{IGNORED})*"
    )


def markup(text: str, row_tag: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each row tag, comment, CDATA section and processing instruction."""
    tag_pattern = re.compile(
        rf"""</{row_tag}{S}*>|<{row_tag}(/|{S}([^<>"']|"[^">]*[^"<]*"|'[^'>]*[^'<]*')*+)?>"""
    )
    pos = 0
    while (pos := text.find("<", pos)) >= 0:
        end = pos + 1
        for opener, closer in (("<!--", "-->"), ("<![CDATA[", "]]>"), ("<?", "?>")):
            if text.startswith(opener, pos):
                match = text.find(closer, pos + len(opener))
                end = len(text) if match < 0 else match + len(closer)
                yield "section", pos, end
        if match := tag_pattern.match(text, pos):
            end = match.end()
            yield (
                (
                    "end"
                    if text[pos + 1] == "/"
                    else "empty" if text[end - 2] == "/" else "start"
                ),
                pos,
                end,
            )
        pos = end


def split_records(text: str, row_tag: str) -> list[str]:
    records, open_tag_offsets = [], []
    for kind, start, end in markup(text, row_tag):
        if kind in ("start", "empty"):
            open_tag_offsets.append(start)
        if kind in ("end", "empty") and open_tag_offsets:
            record_start = open_tag_offsets.pop()
            if not open_tag_offsets:
                records.append(text[record_start:end])
    return records + [text[start:] for start in open_tag_offsets[:1]]


def decode_file(data: bytes) -> tuple[str, str | None]:
    if data.startswith((b"\xff\xfe", b"\xfe\xff")):
        encoding, codec = "UTF-16", "utf-16"
    else:
        declaration = re.match(rb"""<\?xml\s[^>]*encoding\s*=\s*["'](.*?)["']""", data)
        encoding = declaration[1].decode().upper() if declaration else "UTF-8"
        codec = {
            "UTF-8": "utf-8-sig",
            "ISO-8859-1": "latin-1",
            "WINDOWS-1252": "cp1252",
        }.get(encoding)
    try:
        return encoding, codec and data.decode(codec)
    except UnicodeDecodeError:
        return encoding, None


def convert(text: str | None, kind: str):
    if text is None or kind == "string":
        return text
    text = text.strip(SPACE)
    numeric_match = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    )
    try:
        if kind == "boolean" and text.isascii():
            return {"true": True, "false": False}.get(text.lower())
        if kind in ("int", "bigint") and re.fullmatch(r"[+-]?[0-9]+", text):
            bound = 2 ** (31 if kind == "int" else 63)
            return int(text) if -bound <= int(text) < bound else None
        if kind == "double" and numeric_match:
            return float(text) if math.isfinite(float(text)) else None
        if kind == "decimal" and numeric_match:
            amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            return amount if abs(amount) < 10**16 else None
        if kind == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
            return date.fromisoformat(text)
        timestamp_pattern = (
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
        )
        if kind == "timestamp" and re.fullmatch(timestamp_pattern, text, re.ASCII):
            timestamp = datetime.fromisoformat(text)
            return (
                timestamp.astimezone(UTC)
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=UTC)
            )
    except (ValueError, InvalidOperation):
        pass
    return None


def infer_type(values: list[str]) -> str | None:
    candidate_types = ("boolean", "bigint", "double", "date", "timestamp", "string")
    compatible_types = (
        kind
        for kind in candidate_types
        if all(convert(v, kind) is not None for v in values)
    )
    return next(compatible_types) if values else None


def infer_lossless_type(values: list[str]) -> str:
    kind = infer_type(values)
    trimmed_values = [value.strip(SPACE) for value in values]
    if kind == "bigint" and any(str(int(value)) != value for value in trimmed_values):
        return "string"
    if kind == "double":
        for mantissa in (re.split("[eE]", value)[0] for value in trimmed_values):
            if re.match(r"\+|-?0\d", mantissa) or sum(map(str.isdigit, mantissa)) > 15:
                return "string"
    return kind or "string"
