"""Typed content parts of a chat turn, and the visitor that flattens them into training text.

A turn is rendered as ``<turn role="user">Look: <image n="1"/></turn>`` followed by a newline.
``&`` and ``<`` are XML-escaped in text and roles, as is ``"`` in roles. Every literal ``<``
therefore comes from the template, and arbitrary text round-trips exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any
from xml.sax.saxutils import escape, unescape

_TURN_PATTERN = re.compile(r'<turn role="([^"]*)">(.*?)</turn>\n', re.DOTALL)


@dataclass(frozen=True)
class Text:
    text: str

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: Flattener) -> None:
        visitor.visit_document(self)


Part = Text | Image | Audio | Document


def part_from(fields: dict[str, Any] | None) -> Part:
    """Build a part by ``type``; unknown types become a document if ``uri`` is set, else text."""
    get_field = (fields or {}).get
    kind, uri = get_field("type"), get_field("uri")
    if kind == "image":
        return Image(uri, get_field("width"), get_field("height"))
    if kind == "audio":
        return Audio(uri, get_field("seconds"))
    if kind == "document" or (kind != "text" and uri is not None):
        return Document(uri, get_field("pages"))
    return Text(get_field("text") or "")


@dataclass(frozen=True)
class Template:
    """Settings for the role to train on and the token cost of turns and attachments.

    Missing, non-finite or non-positive sizes fall back to the default image size, one second or
    one page.
    """

    trained_role: str = "assistant"
    tokens_per_turn: int = 3
    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: int = 25
    tokens_per_page: int = 256


class Flattener:
    """Visitor that renders the parts of consecutive turns and records their output offsets."""

    def __init__(self, template: Template):
        self._template = template
        self._pieces: list[str] = []
        self._is_trained = False
        self.length = self.n_turns = 0
        self.texts: list[str] = []
        self.loss_spans: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []

    @property
    def formatted(self) -> str:
        return "".join(self._pieces)

    @property
    def tokens_besides_texts(self) -> int:
        attachment_tokens = sum(
            attachment["n_tokens"] for attachment in self.attachments
        )
        return attachment_tokens + self.n_turns * self._template.tokens_per_turn

    def add_turn(self, role: str, parts: Iterator[Part]) -> None:
        self._is_trained = role == self._template.trained_role
        self._write('<turn role="' + escape(role, {'"': "&quot;"}) + '">')
        for part in parts:
            part.accept(self)
        self._write("</turn>\n")
        self.n_turns += 1

    def visit_text(self, part: Text) -> None:
        self.texts.append(escape(part.text))
        span = self._write(self.texts[-1])
        if self._is_trained and part.text:
            self.loss_spans.append(span)

    def visit_image(self, part: Image) -> None:
        dimensions = (
            _size_or_default(dim, self._template.default_pixels)
            for dim in (part.width, part.height)
        )
        n_patches = math.prod(
            math.ceil(dim / self._template.patch_pixels) for dim in dimensions
        )
        self._attach("image", part.uri, n_patches)

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            _size_or_default(part.seconds, 1) * self._template.tokens_per_second,
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _size_or_default(part.pages, 1) * self._template.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: float) -> None:
        number = len(self.attachments) + 1
        reference = {
            "number": number,
            "kind": kind,
            "uri": uri,
            "n_tokens": math.ceil(n_tokens),
        }
        self.attachments.append(reference | self._write(f'<{kind} n="{number}"/>'))

    def _write(self, text: str) -> dict[str, int]:
        self._pieces.append(text)
        self.length += len(text)
        return {"start": self.length - len(text), "end": self.length}


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn, leaving placeholders unchanged."""
    for role, content in _TURN_PATTERN.findall(formatted):
        yield unescape(role, {"&quot;": '"'}), unescape(content)


def read_spans(formatted: str, spans: list[dict[str, int]]) -> Iterator[str]:
    """Yield the unescaped text of each span."""
    return (unescape(formatted[span["start"] : span["end"]]) for span in spans)


def _size_or_default(size: float | None, default: int) -> float:
    return size if size is not None and 0 < size < math.inf else default
