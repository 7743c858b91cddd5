"""Random XML, sound and damaged. All of it is made up for the tests."""

from __future__ import annotations

from random import Random

from tests.model import BOM

_ELEMENTS = [
    "Row",
    "Rows",
    "row",
    "Note",
    "note",
    "List",
    "Entry",
    "Entry",
    "p:Note",
    "_Id",
    "É",
]
_ATTRIBUTES = ["Id", "id", "Kind", "Note", "VALUE", "xmlns", "xmlns:p", "p:Id"]
_VALUES = [
    "",
    " ",
    "7",
    " 08 ",
    "a>b",
    "/>",
    "x &amp; y",
    "&#10;",
    "é📦",
    "a\tb\r\nc",
    "-->",
    "?>",
]
_CONTENT = [
    *_VALUES,
    "\n  ",
    'it\'s "so"',
    "&#32;",
    "&lt;Row>",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "<![CDATA[]]>",
    "<![CDATA[ ]]>",
    "<![CDATA[</Row><!-- <Row>]]>",
    "<!-- </Row> <Row/> <![CDATA[ -->",
    "<?note </Row> <!-- ?>",
]
_CORRUPTION_TOKENS = [
    "<",
    "&",
    '"',
    "'",
    ">",
    "<!--",
    "<![CDATA[",
    "<?",
    "]]>",
    "<Row>",
    "</Row>",
    "\x02",
]


def element(rng: Random, name: str = "Row", depth: int = 3) -> str:
    """Return a well-formed element."""
    start_tag = name
    for attribute in rng.sample(_ATTRIBUTES, rng.choice([0, 0, 1, 3])):
        space, equals, quote = map(rng.choice, (" \n", ["=", " = "], "\"'"))
        start_tag += f"{space}{attribute}{equals}{quote}{rng.choice(_VALUES)}{quote}"
    start_tag += rng.choice(["", "", " "])
    if rng.random() < 0.2:
        return f"<{start_tag}/>"
    content = (
        (
            element(rng, rng.choice(_ELEMENTS), depth - 1)
            if depth and rng.random() < 0.55
            else rng.choice(_CONTENT)
        )
        for _ in range(rng.randrange(6))
    )
    return f"<{start_tag}>{''.join(content)}</{name}{rng.choice(['', '', ' '])}>"


def corrupt_text(rng: Random, text: str) -> str:
    """Truncate the text, delete a few characters, or insert markup at a random offset."""
    offset = rng.randrange(len(text))
    suffix = rng.choice(
        [
            "",
            text[offset + rng.randint(1, 6) :],
            rng.choice(_CORRUPTION_TOKENS) + text[offset:],
        ]
    )
    return text[:offset] + suffix


def record(rng: Random) -> str:
    """Return a random record, corrupted with 30% probability."""
    text = element(rng)
    return corrupt_text(rng, text) if rng.random() < 0.3 else text


def document(rng: Random) -> str:
    """Return a random XML document, which may be malformed."""
    elements = [element(rng, rng.choice(["Row", "Row", "Group"]), 2) for _ in range(8)]
    prolog = rng.choice(["", BOM, '<?xml version="1.0"?>\n', "<!-- <Row> -->"])
    trailer = rng.choice(["", "", "\n", "<!-- end -->", "<Row/>", "text"])
    text = (
        f"{prolog}<Rows a='1'>{' '.join(elements[: rng.randrange(9)])}</Rows>{trailer}"
    )
    return corrupt_text(rng, text) if rng.random() < 0.3 else text
