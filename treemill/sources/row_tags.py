"""Find row tags in potentially malformed XML.

Only row tags are tokenized, along with the comments, CDATA sections and processing instructions
that can hide them. All other markup is skipped, so errors in it affect only the enclosing record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from treemill.functions.convert import SPACE
from treemill.functions.markup import QUOTED_VALUE

# Opening and closing delimiters of the sections whose content is not parsed as markup.
SECTION_DELIMITERS = {"<!--": "-->", "<![CDATA[": "]]>", "<?": "?>"}

# Matches up to a ``<`` that follows a ``>`` with no quote in between. That ``<`` is never inside a
# row tag, because a quoted value cannot contain one, so it is safe to split the text before it.
TAG_BOUNDARY = re.compile(r"""(?<=>)[^<>"']*+(?=<)""")

_ATTRIBUTES = rf"""(?:{SPACE}(?:[^<>"'/]++|/(?!>)|{QUOTED_VALUE})*+)?"""


def find_tokens(text: str, row_tag: str, position: int = 0) -> Iterator[re.Match]:
    """Yield a match for each row tag and section, in document order.

    A match's ``lastgroup`` is ``start``, ``end``, ``self_closed``, ``section`` or, for a section
    that runs to the end of the text, ``unclosed``.
    """
    tag = re.escape(row_tag)
    pattern = rf"""(?sx)<(?:
          (?P<end> /{tag}{SPACE}*+> )
        | {tag}{_ATTRIBUTES}(?: (?P<start> > ) | (?P<self_closed> /> ) )
        | (?P<section> !--.*?--> | !\[CDATA\[.*?]]> | \?.*?\?> )
        | (?P<unclosed> !-- | !\[CDATA\[ | \? ).*
    )"""
    return re.compile(pattern).finditer(text, position)


def find_records(text: str, row_tag: str) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each outermost row element; an unclosed one ends with the text."""
    depth = start = 0
    for token in find_tokens(text, row_tag):
        kind = token.lastgroup
        if kind == "start":
            start = start if depth else token.start()
            depth += 1
        elif kind == "end" and depth:
            depth -= 1
            if not depth:
                yield start, token.end()
        elif kind == "self_closed" and not depth:
            yield token.span()
    if depth:
        yield start, len(text)
