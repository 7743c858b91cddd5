"""Workarounds for the hard-coded limits of the parser used by ``from_xml``.

The parser rejects records at 1,000 attributes per element, 512 KB per attribute or 1,000 levels
of nesting. This rewrite is a fallback for the rare large record that fails to parse. Well-formed
records stay well-formed with the same values and corrupt records stay corrupt, so the parser
still determines validity.
"""

from __future__ import annotations

from treemill.functions.convert import SPACE
from treemill.functions.sql import literal, matches

# Records and tags smaller than this cannot hit any parser limit.
MIN_REFUSED_BYTES = 5000
# Well above the maximum depth of a layout and well below the parser's nesting limit.
MAX_DEPTH = 500

_TOKEN = r"""(?s)<!--.*?(?:-->|\z)|<!\[CDATA\[.*?(?:]]>|\z)|<\?.*?(?:\?>|\z)"""
_TOKEN += r"""|<(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+>|<|[^<]++"""
_NAME = r"""[\p{L}_:][^\s<>/="']*+"""
_ATTRIBUTE = rf"""{SPACE}++({_NAME}){SPACE}*+={SPACE}*+(?:"([^"]*+)"|'([^']*+)')"""
_START_TAG = rf"\A<{_NAME}((?:{_ATTRIBUTE})*+){SPACE}*+/?>\z"
_END_TAG = rf"\A</{_NAME}{SPACE}*+>\z"


def fit_to_parser_limits_sql(xml: str, attribute_prefix: str) -> str:
    """Return SQL that converts attributes of long tags to children and flattens deep elements.

    A child element prefixed with ``attribute_prefix`` populates the same field as the attribute.
    The parser cannot validate the nesting of flattened tags, so the result is null if they are
    unbalanced.
    """
    depth_delta = f"""CASE WHEN {matches("token", _END_TAG)} THEN -1
        WHEN {matches("token", _START_TAG)} AND NOT endswith(token, '/>') THEN 1 ELSE 0 END"""
    # Compute depths with a prefix sum, doubling the stride on each pass.
    depths = f"""aggregate(sequence(0, int(log2(size(tokens)))), transform(tokens, token -> {depth_delta}),
        (sums, power) -> transform(sums,
            (own, i) -> own + coalesce(get(sums, i - shiftleft(1, power)), 0)))"""
    tag_name = f"regexp_extract(token, {literal(rf'\A</?({_NAME})')})"
    part = f"""named_struct('level', depths[i] - greatest({depth_delta}, 0), 'place', i,
        'step', {depth_delta}, 'name', {tag_name}, 'token', token)"""
    parts = _let("depths", depths, f"transform(tokens, (token, i) -> {part})")
    parts = _let("tokens", f"regexp_extract_all({xml}, {literal(_TOKEN)}, 0)", parts)

    def is_deep_tag(delta: int) -> str:
        return f"part.level >= {MAX_DEPTH} AND part.step = {delta}"

    start_names, end_names = (
        f"sort_array(filter(parts, part -> {is_deep_tag(n)})).name" for n in (1, -1)
    )
    end_tag = f"if({is_deep_tag(1)}, concat('</', part.name, '>'), '')"
    fragment = f"if({is_deep_tag(-1)}, '<!---->', concat({_shorten_tag_sql(attribute_prefix)}, {end_tag}))"
    rewritten = f"array_join(transform(parts, part -> {fragment}), '')"
    return _let("parts", parts, f"if({start_names} = {end_names}, {rewritten}, NULL)")


def _shorten_tag_sql(attribute_prefix: str) -> str:
    names = f"regexp_extract_all(part.token, {literal(_ATTRIBUTE)}, 1)"
    is_long_valid_tag = f"""octet_length(part.token) >= {MIN_REFUSED_BYTES}
        AND {matches("part.token", _START_TAG)} AND size(array_distinct({names})) = size({names})"""
    attributes = (
        f"replace(regexp_extract(part.token, {literal(_START_TAG)}), '>', '&gt;')"
    )
    # Parsers normalize line breaks and tabs to spaces in attributes, but not in element text.
    normalized = f"regexp_replace({attributes}, {literal(r'\r\n|[\t\r\n]')}, ' ')"
    child_template = literal(f"<{attribute_prefix}$1>$2$3</{attribute_prefix}$1>")
    children = f"regexp_replace({normalized}, {literal(_ATTRIBUTE)}, {child_template})"
    end_tag = "if(part.step = 0, concat('</', part.name, '>'), '')"
    shortened = f"concat('<', part.name, '>', {children}, {end_tag})"
    return f"if({is_long_valid_tag}, {shortened}, part.token)"


def _let(name: str, value: str, use: str) -> str:
    """Bind ``value`` to ``name`` in the SQL expression ``use`` so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {use})[0]"
