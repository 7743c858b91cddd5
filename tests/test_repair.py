"""Tests that repaired XML records are well-formed and preserve their original values."""

import re
from random import Random

import pytest

from tests import model, random_xml
from tests.odd_tables import FULL_ORDER
from tests.warehouse import item_values, order_values
from treemill.functions.repair import repair_string
from treemill.plans.feeds import ORDER_LAYOUT

# Synthetic corruption types, each defined as a (regex pattern, replacement) pair.
CORRUPTIONS = {
    "lost end tag": (r"</\w+>", ""),
    "misspelt end tag": (r"</(\w+)>", r"</\1x>"),
    "lost slash": (r"/>", ">"),
    "lost start of a value": (r"<(?:Street|City|State|Tax|Tag)>(?=\S)", ""),
    "unclosed stranger": (
        r"(?=<(?:Customer|OrderItems|Item|Payment|Tags)\b)",
        "<Memo>see dock",
    ),
}


def loaded_values(xml):
    order = model.parse_record(xml, "Order")
    tags = [tag.value() for tag in order.all("Tags.Tag")]
    return (
        order_values(order),
        list(map(item_values, order.all("OrderItems.Item"))),
        tags,
    )


@pytest.mark.parametrize("kind", CORRUPTIONS)
def test_repair_restores_order_with_one_malformed_tag(kind):
    pattern, replacement = CORRUPTIONS[kind]
    for match in re.finditer(pattern, FULL_ORDER):
        xml = (
            FULL_ORDER[: match.start()]
            + match.expand(replacement)
            + FULL_ORDER[match.end() :]
        )
        [(repaired, is_repaired)] = repair_string(xml, "Order", ORDER_LAYOUT.nesting())
        assert is_repaired and loaded_values(repaired) == loaded_values(
            FULL_ORDER
        ), match


def test_repair_of_truncated_order_yields_original_values_or_nulls():
    expected, _, _ = loaded_values(FULL_ORDER)
    for length in range(FULL_ORDER.index(">") + 1, len(FULL_ORDER)):
        [(repaired, _)] = repair_string(
            FULL_ORDER[:length], "Order", ORDER_LAYOUT.nesting()
        )
        assert all(
            got in (None, want)
            for got, want in zip(loaded_values(repaired)[0], expected)
        )


def test_repaired_records_are_well_formed():
    for xml in (random_xml.record(Random(seed)) for seed in range(4000)):
        results = repair_string(xml, "Row")
        assert all(model.parse_record(record, "Row") for record, _ in results)
        assert results == [(xml, False)] or not model.parse_record(xml, "Row")


# The corruption in these records is synthetic.
@pytest.mark.parametrize(
    ("corrupt", "mended"),
    [
        ("<R><a>x & y < z</a></R>", ["<R><a>x &amp; y &lt; z</a></R>"]),
        ("<R><a>caf&eacute;\x0b</a></R>", ["<R><a>café</a></R>"]),
        ("<R a=1 a='2' b='3'></R>", ['<R a="1" b="3"></R>']),
        ("<R><a>x</b><c>y</c></R>", ["<R><a>x</a><c>y</c></R>"]),
        ("<R><a>x<c>y</c></R>", ["<R><a>x</a><c>y</c></R>"]),
        ("<R><a>1</a><b>12", ["<R><a>1</a><b></b></R>"]),
        ("<R><a>1</a><R><a>2</a></R>", ["<R><a>1</a></R>", "<R><a>2</a></R>"]),
        ("no markup", []),
    ],
)
def test_repair_preserves_complete_values(corrupt, mended):
    assert [xml for xml, _ in repair_string(corrupt, "R")] == mended
