"""Regex recognizers for PII with a known format (seeds) and for other candidate identifiers.

The patterns use possessive quantifiers and match only from the start of a character run. This does
not change the matches, but avoids quadratic time and stack overflows on long runs of letters or
digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from treemill.llm.text_spans import find_matches, let, prefix_scan

# Number of characters on each side of a mention to search for context words.
_CONTEXT_CHARACTERS = 60

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DIGIT_GROUP = r"(?:\([0-9]++\)|[0-9]++(?![\w@]))"


@dataclass(frozen=True)
class PiiRecognizer:
    """A kind of PII with its pre-filter regex (``hint``), match regex and match validator."""

    kind: str
    hint: str
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (i % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    passes_luhn = (
        F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    )
    return F.length(_extract_digits(value)).between(12, 19) & passes_luhn


SEED_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiRecognizer(
        "ip",
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(rf"\A(?:{_OCTET}\.){{3}}{_OCTET}\z"),
    ),
    PiiRecognizer("card", "[0-9]", "[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiRecognizer(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)


def _is_candidate_identifier(value: Column) -> Column:
    """Check for 6+ characters with 4+ digits or an ``@``, excluding dates and decimal numbers."""
    is_date_or_decimal = value.rlike(
        r"\A(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{2,4}|[0-9]+\.[0-9]+)\z"
    )
    is_identifier_like = (F.length(_extract_digits(value)) >= 4) | value.contains("@")
    return (F.length(value) >= 6) & is_identifier_like & ~is_date_or_decimal


# Matches digit groups, or a token of letters, digits and separators that contains a digit or "@".
CANDIDATE_RECOGNIZER = PiiRecognizer(
    "id",
    "[0-9@]",
    rf"(?<![\w@./-])(?:{_DIGIT_GROUP}(?:[ ./-]{_DIGIT_GROUP})++"
    r"|(?=[A-Za-z_./-]*+[0-9@])\w++(?:[@./-]\w++)*+)",
    _is_candidate_identifier,
)

RECOGNIZERS = (*SEED_RECOGNIZERS, CANDIDATE_RECOGNIZER)


def find_mentions(text: Column) -> Column:
    """Return a text's seeds and the candidates that overlap no seed, by start and then recognizer.

    Each mention has ``start``, ``form`` (its index in :data:`RECOGNIZERS`), ``end``, ``instance``
    (a hash of the lowercased value) and ``patterns`` (hashes of its context patterns).
    """
    mentions = F.concat(
        *(_find_recognizer_mentions(text, i) for i in range(len(RECOGNIZERS)))
    )
    sorted_mentions = F.sort_array(
        F.coalesce(F.when(text.rlike(CANDIDATE_RECOGNIZER.hint), mentions), F.array())
    )
    return let(sorted_mentions, _drop_overlapping_candidates)


def is_seed(mention: Column) -> Column:
    """Return whether a mention is identified as PII by its format alone."""
    return mention["form"] < len(SEED_RECOGNIZERS)


def _find_recognizer_mentions(text: Column, recognizer_index: int) -> Column:
    recognizer = RECOGNIZERS[recognizer_index]
    matches = F.when(
        text.rlike(recognizer.hint), find_matches(text, recognizer.pattern)
    ).otherwise(F.array())
    return F.transform(
        F.filter(matches, lambda match: recognizer.accepts(match["value"])),
        lambda match: F.struct(
            match["start"].alias("start"),
            F.lit(recognizer_index).alias("form"),
            match["end"].alias("end"),
            F.xxhash64(F.lower(match["value"])).alias("instance"),
            _hash_context_patterns(match["before"], match["after"]).alias("patterns"),
        ),
    )


def _hash_context_patterns(before: Column, after: Column) -> Column:
    """Hash the contexts ``a _``, ``a b _``, ``a _ b`` and ``_ a b``, skipping incomplete ones."""

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)

    def hash_patterns(left_words: Column, right_words: Column) -> Column:
        placeholder = F.lit("_")
        far_left = F.get(left_words, 1)
        near_left = F.get(left_words, 0)
        near_right = F.get(right_words, 0)
        far_right = F.get(right_words, 1)
        patterns = F.array(
            F.array(near_left, placeholder),
            F.array(far_left, near_left, placeholder),
            F.array(near_left, placeholder, near_right),
            F.array(placeholder, near_right, far_right),
        )
        complete_patterns = F.filter(
            patterns, lambda pattern: F.forall(pattern, lambda word: word.isNotNull())
        )
        return F.transform(complete_patterns, lambda pattern: F.xxhash64(pattern))

    context_size = F.lit(_CONTEXT_CHARACTERS)
    context_words = F.array(
        F.reverse(tokenize(F.right(before, context_size))),
        tokenize(F.left(after, context_size)),
    )
    return let(context_words, lambda context: hash_patterns(context[0], context[1]))


def _drop_overlapping_candidates(mentions: Column) -> Column:
    """Drop candidates that overlap an earlier seed or the next mention."""

    def has_no_overlap(mention: Column, i: Column, max_seed_ends: Column) -> Column:
        next_start = F.coalesce(F.get(mentions, i + 1)["start"], mention["end"])
        return (max_seed_ends[i] <= mention["start"]) & (mention["end"] <= next_start)

    seed_ends = F.transform(
        mentions, lambda m: F.when(is_seed(m), m["end"]).otherwise(0)
    )
    return let(
        prefix_scan(seed_ends, F.greatest),
        lambda max_seed_ends: F.filter(
            mentions, lambda m, i: is_seed(m) | has_no_overlap(m, i, max_seed_ends)
        ),
    )
