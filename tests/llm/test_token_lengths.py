import math
from fractions import Fraction

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    make_documents_from_rows,
)
from treemill.llm import queries
from treemill.llm.token_lengths import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)


def reference_length_stats(lengths):
    return {
        length: (
            lengths.count(length),
            sum(other > length for other in lengths),
            sum(other for other in lengths if other > length),
            min((other for other in lengths if other > length), default=None),
            len(lengths),
            sum(lengths),
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(other, length) for other in lengths),
        )
        for length in set(lengths)
    }


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[5:]], ids=["with empty", "without"]
)
def test_length_stats_match_reference(spark, vocabulary, plain_encode, texts):
    rows = [
        *enumerate([*texts, random_text(1, 8_000), random_text(2, 30_000)]),
        *[(None, "a b c")] * 3,
    ]
    lengths = sorted(len(plain_encode(text).ids) for _, text in rows)
    histogram = length_histogram(
        make_documents_from_rows(spark, rows, "n_tokens", "band"), vocabulary
    )
    assert {row[0]: row[1:] for row in histogram.collect()} == reference_length_stats(
        lengths
    )

    quantiles = [0, 0.1, 0.25, 0.5, 0.7, 0.999, 1]
    ranks = [
        max(1, math.ceil(Fraction(str(quantile)) * len(lengths)))
        for quantile in quantiles
    ]
    expected = [
        (quantile, lengths[rank - 1]) for quantile, rank in zip(quantiles, ranks)
    ]
    assert sorted(length_quantiles(histogram, quantiles).collect()) == expected

    limits = [0, 1, 2, 3, 512, 16_384, lengths[-1], 10**12]
    retained_tokens = [
        sum(min(length, limit) for length in lengths) for limit in limits
    ]
    assert sorted(truncated_totals(histogram, limits).collect()) == [
        (
            limit,
            sum(length > limit for length in lengths),
            tokens,
            sum(lengths) - tokens,
        )
        for limit, tokens in zip(limits, retained_tokens)
    ]


def test_empty_input_returns_empty_stats(spark, vocabulary):
    histogram = length_histogram(make_documents(spark, []), vocabulary)
    assert length_quantiles(histogram, [0.5]).isEmpty()
    assert truncated_totals(histogram, [8]).isEmpty()


def test_corpus_histogram_matches_reference(spark, corpus, plain_encode):
    lengths = [len(plain_encode(text).ids) for text in corpus.texts.values()]
    actual = queries.token_length_histogram(spark, corpus.path).collect()
    assert {row[0]: row[1:] for row in actual} == reference_length_stats(lengths)
