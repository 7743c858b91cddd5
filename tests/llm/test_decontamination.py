import random

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    random_text,
    make_documents_from_rows,
)
from treemill.frames import local_frame
from treemill.llm import queries
from treemill.llm.decontamination import Decontaminator
from treemill.llm.edit_distance import min_edit_distances, closest_substring


def by_table(pattern, text):
    """Return the minimum substring edit distance and its end offset using dynamic programming."""
    chars = np.array([*text], "U1")
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min(), row.argmin()


def make_benchmark(spark, items):
    return local_frame(spark, items, "item_id long, text string")


def apply_random_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def test_bit_parallel_distances_match_dynamic_programming():
    rng = random.Random(1)
    patterns = ["".join(rng.choices("abc", k=1 + n % 130)) for n in range(260)]
    texts = ["".join(rng.choices("abc", k=90)) for _ in patterns]
    assert list(map(closest_substring, patterns, texts)) == list(
        map(by_table, patterns, texts)
    )

    def build_mask(pattern, char):
        return sum(
            1 << n for n, pattern_char in enumerate(pattern) if pattern_char == char
        )

    prefixes = [pattern[:64] for pattern in patterns]
    columns = (
        np.array(list(map(build_mask, prefixes, chars)), np.uint64)
        for chars in zip(*texts)
    )
    actual = min_edit_distances(np.array(list(map(len, prefixes))), columns)
    assert actual.tolist() == [
        by_table(prefix, text)[0] for prefix, text in zip(prefixes, texts)
    ]


@pytest.mark.parametrize("percent, block", [(10, 10**6), (25, 700), (1, 10**6)])
def test_finds_all_matches_within_error_budget(spark, percent, block):
    rng = random.Random(percent)
    alphabet = "abcdé日"
    items = ["".join(rng.choices(alphabet, k=rng.randint(24, 220))) for _ in range(12)]
    texts = []
    for item in items * 10:
        passage = apply_random_edits(
            rng, item, rng.randint(0, len(item) * percent // 55 + 1), alphabet
        )
        prefix, suffix = (
            "".join(rng.choices(alphabet, k=rng.choice([0, 40]))) for _ in "12"
        )
        texts.append(prefix + passage + suffix)
    expected = [
        (doc_id, item_id, distance, budget, end)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for distance, end in [by_table(item, text)]
        if distance <= (budget := len(item) * percent // 100)
    ]
    decontaminator = Decontaminator(percent, characters_per_block=block)
    actual = decontaminator.find(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    assert sorted(actual.collect()) == expected and 20 < len(expected) < len(texts)


def test_handles_edge_case_texts_and_benchmark_items(spark):
    item = "Which river, longer than all others, flows through Zürich?"
    uppercase = "WHICH!! RIVER LONGER\nTHAN ALL OTHERS | FLOWS THROUGH ZÜRICH"
    long_text = f"{random_text(1, 200_000)} {item}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, uppercase),
        (20, uppercase),
        (20, "clean"),
        (None, item),
    ]
    rows += [
        (21, long_text),
        (22, item[:30]),
        (23, item[30:]),
        (24, "no one"),
        (25, "a" * 30_000),
    ]
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, " ?! "),
        (None, "One."),
        (5, "a" * 99 + "b"),
    ]
    docs = make_documents_from_rows(spark, rows, "key", "item_id")
    benchmark = make_benchmark(spark, items)

    assert Decontaminator().find(docs, benchmark).orderBy("doc_id").collect() == [
        (None, 1, 0, 4, len(item) - 1),
        (3, None, 0, 0, 3),
        (4, None, 0, 0, 3),
        *[(20, 1, 0, 4, len(uppercase))] * 2,
        (21, 1, 0, 4, len(long_text) - 1),
        (25, 5, 1, 10, 99),
    ]
    filtered = Decontaminator().drop_contaminated(docs, benchmark)
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [
        0,
        1,
        2,
        5,
        6,
        7,
        20,
        22,
        23,
        24,
    ]


@pytest.mark.parametrize("block", [10**6, 250])
def test_drop_contaminated_applies_all_blocks_without_join(spark, no_broadcasts, block):
    items = [random_text(seed, 20) for seed in range(5)]
    texts = [
        f"{random_text(10 + n, 30)} {items[n // 2] if n % 2 else ''}" for n in range(10)
    ]
    docs = make_documents(spark, texts)
    benchmark = make_benchmark(spark, enumerate(items))
    filtered = Decontaminator(characters_per_block=block).drop_contaminated(
        docs, benchmark
    )
    assert "Join" not in get_physical_plan(
        filtered
    ) and "Exchange" not in get_physical_plan(filtered)
    assert sorted(row.doc_id for row in filtered.collect()) == [0, 2, 4, 6, 8]


def test_handles_empty_input(spark):
    docs = make_documents(spark, ["one"])
    benchmark = make_benchmark(spark, [(1, "one")])
    assert Decontaminator().find(docs.limit(0), benchmark).isEmpty()
    assert Decontaminator().drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_finds_verbatim_corpus_matches_without_false_positives(spark, corpus):
    def normalize(text):
        return "".join(char.casefold()[0] for char in text if char.isalnum())

    texts = corpus.texts
    items = {row["item_id"]: row["text"] for row in corpus["benchmark"]}
    actual = queries.benchmark_matches(spark, corpus.path).collect()
    verbatim = {
        (d, i) for d, text in texts.items() for i in items if items[i] in (text or "")
    }
    assert verbatim and verbatim <= {row[:2] for row in actual}
    for row in actual:
        distance, _ = by_table(
            normalize(items[row.item_id]), normalize(texts[row.doc_id])
        )
        assert distance == row.distance <= row.error_budget
