import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    make_documents_from_rows,
)
from treemill.frames import local_frame
from treemill.llm import queries
from treemill.llm.components import connected_components
from treemill.llm.jaccard_join import JaccardJoin


def brute_force_clusters(texts, width=5, threshold=Fraction(3, 4)):
    def get_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        return {b" ".join(words[start : start + width]) for start in starts}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    adjacency = {doc_id: [] for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            adjacency[a].append(b)
            adjacency[b].append(a)
    component_ids = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += adjacency[doc_id]
    return sorted(
        (n, len(shingles[n]), component_ids[n], len(adjacency[n])) for n in shingles
    )


def make_near_duplicate_texts():
    """Generate exact and near duplicates, a similarity chain, and boilerplate-heavy texts."""
    rng = random.Random(3)

    def mutate(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = random_text(rng.randrange(4), 1)
        return " ".join(words)

    texts = [mutate(random_text(1, 90), rng.randrange(5)) for _ in range(130)]
    texts += [mutate(random_text(10 + n % 20, 60), rng.randrange(3)) for n in range(60)]
    texts += [
        " ".join(random_text(2, 400).split()[start : start + 60])
        for start in range(0, 340, 6)
    ]
    texts += [f"{random_text(3, 30)} {random_text(100 + n, n % 12)}" for n in range(90)]
    texts += [random_text(n, 12, "a") for n in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        random_text(4, 50_000),
        mutate(random_text(4, 50_000), 900),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -200))


@pytest.mark.parametrize("width, threshold", [(5, Fraction(3, 4)), (2, Fraction(1, 2))])
def test_components_and_degrees_match_brute_force(spark, width, threshold):
    texts = make_near_duplicate_texts()
    docs = make_documents_from_rows(spark, texts.items(), "digest", "node")
    actual = JaccardJoin(width, float(threshold)).components(docs)
    assert sorted(actual.collect()) == brute_force_clusters(texts, width, threshold)


def test_small_blocks_hot_shingles_and_salted_joins_preserve_results(
    spark, no_broadcasts
):
    texts = {
        n: text
        for n, text in make_near_duplicate_texts().items()
        if len(text or "") < 260
    }
    join = JaccardJoin(entries_per_block=240, rows_per_block=7)
    assert sorted(
        join.components(make_documents_from_rows(spark, texts.items())).collect()
    ) == brute_force_clusters(texts)


def test_deduplication_with_tile_pruning_keeps_one_row_per_component(spark):
    texts = make_near_duplicate_texts()
    deduplicated = JaccardJoin(rows_per_block=4).drop_near_duplicates(
        make_documents_from_rows(spark, texts.items())
    )
    root_ids = {component for _, _, component, _ in brute_force_clusters(texts)}
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(root_ids)


def make_templated_texts(seed, count, n_unique_words):
    """Generate texts with a shared 60-shingle template and a suffix of unique words."""
    suffixes = (
        " ".join(f"{seed}-{n}-{i}" for i in range(n_unique_words)) for n in range(count)
    )
    return [f"{random_text(seed, 64)} {suffix}" for suffix in suffixes]


def test_templated_texts_match_only_when_similarity_meets_threshold(spark):
    above_threshold = make_templated_texts(1, 9, 1)
    at_threshold = make_templated_texts(2, 9, 10)
    below_threshold = make_templated_texts(3, 9, 11)
    linked_via_template = [*make_templated_texts(4, 9, 11), random_text(4, 64)]
    texts = [*above_threshold, *at_threshold, *below_threshold, *linked_via_template]
    texts = dict(enumerate(texts + texts[1::4]))
    docs = make_documents_from_rows(spark, texts.items(), "shape", "total")
    expected = brute_force_clusters(texts)
    assert sorted(JaccardJoin().components(docs).collect()) == expected
    retained_ids = sorted(
        row.doc_id for row in JaccardJoin().drop_near_duplicates(docs).collect()
    )
    assert (
        retained_ids
        == sorted({component for _, _, component, _ in expected})
        == [0, 9, *range(18, 28)]
    )


def test_large_template_group_collapses_to_one_matrix_row(spark, monkeypatch):
    original_multiply = JaccardJoin._multiply
    row_counts = []

    def count_and_multiply(join, members):
        row_counts.append(members.count())
        return original_multiply(join, members)

    monkeypatch.setattr(JaccardJoin, "_multiply", count_and_multiply)
    actual = JaccardJoin().components(
        make_documents(spark, [random_text(1, 64), *make_templated_texts(1, 3000, 1)])
    )
    assert actual.groupBy("component_id", "n_links").count().collect() == [
        (0, 3000, 3001)
    ]
    assert row_counts == [2]


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        "a b c d e f g",
        "A  B\tC\nD E F G H",
        "k l m n o p",
        "k l m n o p q",
        "É",
        "é",
        "É",
    ]
    actual = (
        JaccardJoin()
        .components(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 4, 5, 4]


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (5, "b"),
        (5, "b"),
        (5, "a"),
        (6, "a"),
        (7, "b"),
        (None, "a"),
        (8, None),
        (9, None),
    ]
    docs = make_documents_from_rows(spark, rows, "component_id", "row")
    actual = JaccardJoin().components(docs).orderBy("doc_id").collect()
    assert actual == [(None, 1, None, 0), (5, 1, 5, 1), (6, 1, 5, 1), (7, 1, 7, 0)] + [
        (n, 0, n, 0) for n in (8, 9)
    ]
    deduplicated = JaccardJoin().drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(None, "a"), (5, "a"), (7, "b"), (8, None), (9, None)]
    assert deduplicated.select("doc_id", "text").orderBy("doc_id").collect() == expected


def test_handles_empty_input(spark):
    assert JaccardJoin().components(make_documents(spark, [])).isEmpty()


def test_connected_components_of_long_chain_and_star_graph(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    edges += [(999, n) for n in range(900, 950)]
    actual = connected_components(local_frame(spark, edges, "node long, parent long"))
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 900) for n in [*range(901, 950), 999]
    ]
    assert sorted(actual.collect()) == expected


def test_corpus_components_match_brute_force(spark, corpus):
    actual = queries.near_duplicate_components(spark, corpus.path)
    assert sorted(actual.collect()) == brute_force_clusters(corpus.texts)
