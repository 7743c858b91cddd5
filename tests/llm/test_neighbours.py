import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from treemill.frames import local_frame
from treemill.llm import queries
from treemill.llm.dimension_scan import Vectors, pruning_ratios, partial_scan
from treemill.llm.neighbours import IndexConfig, build_index, search


def make_embeddings(spark, rows):
    return local_frame(spark, rows, "vec_id long, embedding array<double>")


def recall_against_brute_force(results, vectors, k=20):
    """Return recall@k, asserting exact scores and ranking by score descending, ID ascending."""
    results_by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in results_by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == [scores[row.vec_id] for row in rows]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, stable=True)[:k])
        )
    return hits / (k * len(results_by_query))


@pytest.mark.parametrize("shape", ["uneven norms", "clusters", "a third are copies"])
def test_recall(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 40))
    if shape == "uneven norms":
        vectors *= rng.lognormal(0, 0.5, (3000, 1))
    elif shape == "clusters":
        vectors += 3 * rng.normal(size=(30, 40))[rng.integers(0, 30, 3000)]
    else:
        vectors[::3] = vectors[0]
    embeddings = make_embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(
        embeddings, IndexConfig(max_sample_values=60_000, values_per_cell=4_000)
    )
    assert index.cells.agg(F.sum("size")).first()[0] == 3000
    assert index.cells.agg(F.max("size")).first()[0] < 150
    actual = search(index, embeddings.filter("vec_id % 20 = 0")).collect()
    assert recall_against_brute_force(actual, vectors) >= 0.93


def test_first_block_prunes_distant_candidates_and_keeps_near_ones():
    rng = np.random.default_rng(2)
    query = rng.normal(size=(1, 128))
    near = query + 0.3 * rng.normal(size=(100, 128))
    far = rng.normal(size=(900, 128))
    points = np.vstack([near, far])

    def make_vectors(ids, rows):
        normalized = (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(
            np.float32
        )
        return Vectors(ids, normalized, np.ones(len(rows)), np.hsplit(normalized, 8))

    query_batch = make_vectors(np.array([-1]), query)
    candidates = make_vectors(np.arange(1000), points)
    keep_mask, _ = partial_scan(query_batch, np.array([0.93]), candidates, deviations=3)
    assert keep_mask[0].tolist() == [True] * 100 + [False] * 900
    partial_sq_dists = ((candidates.blocks[0] - query_batch.blocks[0]) ** 2).sum(axis=1)
    assert (
        np.mean(
            partial_sq_dists[100:] > (2 - 2 * 0.93) * pruning_ratios([16] * 8, 3)[0]
        )
        > 0.99
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [9.0, 0.0]),
    ]
    rows += [(4, [-1e-200, 0.0]), (None, [5.0, 5.0]), *enumerate(invalid, 10)]
    embeddings = make_embeddings(spark, rows).withColumns(
        {"list": F.lit("x"), "score": F.lit("y")}
    )
    actual = search(
        build_index(embeddings), embeddings.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(actual.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1e-200),
    ]


def test_handles_empty_index_and_empty_queries(spark):
    embeddings = make_embeddings(spark, [(0, [1.0])])
    assert search(build_index(embeddings.limit(0)), embeddings).isEmpty()
    index = build_index(embeddings)
    assert (
        search(index, embeddings).isEmpty()
        and search(index, embeddings.limit(0)).isEmpty()
    )


def test_recall_on_corpus_embeddings(spark, corpus):
    rows = sorted(corpus["embeddings"], key=lambda row: row["vec_id"])
    actual = queries.nearest_neighbours(spark, corpus.path).collect()
    assert (
        recall_against_brute_force(actual, np.array([row["embedding"] for row in rows]))
        >= 0.93
    )
