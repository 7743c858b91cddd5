"""Test results when every task that reads the texts fails once after emitting partial output."""

from collections import Counter

import pytest
from pyspark import TaskContext

from tests.llm.samples import make_documents, random_text
from treemill.frames import local_frame
from treemill.llm.decontamination import Decontaminator
from treemill.llm.jaccard_join import JaccardJoin
from treemill.llm.token_files import read_token_files, write_token_files
from treemill.llm.token_lengths import length_histogram

TEXTS = [random_text(seed % 30, 40) for seed in range(40)]


@pytest.fixture
def failing_docs(spark):
    def fail_once(batches):
        for batch in batches:
            yield batch[:3]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a made-up failure")
            yield batch[3:]

    docs = make_documents(spark, TEXTS)
    return docs.mapInArrow(fail_once, docs.schema)


def test_token_files_contain_each_document_once(
    spark, failing_docs, vocabulary, plain_encode, tmp_path
):
    write_token_files(failing_docs, f"{tmp_path}/tokens", vocabulary, 2, 500)
    actual = (
        read_token_files(spark, f"{tmp_path}/tokens")
        .drop("ids")
        .orderBy("start")
        .collect()
    )
    lengths = [len(plain_encode(text).ids) + 1 for text in TEXTS]
    assert actual == [(n, sum(lengths[:n]), length) for n, length in enumerate(lengths)]


def test_duplicates_and_their_edges_are_counted_once(failing_docs):
    components_df = JaccardJoin().components(failing_docs).drop("n_shingles")
    assert sorted(components_df.collect()) == [
        (n, n % 30, int(n % 30 < 10)) for n in range(40)
    ]


def test_lengths_are_counted_once(failing_docs, vocabulary, plain_encode):
    histogram_df = length_histogram(failing_docs, vocabulary).select(
        "n_tokens", "n_docs"
    )
    assert dict(histogram_df.collect()) == Counter(
        len(plain_encode(text).ids) for text in TEXTS
    )


def test_matches_across_benchmark_blocks_are_stored_once(spark, failing_docs):
    benchmark = local_frame(spark, enumerate(TEXTS[:2]), "item_id long, text string")
    decontaminator = Decontaminator(characters_per_block=100)
    matches_df = decontaminator.find(failing_docs, benchmark).select(
        "doc_id", "item_id"
    )
    assert sorted(matches_df.collect()) == [(0, 0), (1, 1), (30, 0), (31, 1)]
    clean_df = decontaminator.drop_contaminated(failing_docs, benchmark)
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        *range(2, 30),
        *range(32, 40),
    ]
