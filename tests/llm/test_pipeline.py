import hashlib

import pytest

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_from_rows
from treemill.llm.corpus import read_corpus_table
from treemill.staging import stage


def test_each_stage_processes_its_target_documents(spark, corpus, plain_encode):
    texts = corpus.texts
    benchmark_texts = [row["text"] for row in corpus["benchmark"]]
    labelled = [(row["quality"], texts[row["doc_id"]]) for row in corpus["labels"]]
    low_quality_text = next(text for quality, text in labelled if quality == 0)
    a, b, c, *_ = dict.fromkeys(
        text
        for quality, text in labelled
        if quality == 1
        and len(text) > 2000
        and not any(x in text for x in [*benchmark_texts, *"0123456789"])
    )
    # The email address is synthetic.
    input_texts = {
        1: a,
        2: low_quality_text,
        3: f"{a} and so on",
        4: f"{b} {benchmark_texts[0]}",
        5: f"{c} a@example.org",
    }
    docs, doc_ids_by_stage = (
        make_documents_from_rows(
            spark, input_texts.items(), "score", "ids", "key", "spans"
        ),
        [],
    )
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, stage(apply_stage(spark, docs, corpus.path))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]

    encoded = (
        corpus_pipeline.encode_tokens(spark, docs, corpus.path)
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(encoded, [a, f"{c} [EMAIL]"], strict=True):
        assert row.ids == plain_encode(text).ids
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_every_stage_handles_edge_cases_and_empty_input(spark, corpus):
    edge_case_docs = make_documents_from_rows(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None)], "lang", "source"
    )
    counts = []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert apply_stage(spark, edge_case_docs.limit(0), corpus.path).isEmpty()
        counts.append(len(apply_stage(spark, edge_case_docs, corpus.path).collect()))
    assert counts[1:] == [8, 10, 10, 10]


def test_failed_run_resumes_from_last_checkpoint(spark, corpus, tmp_path, monkeypatch):
    calls = []

    def filter_short_docs(spark, docs, warehouse):
        calls.append("short")
        return docs.filter("length(text) < 500")

    def select_ids(spark, docs, warehouse):
        calls.append("ids")
        if calls.count("ids") == 1:
            raise OSError("a made-up failure")
        return docs.select("doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("short", filter_short_docs), ("ids", select_ids)]
    )
    with pytest.raises(OSError):
        corpus_pipeline.run_with_checkpoints(spark, corpus.path, str(tmp_path))
    result_df = corpus_pipeline.run_with_checkpoints(spark, corpus.path, str(tmp_path))
    assert calls == ["short", "ids", "ids"]
    short_doc_ids = [
        doc_id
        for doc_id, text in corpus.texts.items()
        if text is not None and len(text) < 500
    ]
    assert sorted(row.doc_id for row in result_df.collect()) == sorted(short_doc_ids)


def test_full_run_retains_most_high_quality_and_few_low_quality_documents(
    spark, corpus
):
    result_df = corpus_pipeline.run(spark, corpus.path)
    labels = (
        read_corpus_table(spark, corpus.path, "labels")
        .join(result_df, "doc_id", "left")
        .collect()
    )
    for quality, min_retention, max_retention in [(0, 0, 0.03), (1, 0.8, 0.98)]:
        retained_flags = [
            row.ids is not None for row in labels if row.quality == quality
        ]
        assert (
            min_retention <= sum(retained_flags) / len(retained_flags) <= max_retention
        )
