"""Tests for quality classification, language identification and their shared subword model."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    random_text,
    make_documents_from_rows,
)
from treemill.frames import local_frame
from treemill.llm import queries, subwords
from treemill.llm.corpus import is_held_out, read_corpus_table
from treemill.llm.language import identify_languages, train_language_model
from treemill.llm.quality import drop_low_quality, score_quality, train_quality
from treemill.llm.subwords import TrainingConfig

LABELS_SCHEMA = "doc_id long, quality int"
LANGUAGE_DOCS_SCHEMA = "doc_id long, text string, lang string"

# Synthetic languages with disjoint alphabets.
ALPHABETS = {"north": "abcdefgh", "south": "ijklmnop", "east": "абвгдежз"}


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        random_text(n, 60) if n % 2 else random_text(n, 60).replace(" ", "### ")
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (5, 7),
        (999, 0),
    ]
    return train_quality(
        make_documents(spark, texts), local_frame(spark, labels, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (n, random_text(n, 30, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 120)
    ]
    rows += [
        (1000, None, "north"),
        (1001, "abc", None),
        (None, "abc", "west"),
        (1002, "12", "x"),
    ]
    return train_language_model(local_frame(spark, rows * 2, LANGUAGE_DOCS_SCHEMA))


def test_training_and_scoring_use_same_features(monkeypatch):
    monkeypatch.setattr(subwords, "_FEATURES_AT_ONCE", 7)
    embeddings = np.random.default_rng(1).normal(size=(2**18, 3))
    features = subwords._Features(
        pa.array([*EDGE_CASE_TEXTS[1:], "a a a b", ""]), TrainingConfig()
    )
    expected = [weights @ embeddings[buckets] for buckets, weights in features.bags()]
    np.testing.assert_allclose(features.mean(embeddings), expected, atol=1e-6)


def test_sample_is_bounded_and_balanced_without_truncating_texts(spark):
    docs = make_documents(spark, [f"{n:0100}" for n in range(1000)])
    labels = docs.select("doc_id", (F.col("doc_id") < 10).alias("label"))
    sample = subwords.draw_sample(docs, labels, TrainingConfig(max_rows=50))
    assert len(sample) == 50 and sample["label"].to_pylist().count(True) == 10
    capped = subwords.draw_sample(
        docs.repartition(5), labels, TrainingConfig(max_characters=2050)
    )
    assert capped["text"].to_pylist() == sample["text"].to_pylist()[:20]


def test_quality_classifier_handles_edge_cases(spark, quality_model):
    good, junk = random_text(500, 80), random_text(501, 80).replace(" ", "### ")
    trailing_junk = random_text(502, 2_000) + junk * 3_000
    rows = [
        (-3, good),
        (-2, junk),
        (-1, trailing_junk),
        *enumerate(EDGE_CASE_TEXTS),
        (None, good),
    ]
    docs = make_documents_from_rows(spark, [*rows, rows[0]], "score", "predicted")
    actual = score_quality(docs, quality_model).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert len(actual) == len(rows) + 1 and all(0 <= row.score <= 1 for row in actual)
    assert scores[-3] == scores[None] > 0.9 and max(scores[-2], scores[-1]) < 0.1
    assert scores[0] == scores[1] and scores[3] == scores[4]

    filtered = drop_low_quality(docs, quality_model)
    assert filtered.schema == docs.schema and filtered.count() == sum(
        row.predicted for row in actual
    )
    assert get_physical_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered)
    assert score_quality(docs.limit(0), quality_model).isEmpty()


def test_empty_training_set_yields_default_predictions(spark):
    docs = make_documents(spark, ["some words"])
    model = train_quality(docs, local_frame(spark, [], LABELS_SCHEMA))
    assert score_quality(docs, model).first()[2:] == (pytest.approx(0.5), 1)
    lang_model = train_language_model(make_documents(spark, [], "lang"))
    assert identify_languages(docs, lang_model).first()[2:] == ("und", 0, True)


def test_language_identification_handles_edge_cases(spark, language_model):
    north = random_text(900, 20, ALPHABETS["north"])
    east = random_text(901, 20, ALPHABETS["east"])
    texts = [
        north,
        east.upper(),
        north * 50 + f" {east}" * 9_000,
        None,
        "",
        "12 + 3 🙂",
        "ไทย ภาษา",
    ]
    docs = make_documents_from_rows(
        spark, [*enumerate(texts), (0, north), (None, north)], "lang_pred", "score"
    )
    actual = identify_languages(docs, language_model).orderBy("doc_id").collect()
    assert language_model.classifier.labels == sorted(ALPHABETS)
    assert [row.lang_pred for row in actual[:-1]] == ["north"] * 3 + ["east"] * 2 + [
        "und"
    ] * 3
    assert [row.rejected for row in actual] == [False] * 5 + [True] * 4
    assert actual[-1].lang_pred in ALPHABETS and actual[-2].score == 0
    assert identify_languages(docs.limit(0), language_model).isEmpty()


def test_confidence_is_calibrated_when_labels_are_noisy(spark):
    langs = ["north", "south"]
    labels = [langs[(n + (n % 5 == 0)) % 2] for n in range(4000)]
    rows = [
        (n, random_text(n, 12, ALPHABETS[langs[n % 2]]), label)
        for n, label in enumerate(labels)
    ]
    docs = local_frame(spark, rows, LANGUAGE_DOCS_SCHEMA)
    model = train_language_model(docs.filter("doc_id < 3000"))
    actual = identify_languages(docs.filter("doc_id >= 3000"), model).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in actual])
    assert np.mean([row.score for row in actual]) == pytest.approx(accuracy, abs=0.06)
    assert np.mean([row.rejected for row in actual]) > 0.9


@pytest.mark.parametrize(
    "query, table, label, prediction",
    [
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.document_languages, "documents", "lang", "lang_pred"),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path, query, table, label, prediction
):
    actual = query(spark, corpus.path).orderBy("doc_id").collect()
    true_labels = {row["doc_id"]: row[label] for row in corpus[table]}
    assert [row.doc_id for row in actual] == sorted(corpus.texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    held_out = [row for row in actual if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row[prediction] == true_labels[row.doc_id] for row in held_out])
        >= 0.97
    )

    for name in ("documents", "labels"):
        df = read_corpus_table(spark, corpus.path, name)
        if name == table:
            df = df.withColumn(label, F.when(~is_held_out(), F.col(label)))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    masked_results = query(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.score for row in masked_results] == pytest.approx(
        [row.score for row in actual]
    )
