"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    make_documents_from_rows,
)
from treemill.llm import queries
from treemill.llm.pii import KINDS, PiiFinder
from treemill.llm.pii_seeds import find_mentions


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    products = (
        digit * (1 + n % 2) for n, digit in enumerate(extract_digits(value)[::-1])
    )
    return sum(sum(divmod(product, 10)) for product in products) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(extract_digits(v)) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def test_seed_spans_match_reference_regexes_on_random_texts(spark):
    rng = random.Random(1)
    fragments = [*"a_@@..-+ ()0🙂", "25", "256", "007", "1.2.3.4", "x@y.z", "+49"]
    fragments.append("4111 1111 1111 1111")
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.999.1.2.3.4"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    actual = (
        PiiFinder()
        .find(make_documents(spark, texts, "spans", "digest"))
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, actual, strict=True):
        assert [span for span in row.spans if span.kind != "id"] == reference_pii_spans(
            text
        )
        for id_span in (span for span in row.spans if span.kind == "id"):
            assert (
                sum(
                    id_span.start < other.end and other.start < id_span.end
                    for other in row.spans
                )
                == 1
            )


def test_bootstraps_new_identifiers_from_seed_contexts(spark, no_broadcasts):
    seeds = [f"please ring +44 20 7946 01{n:02}" for n in range(60)]
    first_hop = [f"please ring 555-01{n:02}. Mobile is 555-01{n:02}" for n in range(12)]
    candidates = [
        "mobile is 555-0199",
        "please ring twice",
        "please ring 2024-01-31",
        "part AB-12345",
    ]
    bylines = ["written by ann@example.org"] * 50 + ["written by QX-998877"]
    docs = make_documents(spark, [*seeds, *first_hop, *candidates, *bylines])

    def collect_redacted_texts(iterations):
        return {row.text for row in PiiFinder(iterations).redact(docs).collect()}

    base_expected = {
        "please ring [PHONE]",
        "please ring [ID]. Mobile is [ID]",
        "written by [EMAIL]",
    }
    base_expected |= {*candidates[1:], bylines[-1]}
    assert collect_redacted_texts(1) == base_expected | {candidates[0]}
    assert collect_redacted_texts(2) == base_expected | {"mobile is [ID]"}


def test_redaction_preserves_non_pii_data(spark):
    text = "﻿🙂 ann@example.org﻿é +1 (555) 555-0100, 10.0.0.1@example.org."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (20, "clean"),
        (None, "192.0.2.7"),
    ]
    docs = make_documents_from_rows(spark, rows, "spans", "row", "digest").withColumn(
        "n_chars", F.lit(-1)
    )
    redacted = PiiFinder().redact(docs, "n_chars")
    redactions = {text: "﻿🙂 [EMAIL]﻿é [PHONE], [EMAIL].", "192.0.2.7": "[IP]"}
    expected = [
        (
            n,
            redactions.get(raw, raw),
            *["extra"] * 3,
            len(redactions[raw]) if raw in redactions else -1,
        )
        for n, raw in rows
    ]
    assert redacted.dtypes == docs.dtypes
    assert sorted(map(tuple, redacted.collect()), key=str) == sorted(expected, key=str)


def test_avoids_quadratic_time_on_long_runs_and_many_spans(spark):
    runs = [
        "a" * 300_000 + " @",
        "1" * 300_000 + " .1",
        "1-" * 150_000,
        "+1" + " " * 300_000,
    ]
    runs += ["a-" * 150_000 + " 1", "1 " * 150_000 + "1a", "(1) " * 100_000]
    texts = [*runs, "x@y" + ".z" * 150_000, "é a@b.c" * 30_000]
    actual = (
        PiiFinder().redact(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in actual] == [*runs, "[EMAIL]", "é [EMAIL]" * 30_000]


def test_handles_empty_input_and_scans_without_python_udfs(spark):
    assert PiiFinder().find(make_documents(spark, [])).isEmpty()
    scan = spark.range(3).select(find_mentions(F.col("id").cast("string")))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(scan))


def test_corpus_spans_match_reference(spark, corpus):
    texts = corpus.texts
    actual = queries.personal_data(spark, corpus.path).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert set(serialized) <= set(row.spans.split(","))
