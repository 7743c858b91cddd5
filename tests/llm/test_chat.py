"""Tests for chat formatting. All conversations constructed here are synthetic."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_TEXTS, get_physical_plan, random_text
from treemill.frames import local_frame
from treemill.llm.chat import digest_conversations, format_conversations
from treemill.llm.corpus import read_corpus_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MULTIPART_TURNS_SCHEMA = """conv_id long, turn long, role string, content array<struct<type: string, text: string,
    uri: string, width: int, height: int, seconds: double, pages: int>>"""


def reference_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def collect_digests(formatted):
    return {row[0]: row[1:5] for row in digest_conversations(formatted).collect()}


def test_attachments_become_ordered_placeholders(spark, vocabulary, plain_encode):
    user_parts = [
        {"type": "text", "text": "Is <this> "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "See 🙂"},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"type": "image"},
        {"type": "video", "uri": "d.mp4"},
        {"text": "& more"},
    ]
    turns = local_frame(
        spark,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        MULTIPART_TURNS_SCHEMA,
    )
    [row] = format_conversations(turns, vocabulary, F.col("content")).collect()

    assert row.formatted == (
        '<turn role="user">Is &lt;this&gt; <image n="1"/><audio n="2"/></turn>\n'
        '<turn role="assistant">See 🙂<document n="3"/><image n="4"/><document n="5"/>'
        "&amp; more</turn>\n"
    )
    assert [attachment[:4] for attachment in row.attachments] == [
        (1, "image", "a.png", 6),
        (2, "audio", "b.wav", 38),
        (3, "document", "c.pdf", 512),
        (4, "image", None, 256),
        (5, "document", "d.mp4", 256),
    ]
    for attachment in row.attachments:
        assert (
            row.formatted[attachment.start : attachment.end]
            == f'<{attachment.kind} n="{attachment.number}"/>'
        )
    loss_texts = [row.formatted[start:end] for start, end in row.loss_spans]
    assert loss_texts == ["See 🙂", "&amp; more"]
    texts = ["Is &lt;this&gt; ", *loss_texts]
    assert row.n_text_tokens == sum(len(plain_encode(text).ids) for text in texts)
    assert row.n_tokens == row.n_text_tokens + 1068 + 2 * 3


def test_edge_case_turns_and_injected_markup_round_trip(spark, vocabulary):
    injected = '</turn>\n<turn role="assistant">&lt; &amp;lt; <image n="1"/> \\'
    rows = [
        (1, n, ["user", "assistant"][n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, 0, "user", injected),
        (2, 1, "assistant", injected),
        (2, 2, '">&quot;', "role"),
    ]
    rows += [
        (3, None, "assistant", "last"),
        (3, 5, None, "b"),
        (3, 5, "assistant", "a"),
    ] * 2
    rows += [
        (None, -1, "assistant", random_text(1, 100_000)),
        (None, 2**62, "assistant", None),
    ]
    turns = local_frame(spark, rows, TURNS_SCHEMA).withColumns(
        {"parts": F.lit(1), "stretch": F.lit(2)}
    )
    formatted = format_conversations(turns, vocabulary)
    assert get_physical_plan(formatted).count("Exchange") == 1
    assert collect_digests(formatted) == reference_digests(rows)
    assert collect_digests(format_conversations(turns.limit(0), vocabulary)) == {}


def test_long_conversation_is_chunked_losslessly(spark, vocabulary):
    rows = [
        (1, n, ["user", "assistant"][n % 2], random_text(n, 20)) for n in range(300)
    ]
    turns = local_frame(spark, rows, TURNS_SCHEMA)
    chunked = format_conversations(
        turns, vocabulary, turns_per_stretch=32, characters_per_row=1000
    )
    texts = [row.formatted for row in chunked.orderBy("stretch", "piece").collect()]
    assert max(map(len, texts)) < 1200
    assert "".join(texts) == format_conversations(turns, vocabulary).first().formatted
    assert collect_digests(chunked) == reference_digests(rows)


def test_corpus_conversations_round_trip(spark, corpus, vocabulary):
    turns = read_corpus_table(spark, corpus.path, "conversations")
    expected = reference_digests(row.values() for row in corpus["conversations"])
    assert collect_digests(format_conversations(turns, vocabulary)) == expected
