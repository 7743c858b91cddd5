import base64
import hashlib
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    random_text,
    make_documents_from_rows,
)
from treemill.frames import local_frame
from treemill.llm import byte_bpe, queries
from treemill.llm.vocabulary import load_vocabulary

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def by_ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encode_batch():
    vocabulary = load_vocabulary(queries.RANKS_FILE)
    encoder = byte_bpe.Encoder(vocabulary.definition, vocabulary.token_bytes)

    def encode(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert encoder.count(pa.array(texts)).tolist() == np.diff(offsets).tolist()
        return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]

    return encode


def test_word_splitting_preserves_token_ids(encode_batch, by_ranks, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_BYTES", 2000)
    rng = random.Random(1)
    fragments = [*"  \n\t'stlreAé1.,  　\x1c\x85日", "'ll", " the", "ing", "🙂"]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
        ]
        assert encode_batch(texts) == list(map(by_ranks, texts))


def test_encoding_matches_tiktoken_across_unicode_scripts(encode_batch, by_ranks):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 97)]
    texts = [f"a{chr(code_point)}'s {chr(code_point)}  1" for code_point in code_points]
    assert encode_batch(texts) == list(map(by_ranks, texts))


def test_ids_and_offsets_match_tokenizers_and_round_trip(
    spark, vocabulary, plain_encode
):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 60_000), "x" * 50_000]
    encoded = byte_bpe.encode(make_documents(spark, texts, "ids", "starts"), vocabulary)
    rows = byte_bpe.decode(encoded, vocabulary).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        expected = plain_encode(text)
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )
        assert (row.decoded_text, row.decoded_bytes) == (
            text or "",
            (text or "").encode(),
        )


def test_decode_handles_partial_utf8_and_invalid_ids(spark, vocabulary, plain_encode):
    ids = plain_encode("a語").ids
    sequences = [ids, ids[:-1], ids[-1:], [], None, [None], [-1], [64, 10**6], [50256]]
    schema = "n int, ids array<int>, decoded_text string"
    df = local_frame(
        spark, [(n, sequence, "old") for n, sequence in enumerate(sequences)], schema
    )
    actual = byte_bpe.decode(df, vocabulary).orderBy("n").collect()
    expected = ["a語", "a�", "�", "", None, None, None, None, "<|endoftext|>"]
    assert [row.decoded_text for row in actual] == expected
    assert actual[1].decoded_bytes + actual[2].decoded_bytes == "a語".encode()


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    docs = make_documents_from_rows(spark, [(1, "a"), (1, "a"), (None, "b")])
    encoded = byte_bpe.encode(docs, vocabulary, offsets=False)
    assert sorted(map(tuple, encoded.collect()), key=str) == [
        (1, [64]),
        (1, [64]),
        (None, [65]),
    ]
    assert "Exchange" not in get_physical_plan(byte_bpe.decode(encoded, vocabulary))
    assert byte_bpe.decode(
        byte_bpe.encode(docs.limit(0), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_lossy_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_corpus_round_trip(spark, corpus, by_ranks):
    def build_expected_row(text):
        ids = by_ranks(text)
        digests = (
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, ids)), text)
        )
        return len(ids), *digests, len(text)

    actual = {
        row[0]: row[1:] for row in queries.bpe_round_trip(spark, corpus.path).collect()
    }
    assert actual == {
        doc_id: build_expected_row(text or "") for doc_id, text in corpus.texts.items()
    }
