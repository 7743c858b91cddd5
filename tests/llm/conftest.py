from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from treemill.llm.queries import TOKENIZER_FILE
from treemill.llm.vocabulary import load_vocabulary


class Corpus:
    """Read the tables in a warehouse directory as lists of dictionaries."""

    def __init__(self, name: str):
        self.path = str(Path(os.environ["TEST_DATA_DIR"], name))

    def __getitem__(self, table: str) -> list[dict]:
        return pq.read_table(f"{self.path}/{table}.parquet").to_pylist()

    @property
    def texts(self) -> dict[int, str | None]:
        return {row["doc_id"]: row["text"] for row in self["documents"]}


@pytest.fixture(scope="session")
def corpus():
    return Corpus("sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def plain_encode():
    """Return a reference encoder that passes the full text directly to ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcasts so every lookup uses its fallback path for large tables."""
    monkeypatch.setattr("treemill.llm.corpus.MAX_LOOKUP_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
