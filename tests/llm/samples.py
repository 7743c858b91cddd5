"""Synthetic test documents."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.frames import local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "It's  they'll\n\n 'S   x 　y   z\x1c \x85 q   ",
    "naïve café Ünï 日本語のテキスト 🙂👩‍👩‍👧 ﻿�\x00 é",
    "a <|endoftext|> b 12345 3.14 x2y",
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_cols: str
) -> DataFrame:
    """Create documents with IDs starting at 0, adding ``extra_cols`` to test name collisions."""
    return make_documents_from_rows(spark, enumerate(texts), *extra_cols)


def make_documents_from_rows(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    docs = local_frame(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: F.lit("extra") for name in extra_cols})


def random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
