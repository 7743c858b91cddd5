"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the previous stage's output and the warehouse directory containing the labels and
benchmark tables. Stage output is checkpointed to Parquet, so losing an executor recomputes at most
part of one stage. All stages except the last preserve their input columns, including any extra
ones, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.llm import byte_bpe
from treemill.llm.corpus import read_corpus_table
from treemill.llm.decontamination import Decontaminator
from treemill.llm.jaccard_join import JaccardJoin
from treemill.llm.pii import PiiFinder
from treemill.llm.quality import drop_low_quality
from treemill.llm.queries import RANKS_FILE, quality_model
from treemill.llm.vocabulary import load_vocabulary
from treemill.staging import new_folder, stage_once


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows, scoring each independently and treating null text as empty."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per cluster; rows with no words or no ID pass through."""
    return JaccardJoin().drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item; null and empty texts never match."""
    return Decontaminator().drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders and update ``n_chars``; rows without PII are unchanged."""
    return PiiFinder().redact(docs, length_column="n_chars")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and a hash of the decoded bytes; null text yields no tokens."""
    vocabulary = load_vocabulary(RANKS_FILE)
    return byte_bpe.encode(docs, vocabulary, offsets=False, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the warehouse's ``documents`` table."""
    return run_with_checkpoints(spark, sf_dir, new_folder(spark, "pipeline"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work_folder: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under its name in ``work_folder``.

    Rerunning with the same directory resumes after the last completed stage, so new input
    requires a new directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = stage_once(
            spark, f"{work_folder}/{name}", partial(apply_stage, spark, docs, sf_dir)
        )
    return docs
