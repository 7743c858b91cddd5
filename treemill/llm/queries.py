"""Queries that run the operators with production settings on full tables in a warehouse directory.

Results contain digests instead of long texts and id lists, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.llm import byte_bpe, neighbours
from treemill.llm.corpus import is_held_out, read_corpus_table
from treemill.llm.decontamination import Decontaminator
from treemill.llm.jaccard_join import JaccardJoin
from treemill.llm.language import identify_languages, train_language_model
from treemill.llm.pii import PiiFinder
from treemill.llm.pii_seeds import CANDIDATE_RECOGNIZER, SEED_RECOGNIZERS
from treemill.llm.quality import score_quality, train_quality
from treemill.llm.subwords import Classifier
from treemill.llm.token_files import read_token_files, write_token_files
from treemill.llm.token_lengths import length_histogram
from treemill.llm.vocabulary import load_vocabulary
from treemill.staging import new_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
QUERY_SPACING = 20


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, using every 20th embedding as a query."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries)


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary(RANKS_FILE)
    return byte_bpe.encode(
        _read_documents(spark, sf_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.zeroifnull(F.array_max("ends")).cast("long").alias("chars_covered"),
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and its edit distance."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return Decontaminator().find(_read_documents(spark, sf_dir), benchmark)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts per kind and a digest of the seed spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    seed_kinds = [recognizer.kind for recognizer in SEED_RECOGNIZERS]
    pii_spans = PiiFinder().find(_read_documents(spark, sf_dir))
    return pii_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in seed_kinds
        ),
        F.sha2(format_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(CANDIDATE_RECOGNIZER.kind))
        .cast("long")
        .alias("n_discovered"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    scored = score_quality(_read_documents(spark, sf_dir), quality_model(spark, sf_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (Jaccard threshold 0.75, 5-word shingles)."""
    return JaccardJoin().components(_read_documents(spark, sf_dir))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed token files, then read them back and summarize each."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        _read_documents(spark, sf_dir),
        output_dir,
        load_vocabulary(TOKENIZER_FILE),
        END_ID,
    )
    documents = read_token_files(spark, output_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents per token length, with totals, quantiles and retention at that limit."""
    return length_histogram(
        _read_documents(spark, sf_dir), load_vocabulary(TOKENIZER_FILE)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    model = train_language_model(documents.filter(~is_held_out()))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_model(spark: SparkSession, warehouse_dir: str) -> Classifier:
    """Fit the quality classifier on a warehouse's labelled documents, excluding held-out ones."""
    labels = read_corpus_table(spark, warehouse_dir, "labels").filter(~is_held_out())
    return train_quality(_read_documents(spark, warehouse_dir), labels)


def _read_documents(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return read_corpus_table(spark, warehouse_dir, "documents").select("doc_id", "text")
