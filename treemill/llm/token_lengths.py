"""Exact token statistics for a corpus, computed from a histogram of document token counts.

The corpus is tokenized once. Tasks pre-aggregate document counts by length before the shuffle, so
a very common length causes no skew. All later queries read only the histogram.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treemill.llm.byte_bpe import count_tokens
from treemill.llm.vocabulary import Vocabulary
from treemill.staging import stage

# Suffix sums are computed within buckets of this many lengths. A text has under 2**31 bytes, so
# there are at most 2**17 buckets.
_LENGTHS_PER_BUCKET = 2**14


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct token count; see :func:`with_suffix_sums`.

    A null or empty text has length 0. All rows are counted, including duplicates and rows with a
    null id. Other columns are ignored. Empty input produces no rows.
    """
    lengths = count_tokens(docs, vocabulary)
    return with_suffix_sums(
        stage(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    )


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add these columns to a table of distinct lengths ``n_tokens`` and their ``n_docs``:

    - ``docs_longer``, ``tokens_longer``: the number of longer documents and their total tokens;
    - ``next_length``: the next larger length, null in the last row;
    - ``total_docs``, ``total_tokens``: totals for the whole corpus;
    - ``quantile``: the fraction of documents of this length or shorter;
    - ``truncated_total``: the tokens remaining if every document is truncated to this length.
    """
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    bucketed = counts.select(
        length, n_docs, F.floor(length / _LENGTHS_PER_BUCKET).alias("band")
    )
    preceding = (Window.unboundedPreceding, -1)
    higher_buckets = Window.orderBy(F.desc("band")).rowsBetween(*preceding)
    all_buckets = higher_buckets.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    longer_in_bucket = (
        Window.partitionBy("band").orderBy(length.desc()).rowsBetween(*preceding)
    )
    bucket_totals = bucketed.groupBy("band").agg(
        F.sum(n_docs).alias("docs"),
        F.sum(n_docs * length).alias("tokens"),
        F.min(length).alias("low"),
    )
    bucket_suffix_sums = bucket_totals.select(
        "band",
        F.zeroifnull(F.sum("docs").over(higher_buckets)).alias("docs"),
        F.zeroifnull(F.sum("tokens").over(higher_buckets)).alias("tokens"),
        F.min("low").over(higher_buckets).alias("low"),
        F.sum("docs").over(all_buckets).alias("total_docs"),
        F.sum("tokens").over(all_buckets).alias("total_tokens"),
    )
    suffix_sums = bucketed.join(F.broadcast(bucket_suffix_sums), "band").select(
        length,
        n_docs,
        (F.col("docs") + F.zeroifnull(F.sum(n_docs).over(longer_in_bucket))).alias(
            "docs_longer"
        ),
        (
            F.col("tokens")
            + F.zeroifnull(F.sum(n_docs * length).over(longer_in_bucket))
        ).alias("tokens_longer"),
        F.coalesce(F.min(length).over(longer_in_bucket), "low").alias("next_length"),
        "total_docs",
        "total_tokens",
    )
    return suffix_sums.withColumns(
        {
            "quantile": _cumulative_docs() / F.col("total_docs"),
            "truncated_total": _tokens_after_truncation(length),
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares lie between 0 and 1")
    decimals = F.array(*(F.lit(Decimal(str(p))) for p in probabilities)).cast(
        "array<decimal(16,15)>"
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    return (
        histogram.withColumn("share", F.explode(decimals))
        .filter(
            rank.between(_cumulative_docs() - F.col("n_docs") + 1, _cumulative_docs())
        )
        .select(F.col("share").cast("double"), "n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``.

    Each limit uses the histogram row with the largest length within it, or else the first row.
    """
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit cannot be negative")
    limit = F.col("context_limit")
    total_docs = F.col("total_docs")
    truncates_all = (limit < F.col("n_tokens")) & (
        _cumulative_docs() == F.col("n_docs")
    )
    in_range = (limit >= F.col("n_tokens")) & F.coalesce(
        limit < F.col("next_length"), F.lit(True)
    )
    tokens_kept = F.when(truncates_all, limit * total_docs).otherwise(
        _tokens_after_truncation(limit)
    )
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .filter(truncates_all | in_range)
        .select(
            limit,
            F.when(truncates_all, total_docs)
            .otherwise(F.col("docs_longer"))
            .alias("docs_cut"),
            tokens_kept.alias("tokens_kept"),
            (F.col("total_tokens") - tokens_kept).alias("tokens_lost"),
        )
    )


def _cumulative_docs() -> Column:
    return F.col("total_docs") - F.col("docs_longer")


def _tokens_after_truncation(limit: Column) -> Column:
    return F.col("total_tokens") - F.col("tokens_longer") + limit * F.col("docs_longer")
