"""Deduplicate and classify rows that share a business key.

All operators partially aggregate before shuffling, so a key with many versions doesn't cause
skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treemill.operators.joins import join_skewed
from treemill.staging import stage


def keep_latest(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``, with the key's row count in ``version_count``.

    Uses a single aggregation, so it also supports streaming DataFrames.
    """
    row_struct = F.struct(*(name for name in df.columns if name != key))
    latest_df = df.groupBy(key).agg(
        F.max_by(row_struct, F.struct(*order_by)).alias("version"),
        F.count("*").alias("version_count"),
    )
    return latest_df.select(key, "version.*", "version_count")


def keep_first(
    df: DataFrame, key: str, loaded_at_col: str, row_id_col: str
) -> DataFrame:
    """Return the earliest row per key, with the key's distinct row ID count in ``version_count``.

    Ties are broken by the lowest row ID. Rows with a null key aren't versions of each other, so
    they are deduplicated by row ID instead.
    """
    has_key = F.col(key).isNotNull()
    grouped = df.groupBy(
        has_key.alias("has_key"), F.coalesce(key, row_id_col).alias("group")
    )
    earliest_df = grouped.agg(
        F.min_by(F.struct("*"), F.struct(loaded_at_col, row_id_col)).alias("version")
    )
    counts = grouped.agg(F.count_distinct(row_id_col).alias("version_count")).hint(
        "merge"
    )
    return earliest_df.join(counts, ["has_key", "group"]).select(
        "version.*", "version_count"
    )


def classify_duplicates(records: DataFrame, key: str) -> DataFrame:
    """Classify records with a duplicate key as ``resent`` or ``revised``.

    Requires ``record_id``, ``received_at`` and ``content_hash`` columns. Returns one row for every
    record after the first per key. A record is ``resent`` if an earlier one has the same key and
    content, with the first such record in ``same_as_record_id``; otherwise it is ``revised``.
    """
    records = stage(records.select("record_id", "received_at", key, "content_hash"))
    first_by_content = records.groupBy(key, "content_hash").agg(
        F.min_by("record_id", F.struct("received_at", "record_id")).alias("original_id")
    )
    first_by_key = (
        records.groupBy(key)
        .agg(
            F.min(F.struct("received_at", "record_id")).alias("first"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .select(key, F.col("first.record_id").alias("first_record_id"))
    )
    duplicates = join_skewed(records, first_by_key, [key], "record_id", "inner")
    duplicates = duplicates.filter(F.col("record_id") != F.col("first_record_id"))
    matched_df = join_skewed(
        duplicates, first_by_content, [key, "content_hash"], "record_id", costly=True
    )
    same_as_id = F.nullif(F.col("original_id"), F.col("record_id"))
    return matched_df.select(
        "record_id",
        key,
        "first_record_id",
        same_as_id.alias("same_as_record_id"),
        F.when(same_as_id.isNull(), "revised").otherwise("resent").alias("repeat_kind"),
    )
