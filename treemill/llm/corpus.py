"""Shared operator utilities: corpus table access, text sanitization and per-worker state."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.frames import estimated_bytes, repartition_if_small
from treemill.llm.arrays import MAX_BATCH_BYTES, release_memory, text_batch_slices
from treemill.operators.joins import MAX_LOOKUP_BYTES, join_skewed

# One in every FOLDS documents is held out from all training to evaluate accuracy.
FOLDS = 5

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(
    spark: SparkSession, warehouse: str, table_name: str
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``conversations`` or ``embeddings``."""
    return spark.read.parquet(f"{warehouse}/{table_name}.parquet")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the full sanitized ``text`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def is_held_out() -> Column:
    """Return whether a document is held out, based on ``doc_id``. Null ids are always held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % FOLDS == 0, F.lit(True))


def deduplicate_by_key(df: DataFrame, key: str, tie_breaker: Column) -> DataFrame:
    """Keep the row with the smallest ``tie_breaker`` per ``key``, plus all rows with a null key.

    The duplicate check reads only the key column, and full rows are shuffled only if it finds any.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    deduplicated_df = keyed_df.groupBy(key).agg(
        F.min_by(F.struct("*"), tie_breaker).alias("row")
    )
    return deduplicated_df.select("row.*").union(df.filter(F.col(key).isNull()))


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a stored table's files are small; otherwise use a shuffle join."""
    return (
        F.broadcast(stored_df)
        if estimated_bytes(stored_df) <= MAX_LOOKUP_BYTES
        else stored_df
    )


def join_stored_table(
    df: DataFrame, stored_df: DataFrame, join_key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Join a stored table on a possibly skewed key: broadcast if small, otherwise a salted join."""
    if estimated_bytes(stored_df) <= MAX_LOOKUP_BYTES:
        return df.join(F.broadcast(stored_df), join_key, how)
    return join_skewed(df, stored_df, [join_key], row_id, how)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a byte limit.

    Spark's default of 10,000 documents per batch uses several hundred megabytes per executor. The
    setting is read at execution time, so it must remain set after the plan is built.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * MAX_BATCH_BYTES))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches of any size into batches with a few megabytes of ``text`` each."""
    gc.collect()
    release_memory()
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"]):
            yield batch[row_slice]
    release_memory()


def map_texts(
    docs: DataFrame, batch_fn: Callable[[pa.Array], dict[str, Any]], fields: str
) -> DataFrame:
    """Apply ``batch_fn`` to small text batches and return ``doc_id`` plus its output ``fields``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **batch_fn(batch["text"])}
            )

    configure_arrow_batch_size(docs.sparkSession)
    return repartition_if_small(select_id_and_text(docs)).mapInArrow(
        map_batches, f"doc_id long, {fields}"
    )


class PerWorker:
    """An object built lazily from broadcast data once per Python worker and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call only when no pending plan depends on it."""
        self._shared.destroy()
