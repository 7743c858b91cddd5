"""Helpers for running a streaming query over all available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from treemill.session import scoped_settings

# These streams have no watermark, so their state is unbounded and must be stored off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_landing_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for a landing folder where fully written files arrive in any order."""
    # By default Spark silently skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def process_available(
    stream_df: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    poll_seconds: int | None = None,
) -> None:
    """Resume from the checkpoint in ``folder`` and block until all available input is processed.

    If ``poll_seconds`` is set, keep polling at that interval until the query is stopped.
    After a failure, Spark passes the last batch to ``on_batch`` again with the same batch ID.
    """
    spark = stream_df.sparkSession
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
    }
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    if poll_seconds:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with scoped_settings(spark, _ROCKSDB_STATE_SETTINGS | listing_settings):
        query = writer.start(checkpointLocation=f"{folder}/_progress")
        try:
            query.awaitTermination()
        finally:
            query.stop()
