"""Replay of stored records through a streaming job, for backfills and restart testing."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treemill import storage
from treemill.frames import estimated_bytes, repartition_if_small
from treemill.session import scoped_settings
from treemill.sinks.parquet import DATA_FILE_GLOB, SMALL_ROW_GROUP_OPTIONS
from treemill.storage import MB
from treemill.streaming.records import read_record_stream

Result = TypeVar("Result")

# Target input size per state partition, since each one adds file commit overhead to every batch.
_MIN_STATE_PARTITION_BYTES = 1 * MB
_MAX_STATE_PARTITION_BYTES = 1024 * MB


def replay(
    records: DataFrame, landing_folder: str, job: Callable[[DataFrame], Result]
) -> Result:
    """Write all records to ``landing_folder`` in arbitrary order, running ``job`` on it twice.

    The first run processes about two thirds of the records in two batches. The second resumes from
    the checkpoint and processes the rest. Returns the result of the second run.
    """
    spark = records.sparkSession

    def write_and_run(df: DataFrame, num_batches: int) -> Result:
        num_existing_files = storage.count_entries(landing_folder, DATA_FILE_GLOB)
        repartition_if_small(df, min_tasks=num_batches).write.options(
            **SMALL_ROW_GROUP_OPTIONS
        ).parquet(landing_folder, "append")
        num_new_files = (
            storage.count_entries(landing_folder, DATA_FILE_GLOB) - num_existing_files
        )
        return job(
            read_record_stream(
                spark, landing_folder, math.ceil(num_new_files / num_batches)
            )
        )

    is_late = F.hash("record_id") > 2**31 // 3
    with scoped_settings(
        spark, {"spark.sql.shuffle.partitions": str(_compute_state_partitions(records))}
    ):
        write_and_run(records.filter(~is_late), num_batches=2)
        return write_and_run(records.filter(is_late), num_batches=1)


def _compute_state_partitions(records: DataFrame) -> int:
    size_bytes = estimated_bytes(records)
    num_cores = records.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(
        num_cores, math.ceil(size_bytes / _MIN_STATE_PARTITION_BYTES)
    )
    return max(1, target_partitions, math.ceil(size_bytes / _MAX_STATE_PARTITION_BYTES))
