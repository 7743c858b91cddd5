"""SparkSession creation, temporary config overrides and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
V = TypeVar("V")

# XML names and mapped column names may differ only in case. Parsing is still correct without this
# setting, but must first scan every record for such names.
CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}

# Adaptive query execution (AQE) coalesces partitions by byte size. Lower the minimum to preserve
# parallelism when the data is small but rows are expensive to compute or write.
USE_ALL_CORES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

MAX_CONCURRENT_JOBS = 8

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Shuffle data is several times larger than the same rows in Parquet.
_SHUFFLE_EXPANSION_FACTOR = 8
# Cap the partition count, since Spark estimates data of unknown size at exabytes.
_MAX_INITIAL_PARTITIONS = 10_000

_DEFAULTS = {
    **CASE_SENSITIVE,
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a case-sensitive UTC session; if ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("treemill").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return settings that keep partitions near the advisory size in a join over ``input_bytes``.

    AQE coalesces small partitions but does not split uniformly large ones, so the initial partition
    count must be high enough. It is never lower than the session's configured count.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    target_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    required = min(
        input_bytes * _SHUFFLE_EXPANSION_FACTOR // target_bytes + 1,
        _MAX_INITIAL_PARTITIONS,
    )
    configured = spark.conf.get(
        _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    return {_INITIAL_PARTITIONS_KEY: str(max(required, int(configured)))}


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
