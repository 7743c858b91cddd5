"""Helpers for surrogate keys, key salting and row numbering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of low bits monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def interleaved_id(num_partitions: int) -> Column:
    """Return a unique row ID for a DataFrame with at most ``num_partitions`` partitions.

    Spark's built-in IDs skip billions of values per partition, so a long series of loads would
    exhaust the ID range.
    """
    return row_index_in_partition() * num_partitions + F.spark_partition_id()


def hash_key(*cols: Column | str) -> Column:
    """Return a deterministic key: the hex SHA-256 of the non-null values joined by ``|``."""
    return F.sha2(F.concat_ws("|", *cols), 256)


def salt(row_id: Column | str, num_buckets: Column | int) -> Column:
    """Return a uniform salt in ``[0, num_buckets)``. Hashing keeps it stable across retries."""
    return F.pmod(F.xxhash64(row_id), F.lit(num_buckets))


def salted_key(
    key: Column | str, row_id: Column | str, num_buckets: int = 10
) -> Column:
    """Return ``<key>_<salt>`` to split a skewed key into ``num_buckets`` keys. Nulls stay null."""
    return F.concat(key, F.lit("_"), salt(row_id, num_buckets).cast("string"))
