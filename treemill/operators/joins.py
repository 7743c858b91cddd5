"""Broadcast and salted joins for skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treemill.frames import estimated_bytes
from treemill.functions.keys import salt
from treemill.staging import checkpoint, stage
from treemill.storage import MB

MAX_LOOKUP_BYTES = 4 * MB

# Target size of a hot key's salt buckets, as a fraction of an average shuffle partition. Buckets
# hash to arbitrary partitions, so many small ones are needed to balance the load.
HOT_KEY_PARTITION_FRACTION = 0.05
MIN_SALT_ROWS = 500

_BYTE_SIZE = re.compile(r"(?P<number>-?[0-9]+)(?P<unit>[kmgtp]?)b?")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, row_id_col: str
) -> DataFrame:
    """Left-join a stored lookup table by broadcasting it, even if auto-broadcast is disabled.

    Falls back to :func:`join_skewed` if the lookup table exceeds :data:`MAX_LOOKUP_BYTES`.
    """
    if estimated_bytes(lookup_df) <= MAX_LOOKUP_BYTES:
        return df.join(F.broadcast(lookup_df), join_key, "left")
    return join_skewed(df, lookup_df, [join_key], row_id_col, costly=True)


def join_skewed(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    row_id_col: str,
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Return the same result as a plain join, handling hot keys (including null) in ``left_df``.

    If ``right_df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``, it is
    broadcast and ``left_df`` isn't shuffled. ``right_df`` must be a stored table, or a subset or
    aggregate of one, so that file sizes give an upper bound on its size.

    Above the threshold, hot keys are salted by ``row_id_col`` and their rows in ``right_df`` are
    replicated once per salt; other keys are joined normally. Salting reads ``left_df`` twice, so
    set ``costly`` to stage it first if it is expensive to recompute. ``how`` must be ``left``,
    ``inner``, ``semi`` or ``anti``.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be salted")
    if fits_broadcast(right_df):
        return left_df.join(F.broadcast(right_df), list(join_keys), how)
    return _join_salted(
        stage(left_df) if costly else left_df, right_df, join_keys, row_id_col, how
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    threshold = _BYTE_SIZE.fullmatch(setting.strip().lower())
    exponent = "bkmgtp".index(threshold["unit"] or "b")
    return estimated_bytes(df) <= int(threshold["number"]) * 1024**exponent


def _join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    row_id_col: str,
    how: str,
) -> DataFrame:
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in join_keys)).alias(
        "key_hash"
    )
    key_counts = left_df.groupBy(key_hash).count()
    rows_per_partition = key_counts.agg(F.sum("count")).scalar() / num_partitions
    rows_per_salt = F.greatest(
        rows_per_partition * HOT_KEY_PARTITION_FRACTION, F.lit(MIN_SALT_ROWS)
    )
    hot_keys = key_counts.select(
        "key_hash", F.ceil(F.col("count") / rows_per_salt).alias("salts")
    )
    # Safe to broadcast: the keys' row fractions sum to one, so there are at most
    # num_partitions / HOT_KEY_PARTITION_FRACTION hot keys.
    hot_keys = F.broadcast(checkpoint(hot_keys.filter(F.col("salts") > 1)))

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        joined_df = df.select("*", key_hash).join(hot_keys, "key_hash", "left")
        return joined_df.select(*df.columns, salt_expr.alias("salt"))

    num_salts = F.coalesce("salts", F.lit(1))
    salted_left_df = add_salt(left_df, salt(row_id_col, num_salts))
    salted_right_df = add_salt(right_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_left_df.join(salted_right_df, [*join_keys, "salt"], how).drop("salt")
