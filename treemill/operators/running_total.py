"""Compute a global running total without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treemill.staging import checkpoint


def with_exclusive_running_total(
    df: DataFrame, order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows by ``order_by``, which must be unique.

    Rows are range-partitioned into roughly equal sizes. Each partition computes a local running
    total and adds the total of the preceding partitions as an offset. The offsets are broadcast,
    with one row per shuffle partition. ``df`` is read twice: to sample the range boundaries and
    to repartition.
    """
    partitioned_df = df.repartitionByRange(order_by)
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    offset_window = Window.orderBy("range").rowsBetween(*frame_bounds)
    local_window = (
        Window.partitionBy("range").orderBy(order_by).rowsBetween(*frame_bounds)
    )
    offsets = (
        checkpointed_df.groupBy("range")
        .agg(F.sum(value_col).alias("total"))
        .select(
            "range", F.zeroifnull(F.sum("total").over(offset_window)).alias("offset")
        )
    )
    total = F.col("offset") + F.zeroifnull(F.sum(value_col).over(local_window))
    return checkpointed_df.join(F.broadcast(offsets), "range").select(
        *df.columns, total.alias(output_col)
    )
