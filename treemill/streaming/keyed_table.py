"""A Parquet table that supports streaming upserts by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.commits import CommitLog
from treemill.streaming.runner import process_available


class KeyedTable:
    """A merge-on-read table that resolves each key to its latest row.

    Each batch writes only its changed rows, so write cost scales with batch size rather than table
    size. Every ``snapshot_every`` batches, a full snapshot is written instead to keep reads fast.
    """

    def __init__(
        self, folder: str, keys: Sequence[str], snapshot_every: int = 50
    ) -> None:
        self.folder = folder
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self._commits = CommitLog(folder)

    def follow(self, aggregated_df: DataFrame) -> KeyedTable:
        """Upsert all available updates from a streaming aggregation grouped by the table's keys."""
        process_available(aggregated_df, self.folder, self.upsert, "update")
        return self

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Update rows with matching keys and insert the rest. Idempotent per ``batch_id``."""
        batch_ids = self._commits.latest().get("parts", [])
        if batch_id in batch_ids:
            # The batch is already committed, but must still be evaluated to update the state store.
            updates_df.write.save(format="noop", mode="append")
            return
        df = updates_df.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        if len(batch_ids) >= self.snapshot_every:
            df = self._latest(self._read(df.sparkSession, batch_ids).unionByName(df))
            batch_ids = []
        df.write.mode("overwrite").parquet(f"{self.folder}/batch-{batch_id}")
        self._commits.commit(parts=[*batch_ids, batch_id])

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key, as of the last committed batch."""
        batch_ids = self._commits.latest().get("parts")
        if not batch_ids:
            raise FileNotFoundError(f"no batch has been written to {self.folder}")
        return self._latest(self._read(spark, batch_ids)).drop("batch_no")

    def _read(self, spark: SparkSession, batch_ids: list[int]) -> DataFrame:
        return spark.read.parquet(
            *(f"{self.folder}/batch-{batch_id}" for batch_id in batch_ids)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(self.keys).agg(
            F.max_by(F.struct("*"), "batch_no").alias("row")
        )
        return latest_df.select("row.*")
