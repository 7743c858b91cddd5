"""Staging of intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from treemill import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COMMIT_MARKER = "_finished.json"

# Stored as a thread-local property to isolate jobs that share a session.
_TEMP_PARENT_SETTING = "treemill.staging.parent"


def get_staging_root(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``, or else one in the SQL warehouse."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        folder = storage.qualify_path(
            f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
        )
        if folder.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return storage.qualify_path(folder)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the staging root without creating it."""
    temp_parent = spark.sparkContext.getLocalProperty(_TEMP_PARENT_SETTING)
    parent = temp_parent or f"{get_staging_root(spark)}/treemill"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder under the staging root."""
    return storage.temporary_folder(f"{get_staging_root(spark)}/treemill")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame so it can be reused without recomputation."""
    get_staging_root(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, which provides column pruning and size statistics."""
    path = new_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return the result committed in ``folder``, running ``compute`` first if there is none.

    Each attempt writes to its own subfolder and takes effect only once the commit marker references
    it, so a run can safely be interrupted and restarted at any point. Intermediate data staged by
    ``compute`` is deleted afterwards.
    """
    marker_path = f"{folder}/{_COMMIT_MARKER}"
    if not storage.exists(marker_path):
        attempt_name = f"attempt-{uuid.uuid4().hex}"
        with _temporary_staging(spark):
            df = compute()
            df.write.parquet(f"{folder}/{attempt_name}")
        storage.write_text_atomic(
            marker_path,
            json.dumps({"table": attempt_name, "schema": df.schema.jsonValue()}),
        )
    commit = json.loads(storage.read_text(marker_path))
    schema = StructType.fromJson(commit["schema"])
    return spark.read.schema(schema).parquet(f"{folder}/{commit['table']}")


@contextmanager
def _temporary_staging(spark: SparkSession) -> Iterator[None]:
    """Redirect new staging paths to a temporary folder that is deleted on exit."""
    sc = spark.sparkContext
    previous_parent = sc.getLocalProperty(_TEMP_PARENT_SETTING)
    with scratch_folder(spark) as temp_parent:
        sc.setLocalProperty(_TEMP_PARENT_SETTING, temp_parent)
        try:
            yield
        finally:
            sc.setLocalProperty(_TEMP_PARENT_SETTING, previous_parent)
