"""Catalog registration and SQL access for Parquet output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treemill import storage
from treemill.functions.sql import quoted
from treemill.sinks.parquet import PARTITION_GLOB


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Register a Parquet folder as an external table, including its schema and partitions.

    No data is copied. Re-registering replaces the catalog entry, and dropping the table keeps its
    files. Raises ValueError if a managed table has this name, as replacing it would delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(name, path=storage.qualify_path(path), source="parquet")
    if storage.count_entries(path, PARTITION_GLOB):
        spark.catalog.recoverPartitions(name)


def preview_folder(spark: SparkSession, path: str, limit: int = 10) -> DataFrame:
    """Query a Parquet folder by path and return up to ``limit`` rows."""
    return spark.sql(f"SELECT * FROM parquet.{quoted(path)} LIMIT {int(limit)}")
