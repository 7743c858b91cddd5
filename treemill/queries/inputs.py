"""Helpers for reading query inputs from the warehouse's archived files and loaded tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.plans.feeds import ORDER_TABLES
from treemill.sinks.xml_files import write_whole_files
from treemill.sources.tables import read_table
from treemill.staging import new_folder

STORED_TABLES = ("stored_orders", "stored_items", "stored_tags")


def read_stored_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Read the previously loaded main, item and tag tables, keyed by stored table name."""
    return {name: read_table(spark, warehouse, name) for name in STORED_TABLES}


def read_standard_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Read the stored main, item and tag tables, keyed by their names in the standard mapping."""
    return dict(
        zip(
            (t.name for t in ORDER_TABLES),
            read_stored_tables(spark, warehouse).values(),
        )
    )


def restore_files(archive: DataFrame, folder: str | None = None) -> str:
    """Write each row of a file archive as ``<file_id>.xml``, and return the folder."""
    folder = folder or new_folder(archive.sparkSession, "files")
    content_col = "file_text" if "file_text" in archive.columns else "file_bytes"
    files = archive.selectExpr(
        "concat(file_id, '.xml') AS file_name", f"{content_col} AS content"
    )
    write_whole_files(files, folder)
    return folder


def file_id(source_col: str = "source_file") -> Column:
    """Extract the archive's file ID from the name of a restored file or one of its chunks."""
    return (
        F.regexp_extract(source_col, r"\A-?[0-9]+", 0).cast("bigint").alias("file_id")
    )
