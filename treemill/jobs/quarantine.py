"""Quarantine or drop corrupt records so that the valid ones can still be processed."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from treemill.frames import union_all
from treemill.functions.tree import record_parse_error
from treemill.operators.extract import extract_table
from treemill.operators.parse import CORRUPT_RECORD, parse_records
from treemill.plans.feeds import TEXT, Feed
from treemill.plans.layout import Layout
from treemill.plans.mapping import TableSpec
from treemill.sinks.parquet import WrittenTable, write_partitioned_records, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineReport:
    """The quarantined and passed records as written; both have a ``feed`` column."""

    quarantined: DataFrame
    passed: DataFrame
    corrupt_counts: dict[str, int]


def quarantine(feeds: Mapping[Feed, DataFrame], output_folder: str) -> QuarantineReport:
    """Partition records into ``verdict=quarantined`` and ``verdict=passed``, by feed, in one pass.

    A quarantined record keeps its source metadata and raw XML, and ``reason`` holds the parse
    error and its location.
    """
    validated_df = union_all(
        records.withColumns(
            {
                "reason": record_parse_error("record_xml", feed.row_tag),
                "feed": F.lit(feed.name),
            }
        )
        for feed, records in feeds.items()
    ).withColumn("verdict", F.nvl2("reason", F.lit("quarantined"), F.lit("passed")))

    is_corrupt = F.col("verdict") == "quarantined"
    metrics = {
        feed.name: F.count_if(is_corrupt & (F.col("feed") == feed.name))
        for feed in feeds
    }
    written_df, corrupt_counts = write_partitioned_records(
        validated_df, output_folder, ["verdict", "feed"], metrics
    )
    log.info("corrupt records per feed: %s", corrupt_counts)
    return QuarantineReport(
        written_df.filter(is_corrupt).drop("verdict"),
        written_df.filter(~is_corrupt).drop("verdict", "reason"),
        corrupt_counts,
    )


def load_strictly(
    records: DataFrame, layout: Layout, table: TableSpec, path: str
) -> tuple[WrittenTable, int]:
    """Write a main table from the records that are well-formed and match all declared types.

    Returns the table and the number of records dropped.
    """
    typed_paths = [
        source for source, leaf in layout.leaves().items() if leaf.data_type != TEXT
    ]
    parsed_df = parse_records(
        records, layout.select(*typed_paths, *table.columns.values()), strict=True
    )
    observation = Observation()
    observed_df = parsed_df.observe(observation, F.count(CORRUPT_RECORD).alias("count"))
    written = write_table(
        extract_table(observed_df.filter(F.isnull(CORRUPT_RECORD)), table), path
    )
    dropped_count = observation.get["count"]
    log.info("%d records loaded, %d dropped", written.row_count, dropped_count)
    return written, dropped_count
