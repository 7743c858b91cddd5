"""Profile element repetition and size in unknown XML files to help choose a row tag."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.frames import Record, map_file_rows
from treemill.functions.sql import to_columns
from treemill.jobs.validate import filter_well_formed_spans
from treemill.operators.joins import join_skewed
from treemill.sinks.parquet import write_table
from treemill.sources.reading import Reading, open_files
from treemill.sources.spans import plan_spans
from treemill.sources.structure import NO_ROW_TAG, walk, with_ancestors
from treemill.staging import stage

_ELEMENT_STATS_SCHEMA = """source_file string, element_path string, parent_offset bigint,
    element_count bigint, siblings bigint, total_bytes bigint, max_bytes bigint"""
_STATS_AGGREGATES = (
    "sum(element_count) AS element_count",
    "sum(total_bytes) AS total_bytes",
    "max(max_bytes) AS max_bytes",
)
_NO_PARENT = -1


def outline_files(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    reading: Reading = Reading(),
    block_bytes: int | None = None,
) -> DataFrame:
    """Write and return the ``paths`` table for well-formed files; ``_inputs`` lists the others.

    Each absolute ``element_path`` has its ``depth``, ``file_count``, ``element_count`` and
    ``max_per_parent``, plus its elements' ``total_bytes`` and ``max_bytes``. The outermost repeated
    paths are flagged ``is_candidate``. Spans are pre-aggregated by path instead of emitting one row
    per element.
    """
    spans = plan_spans(open_files(spark, input_path, reading), NO_ROW_TAG, block_bytes)
    spans = with_ancestors(filter_well_formed_spans(spans, f"{output_folder}/_inputs"))
    span_stats = map_file_rows(
        spans.dealt(),
        lambda rows: (stats for span in rows for stats in _count_elements(span)),
        _ELEMENT_STATS_SCHEMA,
    )
    siblings_sql = "if(parent_offset IS NULL, max(siblings), sum(siblings)) AS siblings"
    max_siblings_sql = "max(siblings) AS siblings"
    path_stats = stage(
        span_stats.groupBy("source_file", "element_path", "parent_offset")
        .agg(*to_columns(siblings_sql, *_STATS_AGGREGATES))
        .groupBy("source_file", "element_path")
        .agg(*to_columns(max_siblings_sql, *_STATS_AGGREGATES))
        .groupBy("element_path")
        .agg(
            *to_columns("count(*) AS file_count", max_siblings_sql, *_STATS_AGGREGATES)
        )
        .withColumn("depth", F.regexp_count("element_path", F.lit("/")))
    )
    prefixes_sql = (
        "transform(sequence(1, depth), n -> substring_index(element_path, '/', n))"
    )
    ancestors = path_stats.selectExpr(
        "element_path", f"explode({prefixes_sql}) AS ancestor"
    )
    repeated_paths = path_stats.filter("siblings > 1").selectExpr(
        "element_path AS ancestor"
    )
    nested_paths = join_skewed(
        ancestors, repeated_paths, ["ancestor"], "element_path", "semi"
    )
    nested_paths = nested_paths.selectExpr(
        "element_path", "true AS is_inner"
    ).distinct()
    outline = path_stats.join(nested_paths, "element_path", "left").selectExpr(
        "element_path",
        "depth",
        "file_count",
        "element_count",
        "siblings AS max_per_parent",
        "total_bytes",
        "max_bytes",
        "siblings > 1 AND is_inner IS NULL AS is_candidate",
    )
    return write_table(outline, f"{output_folder}/paths").rows


def _count_elements(span: Record) -> Iterator[Record]:
    """Count the elements that end in a span, with per-parent counts for parents crossing spans."""
    stats_by_path: dict[str, Counter] = defaultdict(Counter)
    child_counts: dict[int, Counter] = defaultdict(Counter)
    for event, stack in walk(span, NO_ROW_TAG):
        if event.kind != "close":
            continue
        path = "".join(f"/{element.name}" for element in stack)
        start = stack[-1].offset
        stats = stats_by_path[path]
        size = event.end - start
        stats["element_count"] += 1
        stats["total_bytes"] += size
        stats["max_bytes"] = max(stats["max_bytes"], size)
        child_counts[stack[-2].offset if len(stack) > 1 else _NO_PARENT][path] += 1
        if start >= span["start"]:
            for child_path, count in child_counts.pop(start, {}).items():
                stats_by_path[child_path]["siblings"] = max(
                    stats_by_path[child_path]["siblings"], count
                )

    for path, stats in stats_by_path.items():
        yield {**span, "element_path": path, **stats}
    for parent_offset, counts in child_counts.items():
        for path, count in counts.items():
            yield {
                **span,
                "element_path": path,
                "parent_offset": parent_offset,
                "siblings": count,
            }
