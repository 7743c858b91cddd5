"""Repair malformed XML files and corrupt records so that they can be loaded."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treemill.frames import Record, map_file_rows
from treemill.functions.markup import start_tag
from treemill.functions.repair import (
    Nesting,
    repair_string,
    repair_record,
    split_unclosed_records,
)
from treemill.functions.tree import find_parse_error, record_parse_error
from treemill.jobs.ingest import write_skipped_files
from treemill.jobs.split import (
    RECORDS_PER_CHUNK,
    chunk_folder,
    chunk_file_for_record,
    enclosing_root,
    chunk_folder_from_path,
)
from treemill.operators.joins import join_skewed
from treemill.plans.layout import Layout
from treemill.sinks.parquet import write_table
from treemill.sinks.xml_files import repartition_by_chunk, write_chunks
from treemill.sources.files import FileListing
from treemill.sources.lint import lint_files
from treemill.sources.reading import Reading, open_files
from treemill.sources.row_tags import find_records
from treemill.sources.spans import (
    SUBSTITUTE_CHAR,
    plan_spans,
    read_span,
    truncate_span_tail,
)
from treemill.staging import checkpoint, stage

_FRAGMENTS_SCHEMA = """source_file string, root_start_tag string, span_no bigint, piece_no bigint,
    record_xml string, is_repaired boolean, original string, lost_characters bigint"""


def repair_records(
    records: DataFrame, row_tag: str, layout: Layout | None = None
) -> DataFrame:
    """Return the corrupt records with their error ``reason`` and well-formed ``repaired_xml``.

    A corrupt record that contains other records produces a row for each, with a 1-based
    ``piece_no``. An unrecoverable record produces a single row with ``piece_no`` 0.
    """
    validated_df = records.withColumn(
        "reason", record_parse_error("record_xml", row_tag)
    )
    exploded_fragments = F.posexplode_outer(
        repair_record("record_xml", row_tag, layout)
    ).alias("place", "piece")
    return (
        validated_df.dropna(subset="reason")
        .select("*", exploded_fragments)
        .selectExpr(
            "* EXCEPT (place, piece)",
            "zeroifnull(place + 1) AS piece_no",
            "piece.record_xml AS repaired_xml",
        )
    )


def repair_files(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    row_tag: str,
    root_tag: str,
    layout: Layout | None = None,
    records_per_chunk: int = RECORDS_PER_CHUNK,
    reading: Reading = Reading(),
    block_bytes: int | None = None,
) -> DataFrame:
    """Write the records of each malformed file as well-formed chunks, skipping other files.

    Well-formed records are unchanged and corrupt ones are repaired. Content between records is
    replaced by the file's root tag, or ``root_tag`` if that is missing. Records after a missing end
    tag are recovered in parallel, like any others. The ``_records`` table next to the chunks keeps
    the original of every repaired record so that the changes can be audited.

    Returns one row per input file with ``was_well_formed``, ``record_count``, ``corrupt_count`` and
    ``repaired_records``; ``lost_characters``, the number of characters whose bytes were invalid in
    the file's encoding; ``loadable_records``, counted by revalidating the written chunks; the
    ``outcome``: ``intact``, ``repaired`` or, if no record was recovered, ``unrecoverable``; and the
    ``repaired_folder`` that holds the chunks, if there are any.
    """
    files = open_files(spark, input_path, reading)
    write_skipped_files(files, output_folder)
    lint_results = checkpoint(lint_files(plan_spans(files, row_tag, block_bytes)))
    root = F.coalesce(enclosing_root(row_tag), F.lit(start_tag(root_tag))).alias(
        "root_start_tag"
    )
    roots = lint_results.filter("NOT well_formed").select("source_file", root)
    malformed_files = FileListing.of(files.rows.join(roots, "source_file", "semi"))
    spans = plan_spans(malformed_files, row_tag, block_bytes, recover=True).join_files(
        roots
    )

    nesting = layout.nesting() if layout else frozenset()
    fragments = map_file_rows(
        spans.dealt(),
        lambda rows: (
            fragment
            for span in rows
            for fragment in _repair_span(span, row_tag, nesting)
        ),
        _FRAGMENTS_SCHEMA,
    )
    records = write_table(fragments, f"{output_folder}/_records", large_rows=True).rows
    chunked_df = _with_record_numbers(records).withColumn(
        "file_name", chunk_file_for_record(records_per_chunk)
    )
    chunks = write_chunks(
        repartition_by_chunk(chunked_df, malformed_files.tasks, "record_no"),
        output_folder,
    )

    recovery_stats = (
        lint_files(plan_spans(chunks, row_tag))
        .filter("well_formed")
        .groupBy(chunk_folder_from_path("source_file").alias("folder"))
        .agg(F.sum("record_count").alias("saved"))
    )
    repair_stats = records.groupBy("source_file").agg(
        F.count_if("is_repaired").alias("repaired"),
        F.sum("lost_characters").alias("lost"),
    )
    is_well_formed = F.col("well_formed")
    recovered_count = F.zeroifnull("saved")
    outcome = (
        F.when(is_well_formed, "intact")
        .when(recovered_count > 0, "repaired")
        .otherwise("unrecoverable")
    )
    return (
        lint_results.join(repair_stats, "source_file", "left")
        .join(recovery_stats, chunk_folder("source_file") == F.col("folder"), "left")
        .select(
            "source_file",
            is_well_formed.alias("was_well_formed"),
            "record_count",
            "corrupt_count",
            F.zeroifnull("repaired").alias("repaired_records"),
            F.zeroifnull("lost").alias("lost_characters"),
            F.when(is_well_formed, F.col("record_count"))
            .otherwise(recovered_count)
            .alias("loadable_records"),
            outcome.alias("outcome"),
            F.concat(F.lit(f"{output_folder}/"), "folder").alias("repaired_folder"),
        )
    )


def _repair_span(span: Record, row_tag: str, nesting: Nesting) -> Iterator[Record]:
    """Yield a span's well-formed and repaired records, numbered from 1."""
    text, has_valid_encoding = read_span(truncate_span_tail(span, 0))
    raw_records = (text[start:end] for start, end in find_records(text, row_tag))
    originals = (
        original
        for record in raw_records
        for original in (
            split_unclosed_records(record, row_tag)
            if find_parse_error(record, row_tag)
            else [record]
        )
    )
    results = (
        (raw_xml, *result)
        for raw_xml in originals
        for result in repair_string(raw_xml, row_tag, nesting)
    )
    for piece_no, (original, record_xml, is_repaired) in enumerate(results, 1):
        yield {
            **span,
            "piece_no": piece_no,
            "record_xml": record_xml,
            "is_repaired": is_repaired,
            "original": original if is_repaired else None,
            "lost_characters": (
                0 if has_valid_encoding else original.count(SUBSTITUTE_CHAR)
            ),
        }


def _with_record_numbers(fragments: DataFrame) -> DataFrame:
    """Add a per-file ``record_no``; the window runs over only one row per span."""
    span_window = Window.partitionBy("source_file").orderBy("span_no")
    offset = (F.sum("count").over(span_window) - F.col("count")).alias("offset")
    join_keys = ["source_file", "span_no"]
    offsets = stage(fragments.groupBy(join_keys).count().select(*join_keys, offset))
    joined_df = join_skewed(fragments, offsets, join_keys, "piece_no", "inner")
    return joined_df.withColumn("record_no", F.col("offset") + F.col("piece_no"))
