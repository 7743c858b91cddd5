"""Build the sparse document-shingle incidence matrix, pruned for the similarity join.

Entries are shuffled as packed arrays, first into column blocks and then into row blocks. The block
count is chosen to keep each block within a configured number of entries, with one block per task.

- A column block drops shingles that occur in only one document. Shingles that occur in the same
  documents are merged into one weighted column, so a shared passage becomes a single entry.
- A row block applies prefix filtering, sorting each document's columns by ascending frequency. Two
  documents with enough overlap must share a column at which both still have that much weight
  remaining, so only these prefix columns are searched for candidates. Documents with an empty
  prefix cannot match and are dropped.

A column's *anchor* is the minimum hash of its document ids. It is the blocking key under which
those documents are compared, and is the same for most columns shared by near duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treemill.frames import repartition_if_small
from treemill.llm import arrays
from treemill.llm.corpus import split_batches
from treemill.llm.words import shingle_sets

ENTRIES_PER_BLOCK = 2_000_000

# To limit skew, shingles that would fill a quarter of a block are detected by sampling and spread
# across all blocks. A hot shingle that is missed or falls beyond this cap only enlarges its block.
MAX_HOT_SHINGLES = 1_000_000
_SAMPLED_PER_HOT_SHINGLE = 32
_HOT_FREQUENCY = np.iinfo(np.int64).max

Entries = dict[str, np.ndarray]

_ROWS_SCHEMA = """doc_id long, n_shingles long, copies long, columns array<long>, weights array<long>,
    anchors array<long>"""


def build_incidence_rows(
    texts: DataFrame,
    set_stats: DataFrame,
    width: int,
    threshold: Fraction,
    entries_per_block: int,
) -> DataFrame:
    """Return the ``columns``, ``weights`` and ``anchors`` of documents that may have a match.

    ``texts`` contains documents with distinct shingle sets. ``set_stats`` provides their
    ``doc_id``, ``n_shingles`` and number of ``copies``, which are passed through to the output.
    """
    sc = texts.sparkSession.sparkContext
    num_docs, num_entries = set_stats.agg(
        F.count("*"), F.zeroifnull(F.sum("n_shingles"))
    ).first()
    num_blocks = max(sc.defaultParallelism, -(-num_entries // entries_per_block))
    hot_shingles = sc.broadcast(
        _find_hot_shingles(texts, width, num_docs, entries_per_block // 4)
    )

    def to_column_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, doc_ids in _iter_shingle_entries(batches, width):
            keys = np.where(
                np.isin(shingles, hot_shingles.value["shingle"]), doc_ids, shingles
            )
            yield _pack(keys, num_blocks, {"shingle": shingles, "doc": doc_ids})

    def to_row_blocks(block: Entries) -> pa.RecordBatch:
        merged = _merge_duplicate_columns(block, hot_shingles.value)
        return _pack(merged["doc"], num_blocks, merged)

    def sizes_to_row_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = {name: batch[name].to_numpy() for name in batch.column_names}
            yield _pack(sizes["doc_id"], num_blocks, sizes)

    by_column = repartition_if_small(texts).mapInArrow(
        to_column_blocks, _packed_schema("shingle", "doc")
    )
    merged_schema = _packed_schema("doc", "column", "frequency", "anchor", "weight")
    by_row = _map_blocks(by_column, num_blocks, to_row_blocks, merged_schema)
    sizes = set_stats.select("doc_id", "n_shingles", "copies")
    packed_sizes = sizes.mapInArrow(sizes_to_row_blocks, _packed_schema(*sizes.columns))
    combined = by_row.unionByName(packed_sizes, allowMissingColumns=True)
    return _map_blocks(
        combined, num_blocks, partial(_assemble_rows, threshold=threshold), _ROWS_SCHEMA
    )


def _iter_shingle_entries(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        yield shingles, np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))


def _find_hot_shingles(
    texts: DataFrame, width: int, num_docs: int, min_frequency: int
) -> Entries:
    """Return shingles in roughly ``min_frequency`` or more documents, sorted, with anchors."""
    if num_docs <= min_frequency:
        return {"shingle": np.empty(0, np.int64), "anchor": np.empty(0, np.int64)}

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shingles, doc_ids in _iter_shingle_entries(batches, width):
            yield pa.record_batch(
                {"shingle": shingles, "anchor": arrays.mix64(doc_ids).view(np.int64)}
            )

    sample_interval = max(1, min_frequency // _SAMPLED_PER_HOT_SHINGLE)
    hot_shingles = (
        texts.filter(F.xxhash64("doc_id") % sample_interval == 0)
        .mapInArrow(explode_shingles, "shingle long, anchor long")
        .groupBy("shingle")
        .agg(F.min("anchor").alias("anchor"), F.count("*").alias("seen"))
        .filter(F.col("seen") * sample_interval * 2 >= min_frequency)
        .orderBy(F.desc("seen"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return {name: hot_shingles[name].to_numpy() for name in ("shingle", "anchor")}


def _merge_duplicate_columns(block: Entries, hot_shingles: Entries) -> Entries:
    """Deduplicate shared columns by a hash of their document set, weighting each by its count."""
    order = np.argsort(block["shingle"])
    shingles = block["shingle"][order]
    offsets = arrays.run_offsets(shingles)
    shingles, counts = shingles[offsets[:-1]], np.diff(offsets)
    is_hot = np.isin(shingles, hot_shingles["shingle"])
    shared_idx = np.flatnonzero((counts > 1) | is_hot)
    shingles, counts, is_hot = (
        shingles[shared_idx],
        counts[shared_idx],
        is_hot[shared_idx],
    )
    doc_ids = block["doc"][order[arrays.concat_ranges(offsets[shared_idx], counts)]]

    starts = arrays.sizes_to_offsets(counts)[:-1]
    hashes = arrays.mix64(doc_ids).view(np.int64)
    # A block holds only some of a hot shingle's documents, so its metadata must not depend on them.
    column_ids = np.where(is_hot, shingles, np.add.reduceat(hashes, starts))
    frequencies = np.where(is_hot, _HOT_FREQUENCY, counts)
    anchors = np.minimum.reduceat(hashes, starts)
    anchors[is_hot] = hot_shingles["anchor"][
        np.searchsorted(hot_shingles["shingle"], shingles[is_hot])
    ]

    column_ids, unique_idx, weights = np.unique(
        column_ids, return_index=True, return_counts=True
    )
    per_column = {
        "column": column_ids,
        "frequency": frequencies[unique_idx],
        "anchor": anchors[unique_idx],
        "weight": weights,
    }
    per_entry = {
        name: np.repeat(values, counts[unique_idx])
        for name, values in per_column.items()
    }
    return {
        "doc": doc_ids[arrays.concat_ranges(starts[unique_idx], counts[unique_idx])],
        **per_entry,
    }


def _assemble_rows(block: Entries, threshold: Fraction) -> pa.RecordBatch:
    """Aggregate column block entries by document and apply the prefix filter."""
    order = np.lexsort((block["column"], block["frequency"], block["doc"]))
    cell_offsets = arrays.run_offsets(block["doc"][order], block["column"][order])
    weights = arrays.row_sums(block["weight"][order], cell_offsets)
    doc_ids, columns, anchors = (
        block[key][order[cell_offsets[:-1]]] for key in ("doc", "column", "anchor")
    )
    offsets = arrays.run_offsets(doc_ids)
    id_order = np.argsort(block["doc_id"])
    doc_idx = id_order[
        np.searchsorted(block["doc_id"], doc_ids[offsets[:-1]], sorter=id_order)
    ]

    rows = arrays.offsets_to_row_indices(offsets)
    cum_weights = arrays.sizes_to_offsets(weights)
    remaining = cum_weights[offsets[1:]][rows] - cum_weights[:-1]
    sizes = block["n_shingles"][doc_idx][rows]
    prefix_idx = np.flatnonzero(
        remaining * threshold.denominator >= sizes * threshold.numerator
    )
    prefix_idx = prefix_idx[np.lexsort((anchors[prefix_idx], rows[prefix_idx]))]
    prefix_idx = prefix_idx[
        arrays.run_offsets(rows[prefix_idx], anchors[prefix_idx])[:-1]
    ]
    anchor_counts = np.bincount(rows[prefix_idx], minlength=len(doc_idx))
    return pa.record_batch(
        {
            **{
                name: block[name][doc_idx]
                for name in ("doc_id", "n_shingles", "copies")
            },
            "columns": arrays.list_array(columns, offsets),
            "weights": arrays.list_array(weights, offsets),
            "anchors": arrays.list_array(
                anchors[prefix_idx], arrays.sizes_to_offsets(anchor_counts)
            ),
        }
    ).filter(pa.array(anchor_counts > 0))


def _packed_schema(*names: str) -> str:
    return ", ".join(["block int", *(f"`{name}` binary" for name in names)])


def _pack(keys: np.ndarray, num_blocks: int, entries: Entries) -> pa.RecordBatch:
    """Hash-partition int64 entries by key and pack them into one row per block."""
    block_ids = (arrays.mix64(keys) % num_blocks).astype(np.min_scalar_type(num_blocks))
    order = np.argsort(block_ids, kind="stable")
    offsets = arrays.run_offsets(block_ids[order])
    packed = {
        name: arrays.binary_array(values[order], offsets * 8)
        for name, values in entries.items()
    }
    return pa.record_batch(
        {"block": block_ids[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def _map_blocks(
    packed: DataFrame,
    num_blocks: int,
    func: Callable[[Entries], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    names = packed.columns[1:]

    def unpack_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.release_memory()
        buffers = {name: bytearray() for name in names}
        for batch in batches:
            for name in names:
                buffers[name] += arrays.flatten_bytes(batch[name].drop_null())[0].data
        yield func({name: np.frombuffer(buffers[name], np.int64) for name in names})

    return packed.repartitionById(num_blocks, "block").mapInArrow(
        unpack_and_apply, schema
    )
