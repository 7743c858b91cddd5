"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose gives all pairwise overlaps.
Documents with identical shingle sets share one row of A. :mod:`treemill.llm.incidence` prunes A and
assigns rows to candidate groups that cover every pair with enough overlap. Each group is split into
row blocks, and each pair of blocks is a tile multiplied by one task. A tile returns link counts and
a spanning forest, so document pairs are never materialized as rows, shuffled or stored.

*Equivalent documents* have the same size and differ only in shingles unique to each, such as a form
letter with different serial numbers. They have the same overlap with every other document, so only
one representative is multiplied.

Shingles are compared by 64-bit hashes. Cost is linear in corpus size, except for the products
needed to count links between non-equivalent near duplicates. Dropping near duplicates does not need
these counts, so it skips tiles whose rows are already known to be connected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treemill.llm import arrays, corpus
from treemill.llm.components import connected_components, min_component_labels
from treemill.llm.incidence import ENTRIES_PER_BLOCK, build_incidence_rows
from treemill.llm.words import shingle_sets
from treemill.staging import stage

Numbers = TypeVar("Numbers", Column, np.ndarray)

_PRODUCTS_PER_BATCH = 2**20
_DENSE_PANEL_WIDTH = 1024
# Dense multiplication is faster for columns present in more than this fraction of a block's rows.
_DENSITY_THRESHOLD = 1 / 32


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``entries_per_block`` and ``rows_per_block`` limit task memory and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.75
    entries_per_block: int = ENTRIES_PER_BLOCK
    rows_per_block: int = 1024

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word at least, and a threshold above 0 and up to 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

        ``component_id`` is the minimum id in the connected component, and ``n_links`` counts
        directly linked documents, including exact duplicates. Text is split on ASCII whitespace,
        with A-Z lowercased; a text of fewer than ``width`` words yields one shingle. Null or blank
        texts have no shingles or links. Rows are deduplicated by id, keeping the minimum text. Rows
        with a null id have no links and a null component. Other columns are ignored.
        """
        texts = corpus.deduplicate_by_key(
            corpus.select_id_and_text(docs), "doc_id", F.col("text")
        )
        return self._components(texts, self._all_links)

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the minimum id in each component, and all rows with a null id."""
        docs = corpus.deduplicate_by_key(docs, "doc_id", corpus.sanitized_text())
        components = self._components(
            corpus.select_id_and_text(docs), self._spanning_links
        )
        duplicate_ids = stage(
            components.filter("doc_id != component_id").select("doc_id")
        )
        is_duplicate = docs["doc_id"] == duplicate_ids["doc_id"]
        return docs.join(corpus.broadcast_if_small(duplicate_ids), is_duplicate, "anti")

    def _components(
        self, texts: DataFrame, find_links: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        digests = stage(
            corpus.map_texts(texts, self._digest, "n_shingles long, digest binary")
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        digests = digests.withColumn("digest", F.when(is_eligible, F.col("digest")))
        set_stats = stage(
            digests.filter(is_eligible)
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        distinct = _drop_exact_duplicates(texts, digests, set_stats)
        rows = build_incidence_rows(
            distinct, set_stats, self.width, self._ratio, self.entries_per_block
        )
        representatives, row_mapping = _collapse_equivalent_rows(rows)
        linked = self._unfold_twins(
            row_mapping, find_links(self._deal_into_blocks(representatives))
        )

        set_components = set_stats.join(linked, "doc_id", "left").select(
            "digest",
            F.coalesce("parent", "doc_id").alias("component_id"),
            (F.zeroifnull("partners") + F.col("copies") - 1).alias("n_links"),
        )
        set_components = stage(set_components.filter("n_links > 0"))
        return corpus.join_stored_table(
            digests, set_components, "digest", "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )

    def _digest(self, texts: pa.Array) -> dict[str, pa.Array]:
        shingles, offsets = shingle_sets(texts, self.width)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        return {"n_shingles": pa.array(np.diff(offsets)), "digest": pa.array(digests)}

    def _unfold_twins(self, row_mapping: DataFrame, links: DataFrame) -> DataFrame:
        """Return the component (``parent``) and degree (``partners``) of each linked ``doc_id``.

        Equivalent documents inherit their representative's links, but are not necessarily similar
        enough to link to each other.
        """
        degrees = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        node_stats = stage(degrees.join(connected_components(links), "node", "left"))
        is_clique = _meets_jaccard_threshold(
            F.col("overlap"), 2 * F.col("n_shingles"), self._ratio
        )
        internal_degree = F.when(is_clique, F.col("other_twins")).otherwise(0)
        expanded = corpus.join_stored_table(
            row_mapping, node_stats, "node", "doc_id", "left"
        ).select(
            "doc_id",
            F.coalesce("parent", "node").alias("parent"),
            (F.zeroifnull("partners") + internal_degree).alias("partners"),
        )
        return expanded.filter("partners > 0")

    def _deal_into_blocks(self, rows: DataFrame) -> DataFrame:
        """Explode rows by anchor, adding a ``block`` id and the group's number of ``blocks``."""
        load = F.greatest(
            F.size("weights"), F.lit(self._capacity // self.rows_per_block)
        )
        members = rows.withColumns({"anchor": F.explode("anchors"), "load": load})
        num_blocks = F.least(
            F.ceil(F.sum("load") / self._capacity), F.count("*")
        ).alias("blocks")
        groups = members.groupBy("anchor").agg(F.count("*").alias("size"), num_blocks)
        groups = stage(groups.filter("size > 1").drop("size"))
        block_id = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
        return corpus.join_stored_table(members, groups, "anchor", "doc_id").withColumn(
            "block", block_id
        )

    def _all_links(self, members: DataFrame) -> DataFrame:
        return self._multiply(members.withColumn("leading", F.col("blocks")))

    def _spanning_links(self, members: DataFrame) -> DataFrame:
        """Find a subset of links that preserves the connected components.

        Each block is compared with the first block of its group. This connects nearly all rows in a
        large group of near duplicates, so only rows outside the largest component then need to be
        compared with all the others.
        """
        # Links are not counted here, so finding the same link in several groups is harmless.
        members = members.withColumn("anchors", F.array("anchor"))
        links = self._multiply(members.withColumn("leading", F.lit(1)))
        remaining = members.filter("block > 0")
        if remaining.isEmpty():
            return links
        roots = corpus.broadcast_if_small(connected_components(links))
        root_links = links.drop("parent").join(roots, "node", "left")
        remaining = remaining.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        remaining = remaining.withColumn("parent", F.coalesce("parent", "doc_id"))
        component_loads = remaining.groupBy("anchor", "parent").agg(
            F.sum("load").alias("load")
        )
        groups = component_loads.groupBy("anchor").agg(
            F.max_by("parent", "load").alias("largest"),
            F.ceil((F.sum("load") - F.max("load")) / self._capacity).alias("leading"),
        )
        remaining = corpus.join_stored_table(
            remaining, stage(groups.filter("leading > 0")), "anchor", "doc_id"
        )
        block_id = (
            "if(parent = largest, leading + block - 1, pmod(hash(doc_id), leading))"
        )
        num_blocks = "leading + blocks - 1"
        reassigned = remaining.withColumns(
            {"block": F.expr(block_id), "blocks": F.expr(num_blocks)}
        )
        return root_links.unionByName(self._multiply(reassigned))

    def _multiply(self, members: DataFrame) -> DataFrame:
        """Multiply each of a group's ``leading`` blocks with all of its blocks, tile by tile."""
        block = F.col("block")
        other = F.col("other")
        leading = F.col("leading")
        num_tiles = F.when(block < leading, F.col("blocks")).otherwise(leading)
        tiles = (
            members.withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
            .withColumns(
                {"low": F.least(block, other), "high": F.greatest(block, other)}
            )
            .withColumns({"is_left": block <= other, "is_right": block >= other})
            .groupBy("anchor", "low", "high")
        )
        schema = "node long, parent long, partners long"
        return stage(
            tiles.applyInArrow(lambda tile: _link_tile(tile, self._ratio), schema)
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def _capacity(self) -> int:
        """Entries per tile block, reduced because a tile needs several times its input's memory."""
        return max(1, self.entries_per_block // 4)


def _drop_exact_duplicates(
    texts: DataFrame, digests: DataFrame, set_stats: DataFrame
) -> DataFrame:
    duplicate_sets = stage(
        set_stats.filter("copies > 1").select("digest", F.col("doc_id").alias("first"))
    )
    duplicates = corpus.join_stored_table(
        digests, duplicate_sets, "digest", "doc_id"
    ).filter("doc_id != first")
    duplicate_ids = corpus.broadcast_if_small(stage(duplicates.select("doc_id")))
    return texts.filter("doc_id IS NOT NULL").join(duplicate_ids, "doc_id", "anti")


def _collapse_equivalent_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per equivalence class, with ``copies`` summed, and a row mapping.

    The mapping gives each row's representative (``node``), the number of equivalent documents
    excluding its own copies (``other_twins``), and its ``overlap`` with each of them.
    """
    hashes = (
        F.xxhash64(F.lit(seed), "n_shingles", "columns", "weights") for seed in range(2)
    )
    fingerprinted = stage(
        rows.withColumn("shape", F.concat_ws(":", *map(F.hex, hashes)))
    )
    classes = fingerprinted.groupBy("shape").agg(
        F.min("doc_id").alias("node"),
        F.sum("copies").alias("total"),
        F.count("*").alias("size"),
    )
    shared_classes = stage(classes.filter("size > 1").drop("size"))
    labeled = corpus.join_stored_table(
        fingerprinted, shared_classes, "shape", "doc_id", "left"
    ).withColumns(
        {"node": F.coalesce("node", "doc_id"), "total": F.coalesce("total", "copies")}
    )
    representatives = labeled.filter("doc_id = node").withColumn(
        "copies", F.col("total")
    )
    row_mapping = labeled.select(
        "doc_id",
        "node",
        "n_shingles",
        (F.col("total") - F.col("copies")).alias("other_twins"),
        F.aggregate("weights", F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "overlap"
        ),
    )
    return stage(representatives.select(rows.columns)), row_mapping


def _meets_jaccard_threshold(
    overlap: Numbers, size_sum: Numbers, threshold: Fraction
) -> Numbers:
    """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= size_sum * numerator


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked row's tile-local component id and degree, weighted by ``copies``."""
    tile = tile.sort_by("doc_id")
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "copies")
    )
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )

    def get_entries(name: str, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return arrays.flatten_values(tile[name].take(rows))

    weights, _ = get_entries("weights", left)
    overlaps = _sparse_product(
        get_entries("columns", left), get_entries("columns", right), weights
    )
    is_link = _meets_jaccard_threshold(
        overlaps, np.add.outer(sizes[left], sizes[right]), threshold
    )
    is_link &= np.not_equal.outer(left, right)
    # A pair that appears in several groups is counted only in the one with the smallest anchor.
    anchors = get_entries("anchors", left)
    is_smaller_anchor = anchors[0] < tile["anchor"][0].as_py()
    if is_smaller_anchor.any() and is_link.any():
        is_link &= (
            _sparse_product(anchors, get_entries("anchors", right), is_smaller_anchor)
            == 0
        )

    degrees = np.zeros(len(ids), np.int64)
    degrees[left], degrees[right] = is_link @ copies[right], copies[left] @ is_link
    left_idx, right_idx = np.nonzero(is_link)
    roots = min_component_labels(len(ids), left[left_idx], right[right_idx])
    has_links = degrees > 0
    return pa.table(
        {
            "node": ids[has_links],
            "parent": ids[roots[has_links]],
            "partners": degrees[has_links],
        }
    )


def _sparse_product(
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    weights: np.ndarray,
) -> np.ndarray:
    """For each pair of left and right rows, sum the left ``weights`` over their shared columns."""
    (left_columns, left_offsets), (right_columns, right_offsets) = left, right
    height = len(left_offsets) - 1
    width = len(right_offsets) - 1
    column_order = np.argsort(right_columns)
    right_columns = right_columns[column_order]
    right_rows = arrays.offsets_to_row_indices(right_offsets)[column_order]
    left_rows = arrays.offsets_to_row_indices(left_offsets)
    starts = np.searchsorted(right_columns, left_columns)
    match_counts = np.searchsorted(right_columns, left_columns, "right") - starts
    is_dense = match_counts > max(8, width * _DENSITY_THRESHOLD)
    product = np.zeros((height, width))

    sparse_idx = np.flatnonzero(~is_dense)
    for batch_slice in arrays.batch_slices(
        match_counts[sparse_idx], _PRODUCTS_PER_BATCH
    ):
        batch = sparse_idx[batch_slice]
        cells = np.repeat(left_rows[batch] * width, match_counts[batch])
        cells += right_rows[arrays.concat_ranges(starts[batch], match_counts[batch])]
        sums = np.bincount(
            cells, np.repeat(weights[batch], match_counts[batch]), product.size
        )
        product += sums.reshape(height, width)

    dense_idx = np.flatnonzero(is_dense)
    dense_idx = dense_idx[np.argsort(starts[dense_idx])]
    column_offsets = arrays.run_offsets(starts[dense_idx])
    for panel_start in range(0, len(column_offsets) - 1, _DENSE_PANEL_WIDTH):
        offsets = column_offsets[panel_start : panel_start + _DENSE_PANEL_WIDTH + 1]
        batch = dense_idx[offsets[0] : offsets[-1]]
        first_idx = dense_idx[offsets[:-1]]
        left_panel = np.zeros((height, len(first_idx)))
        right_panel = np.zeros((len(first_idx), width))
        left_panel[left_rows[batch], arrays.offsets_to_row_indices(offsets)] = weights[
            batch
        ]
        matching_rows = right_rows[
            arrays.concat_ranges(starts[first_idx], match_counts[first_idx])
        ]
        right_panel[
            np.repeat(np.arange(len(first_idx)), match_counts[first_idx]), matching_rows
        ] = 1
        product += left_panel @ right_panel
    return product
