"""Detect benchmark contamination in a corpus using approximate substring matching.

An item may differ from a passage by up to k edits. If it is split into k + 1 seeds, at least one
seed must match exactly (pigeonhole principle). An Aho-Corasick automaton finds all exact seed hits,
and Myers' algorithm verifies only the text around them: first in a vectorized prefilter against a
group of adjacent seeds, then against the whole item. The pigeonhole principle also applies to the
groups, so no passage within the error budget is missed.

The corpus is never shuffled. The benchmark is broadcast in blocks of bounded size, with one corpus
scan per block.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treemill.frames import repartition_if_small
from treemill.llm import arrays, corpus
from treemill.llm.edit_distance import min_edit_distances, closest_substring
from treemill.staging import new_folder, stage

Item = tuple[int | None, str]

_MATCH_COLUMNS = ["doc_id", "item_id", "distance", "error_budget", "end"]
_MATCHES_SCHEMA = ", ".join(f"`{name}` long" for name in _MATCH_COLUMNS)

# Delimits both ends of a normalized text. Normalization strips it, so it cannot occur elsewhere.
_SEPARATOR = "\n"
_PIECES_PER_GROUP = 3
_HITS_PER_BATCH = 2**14
_WORD_BITS = 64
# The prefilter compares only the low bits of each character, which never overestimates a distance.
_CHARACTER_CLASSES = 64


@dataclass(frozen=True)
class Decontaminator:
    """Matches benchmark items (``item_id``, ``text``) by their letters and digits, ignoring case.

    An item of n such characters has an error budget of ``n * max_error_percent // 100`` insertions,
    deletions and substitutions. To avoid chance matches, items shorter than ``min_length`` must
    equal the entire normalized document. Items and documents that are null or contain no letters
    or digits never match. Benchmark rows are deduplicated.
    """

    max_error_percent: int = 10
    min_length: int = 24
    characters_per_block: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_error_percent < 100:
            raise ValueError("the error budget is a percentage below 100")

    def find(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id``, ``distance``, ``error_budget`` and ``end`` per match.

        ``distance`` is the edit distance of the closest passage and ``end`` is its exclusive end
        offset in code points; ties go to the earliest passage. Every row of ``docs`` is searched,
        including duplicates and rows with a null id. Other columns are ignored. The result is
        empty if either input is empty.
        """
        spark = docs.sparkSession
        texts = repartition_if_small(corpus.select_id_and_text(docs))
        output_path = new_folder(spark, "matches")
        for matchers in self._matchers(benchmark):
            _scan_for_matches(texts, matchers).write.parquet(output_path, mode="append")
            matchers.release()
        return spark.read.schema(_MATCHES_SCHEMA).parquet(output_path)

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows whose text matches no benchmark item, unchanged. Ids are ignored.

        This runs as a filter in the scan, regardless of how many rows are dropped. Intermediate
        results are staged between benchmark blocks so that a worker holds one block at a time.
        """
        previous_matchers = None
        for matchers in self._matchers(benchmark):
            if previous_matchers:
                docs = stage(docs)
                previous_matchers.release()
            docs = repartition_if_small(docs).filter(_is_clean(matchers))
            previous_matchers = matchers
        return docs

    def _matchers(self, benchmark: DataFrame) -> Iterator[corpus.PerWorker]:
        spark = benchmark.sparkSession
        corpus.configure_arrow_batch_size(spark)
        for items in self._blocks(benchmark):
            yield corpus.PerWorker(
                spark, _Matcher, items, self.max_error_percent, self.min_length
            )

    def _blocks(self, benchmark: DataFrame) -> Iterator[list[Item]]:
        items = benchmark.select(
            F.col("item_id").cast("long"), corpus.sanitized_text()
        ).distinct()
        block, size = [], 0
        for item_id, text in items.toLocalIterator():
            if block and size + len(text) > self.characters_per_block:
                yield block
                block, size = [], 0
            block.append((item_id, text))
            size += len(text) + 1
        yield block


def _scan_for_matches(texts: DataFrame, matchers: corpus.PerWorker) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in corpus.split_batches(batches):
            if matches := list(matchers.get().search(batch["text"])):
                rows, *match_columns = (
                    pa.array(column, pa.int64()) for column in zip(*matches)
                )
                yield pa.record_batch(
                    [batch["doc_id"].take(rows), *match_columns], _MATCH_COLUMNS
                )

    return texts.mapInArrow(match_batches, _MATCHES_SCHEMA)


def _is_clean(matchers: corpus.PerWorker) -> Column:
    @F.arrow_udf("boolean")
    def has_no_match(texts: pa.Array) -> pa.Array:
        arrays.release_memory()
        clean_mask = np.ones(len(texts), bool)
        for batch_slice in arrays.text_batch_slices(texts):
            for row, *_ in matchers.get().search(texts[batch_slice]):
                clean_mask[batch_slice.start + row] = False
        return pa.array(clean_mask)

    # Mark as nondeterministic so Spark does not push the filter below a small table's repartition.
    return has_no_match.asNondeterministic()(corpus.sanitized_text())


class _Matcher:
    """Seed index for one block of items, with bitmasks for each group of adjacent seeds."""

    def __init__(self, items: list[Item], max_error_percent: int, min_length: int):
        self._folding = _case_folding_table()
        self._items: list[tuple[int | None, str, int]] = []
        for item_id, text in items:
            codes = self._folding[np.frombuffer(text.encode("utf-32-le"), "<u4")]
            pattern = _code_points_to_text(codes[codes > 0])
            if len(pattern) >= max(min_length, 1):
                self._items.append(
                    (item_id, pattern, len(pattern) * max_error_percent // 100)
                )
            elif pattern:
                self._items.append((item_id, _SEPARATOR + pattern + _SEPARATOR, 0))
        self._index_pieces()

    def _index_pieces(self) -> None:
        postings = defaultdict(list)
        groups = []
        masks = []
        for item_idx, (_, pattern, budget) in enumerate(self._items):
            offsets = [
                len(pattern) * seed // (budget + 1) for seed in range(budget + 2)
            ]
            group_count = max(1, (budget + 1) // _PIECES_PER_GROUP)
            for seeds in np.array_split(np.arange(budget + 1), group_count):
                start = offsets[seeds[0]]
                for seed in seeds:
                    end = offsets[seed + 1]
                    postings[pattern[offsets[seed] : end]].append(
                        (len(groups), end - start)
                    )
                prefix = pattern[start : offsets[seeds[-1] + 1]][:_WORD_BITS]
                groups.append((item_idx, start, len(prefix), len(seeds) - 1))
                masks.append(_class_masks(prefix))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings):
            self._automaton.add_word(seed, seed_id)
        self._automaton.make_automaton()
        self._use_bounds = arrays.sizes_to_offsets(
            np.array([len(entries) for entries in postings.values()], int)
        )
        self._uses = np.array(
            [*chain(*postings.values())], [("group", int), ("end", int)]
        )
        self._groups = np.array(
            groups,
            [("item", int), ("start", int), ("length", int), ("budget", np.uint64)],
        )
        self._masks = np.array(masks, np.uint64).ravel()

    def search(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, int | None, int, int, int]]:
        """Yield (row index, item id, distance, error budget, end) per matching text and item."""
        if not self._items:
            return
        codes, offsets = self._fold(texts)
        normalized = _code_points_to_text(codes)
        candidate_starts = defaultdict(set)
        for hits, items, item_starts in self._promising_hits(normalized, codes):
            rows = np.searchsorted(offsets, hits, "right") - 1
            for row, item_idx, start in zip(
                rows.tolist(), items.tolist(), item_starts.tolist()
            ):
                candidate_starts[row, item_idx].add(start)
        for (row, item_idx), positions in candidate_starts.items():
            item_id, pattern, budget = self._items[item_idx]
            best = len(pattern), 0
            for low, high in _merge_search_windows(
                sorted(positions), len(pattern), budget
            ):
                low = max(low, offsets[row])
                high = min(high, offsets[row + 1])
                if high - low >= len(pattern) - budget:
                    distance, end = closest_substring(pattern, normalized[low:high])
                    best = min(best, (distance, low + end - offsets[row]))
            if best[0] <= budget:
                yield row, item_id, best[0], budget, self._unfold(
                    texts[row : row + 1], best[1]
                )

    def _fold(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Normalize each text to case-folded letters and digits, wrapped in separators."""
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        padded = pc.binary_join_element_wise(space, texts, space, empty)
        codes, offsets = arrays.flatten_code_points(padded)
        codes = self._folding[codes]
        codes[offsets[:-1]] = codes[offsets[1:] - 1] = ord(_SEPARATOR)
        codes = codes[codes > 0]
        return codes, np.append(
            np.flatnonzero(codes == ord(_SEPARATOR))[::2], len(codes)
        )

    def _unfold(self, text: pa.Array, end: int) -> int:
        """Map a normalized end offset, which counts the leading separator, to the original text."""
        positions = np.flatnonzero(self._folding[arrays.flatten_code_points(text)[0]])
        return int(positions[min(end - 1, len(positions)) - 1]) + 1

    def _promising_hits(
        self, normalized: str, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield positions, item indices and estimated item starts of hits passing the prefilter."""
        classes = (codes % _CHARACTER_CLASSES).astype(np.uint8)
        hit_stream = chain.from_iterable(self._automaton.iter(normalized))
        while len(
            hit_batch := np.fromiter(islice(hit_stream, 2 * _HITS_PER_BATCH), np.int64)
        ):
            positions = hit_batch[::2]
            seed_ids = hit_batch[1::2]
            counts = self._use_bounds[seed_ids + 1] - self._use_bounds[seed_ids]
            for chunk in arrays.batch_slices(counts, 2 * _HITS_PER_BATCH):
                postings = self._uses[
                    arrays.concat_ranges(
                        self._use_bounds[seed_ids[chunk]], counts[chunk]
                    )
                ]
                hits, groups = (
                    np.repeat(positions[chunk], counts[chunk]),
                    self._groups[postings["group"]],
                )
                starts, mask_rows = (
                    hits + 1 - postings["end"],
                    postings["group"] * _CHARACTER_CLASSES,
                )
                padding = int(groups["budget"].max())
                match_masks = (
                    self._masks[mask_rows + classes.take(starts + offset, mode="clip")]
                    for offset in range(-padding, groups["length"].max() + padding)
                )
                in_budget = (
                    min_edit_distances(groups["length"], match_masks)
                    <= groups["budget"]
                )
                yield hits[in_budget], groups["item"][in_budget], (
                    starts - groups["start"]
                )[in_budget]


def _case_folding_table() -> np.ndarray:
    """Build a lookup table that case-folds letters, digits and marks, and maps the rest to 0."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    # Unicode planes beyond the first two hold ideographs, which have no case.
    for code in range(0x20000):
        character = chr(code)
        table[code] = ord(character.casefold()[0]) * (
            unicodedata.category(character)[0] in "LMN"
        )
    return table


def _code_points_to_text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le")


def _class_masks(pattern: str) -> np.ndarray:
    masks = [0] * _CHARACTER_CLASSES
    for position, character in enumerate(pattern):
        masks[ord(character) % _CHARACTER_CLASSES] |= 1 << position
    return np.array(masks, np.uint64)


def _merge_search_windows(
    starts: list[int], length: int, padding: int
) -> Iterator[tuple[int, int]]:
    """Pad windows of ``length`` at the sorted ``starts`` and merge them into disjoint intervals."""
    low = starts[0] - padding
    high = starts[0] + length + padding
    for start in starts[1:]:
        if start - padding > high:
            yield low, high
            low = start - padding
        high = start + length + padding
    yield low, high
