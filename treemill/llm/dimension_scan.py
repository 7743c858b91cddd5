"""Top-k scan of one index cell, pruning candidates early based on partial distances.

See Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient
Distance Comparison Operations", 2023. A candidate exceeds a query's score bound only if their unit
vectors lie within a distance determined by the bound and the two norms. After a random rotation,
the fraction of the squared distance in the first d of D dimensions follows a
Beta(d / 2, (D - d) / 2) distribution. After each block of dimensions, a candidate is pruned if its
partial distance makes it unlikely to reach the bound.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from treemill.llm import arrays

_QUERIES_PER_BATCH = 256
_CANDIDATES_PER_BATCH = 512
_VALUES_PER_BATCH = 2**20

# Unit vectors are single precision, so allow this much rounding error in a squared distance.
_ROUNDING_TOLERANCE = 1e-4
# Above this fraction of active pairs, a dense matrix product is faster than indexing each pair.
_DENSITY_THRESHOLD = 0.05


@dataclass(frozen=True)
class Vectors:
    """Original vectors, their norms, and their rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]

    def __getitem__(self, rows: slice) -> Vectors:
        blocks = [block[rows] for block in self.blocks]
        return Vectors(self.ids[rows], self.originals[rows], self.norms[rows], blocks)


def pruning_ratios(widths: list[int], deviations: float) -> np.ndarray:
    """Return the maximum plausible fraction of squared distance after each block, ending at 1."""
    dimension = sum(widths)
    ratio = np.cumsum(widths) / dimension
    return np.minimum(
        1, ratio + deviations * np.sqrt(ratio * (1 - ratio) / (dimension / 2 + 1))
    )


def scan(
    queries: Vectors, bounds: np.ndarray, cell: Vectors, k: int, deviations: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query id, candidate id and exact score of each query's top ``k`` meeting its bound."""
    results = []
    for start in range(0, len(bounds), _QUERIES_PER_BATCH):
        batch = slice(start, start + _QUERIES_PER_BATCH)
        rows, columns = _select_candidates(
            queries[batch], bounds[batch], cell, k, deviations
        )
        scores = _inner_products(queries[batch], rows, cell, columns)
        order = np.lexsort((cell.ids[columns], -scores, rows))
        offsets = arrays.run_offsets(rows[order])
        top_k = order[
            arrays.concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
        ]
        results.append(
            (queries.ids[batch][rows[top_k]], cell.ids[columns[top_k]], scores[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def partial_scan(
    queries: Vectors, bounds: np.ndarray, candidates: Vectors, deviations: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of unpruned pairs and squared unit-vector distances, valid for those pairs."""
    limits = (
        2
        - 2 * bounds[:, None] / queries.norms[:, None] / candidates.norms
        + _ROUNDING_TOLERANCE
    )
    active = (limits >= 0) & np.not_equal.outer(queries.ids, candidates.ids)
    distances = np.zeros(active.shape, np.float32)
    ratios = pruning_ratios([block.shape[1] for block in queries.blocks], deviations)
    for left, right, ratio in zip(queries.blocks, candidates.blocks, ratios):
        if np.count_nonzero(active) > active.size * _DENSITY_THRESHOLD:
            distances += (
                np.add.outer((left**2).sum(1), (right**2).sum(1)) - 2 * left @ right.T
            )
        else:
            rows, columns = np.nonzero(active)
            distances[rows, columns] += ((left[rows] - right[columns]) ** 2).sum(1)
        active &= distances <= limits * ratio
    return active, distances


def _select_candidates(
    queries: Vectors, bounds: np.ndarray, cell: Vectors, k: int, deviations: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select candidate pairs, tightening each query's bound to its k-th best guaranteed score."""
    top_k_bounds = np.full((len(bounds), k), -np.inf)
    unpruned = []
    for start in range(0, len(cell.ids), _CANDIDATES_PER_BATCH):
        candidates = cell[start : start + _CANDIDATES_PER_BATCH]
        active, distances = partial_scan(queries, bounds, candidates, deviations)
        rows, columns = np.nonzero(active)
        scale = queries.norms[rows] * candidates.norms[columns]
        estimates = scale * (1 - distances[rows, columns] / 2)
        unpruned.append(
            (rows, start + columns, estimates + scale * _ROUNDING_TOLERANCE)
        )
        lower_bounds = np.full(active.shape, -np.inf)
        lower_bounds[rows, columns] = estimates - scale * _ROUNDING_TOLERANCE
        top_k_bounds = np.partition(np.hstack([top_k_bounds, lower_bounds]), -k)[:, -k:]
        bounds = np.maximum(bounds, top_k_bounds[:, 0])
    rows, columns, upper_bounds = map(np.concatenate, zip(*unpruned))
    is_candidate = upper_bounds >= bounds[rows]
    return rows[is_candidate], columns[is_candidate]


def _inner_products(
    queries: Vectors, rows: np.ndarray, cell: Vectors, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products, summing left to right so equal vectors tie exactly across cells."""
    scores = np.empty(len(rows))
    batch_size = max(1, _VALUES_PER_BATCH // cell.originals.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        products = queries.originals[rows[batch]] * cell.originals[columns[batch]]
        scores[batch] = np.cumsum(products, axis=1)[:, -1]
    return scores
