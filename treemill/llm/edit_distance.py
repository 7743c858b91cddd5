"""Myers' bit-parallel algorithm for approximate substring matching.

See G. Myers, "A fast bit-vector algorithm for approximate string matching based on dynamic
programming", 1999. Two bit vectors encode the positive and negative vertical deltas of a column
of the edit distance matrix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def closest_substring(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the earliest best match for ``pattern``."""
    match_masks: defaultdict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        match_masks[character] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, character in enumerate(text, 1):
        v_pos, v_neg, h_pos, h_neg = _advance_column(
            v_pos, v_neg, match_masks[character]
        )
        v_pos &= full_mask
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        if distance < best[0]:
            best = distance, end
            if not distance:
                break
    return best


def min_edit_distances(
    lengths: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Return minimum substring edit distances for a batch of patterns of 1 to 64 characters.

    Each array in ``match_masks`` holds one bitmask per search, marking the pattern positions that
    match the next character of its text.
    """
    distances = lengths.astype(np.uint64)
    best, last_row = distances.copy(), distances - 1
    v_pos = ~np.zeros_like(distances)
    v_neg = np.zeros_like(distances)
    for match_mask in match_masks:
        v_pos, v_neg, h_pos, h_neg = _advance_column(v_pos, v_neg, match_mask)
        distances += h_pos >> last_row & 1
        distances -= h_neg >> last_row & 1
        np.minimum(best, distances, out=best)
    return best


def _advance_column(
    v_pos: Bits, v_neg: Bits, match_mask: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's vertical (+1, -1) and horizontal (+1, -1) delta bit vectors."""
    diagonal_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
    h_pos = v_neg | ~(diagonal_zero | v_pos)
    h_neg = v_pos & diagonal_zero
    v_neg_candidates = match_mask | v_neg
    h_pos_shifted = h_pos << 1
    return (
        h_neg << 1 | ~(v_neg_candidates | h_pos_shifted),
        h_pos_shifted & v_neg_candidates,
        h_pos,
        h_neg,
    )
