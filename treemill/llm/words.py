"""Compute 64-bit hashes of the words and word shingles in a batch of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from treemill.llm import arrays

_SHINGLE_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; return the word dictionary, word indices and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    offsets = arrays.sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return words.dictionary, words.indices.to_numpy(), offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word's bytes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes, with per-text offsets.

    ASCII letters are lowercased first. A text under ``shingle_size`` words has them as one shingle.
    """
    words, word_indices, word_offsets = split_words(pc.ascii_lower(texts))
    counts = np.diff(word_offsets)
    padding = shingle_size - 1
    starts = word_offsets[:-1] + padding * np.arange(len(texts))
    padded = np.zeros(len(word_indices) + padding * len(texts), np.uint64)
    padded[arrays.concat_ranges(starts, counts)] = hash_words(words)[word_indices]
    rolling_hash = padded[: len(padded) - padding].copy()
    for shift in range(1, shingle_size):
        rolling_hash *= _SHINGLE_MULTIPLIER
        rolling_hash += padded[shift : shift + len(rolling_hash)]

    sizes = np.maximum(counts - padding, counts > 0)
    shingles = rolling_hash[arrays.concat_ranges(starts, sizes)].view(np.int64)
    offsets = arrays.sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)
