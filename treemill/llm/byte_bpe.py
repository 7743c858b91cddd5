"""Byte-level BPE: encode text to token ids with character offsets, and decode to bytes and text.

Both operations work row by row on Arrow batches and require no shuffle. Only the vocabulary is
broadcast.
"""

from __future__ import annotations

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from treemill.llm import arrays
from treemill.llm.corpus import PerWorker, map_texts
from treemill.llm.vocabulary import Vocabulary

# Capacity of each worker's LRU cache from words to token ids, measured in bytes of cached words.
REMEMBERED_BYTES = 8 * 1024 * 1024
_CACHE_RETAIN_FRACTION = 7 / 8

_WORDS_PER_SEQUENCE = 64
_SEQUENCES_PER_CALL = 256

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``, plus ``starts`` and ``ends`` with ``offsets``.

    Token i covers the code points ``[starts[i], ends[i])``. If a character is split across tokens,
    each of them covers that character. ``round_trip`` adds the ``decoded_bytes`` column of
    :func:`decode` in the same pass. Null or empty text produces no tokens. Duplicate rows and rows
    with a null ``doc_id`` are preserved, and other columns are ignored.
    """
    worker_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def encode_texts(texts: pa.Array) -> dict[str, pa.Array]:
        encoder = worker_encoder.get()
        ids, row_offsets = encoder.encode(texts)
        columns = {"ids": ids}
        if offsets:
            columns["starts"], columns["ends"] = encoder.offsets(ids, row_offsets)
        columns = {
            name: arrays.list_array(values, row_offsets)
            for name, values in columns.items()
        }
        if round_trip:
            columns["decoded_bytes"] = _decode_token_ids(
                columns["ids"], encoder.spellings
            )
        return columns

    fields = "ids array<int>"
    fields += ", starts array<int>, ends array<int>" if offsets else ""
    fields += ", decoded_bytes binary" if round_trip else ""
    return map_texts(docs, encode_texts, fields)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens``, the number of tokens :func:`encode` produces per row."""
    worker_encoder = broadcast_encoder(docs.sparkSession, vocabulary)
    return map_texts(
        docs,
        lambda texts: {"n_tokens": worker_encoder.get().count(texts)},
        "n_tokens long",
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column into ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored.
    If the ids start or end mid-character, the partial bytes are kept and appear as U+FFFD in the
    text. Both columns are null if the list is null or contains a null or unknown id. Existing
    columns with these names are overwritten; all rows and other columns are preserved.
    """
    token_bytes = PerWorker(
        rows.sparkSession, pa.array, vocabulary.token_bytes, pa.binary()
    )

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        slices = arrays.batch_slices(sizes, arrays.MAX_BATCH_BYTES // 4)
        return pa.concat_arrays(
            [
                _decode_token_ids(ids[row_slice], token_bytes.get())
                for row_slice in slices
            ]
        )

    decoded_df = rows.withColumn("decoded_bytes", decode_ids(F.col("ids")))
    text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return decoded_df.withColumn("decoded_text", text)


def broadcast_encoder(spark: SparkSession, vocabulary: Vocabulary) -> PerWorker:
    """Broadcast the vocabulary so that each Python worker can build its own :class:`Encoder`."""
    return PerWorker(spark, Encoder, vocabulary.definition, vocabulary.token_bytes)


class Encoder:
    """Batch encoder backed by ``tokenizers`` that tokenizes each distinct word only once.

    Tokens never cross a boundary of the split pattern, so texts can be split into words at
    guaranteed boundaries and encoded by concatenating the ids of those words.
    """

    def __init__(self, tokenizer_json: str, token_bytes: list[bytes | None]):
        # Each task has one core, so extra threads would waste memory and compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.spellings = pa.array(token_bytes, pa.binary())
        data, byte_offsets = arrays.flatten_bytes(self.spellings.fill_null(b"?"))
        is_char_start = (data & 0xC0) != 0x80
        self._byte_counts = np.diff(byte_offsets)
        self._character_counts = arrays.row_sums(
            is_char_start.astype(np.int32), byte_offsets
        )
        self._characters_touched = (
            self._character_counts + ~is_char_start[byte_offsets[:-1]]
        )
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.binary())
        self._idle_batches = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and row offsets of non-null texts."""
        words, word_offsets = _split_into_words(texts)
        data, byte_offsets = arrays.flatten_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return data.view(np.int32), byte_offsets[word_offsets] // 4

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its id sequence."""
        words, word_offsets = _split_into_words(texts)
        counts = pc.binary_length(self._packed_ids(words.dictionary)).to_numpy() // 4
        return arrays.row_sums(counts[words.indices.to_numpy()], word_offsets).astype(
            np.int64
        )

    def offsets(
        self, ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its text, in code points."""
        cumulative_chars = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(self._character_counts[ids], out=cumulative_chars[1:])
        ends = cumulative_chars[1:] - np.repeat(
            cumulative_chars[row_offsets[:-1]], np.diff(row_offsets)
        )
        return ends - self._characters_touched[ids], ends

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed int32 token ids of distinct words, adding new words to the cache."""
        if self._words.total_values_length > REMEMBERED_BYTES:
            self._forget_idle_words()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(word_indices) + np.arange(len(misses))

        new_words = words.take(misses)
        self._word_ids = pa.concat_arrays([self._word_ids, self._tokenize(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._idle_batches = np.pad(self._idle_batches + 1, (0, len(misses)))
        self._idle_batches[hits] = 0
        return self._word_ids.take(cache_indices)

    def _forget_idle_words(self) -> None:
        """Evict least recently used words in bulk, since each eviction copies all retained ones."""
        by_recency = np.argsort(self._idle_batches)
        sizes = pc.binary_length(self._words).to_numpy()[by_recency]
        retained_indices = np.sort(
            by_recency[np.cumsum(sizes) <= REMEMBERED_BYTES * _CACHE_RETAIN_FRACTION]
        )
        self._words, self._word_ids = self._words.take(
            retained_indices
        ), self._word_ids.take(retained_indices)
        self._idle_batches = self._idle_batches[retained_indices]

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Concatenate words at safe boundaries, tokenize them, and return packed ids per word."""
        data, byte_offsets = arrays.flatten_bytes(words)
        is_break = ~_find_safe_boundaries(data)[byte_offsets]
        is_break[::_WORDS_PER_SEQUENCE] = True
        joined = data.tobytes()
        sequences = [
            joined[start:end].decode()
            for start, end in pairwise(byte_offsets[is_break].tolist())
        ]
        id_arrays = [np.empty(0, np.int32)]
        for batch_start in range(0, len(sequences), _SEQUENCES_PER_CALL):
            batch = sequences[batch_start : batch_start + _SEQUENCES_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.extend(np.array(encoding.ids, np.int32) for encoding in encodings)
        ids = np.concatenate(id_arrays)
        id_offsets = np.searchsorted(
            arrays.sizes_to_offsets(self._byte_counts[ids]), byte_offsets
        )
        return arrays.binary_array(ids, id_offsets * 4)


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, text_offsets = arrays.flatten_bytes(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where the split pattern ends a match regardless of context.

    These occur before a space that is not followed by whitespace, and between an ASCII letter and
    a following ASCII non-letter.
    """
    is_visible = data > ord(" ")
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_boundary


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids, row_offsets = arrays.flatten_values(id_lists)
    in_range = (ids >= 0) & (ids < len(token_bytes))
    tokens = token_bytes.take(
        pa.array(np.where(in_range, ids, 0).astype(np.int32), mask=~in_range)
    )
    is_valid = id_lists.is_valid()
    if tokens.null_count:
        is_unknown = tokens.is_null().to_numpy(zero_copy_only=False).astype(np.int32)
        is_valid = pc.and_(
            is_valid, pa.array(arrays.row_sums(is_unknown, row_offsets) == 0)
        )
        tokens = tokens.fill_null(b"")
    data, byte_offsets = arrays.flatten_bytes(tokens)
    return pc.if_else(
        is_valid, arrays.binary_array(data, byte_offsets[row_offsets]), None
    )
