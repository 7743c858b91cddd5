"""Format conversations as training text with loss masks, attachment references and token counts.

Turns are shuffled once, by conversation and segment (a range of turn numbers, identified by the
``stretch`` column), so very large conversations are spread across tasks. Each task streams its
sorted turns and builds one output row at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treemill.frames import Record, map_file_rows
from treemill.llm import arrays, corpus
from treemill.llm.byte_bpe import Encoder, broadcast_encoder
from treemill.llm.content_parts import (
    Flattener,
    Template,
    part_from,
    read_spans,
    read_turns,
)
from treemill.llm.vocabulary import Vocabulary

TURNS_PER_SEGMENT = 1024
CHARACTERS_PER_ROW = 2**20

_FORMATTED_SCHEMA = """conv_id long, stretch long, piece int, formatted string, n_turns long,
    loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<number: int, kind: string, uri: string, n_tokens: long,
        start: long, end: long>>,
    n_text_tokens long, n_tokens long"""

_DIGESTS_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_attachments long, n_tokens long"""

_LAST_SEGMENT = 2**63 - 1


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    parts: Column | None = None,
    template: Template = Template(),
    turns_per_stretch: int = TURNS_PER_SEGMENT,
    characters_per_row: int = CHARACTERS_PER_ROW,
) -> DataFrame:
    """Flatten rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``formatted`` text.

    For multimodal content, ``parts`` is an array of structs with a ``type`` (text, image, audio or
    document) and, as needed, ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``.
    ``loss_spans`` holds the code point ranges of the trained role's text. ``attachments`` maps each
    placeholder to its file, and ``n_tokens`` counts text, turn delimiters and expanded attachments.

    A typical conversation produces one row. One that spans multiple segments or exceeds
    ``characters_per_row`` is split into several rows, ordered by ``stretch`` and ``piece``.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and content. Rows are not deduplicated. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input produces no rows.
    """
    if parts is None:
        parts = F.array(
            F.struct(F.lit("text").alias("type"), corpus.sanitized_text().alias("text"))
        )
    schema = StructType.fromDDL(_FORMATTED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    worker_encoder = broadcast_encoder(turns.sparkSession, vocabulary)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_turns = (turn for batch in batches for turn in batch.to_pylist())
        buffer, buffered_chars = [], 0
        for key, flattener in _flatten_turns(
            sorted_turns, template, characters_per_row
        ):
            buffer.append((key, flattener))
            buffered_chars += flattener.length
            if buffered_chars >= arrays.MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(
                    _add_token_counts(buffer, worker_encoder.get()), arrow_schema
                )
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(
                _add_token_counts(buffer, worker_encoder.get()), arrow_schema
            )

    segment = F.coalesce(
        F.floor(F.col("turn") / turns_per_stretch), F.lit(_LAST_SEGMENT)
    )
    return (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            segment.alias("stretch"),
            "turn",
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            parts.alias("parts"),
        )
        .repartition("conv_id", "stretch")
        .sortWithinPartitions("conv_id", "stretch", "turn", "role", "parts")
        .mapInArrow(format_batches, schema)
    )


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted rows and hash each conversation's turns and loss span text.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the unescaped text in all loss spans. Partial SHA-256 digests cannot be merged, so one
    task streams all rows of a conversation, keeping only the two running hashes in memory.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "piece"
    )
    return map_file_rows(sorted_df, _digest, _DIGESTS_SCHEMA)


def _flatten_turns(
    turns: Iterator[Record], template: Template, characters_per_row: int
) -> Iterator[tuple[Record, Flattener]]:
    for (conv_id, segment), segment_turns in groupby(
        turns, itemgetter("conv_id", "stretch")
    ):
        key = {"conv_id": conv_id, "stretch": segment, "piece": 0}
        flattener = Flattener(template)
        for turn in segment_turns:
            if flattener.length >= characters_per_row:
                yield key, flattener
                key = key | {"piece": key["piece"] + 1}
                flattener = Flattener(template)
            flattener.add_turn(turn["role"], map(part_from, turn["parts"] or ()))
        yield key, flattener


def _add_token_counts(
    rows: list[tuple[Record, Flattener]], encoder: Encoder
) -> list[dict[str, Any]]:
    texts = pa.array([text for _, row in rows for text in row.texts], pa.string())
    offsets = arrays.sizes_to_offsets(np.array([len(row.texts) for _, row in rows]))
    return [
        {
            **key,
            "formatted": row.formatted,
            "n_turns": row.n_turns,
            "loss_spans": row.loss_spans,
            "attachments": row.attachments,
            "n_text_tokens": count,
            "n_tokens": count + row.tokens_besides_texts,
        }
        for (key, row), count in zip(
            rows, arrays.row_sums(encoder.count(texts), offsets).tolist()
        )
    ]


def _digest(rows: Iterator[Record]) -> Iterator[Record]:
    for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        count_names = (
            "n_turns",
            "loss_chars",
            "formatted_chars",
            "n_attachments",
            "n_tokens",
        )
        counts = dict.fromkeys(count_names, 0)
        for row in conv_rows:
            for role, text in read_turns(row["formatted"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                counts["n_turns"] += 1
            for text in read_spans(row["formatted"], row["loss_spans"]):
                loss_hash.update(text.encode())
                counts["loss_chars"] += len(text)
            counts["formatted_chars"] += len(row["formatted"])
            counts["n_attachments"] += len(row["attachments"])
            counts["n_tokens"] += row["n_tokens"]
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield {"conv_id": conv_id, **counts, **digests}
