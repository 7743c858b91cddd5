"""Read and write a tokenized corpus as compressed binary files, in ``doc_id`` order.

The folder holds two Parquet tables, so any storage backend works and task retries leave no
duplicates. ``blocks`` has one row per :mod:`treemill.llm.range_coder` block, with the ids and
lengths of its documents. ``shards`` holds the starting offset of each write task's blocks in the
global token stream; it is written last, so it also serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treemill.llm import arrays, corpus, range_coder
from treemill.llm.byte_bpe import broadcast_encoder
from treemill.llm.vocabulary import Vocabulary
from treemill.storage import MB

IDS_PER_BLOCK = 2**22

_BLOCKS_SCHEMA = """shard int, start_in_shard long, n_ids long, doc_ids array<long>, lengths array<long>,
    block binary"""
_SHARDS_SCHEMA = "shard int, shard_start long"

# Rows are megabytes in size, and by default Parquet buffers 100 rows before checking sizes.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 * MB,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    eos_id: int,
    ids_per_block: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each text, append ``eos_id``, and write all token ids to a new ``folder``.

    The texts are shuffled once, range-partitioned by ``doc_id``. A block holds whole documents up
    to ``ids_per_block``; a longer document gets its own block. A null or empty text yields only
    ``eos_id``. Rows with a null id sort first, and rows with duplicate ids are all written, ordered
    by text hash. Other columns are ignored. Empty input produces a folder with no blocks.
    """
    spark = docs.sparkSession
    corpus.configure_arrow_batch_size(spark)
    encoders = broadcast_encoder(spark, vocabulary)

    def encode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in corpus.split_batches(batches):
            ids, offsets = encoders.get().encode(batch["text"])
            with_eos = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(with_eos, offsets[1:-1])
            )

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    sorted_docs = (
        corpus.select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = sorted_docs.mapInArrow(
        lambda batches: _pack_blocks(encode(batches), ids_per_block), _BLOCKS_SCHEMA
    )
    blocks.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{folder}/blocks")

    # One row per shuffle partition.
    shard_sizes = (
        _read_blocks(spark, folder).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    preceding = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_starts = shard_sizes.select(
        "shard", F.zeroifnull(F.sum("n_ids").over(preceding)).alias("shard_start")
    )
    shard_starts.write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``. Blocks are
    decoded in parallel, and a corrupt block fails the read.
    """
    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")
    blocks = _read_blocks(spark, folder).join(
        corpus.broadcast_if_small(shards), "shard"
    )
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    return blocks.select(start, "doc_ids", "lengths", "block").mapInArrow(
        _unpack_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")


def _pack_blocks(
    documents: Iterator[tuple[int | None, np.ndarray]], ids_per_block: int
) -> Iterator[pa.RecordBatch]:
    buffer, start, size = [], 0, 0
    for doc_id, ids in documents:
        if buffer and size + len(ids) > ids_per_block:
            yield _build_block_row(buffer, start)
            buffer, start, size = [], start + size, 0
        buffer.append((doc_id, ids))
        size += len(ids)
    if buffer:
        yield _build_block_row(buffer, start)


def _build_block_row(
    documents: list[tuple[int | None, np.ndarray]], start: int
) -> pa.RecordBatch:
    doc_ids, id_lists = zip(*documents)
    ids = np.concatenate(id_lists)
    return pa.record_batch(
        {
            "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "start_in_shard": [start],
            "n_ids": [len(ids)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [list(map(len, id_lists))],
            "block": [range_coder.compress(ids)],
        }
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = range_coder.decompress(block.as_py())
            offsets = arrays.sizes_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise range_coder.CorruptBlockError(
                    "a token block does not fit its documents"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": arrays.binary_array(ids, offsets * ids.itemsize),
                }
            )
