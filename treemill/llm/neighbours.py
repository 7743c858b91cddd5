"""Approximate nearest neighbour search by inner product, using inverted lists and an adaptive scan.

Vectors are normalized, randomly rotated and clustered into inverted lists. Each list is sharded
into cells of bounded size, so skew, such as a million copies of one vector, only adds more cells.
Queries are never broadcast: they are cogrouped with the cells they probe in tasks of bounded size.
Each query probes its nearest list first. The k-th best score from that list is a lower bound for
the remaining lists, where :mod:`treemill.llm.dimension_scan` uses it to prune most candidates
early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treemill.frames import local_frame, repartition_if_small
from treemill.llm import arrays, corpus
from treemill.llm.dimension_scan import Vectors, scan
from treemill.staging import stage

_CELLS_SCHEMA = """list int, shard int, size long, ids binary, originals binary, norms binary,
    blocks array<binary>"""
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"

_KMEANS_ITERATIONS = 10
_SAMPLE_ROWS_PER_LIST = 32
_TUNING_QUERIES = 500
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for building and searching an index.

    Centroids are fitted on a sample of at most ``max_sample_values`` vector components. The number
    of lists to probe is tuned to reach ``target_recall`` on the sample's true ``k`` nearest
    neighbours. A candidate is pruned if its partial distance exceeds the bound by ``deviations``
    standard deviations.
    """

    k: int = 20
    target_recall: float = 0.97
    deviations: float = 3.0
    block_width: int = 16
    max_sample_values: int = 4_000_000
    values_per_cell: int = 500_000
    seed: int = 0


@dataclass(frozen=True)
class Quantizer:
    """A coarse quantizer: the rotation matrix, list centroids and number of lists to probe."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int


@dataclass(frozen=True)
class Index:
    """The staged ``cells`` and the shard count per list; both are ``None`` for an empty index."""

    settings: IndexConfig
    quantizer: Quantizer | None = None
    cells: DataFrame | None = None
    shards: DataFrame | None = None


def build_index(embeddings: DataFrame, config: IndexConfig = IndexConfig()) -> Index:
    """Build an index from the ``vec_id`` and ``embedding`` columns; other columns are ignored.

    Rows with a null id are dropped, as are vectors that are null, are all zeros, contain a null or
    non-finite component, or differ from the most common dimension. Rows are deduplicated by id,
    keeping the vector that sorts first.
    """
    spark = embeddings.sparkSession
    vectors = _filter_valid_embeddings(embeddings)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return Index(config)
    dimension, num_vectors = most_common
    vectors = vectors.filter(F.size("embedding") == dimension)
    quantizer = _fit_quantizer(
        _sample_vectors(vectors, num_vectors, dimension, config), num_vectors, config
    )
    shared_quantizer = corpus.PerWorker(spark, Quantizer, *vars(quantizer).values())

    def pack_cell(rows: pa.Table) -> pa.Table:
        cell = _build_vectors(
            rows["vec_id"], rows["embedding"], shared_quantizer.get(), config
        )
        buffers = {
            name: getattr(cell, name).tobytes()
            for name in ("ids", "originals", "norms")
        }
        packed = {
            "size": len(rows),
            **buffers,
            "blocks": [b.tobytes() for b in cell.blocks],
        }
        keys = {name: rows[name][:1] for name in ("list", "shard")}
        return pa.table(keys | {name: [value] for name, value in packed.items()})

    assigned = stage(
        _assign_nearest_lists(vectors, shared_quantizer, 1)
        .withColumn("list", F.col("lists")[0])
        .drop("lists")
    )
    shard_counts = _partitions_per_list(assigned, dimension, config)
    cells = (
        _assign_to_partition(assigned, shard_counts, "shard")
        .groupBy("list", "shard")
        .applyInArrow(pack_cell, _CELLS_SCHEMA)
    )
    return Index(config, quantizer, stage(cells), shard_counts)


def search(index: Index, queries: DataFrame) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Queries have the same schema and validation rules as indexed rows, and never match their own id.
    ``score`` is the exact inner product in double precision, and ties go to the smaller id. A query
    returns fewer than ``k`` rows only if there are not enough candidates.
    """
    spark = queries.sparkSession
    quantizer = index.quantizer
    k = index.settings.k
    if quantizer is None:
        return _top_k_matches(local_frame(spark, [], _MATCHES_SCHEMA), k)
    shared_quantizer = corpus.PerWorker(spark, Quantizer, *vars(quantizer).values())
    list_sizes = np.zeros(len(quantizer.centres), np.int64)
    for list_id, size in index.cells.groupBy("list").sum("size").collect():
        list_sizes[list_id] = size
    valid_queries = _filter_valid_embeddings(queries).filter(
        F.size("embedding") == len(quantizer.rotation)
    )
    routed_queries = stage(
        _assign_nearest_lists(
            valid_queries, shared_quantizer, quantizer.probes, list_sizes, k + 1
        )
    )

    initial_probes = routed_queries.withColumns(
        {"list": F.col("lists")[0], "bound": F.lit(-math.inf)}
    )
    initial_matches = stage(
        _top_k_matches(_probe_lists(index, shared_quantizer, initial_probes), k)
    )
    bounds = initial_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS bound"
    )
    remaining_probes = routed_queries.join(bounds, "vec_id", "left").select(
        "vec_id",
        "embedding",
        F.explode(F.slice("lists", 2, F.size("lists"))).alias("list"),
        F.coalesce("bound", F.lit(-math.inf)).alias("bound"),
    )
    return _top_k_matches(
        initial_matches.drop("rank").unionByName(
            _probe_lists(index, shared_quantizer, remaining_probes)
        ),
        k,
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    deduplicated = corpus.deduplicate_by_key(
        vectors, "vec_id", F.col("embedding")
    ).filter("vec_id IS NOT NULL")
    return deduplicated.filter(is_finite & is_nonzero)


def _sample_vectors(
    vectors: DataFrame, num_vectors: int, dimension: int, config: IndexConfig
) -> np.ndarray:
    sample_size = max(1, config.max_sample_values // dimension)
    sample_key = F.pmod(F.xxhash64("vec_id", F.lit(config.seed)), F.lit(2**53)) / 2**53
    # Pre-filter to keep the sort cheap, oversampling enough to almost certainly fill the sample.
    sampled = (
        vectors.filter(sample_key * num_vectors < 2 * sample_size + 100)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
    )
    return _to_matrix(sampled.toArrow()["embedding"])


def _fit_quantizer(
    sample: np.ndarray, num_vectors: int, config: IndexConfig
) -> Quantizer:
    """Fit centroids with spherical k-means, then tune the number of probes on the same sample."""
    rng = np.random.default_rng(config.seed)
    basis, upper_triangular = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))
    rotation = (basis * np.sign(np.diag(upper_triangular))).astype(np.float32)
    unit_vectors, norms = _normalize_and_rotate(sample, rotation)
    num_lists = max(
        1, min(math.isqrt(num_vectors) // 4, len(sample) // _SAMPLE_ROWS_PER_LIST)
    )
    centroids = np.unique(unit_vectors[:num_lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(unit_vectors, centroids)
        sums = np.column_stack(
            [
                np.bincount(assignments, component, len(centroids))
                for component in unit_vectors.T
            ]
        )
        sum_norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(
            sums, sum_norms, out=centroids, where=sum_norms > 0, casting="same_kind"
        )

    assignments, k, required_probes = (
        _nearest_centroids(unit_vectors, centroids),
        min(config.k, len(sample)),
        [],
    )
    for query_index in range(len(sample))[-_TUNING_QUERIES:]:
        scores = unit_vectors @ unit_vectors[query_index] * norms
        scores[query_index] = -np.inf
        centroid_scores = centroids @ unit_vectors[query_index]
        neighbour_list_ids = assignments[np.argpartition(scores, -k)[-k:]]
        required_probes.extend(
            (centroid_scores >= centroid_scores[neighbour_list_ids, None]).sum(axis=1)
        )
    num_probes = np.quantile(required_probes, config.target_recall, method="higher")
    return Quantizer(rotation, centroids, int(num_probes))


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(unit_vectors, -(-len(unit_vectors) // _ROWS_PER_BATCH))
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _assign_nearest_lists(
    vectors: DataFrame,
    shared_quantizer: corpus.PerWorker,
    num_probes: int,
    list_sizes: np.ndarray | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Add a ``lists`` column with the ids of the ``num_probes`` nearest lists, nearest first.

    If ``list_sizes`` is given, more lists are added as needed to cover ``min_rows`` rows.
    """

    def add_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantizer = shared_quantizer.get()
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch[start : start + _ROWS_PER_BATCH]
                unit_vectors, _ = _normalize_and_rotate(
                    _to_matrix(rows["embedding"]), quantizer.rotation
                )
                ranked_lists = np.argsort(-unit_vectors @ quantizer.centres.T).astype(
                    np.int32
                )
                probe_counts = np.full(len(rows), num_probes)
                if list_sizes is not None:
                    probes_below_min_rows = (
                        np.cumsum(list_sizes[ranked_lists[:, :-1]], axis=1) < min_rows
                    ).sum(axis=1)
                    probe_counts = np.maximum(probe_counts, probes_below_min_rows + 1)
                selected_lists = ranked_lists[
                    np.arange(ranked_lists.shape[1]) < probe_counts[:, None]
                ]
                lists = arrays.list_array(
                    selected_lists, arrays.sizes_to_offsets(probe_counts)
                )
                yield rows.append_column("lists", lists)

    schema = "vec_id long, embedding array<double>, lists array<int>"
    return repartition_if_small(vectors).mapInArrow(add_lists, schema)


def _partitions_per_list(
    df: DataFrame, dimension: int, config: IndexConfig
) -> DataFrame:
    """Return the partition count (``parts``) for each list.

    The result is safe to collect and broadcast because the sample size bounds the number of lists.
    """
    num_partitions = F.ceil(F.count("*") * dimension / config.values_per_cell)
    partition_counts = df.groupBy("list").agg(num_partitions).collect()
    return F.broadcast(
        local_frame(df.sparkSession, partition_counts, "list int, parts int")
    )


def _assign_to_partition(
    df: DataFrame, partition_counts: DataFrame, partition_column: str
) -> DataFrame:
    """Assign each row to one of its list's partitions by hashing ``vec_id``."""
    partition_id = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    return (
        df.join(partition_counts, "list")
        .withColumn(partition_column, partition_id)
        .drop("parts")
    )


def _replicate_to_partitions(
    df: DataFrame, partition_counts: DataFrame, partition_column: str
) -> DataFrame:
    """Replicate each row across all of its list's partitions."""
    partition_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        df.join(partition_counts, "list")
        .withColumn(partition_column, partition_ids)
        .drop("parts")
    )


def _probe_lists(
    index: Index, shared_quantizer: corpus.PerWorker, probes: DataFrame
) -> DataFrame:
    """Scan every cell of each probed list once per batch of that list's queries."""
    config = index.settings

    def scan_cell(cell_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        matches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(cell_rows) and len(query_rows):
            queries = _build_vectors(
                query_rows["vec_id"],
                query_rows["embedding"],
                shared_quantizer.get(),
                config,
            )
            bounds = query_rows["bound"].to_numpy()
            cell = _unpack_cell(cell_rows.to_pylist()[0])
            matches = scan(queries, bounds, cell, config.k, config.deviations)
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    probes = probes.select("list", "vec_id", "embedding", "bound")
    batch_counts = _partitions_per_list(probes, len(index.quantizer.rotation), config)
    group_keys = "list", "shard", "batch"
    grouped_queries = _replicate_to_partitions(
        _assign_to_partition(probes, batch_counts, "batch"), index.shards, "shard"
    ).groupBy(*group_keys)
    grouped_cells = _replicate_to_partitions(
        index.cells, batch_counts, "batch"
    ).groupBy(*group_keys)
    return grouped_cells.cogroup(grouped_queries).applyInArrow(
        scan_cell, _MATCHES_SCHEMA
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.flatten_values(embeddings)[0].reshape(len(embeddings), -1)


def _normalize_and_rotate(
    vectors: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return rotated unit vectors and the original norms, rescaling first to avoid underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    norms = max_abs * np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return (vectors / norms).astype(np.float32) @ rotation, norms[:, 0]


def _build_vectors(
    ids: pa.ChunkedArray,
    embeddings: pa.ChunkedArray,
    quantizer: Quantizer,
    config: IndexConfig,
) -> Vectors:
    originals = _to_matrix(embeddings)
    width = config.block_width
    unit_vectors, norms = _normalize_and_rotate(originals, quantizer.rotation)
    blocks = np.hsplit(unit_vectors, range(width, unit_vectors.shape[1], width))
    return Vectors(ids.to_numpy(), originals, norms, [block.copy() for block in blocks])


def _unpack_cell(cell: dict) -> Vectors:
    return Vectors(
        np.frombuffer(cell["ids"], np.int64),
        np.frombuffer(cell["originals"]).reshape(cell["size"], -1),
        np.frombuffer(cell["norms"]),
        [
            np.frombuffer(block, np.float32).reshape(cell["size"], -1)
            for block in cell["blocks"]
        ],
    )
