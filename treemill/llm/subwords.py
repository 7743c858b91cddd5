"""A linear softmax text classifier over averaged, hashed subword embeddings.

See Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016. A text's features are
its words, their character n-grams, its word bigrams, and a constant feature that occurs once per
text, whose relative frequency encodes the length. The model is fitted on a bounded sample, has a
size fixed by its configuration, and scores a corpus in one scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treemill.llm import arrays, corpus
from treemill.llm.words import hash_words, split_words
from treemill.staging import stage

_FEATURES_AT_ONCE = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Fixed buckets for the constant per-text feature and for consecutive repeats of a word.
_TEXT_BUCKET, _REPEAT_BUCKET = 0, 1


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters for a classifier.

    Training uses at most ``max_rows`` whole texts, totalling at most ``max_characters``.
    """

    lower_case: bool = False
    min_n: int = 1
    max_n: int = 4
    bucket_bits: int = 18
    dimension: int = 8
    epochs: int = 4
    learning_rate: float = 0.2
    max_rows: int = 4000
    max_characters: int = 20_000_000
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """A fitted model: logits are the mean of a text's ``embeddings`` times ``output``."""

    labels: list
    embeddings: np.ndarray
    output: np.ndarray
    training: TrainingConfig

    def with_temperature(self, temperature: float) -> Classifier:
        """Apply temperature scaling, which changes confidence but not the predicted labels."""
        return replace(self, output=self.output / np.float32(temperature))

    def log_probabilities(self, spark: SparkSession) -> Column:
        """Return a column with the log probability of each label, given ``text`` alone."""
        table, output, config = self.embeddings, self.output, self.training
        if len(self.labels) < config.dimension:
            # The model is linear, so averaging the smaller projected vectors is equivalent.
            table, output = table @ output, np.identity(len(self.labels))
        broadcast_table = spark.sparkContext.broadcast(table)
        corpus.configure_arrow_batch_size(spark)

        @F.arrow_udf("array<double>")
        def classify(texts: pa.Array) -> pa.Array:
            arrays.release_memory()
            chunks = arrays.text_batch_slices(texts)
            means = [
                _Features(texts[chunk], config).mean(broadcast_table.value)
                for chunk in chunks
            ]
            logits = np.concatenate(means) @ output
            logits -= np.logaddexp.reduce(logits, axis=1, keepdims=True)
            return arrays.list_array(
                logits.ravel(), np.arange(len(texts) + 1) * logits.shape[1]
            )

        # Otherwise Spark may inline the UDF into a downstream filter and classify every text twice.
        return classify.asNondeterministic()(corpus.sanitized_text())


def draw_sample(docs: DataFrame, labels: DataFrame, config: TrainingConfig) -> pa.Table:
    """Return a deterministic sample of ``text`` and ``label`` within the limits of ``config``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null or no matching document are ignored.
    The sample is balanced across labels as far as their rows allow, so rare labels are learned too.
    """
    texts = corpus.select_id_and_text(docs)
    labeled = labels.select("doc_id", "label").dropna().distinct()
    labeled = stage(labeled.join(texts.select("doc_id").distinct(), "doc_id"))
    with_counts = corpus.join_stored_table(
        labeled, stage(labeled.groupBy("label").count()), "label", "doc_id"
    )
    uniform_hash = (
        F.pmod(F.xxhash64("doc_id", F.lit(config.seed)), F.lit(2**53)) / 2**53
    )
    sort_keys = "place", "doc_id", "label"
    # ``place`` approximates a row's rank within its label, so later rows can be dropped unsorted.
    ranked = with_counts.withColumn("place", uniform_hash * F.col("count"))
    candidates = ranked.filter(F.col("place") < 2 * config.max_rows + 100).orderBy(
        *sort_keys
    )
    cumulative_chars = F.sum(F.length("text")).over(
        Window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.join(F.broadcast(candidates.limit(config.max_rows)), "doc_id")
        .groupBy(*sort_keys)
        .agg(F.min("text").alias("text"))
        .filter(F.length("text") <= config.max_characters)
        .withColumn("characters", cumulative_chars)
        .filter(F.col("characters") <= config.max_characters)
        .select("text", "label")
        .toArrow()
    )


def fit(sample: pa.Table, labels: list, config: TrainingConfig) -> Classifier:
    """Minimize cross entropy by stochastic gradient descent, one text at a time.

    An empty sample yields a model that predicts a uniform distribution over the labels.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimension), np.float32)
    output = rng.normal(0, config.dimension**-0.5, (config.dimension, len(labels)))
    output = output.astype(np.float32)
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_pylist()
    bags = [
        bag
        for chunk in arrays.text_batch_slices(texts)
        for bag in _Features(texts[chunk], config).bags()
    ]
    # Viewing each bucket's row as a single element makes gather and scatter several times faster.
    row_view = embeddings.view(np.dtype((np.void, embeddings.strides[0]))).ravel()
    example_order = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(config.epochs)]
    )
    for step, example in enumerate(example_order):
        buckets, weights = bags[example]
        gathered_rows = row_view.take(buckets)
        vectors = gathered_rows.view(np.float32).reshape(len(buckets), -1)
        mean = weights @ vectors
        logits = mean @ output
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels.index(targets[example])] -= 1
        error *= config.learning_rate * (1 - step / len(example_order))
        # Scale the update so the mean embedding moves equally far for long and short texts.
        vectors -= np.dot(
            (weights / (weights @ weights))[:, None], (output @ error)[None, :]
        )
        output -= np.outer(mean, error)
        row_view.put(buckets, gathered_rows)
    return Classifier(labels, embeddings, output, config)


class _Features:
    """Hashed features for a batch of texts. Subword buckets are stored once per distinct word."""

    def __init__(self, texts: pa.Array, config: TrainingConfig):
        texts = pc.utf8_lower(texts) if config.lower_case else texts
        words, self._words, self._text_bounds = split_words(texts)
        hashes = hash_words(words)
        self._buckets, self._word_bounds = _subword_buckets(words, hashes, config)
        current = hashes[self._words]
        previous = np.roll(current, 1)
        previous[self._text_bounds[self._text_bounds < len(previous)]] = 0
        bigrams = (arrays.mix64(previous) ^ current) >> (64 - config.bucket_bits)
        bigrams = np.where(
            previous == current, _REPEAT_BUCKET, bigrams.astype(np.int32)
        )
        # Weight a repeat as much as the word's other features combined, so it is not diluted.
        counts = np.where(
            previous == current, np.diff(self._word_bounds)[self._words], 1
        )
        self._pairs = np.repeat(bigrams, counts)
        self._pair_bounds = arrays.sizes_to_offsets(counts)[self._text_bounds]

    def mean(self, table: np.ndarray) -> np.ndarray:
        """Return each text's mean feature embedding, looked up in ``table``."""
        sizes = np.diff(self._word_bounds)
        word_sums = _sum_rows(table, self._buckets, self._word_bounds)
        sums = _sum_rows(word_sums, self._words, self._text_bounds)
        sums += _sum_rows(table, self._pairs, self._pair_bounds) + table[_TEXT_BUCKET]
        counts = arrays.row_sums(sizes[self._words], self._text_bounds) + np.diff(
            self._pair_bounds
        )
        return sums / (counts[:, None] + 1)

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct feature buckets and their relative frequencies."""
        sizes = np.diff(self._word_bounds)
        words_by_text = np.split(self._words, self._text_bounds[1:-1])
        for words, bigrams in zip(
            words_by_text, np.split(self._pairs, self._pair_bounds[1:-1])
        ):
            subwords = self._buckets[
                arrays.concat_ranges(self._word_bounds[words], sizes[words])
            ]
            features = np.concatenate(
                [subwords, bigrams, [_TEXT_BUCKET]], dtype=np.int32
            )
            buckets, counts = np.unique(features, return_counts=True)
            yield buckets, (counts / len(features)).astype(np.float32)


def _sum_rows(
    table: np.ndarray, indices: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum ``table[indices]`` per segment, in chunks to bound memory on long texts or words."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]))
    for start in range(0, len(indices), _FEATURES_AT_ONCE):
        vectors = table.take(indices[start : start + _FEATURES_AT_ONCE], axis=0)
        low, high = np.searchsorted(offsets, [start + 1, start + len(vectors)])
        chunk_offsets = np.clip(offsets[low - 1 : high + 1] - start, 0, len(vectors))
        sums[low - 1 : high] += arrays.row_sums(vectors, chunk_offsets)
    return sums


def _subword_buckets(
    words: pa.Array, hashes: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each word and its space-padded n-grams, with per-word offsets."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    padded = pc.binary_join_element_wise(space, words, space, separator)
    code_points, offsets = arrays.flatten_code_points(padded)
    lengths = np.diff(offsets)
    ngram_range = range(config.min_n, config.max_n + 1)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
    grid = np.full((len(code_points), len(ngram_range) + 1), -1, np.int32)
    grid[offsets[:-1], -1] = hashes >> (64 - config.bucket_bits)
    rolling_hash = np.ones(len(code_points), np.uint32)
    for n in range(1, config.max_n + 1):
        rolling_hash = (
            (rolling_hash ^ rolling_hash >> 15) + np.roll(code_points, 1 - n)
        ) * _HASH_MULTIPLIER
        if n in ngram_range:
            buckets = (rolling_hash >> (32 - config.bucket_bits)).view(np.int32)
            np.copyto(grid[:, n - config.min_n], buckets, where=remaining_chars >= n)
    sizes = 1 + sum(np.maximum(lengths - n + 1, 0) for n in ngram_range)
    return grid[grid >= 0], arrays.sizes_to_offsets(sizes)
