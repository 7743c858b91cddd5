"""Binary document quality classification using supervised subword embeddings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treemill.frames import repartition_if_small
from treemill.llm import subwords
from treemill.llm.subwords import Classifier, TrainingConfig

# Set below 0.5 to favour recall: dropping a good document is worse than keeping a poor one.
THRESHOLD = 0.3

_POOR, _GOOD = 0, 1


def train_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    ``config`` limits the training sample size. Null and invalid labels are ignored, and duplicates
    count once. Without any valid labels, the model scores every document 0.5.
    """
    parsed_labels = labels.select(
        "doc_id", F.col("quality").try_cast("int").alias("label")
    )
    sample = subwords.draw_sample(
        docs, parsed_labels.filter(F.col("label").isin(_POOR, _GOOD)), config
    )
    return subwords.fit(sample, [_POOR, _GOOD], config)


def score_quality(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on ``text``, and null is scored as an empty string. All rows are preserved,
    including duplicates, and existing columns with the same names are overwritten.
    """
    scored = repartition_if_small(docs).withColumn(
        "score", _score(docs.sparkSession, model)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows for which :func:`score_quality` predicts 1, with their columns unchanged."""
    return repartition_if_small(docs).filter(
        _score(docs.sparkSession, model) >= threshold
    )


def _score(spark: SparkSession, model: Classifier) -> Column:
    return F.exp(model.log_probabilities(spark)[model.labels.index(_GOOD)])
