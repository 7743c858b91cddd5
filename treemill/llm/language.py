"""Language identification using averaged subword embeddings, with low-confidence rejection.

10% of the labelled documents are held out as a calibration set. Spark scores the entire set, first
to calibrate the predicted probabilities by temperature scaling, and then to select the confidence
threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treemill.frames import repartition_if_small
from treemill.llm import corpus, subwords
from treemill.llm.subwords import Classifier, TrainingConfig
from treemill.staging import stage

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_TEMPERATURES = [2 ** (step / 4) for step in range(-4, 13)]
_CONFIDENCE_STEPS = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A calibrated classifier and the confidence threshold below which predictions are rejected."""

    classifier: Classifier
    threshold: float


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(lower_case=True),
    target_precision: float = 0.999,
    min_confidence: float = 0.5,
) -> LanguageModel:
    """Train on documents that have a ``doc_id``, a ``lang`` and at least one letter in ``text``.

    ``config`` limits the training sample size; use more rows and dimensions when there are many
    languages. The threshold is the lowest value, at least ``min_confidence``, at which accepted
    predictions reach ``target_precision``. Without labelled documents the model has no labels.
    """
    labelled = docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    ).dropna()
    labelled = labelled.filter(_has_letter())
    is_calibration = F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_FOLDS)) == 0
    sample = subwords.draw_sample(docs, labelled.filter(~is_calibration), config)
    classifier = subwords.fit(sample, sorted(set(sample["label"].to_pylist())), config)
    if not classifier.labels:
        return LanguageModel(classifier, min_confidence)

    label_position = F.array_position(F.lit(classifier.labels), F.col("label")).cast(
        "int"
    )
    log_probs = classifier.log_probabilities(docs.sparkSession)
    calibration_set = repartition_if_small(labelled.filter(is_calibration)).select(
        log_probs.alias("logs"), label_position.alias("place")
    )
    calibration_set = stage(calibration_set).withColumn(
        "truth", F.get("logs", F.col("place") - 1)
    )
    temperature = _fit_temperature(calibration_set)
    threshold = max(
        min_confidence,
        _find_confidence_threshold(calibration_set, temperature, target_precision),
    )
    return LanguageModel(classifier.with_temperature(temperature), threshold)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and a ``rejected`` flag.

    Texts that are null or contain no letters are labelled ``und``, scored 0 and rejected, as are
    all texts if the model has no labels. Ties are broken by language name. Predictions depend only
    on ``text``. All rows are preserved, including duplicates, and existing columns with the same
    names are overwritten.
    """
    labels = model.classifier.labels
    log_probs = F.col("score")
    language, score = F.lit(UNDETERMINED), F.lit(0.0)
    if labels:
        docs = repartition_if_small(docs).withColumns(
            {
                "lang_pred": F.when(~_has_letter(), language),
                "score": model.classifier.log_probabilities(docs.sparkSession),
            }
        )
        top_label = F.element_at(
            F.lit(labels),
            F.array_position(log_probs, F.array_max(log_probs)).cast("int"),
        )
        score = F.when(
            F.col("lang_pred").isNull(), F.exp(F.array_max(log_probs))
        ).otherwise(score)
        language = F.coalesce("lang_pred", top_label)
    predictions = docs.withColumns({"lang_pred": language, "score": score})
    is_accepted = (F.col("score") > 0) & (F.col("score") >= model.threshold)
    return predictions.withColumn("rejected", ~is_accepted)


def _has_letter() -> Column:
    return corpus.sanitized_text().rlike(r"\p{L}")


def _apply_temperature(log_probability: Column, temperature: Column | float) -> Column:
    """Return the temperature-scaled log probability for one entry of a row's ``logs``."""
    max_log_prob = F.array_max("logs")
    unnormalized_probs = F.transform(
        "logs", lambda log_prob: F.exp((log_prob - max_log_prob) / temperature)
    )
    normalizer = F.aggregate(unnormalized_probs, F.lit(0.0), lambda acc, x: acc + x)
    return (log_probability - max_log_prob) / temperature - F.log(normalizer)


def _fit_temperature(calibration_set: DataFrame) -> float:
    """Select the temperature that maximizes the mean log-likelihood of the true labels."""
    log_likelihoods = (
        calibration_set.filter("truth IS NOT NULL")
        .withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
        .groupBy("temperature")
        .agg(
            F.round(
                F.avg(_apply_temperature(F.col("truth"), F.col("temperature"))), 9
            ).alias("fit")
        )
    )
    return max(
        log_likelihoods.select("fit", "temperature").collect(), default=(0, 1.0)
    )[1]


def _find_confidence_threshold(
    calibration_set: DataFrame, temperature: float, target_precision: float
) -> float:
    """Return the lowest threshold that achieves ``target_precision``, or 1 if none does."""
    confidence = F.exp(_apply_temperature(F.array_max("logs"), temperature))
    histogram = calibration_set.groupBy(F.floor(confidence * _CONFIDENCE_STEPS)).agg(
        F.count("*"), F.count_if(F.col("truth") == F.array_max("logs"))
    )
    bins, total_counts, correct_counts = (
        np.array(sorted(histogram.collect(), reverse=True)).reshape(-1, 3).T
    )
    qualifying_bins = bins[
        np.cumsum(correct_counts) >= target_precision * np.cumsum(total_counts)
    ]
    return float(qualifying_bins.min(initial=_CONFIDENCE_STEPS) / _CONFIDENCE_STEPS)
