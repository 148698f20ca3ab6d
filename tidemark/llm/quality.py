"""Classify text quality using weak supervision, with no manual labels.

The labelling functions in :mod:`tidemark.llm.weak_labels` vote on every document, and their
accuracies are estimated from the votes across the corpus. The posterior labels then train a linear
scorer on hashed word, character shape and repetition features. Only the scorer is used for
inference, so it also covers texts on which the labelling functions abstain or disagree.
"""

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, xxhash64

from tidemark.llm.batches import apply_row_udf
from tidemark.llm.corpus import text_or_empty
from tidemark.llm.linear import (
    LinearModel,
    SparseVector,
    fit,
    hash_features,
    sample_training_rows,
)
from tidemark.llm.weak_labels import (
    BYTE_CLASSES,
    LABELLERS,
    LabelModel,
    fit_label_model,
    votes_on,
)

MAX_EXAMPLES = 5_000
QUALITY_THRESHOLD = 0.5

_BAGS, _BITS = 3, 13


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the linear scorer trained on its labels."""

    labellers: LabelModel
    scorer: LinearModel


def _extract_features(text: bytes) -> SparseVector:
    words = np.fromiter(map(crc32, text.split()), np.uint64)
    classes = b"  " + text.translate(BYTE_CLASSES) + b"  "
    class_4grams = np.ndarray(len(classes) - 3, "<u4", classes, strides=(1,))
    differs = words[1:] != words[:-1]
    bigrams = np.sort((words[:-1] << np.uint64(32) | words[1:])[differs])
    dup_words = np.count_nonzero(~differs)
    dup_bigrams = np.count_nonzero(bigrams[1:] == bigrams[:-1])
    repetition = np.repeat(
        [1, 2, 3], [dup_words, dup_bigrams, len(words) - dup_words - dup_bigrams]
    )
    return hash_features([words, class_4grams, repetition], _BITS)


def train_quality_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train a quality model on unlabelled ``docs``.

    The label model is fitted on the votes for all distinct texts, so duplicates cannot bias it. One
    count per vote pattern is collected to the driver. The scorer is fitted on at most
    ``max_examples`` distinct texts, sampled by hash. If trained on empty input, it scores every
    non-blank text 0.5.
    """
    content = text_or_empty().cast("binary")
    votes = apply_row_udf(votes_on, "array<tinyint>", content).alias("votes")
    vote_counts = (
        docs.select(votes, xxhash64(content).alias("text_hash"))
        .groupBy("votes")
        .agg(count_distinct("text_hash").alias("texts"))
        .collect()
    )
    vote_counts.sort()
    patterns = np.array([row.votes for row in vote_counts]).reshape(-1, len(LABELLERS))
    label_model = fit_label_model(
        patterns, np.array([row.texts for row in vote_counts])
    )

    sample = sample_training_rows(
        docs.select("text"), sum(row.texts for row in vote_counts), max_examples
    )
    label = apply_row_udf(
        lambda text: label_model.posterior(np.array(votes_on(text))), "double", content
    )
    scorer = fit(
        sample, max_examples, _extract_features, [content], label, _BAGS << _BITS
    )
    return QualityModel(label_model, scorer)


def _score_column(model: QualityModel) -> Column:
    def score(text: bytes) -> float:
        return (
            model.scorer.probability(_extract_features(text)) if text.strip() else 0.0
        )

    return apply_row_udf(score, "double", text_or_empty().cast("binary"))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``quality_score``, the probability that the full text is clean, and a ``kept`` flag.

    ``kept`` is true when the score is at least ``threshold``. Null and blank texts score zero.
    Duplicate rows and null ids are preserved, empty input gives empty output, and existing columns
    with either name are overwritten.
    """
    scored = docs.withColumn("quality_score", _score_column(model))
    return scored.withColumn("kept", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``kept``, with all columns unchanged."""
    return docs.filter(_score_column(model) >= threshold)
