"""Logistic regression on hashed features."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tidemark.llm.batches import apply_row_udf

_STEPS = 40_000
_EPOCHS = 5
_INITIAL_LEARNING_RATE = 2.0
_BIAS_INPUT = 0.3
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SAMPLING_HASH_RANGE = 1 << 52


class SparseVector(NamedTuple):
    """A sparse feature vector, stored as parallel arrays of indices and values."""

    indices: np.ndarray
    values: np.ndarray


def hash_features(bags: Sequence[np.ndarray], hash_bits: int) -> SparseVector:
    """Hash each bag of integers into a separate block of ``2**hash_bits`` features.

    Each value is the square root of the feature's relative frequency in its bag. Bags therefore
    have equal weight regardless of text length, and the vector's L2 norm is at most 1.
    """
    indices, values = [], []
    for bag_index, bag in enumerate(bags):
        buckets = (
            bag.astype(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - hash_bits)
        ).astype(np.int32)
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        indices.append(unique_buckets + (bag_index << hash_bits))
        values.append(
            np.sqrt(counts / (max(len(bag), 1) * len(bags)), dtype=np.float32)
        )
    return SparseVector(np.concatenate(indices), np.concatenate(values))


@dataclass
class LinearModel:
    """A logistic regression model whose size is independent of the training data."""

    weights: np.ndarray
    bias: float = 0.0

    def probability(self, vector: SparseVector) -> float:
        """Return the predicted probability of the positive class."""
        margin = float(self.weights[vector.indices] @ vector.values) + self.bias
        return 0.5 + 0.5 * math.tanh(margin / 2)


def _fit_sgd(
    vectors: Sequence[SparseVector], targets: Sequence[float], num_features: int
) -> LinearModel:
    """Minimise cross-entropy loss against ``targets``, which may be soft labels in [0, 1].

    Uses stochastic gradient descent with a fixed example order and a learning rate that decays
    linearly to zero. With no examples, the model predicts 0.5 for every vector.
    """
    model = LinearModel(np.zeros(num_features, np.float32))
    num_steps = max(_STEPS, _EPOCHS * len(vectors)) if vectors else 0
    for step in range(num_steps):
        vector = vectors[step % len(vectors)]
        target = targets[step % len(vectors)]
        update = (
            _INITIAL_LEARNING_RATE
            * (1 - step / num_steps)
            * (target - model.probability(vector))
        )
        model.weights[vector.indices] += update * vector.values
        model.bias += update * _BIAS_INPUT**2
    return model


def sample_training_rows(df: DataFrame, total_rows: int, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` of the ``total_rows`` distinct rows by hash, added as ``draw``.

    The sample is deduplicated so that heavily duplicated rows cannot dominate it.
    """
    hashed_df = df.withColumn(
        "draw", pmod(xxhash64(*df.columns), lit(_SAMPLING_HASH_RANGE))
    )
    return hashed_df.filter(
        col("draw") < _SAMPLING_HASH_RANGE * sample_size // max(total_rows, sample_size)
    ).distinct()


def fit(
    sample_df: DataFrame,
    max_rows: int,
    featurize: Callable[..., SparseVector],
    input_cols: Sequence[Column],
    target: Column,
    num_features: int,
) -> LinearModel:
    """Fit a model on up to ``max_rows`` rows from :func:`sample_training_rows`.

    Features are extracted on the executors, so the raw inputs are not collected to the driver.
    """
    vector = apply_row_udf(
        featurize, "struct<indices: array<int>, values: array<float>>", *input_cols
    )
    examples = sample_df.select(
        "draw", target.cast("double").alias("target"), vector.alias("vector")
    )
    table = examples.orderBy("draw").limit(max_rows).toArrow().flatten()
    indices, values = (
        table[f"vector.{name}"].to_numpy() for name in SparseVector._fields
    )
    return _fit_sgd(
        list(map(SparseVector, indices, values)),
        table["target"].to_pylist(),
        num_features,
    )
