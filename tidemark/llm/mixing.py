"""Interleave sources into one training order, with mixture weights that vary during training.

A *schedule* gives a source's weight at evenly spaced points over training, with linear
interpolation between them. Its integral sets the source's target word count, and its shape
distributes that target over time as cumulative demand. Each source's documents follow the same
pseudo-random order in every epoch. A document is scheduled when demand reaches its midpoint, and
its *position* is the cumulative demand, in words, across all sources at that time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.corpus import bind, row_struct, text_or_empty
from tidemark.llm.running_totals import sum_by_bucket, with_prefix_sum, with_rank
from tidemark.scratch import checkpoint_to_scratch
from tidemark.session import shuffle_tasks

Schedule = Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules and size limits for a training mix.

    ``schedules`` maps sources to schedules; unlisted sources are excluded. A plain list is assigned
    round-robin to sources in code point order, nulls last. The mix targets ``volume`` times the
    corpus word count. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the other sources by weight.
    """

    schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
    volume: float = 1.0
    max_epochs: int = 1

    def __post_init__(self):
        weights = self.weights
        if weights.ndim != 2 or weights.shape[1] < 2:
            raise ValueError(
                "all schedules need the same number of points, two or more"
            )
        if not ((weights >= 0).all() and weights.any(axis=1).all()):
            raise ValueError(
                "a schedule needs weights that are not negative and not all zero"
            )
        if self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "volume must not be negative, and max_epochs must be at least 1"
            )

    @property
    def weights(self) -> np.ndarray:
        """The weight matrix, with one row per schedule."""
        is_mapping = isinstance(self.schedules, Mapping)
        return np.array(
            list(self.schedules.values() if is_mapping else self.schedules), float
        )


def _integrate_schedules(rates: np.ndarray) -> np.ndarray:
    """Return the cumulative trapezoidal integral of each schedule, assuming unit time steps."""
    return np.cumsum(rates, axis=-1) - (rates + rates[..., :1]) / 2


def _cumulative_demand(time: Column, rates: np.ndarray) -> Column:
    """Return the integral of one schedule up to ``time``."""
    segment = least(floor(time), lit(len(rates) - 2)).cast("int")
    start_rate = lit(rates.tolist())[segment]
    end_rate = lit(rates.tolist())[segment + 1]
    dt = time - segment
    return lit(_integrate_schedules(rates).tolist())[segment] + dt * (
        start_rate + (end_rate - start_rate) * dt / 2
    )


def _invert_cumulative_demand(
    demand: Column, rates: Column, integrals: Column
) -> Column:
    """Return the earliest time at which a schedule's integral reaches a positive ``demand``."""

    def solve_in_segment(segment: Column) -> Column:
        start_rate = rates[segment]
        end_rate = rates[segment + 1]
        remaining = demand - integrals[segment]
        sqrt_discriminant = sqrt(
            greatest(
                start_rate * start_rate + 2 * (end_rate - start_rate) * remaining,
                lit(0.0),
            )
        )
        return segment + 2 * remaining / (start_rate + sqrt_discriminant)

    return bind(
        size(F.filter(integrals, lambda integral: integral < demand)) - 1,
        solve_in_segment,
    )


def _assign_schedules(bucket_totals: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row per source with its ``source_size`` and ``schedule`` index, if any."""
    sources = bucket_totals.groupBy("group").agg(F.sum("amount").alias("source_size"))
    source = col("group.source")
    schedules = curriculum.schedules
    if isinstance(schedules, Mapping):
        index_exprs = [
            when(source.eqNullSafe(name), i) for i, name in enumerate(schedules)
        ]
        return checkpoint_to_scratch(
            sources.withColumn("schedule", coalesce(*index_exprs))
        )
    ranked = with_rank(sources, struct(source.isNull(), source))
    round_robin_index = (col("rank") % len(schedules)).cast("int")
    return checkpoint_to_scratch(
        ranked.withColumn("schedule", round_robin_index).drop("rank")
    )


def _compute_targets(
    sources: DataFrame, curriculum: Curriculum
) -> tuple[Column, np.ndarray]:
    """Return the per-source target word count and the total target for each schedule.

    Uses water-filling: the shortfall from capped sources raises the words allocated per unit of
    weight until no more sources reach their cap. Each iteration collects up to two rows per
    schedule regardless of the source count. Only integers are summed, so the result does not depend
    on task order.
    """
    weights = _integrate_schedules(curriculum.weights)[:, -1]
    weight = get(lit(weights.tolist()), "schedule")
    max_words = when(
        weight.isNotNull(), col("source_size") * curriculum.max_epochs
    ).otherwise(0)
    words_per_weight = 0.0
    while True:
        schedule_stats = sources.groupBy(
            "schedule", max_words <= words_per_weight * weight
        ).agg(count("*"), F.sum("source_size"))
        total_words = 0
        capped_words = np.zeros_like(weights)
        uncapped_weights = np.zeros_like(weights)
        for (
            schedule_index,
            is_capped,
            source_count,
            word_count,
        ) in schedule_stats.collect():
            total_words += word_count
            if is_capped:
                capped_words[schedule_index] = word_count * curriculum.max_epochs
            elif schedule_index is not None:
                uncapped_weights[schedule_index] = (
                    source_count * weights[schedule_index]
                )
        remaining_words = total_words * curriculum.volume - capped_words.sum()
        next_words_per_weight = (
            float(remaining_words / uncapped_weights.sum())
            if uncapped_weights.any()
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return (
                least(max_words, words_per_weight * weight),
                capped_words + words_per_weight * uncapped_weights,
            )
        words_per_weight = next_words_per_weight


def _with_size_and_bucket(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Compute each document's word count, hash sort key and bucket.

    Bucketing on the leading bits of the hash splits even the largest source evenly.
    """
    bucket_bits = shuffle_tasks(docs.sparkSession).bit_length()
    return docs.select(
        *passthrough_cols,
        struct("source").alias("group"),
        regexp_count(text_or_empty(), lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("amount"),
        xxhash64("doc_id", text_or_empty()).alias("draw"),
    ).withColumn("lane", shiftright("draw", 64 - bucket_bits))


def _with_positions(bucketed_docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add source-level statistics and each row's ``positions`` in the mix."""
    bucket_totals = checkpoint_to_scratch(sum_by_bucket(bucketed_docs))
    sources = _assign_schedules(bucket_totals, curriculum)
    source_target, words_per_schedule = _compute_targets(sources, curriculum)
    sources = sources.withColumn("target", source_target)
    integrals = _integrate_schedules(curriculum.weights)
    densities = curriculum.weights / integrals[:, -1:]
    cdfs = integrals / integrals[:, -1:]
    total_rates = words_per_schedule @ densities

    word_count = col("amount")
    target = col("target")
    schedule_index = col("schedule")

    def compute_position(fraction: Column) -> Column:
        time = _invert_cumulative_demand(
            fraction,
            lit(densities.tolist())[schedule_index],
            lit(cdfs.tolist())[schedule_index],
        )
        return bind(time, lambda t: _cumulative_demand(t, total_rates))

    epochs = sequence(lit(0), lit(curriculum.max_epochs - 1))
    midpoints = transform(
        epochs,
        lambda epoch: epoch * col("source_size") + col("before") + word_count / 2,
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (word_count > 0) & (midpoint <= target)
    )
    positions = transform(
        transform(selected_midpoints, lambda midpoint: midpoint / target),
        compute_position,
    )
    docs_with_offsets = with_prefix_sum(
        bucketed_docs, bucket_totals.join(sources.hint("shuffle_merge"), "group")
    )
    return docs_with_offsets.withColumn("positions", positions)


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the per-row sampling plan for :func:`mix_sources`, ordered by first position.

    The columns are ``doc_id``, ``source``, ``size`` (the document's word count), the source's
    ``source_size`` and ``target``, the ``positions`` of the row's copies, and ``taken`` (total
    words across those copies). Documents are never split, so each source is within half a document
    of its target.

    A null source is treated as a separate source. Texts that are null or have no words are never
    sampled. Duplicate rows and rows with a null id are processed normally. Other columns are
    ignored, empty input returns an empty DataFrame, and the result is deterministic regardless of
    partitioning.
    """
    docs_with_positions = _with_positions(
        checkpoint_to_scratch(_with_size_and_bucket(docs, "doc_id")), curriculum
    )
    return docs_with_positions.selectExpr(
        "doc_id",
        "group.source",
        "amount AS size",
        "source_size",
        "target",
        "positions",
        "amount * size(positions) AS taken",
    ).orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def mix_sources(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return each row, unchanged, once per occurrence in the mix, globally sorted by position.

    Output files preserve the training order. See :func:`plan_mix` for edge cases.
    """
    docs_with_positions = _with_positions(
        _with_size_and_bucket(docs, row_struct()), curriculum
    )
    exploded = docs_with_positions.select(
        "row", "draw", explode("positions").alias("position")
    )
    return exploded.orderBy("position", "draw").select("row.*")
