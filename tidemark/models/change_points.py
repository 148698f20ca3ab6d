"""Change point detection on each service's response times, using binary segmentation."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from tidemark.functions.times import HOUR, event_hour, time_bucket_start
from tidemark.models.tasks import apply_per_group
from tidemark.operators.selection import filter_response_range, filter_valid_time

_SCHEMA = "first_hour bigint, last_hour bigint, total_logs bigint, typical_ms double"
# Split gains within this relative tolerance are treated as tied, to ignore floating-point noise.
_TIE_TOLERANCE = 1e-10


def find_stable_periods(
    logs: DataFrame, min_hours: int = 24, min_logs: int = 50, min_ratio: float = 1.2
) -> DataFrame:
    """Split each service's history at sustained shifts in its geometric mean response time.

    A period is split at the point that minimises the squared error of its log response times,
    provided that both sides have at least ``min_hours`` non-empty hours and ``min_logs`` rows and
    differ by more than a factor of ``min_ratio``. Spark pre-aggregates the logs to a count and a
    sum per service and hour, so the search processes at most 8,784 rows per service and year.
    """

    def segment_history(
        hours: Sequence[int], *aggregates: Sequence[float]
    ) -> Iterator[tuple]:
        counts, sums = map(np.array, aggregates)
        pending_ranges = [(0, len(hours))]
        while pending_ranges:
            start, stop = pending_ranges.pop()
            split = _find_best_split(
                counts[start:stop], sums[start:stop], min_hours, min_logs, min_ratio
            )
            if split:
                pending_ranges += [(start, start + split), (start + split, stop)]
            else:
                total = int(counts[start:stop].sum())
                yield hours[start], hours[stop - 1], total, math.exp(
                    sums[start:stop].sum() / total
                )

    hourly_stats = (
        filter_valid_time(filter_response_range(logs, shortest_ms=1), "service")
        .groupBy("service", event_hour())
        .agg(count("*").alias("logs"), F.sum(log("response_time_ms")).alias("log_sum"))
    )
    return apply_per_group(hourly_stats, segment_history, _SCHEMA).withColumns(
        {
            name: time_bucket_start(col(name), HOUR)
            for name in ("first_hour", "last_hour")
        }
    )


def _find_best_split(
    counts: np.ndarray,
    sums: np.ndarray,
    min_hours: int,
    min_logs: int,
    min_ratio: float,
) -> int | None:
    """Return the number of hours before the best split, or None if the period is stable."""
    splits = np.arange(min_hours, len(counts) - min_hours + 1)
    left_count = np.cumsum(counts, dtype=float)[splits - 1]
    right_count = counts.sum() - left_count
    is_valid = np.minimum(left_count, right_count) >= min_logs
    if not is_valid.any():
        return None
    left_sum = np.cumsum(sums)[splits - 1]
    mean_diff = left_sum / left_count - (sums.sum() - left_sum) / right_count
    # The gain is proportional to the split's reduction in squared error.
    gain = np.where(is_valid, left_count * right_count * mean_diff**2, -1.0)
    best = np.argmax(gain >= gain.max() * (1 - _TIE_TOLERANCE))
    return (
        int(splits[best])
        if abs(mean_diff[best]) > math.log(min_ratio) * (1 + _TIE_TOLERANCE)
        else None
    )
