"""Per-service response time baselines, computed by iterative sigma clipping."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnotnull, lit, pmod, shiftright

from tidemark.models.tasks import apply_per_group
from tidemark.operators.joins import lookup_join
from tidemark.operators.selection import filter_complete_rows
from tidemark.scratch import checkpoint_to_scratch

# A response time is an outlier if it lies more than this many standard deviations from the mean.
CLIP_SIGMAS = 3

_HALF_BITS = 32
_SCHEMA = "kept_logs bigint, baseline_ms double, deviation_ms double, max_kept_ms bigint, rounds int"


def compute_clipped_baselines(
    logs: DataFrame, max_values_per_task: int = 200_000
) -> DataFrame:
    """Return each service's sigma-clipped mean, standard deviation and number of clipping rounds.

    Logs are pre-aggregated to counts per response time. A service with at most
    ``max_values_per_task`` distinct values is processed in a single task, however many rounds it
    needs. Larger services are clipped in distributed passes until they converge or fit that limit.
    """
    counts = checkpoint_to_scratch(
        filter_complete_rows(logs)
        .groupBy("service", "response_time_ms")
        .agg(count("*").alias("logs"), lit(0).alias("rounds"))
    )
    totals = counts.groupBy("service").agg(F.sum("logs").alias("total_logs"))

    results = []
    while not (
        service_stats := _aggregate_high_cardinality_services(
            counts, max_values_per_task
        )
    ).isEmpty():
        counts, converged = _clip_once(counts, service_stats)
        results.append(converged)
    results.append(apply_per_group(counts, _clip_until_converged, _SCHEMA))

    return (
        reduce(DataFrame.unionByName, results)
        .join(totals, "service")
        .select(
            "service",
            "kept_logs",
            (col("total_logs") - col("kept_logs")).alias("outlier_logs"),
            "baseline_ms",
            "deviation_ms",
            "max_kept_ms",
            "rounds",
        )
    )


def _aggregate_high_cardinality_services(
    counts: DataFrame, max_values: int
) -> DataFrame:
    """Sum response times and their squares for services with over ``max_values`` distinct values.

    The square of a 64-bit integer overflows Spark's decimals, so the sums are taken over the upper
    and lower 32 bits of each response time.
    """
    response_time = col("response_time_ms")
    weight = col("logs").cast("decimal(16,0)")
    upper = shiftright(response_time, _HALF_BITS).cast("decimal(10,0)")
    lower = pmod(response_time, 2**_HALF_BITS).cast("decimal(10,0)")
    terms = (upper, lower, upper * upper, upper * lower, lower * lower)
    return (
        counts.groupBy("service", "rounds")
        .agg(
            count("*").alias("distinct_values"),
            F.sum("logs").alias("logs"),
            F.min(response_time).alias("smallest"),
            F.max(response_time).alias("largest"),
            array(*[F.sum(weight * term) for term in terms]).alias("sums"),
        )
        .filter(col("distinct_values") > max_values)
        .drop("distinct_values")
    )


def _clip_once(
    counts: DataFrame, service_stats: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Clip each service in ``service_stats`` once; return remaining counts and converged results."""
    schema = f"{_SCHEMA}, low bigint, high bigint, is_settled boolean"
    clip_stats = checkpoint_to_scratch(
        apply_per_group(service_stats, _limits_from_sums, schema)
    )
    is_clipped = isnotnull("is_settled")
    is_in_bounds = col("response_time_ms").between(col("low"), col("high"))
    clip_columns = ["low", "high", "is_settled"]
    remaining = (
        lookup_join(
            counts, clip_stats.select("service", *clip_columns), ["service"], "left"
        )
        .filter(~is_clipped | (~col("is_settled") & is_in_bounds))
        .withColumn("rounds", col("rounds") + is_clipped.cast("int"))
        .select(*counts.columns)
    )
    return checkpoint_to_scratch(remaining), clip_stats.filter("is_settled").drop(
        *clip_columns
    )


def _compute_clip_stats(
    n: int, total: int, sum_squares: int
) -> tuple[float, float, int, int]:
    """Return the mean, the standard deviation, and the inclusive lower and upper clipping bounds.

    The bounds use exact integer arithmetic, so a value that lies exactly on a bound is retained.
    """
    scaled_variance = n * sum_squares - total**2
    margin = math.isqrt(CLIP_SIGMAS**2 * scaled_variance)
    return (
        total / n,
        math.sqrt(scaled_variance) / n,
        -((margin - total) // n),
        (total + margin) // n,
    )


def _limits_from_sums(*columns: Sequence) -> Iterator[tuple]:
    """Yield one service's statistics, clipping bounds and convergence flag.

    Expects the service's single row from :func:`_aggregate_high_cardinality_services`.
    """
    [(rounds, n, min_value, max_value, sums)] = zip(*columns)
    upper, lower, upper_squares, cross_products, lower_squares = map(int, sums)
    total = (upper << _HALF_BITS) + lower
    sum_squares = (
        (upper_squares << 2 * _HALF_BITS)
        + (2 * cross_products << _HALF_BITS)
        + lower_squares
    )
    mean, stddev, low, high = _compute_clip_stats(n, total, sum_squares)
    bounds = max(low, min_value), min(high, max_value)
    yield n, mean, stddev, max_value, rounds, *bounds, bounds == (min_value, max_value)


def _clip_until_converged(
    values: Sequence[int], weights: Sequence[int], clippings_so_far: Sequence[int]
) -> Iterator[tuple]:
    """Sigma-clip one service's sorted values until no outliers remain."""
    prefix_sums = [
        list(accumulate((w * v**power for v, w in zip(values, weights)), initial=0))
        for power in range(3)
    ]
    index_range, rounds = (0, len(values)), clippings_so_far[0]
    while True:
        n, total, sum_squares = (
            sums[index_range[1]] - sums[index_range[0]] for sums in prefix_sums
        )
        mean, stddev, low, high = _compute_clip_stats(n, total, sum_squares)
        clipped_range = bisect_left(values, low, *index_range), bisect_right(
            values, high, *index_range
        )
        if clipped_range == index_range:
            break
        index_range, rounds = clipped_range, rounds + 1
    yield n, mean, stddev, values[index_range[1] - 1], rounds
