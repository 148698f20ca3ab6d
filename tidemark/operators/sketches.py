"""Bounded-size sketches that can be persisted and merged later without rescanning the logs.

Percentiles and distinct counts are not additive across batches, but their sketches are mergeable.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tidemark.functions.measures import (
    PARTIAL_AGG_SCHEMA,
    merge_partial_aggregates,
    metric_columns,
    partial_aggregates,
)
from tidemark.functions.times import event_date
from tidemark.operators.selection import (
    filter_complete_rows,
    filter_not_null,
    filter_valid_time,
)
from tidemark.operators.skew import frequent_values

# A KLL sketch is exact up to this many values. Beyond that, it takes about 100 kB and has a
# normalized rank error below 0.07% with 99% confidence.
KLL_SIZE = 4_096
# A HyperLogLog sketch with 2 ** 14 registers takes 16 kB and has a standard error of 0.8%.
HLL_PRECISION = 14

SUMMARY_SCHEMA = f"service string, {PARTIAL_AGG_SCHEMA}, response_sketch binary"


def _response_sketch() -> Column:
    return kll_sketch_agg_bigint("response_time_ms", KLL_SIZE).alias("response_sketch")


def _merged_response_sketch() -> Column:
    return kll_merge_agg_bigint("response_sketch", KLL_SIZE).alias("response_sketch")


def _percentile(percent: int) -> Column:
    return kll_sketch_get_quantile_bigint("response_sketch", lit(percent / 100))


def service_summaries(logs: DataFrame, keys: Sequence[str | Column] = ()) -> DataFrame:
    """Compute partial aggregates and a response time sketch per service and optional ``keys``."""
    return (
        filter_complete_rows(logs)
        .groupBy(*keys, "service")
        .agg(*partial_aggregates(), _response_sketch())
    )


def merge_service_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per service."""
    return summaries.groupBy("service").agg(
        *merge_partial_aggregates(), _merged_response_sketch()
    )


def summary_metrics(summaries: DataFrame) -> DataFrame:
    """Compute service metrics from one summary row per service."""
    return summaries.select("service", *metric_columns(_percentile(95)))


def daily_response_sketches(logs: DataFrame) -> DataFrame:
    """Build a KLL sketch of response times per service and event date."""
    grouped = filter_valid_time(filter_complete_rows(logs)).groupBy(
        "service", event_date()
    )
    return grouped.agg(count("*").alias("total_logs"), _response_sketch())


def trailing_percentiles(
    daily_sketches: DataFrame,
    window_days: int = 7,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Merge :func:`daily_response_sketches` into percentiles over a trailing calendar-day window."""
    return (
        daily_sketches.withColumn("days_later", explode(lit(list(range(window_days)))))
        .groupBy("service", date_add("event_date", "days_later").alias("event_date"))
        .agg(
            bool_or(col("days_later") == 0).alias("has_own_rows"),
            F.sum("total_logs").alias("window_logs"),
            _merged_response_sketch(),
        )
        .filter("has_own_rows")
        .select(
            "service",
            "event_date",
            "window_logs",
            *[_percentile(percent).alias(f"p{percent}_ms") for percent in percentiles],
        )
    )


def daily_user_sketches(logs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of distinct users per service and event date."""
    return (
        filter_valid_time(logs, "service", "user_id")
        .groupBy("service", event_date())
        .agg(
            count("*").alias("total_logs"),
            hll_sketch_agg("user_id", HLL_PRECISION).alias("user_sketch"),
        )
    )


def distinct_user_estimates(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per service and day, plus an all-days rollup with a null date."""
    daily_keys = ["service", "event_date"]
    return daily_sketches.groupingSets([daily_keys, ["service"]], *daily_keys).agg(
        F.sum("total_logs").alias("total_logs"),
        hll_sketch_estimate(hll_union_agg("user_sketch")).alias("approx_users"),
    )


def frequent_users(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users with at least ``min_share`` of a service's rows (heavy hitters), in one pass.

    The estimation error is below a tenth of ``min_share``, so a cutoff of ``0.75 * min_share``
    gives no false negatives and no false positives with a true share below ``min_share / 2``.
    """
    valid_logs = filter_not_null(logs, "service", "user_id")
    return (
        frequent_values(valid_logs, "service", "user_id", most=math.ceil(2 / min_share))
        .select(
            "service", "total_rows", inline("frequent").alias("user_id", "approx_logs")
        )
        .filter(col("approx_logs") >= 0.75 * min_share * col("total_rows"))
        .select(
            "service", "user_id", col("total_rows").alias("service_logs"), "approx_logs"
        )
    )
