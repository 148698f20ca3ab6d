"""Volume, latency and error metrics per group of log rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    percentile_approx,
)

from tidemark.functions.measures import is_error, metric_columns, partial_aggregates
from tidemark.functions.times import HOUR, event_hour, time_bucket_start
from tidemark.operators.ranks import exact_percentiles
from tidemark.operators.selection import filter_not_null, filter_valid_time

# The relative rank error is at most 1 / accuracy. This value leaves a margin for rounding.
_SKETCH_ACCURACY = 20_000


def latency_metrics(
    logs: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute volume, mean and p95 response time, and error metrics per group.

    Rows with a null key or response time are excluded. The logs are scanned once and counted by
    group and response time. Response times have low cardinality, so the shuffle is small and the
    percentile is exact. ``weight`` names the row count column of pre-aggregated input.
    """
    response_col = "response_time_ms"
    row_count = col("total_logs")
    weighted_sums = {
        "response_sum_ms": col(response_col).cast("double") * row_count,
        "error_count": col("is_error").cast("int") * row_count,
    }
    counts = (
        filter_not_null(logs, *keys, response_col)
        .groupBy(*keys, response_col, is_error().alias("is_error"))
        .agg((F.sum(weight) if weight else count("*")).alias("total_logs"))
        .withColumns(weighted_sums)
    )
    return (
        exact_percentiles(counts, keys, response_col, {"p95": 95}, list(weighted_sums))
        .withColumn("timed_logs", row_count)
        .select(*keys, *metric_columns(col("p95")))
    )


def sketched_latency_metrics(logs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate :func:`latency_metrics` in a single aggregation, for high-cardinality keys.

    Pre-aggregating by response time saves little when groups are small. For n responses, the
    percentile's rank error is at most n/10,000, so it is exact for groups of under 10,000 rows.
    """
    p95 = percentile_approx("response_time_ms", 0.95, _SKETCH_ACCURACY).alias("p95")
    grouped = filter_not_null(logs, *keys, "response_time_ms").groupBy(*keys)
    return grouped.agg(*partial_aggregates(), p95).select(
        *keys, *metric_columns(col("p95"))
    )


def metrics_by_service(logs: DataFrame) -> DataFrame:
    """Compute :func:`latency_metrics` per service."""
    return latency_metrics(logs, ["service"])


def hourly_metrics(logs: DataFrame) -> DataFrame:
    """Compute :func:`sketched_latency_metrics` per service and event-time hour."""
    valid_logs = filter_valid_time(logs).select("*", event_hour())
    metrics = sketched_latency_metrics(valid_logs, ["service", "hour"])
    return metrics.withColumn(
        "hour", time_bucket_start(col("hour"), HOUR)
    ).withColumnRenamed("hour", "hour_start")


def raw_summary(logs: DataFrame, key: str) -> DataFrame:
    """Compute the row count and mean response time per value of ``key``, including null."""
    return logs.groupBy(key).agg(
        count("*").alias("total_logs"),
        avg("response_time_ms").alias("avg_response_time_ms"),
    )


def distribution(logs: DataFrame, key: str) -> DataFrame:
    """Compute the row count and share of all rows per value of ``key``, including null."""
    counts = logs.groupBy(key).agg(count("*").alias("total_logs"))
    total_rows = counts.select(F.sum("total_logs")).scalar()
    return counts.withColumn("share", col("total_logs") / total_rows)


def sort_by_volume(metrics: DataFrame) -> DataFrame:
    """Sort by descending volume, then the first column, for display. Stored tables are unsorted."""
    return metrics.orderBy(desc("total_logs"), asc_nulls_last(metrics.columns[0]))
