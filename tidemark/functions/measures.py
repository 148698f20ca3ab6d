"""The volume, latency and error metrics that every metrics table reports.

Means and rates cannot be merged across groups, but their underlying counts and sums can. Operators
carry these *partial aggregates* through joins, batches and merges, and derive the metrics from
them in the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

PARTIAL_AGG_COLUMNS = ("total_logs", "timed_logs", "response_sum_ms", "error_count")
PARTIAL_AGG_SCHEMA = (
    "total_logs bigint, timed_logs bigint, response_sum_ms double, error_count bigint"
)


def is_error() -> Column:
    """Return whether the level is exactly ``ERROR``, or null if the level is null."""
    return col("level") == "ERROR"


def partial_aggregates() -> list[Column]:
    """Aggregate log rows. ``error_count`` is null (unknown, not zero) if every level is null."""
    return [
        count("*").alias("total_logs"),
        count("response_time_ms").alias("timed_logs"),
        F.sum(col("response_time_ms").cast("double")).alias("response_sum_ms"),
        F.sum(is_error().cast("int")).alias("error_count"),
    ]


def merge_partial_aggregates(weight: Column | None = None) -> list[Column]:
    """Sum partial aggregates, optionally multiplying each row by ``weight``."""
    return [
        F.sum(name if weight is None else col(name) * weight).alias(name)
        for name in PARTIAL_AGG_COLUMNS
    ]


def mean_response_time() -> Column:
    """Compute the mean of the non-null response times from partial aggregates."""
    return try_divide("response_sum_ms", "timed_logs").alias("avg_response_time_ms")


def error_rate() -> Column:
    """Compute the fraction of log rows that are errors."""
    return (col("error_count") / col("total_logs")).alias("error_rate")


def metric_columns(p95: Column | None = None) -> list[Column]:
    """Derive the published metrics from partial aggregates, with the 95th percentile if given."""
    percentile = [] if p95 is None else [p95.alias("p95_response_time_ms")]
    # A count is never null, so publish it as non-nullable in the catalog.
    total_logs = coalesce("total_logs", lit(0)).alias("total_logs")
    return [
        total_logs,
        mean_response_time(),
        *percentile,
        col("error_count"),
        error_rate(),
    ]


def metric_schema(with_p95: bool = False) -> str:
    """Return the DDL schema of the columns from :func:`metric_columns`."""
    p95_ddl = "p95_response_time_ms bigint, " if with_p95 else ""
    base_ddl = "total_logs bigint, avg_response_time_ms double"
    return f"{base_ddl}, {p95_ddl}error_count bigint, error_rate double"
