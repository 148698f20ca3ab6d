"""Service health metrics over time.

Window functions here run over one row per service and time bucket, so partition size depends on
the length of the history rather than on traffic volume.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lit,
    median,
    pmod,
    row_number,
)

from tidemark.functions.measures import error_rate, is_error
from tidemark.functions.times import (
    HOUR,
    epoch_seconds,
    event_hour,
    time_bucket,
    time_bucket_start,
)
from tidemark.operators.selection import filter_errors, filter_valid_time


@dataclass(frozen=True)
class ErrorThreshold:
    """A threshold requiring an error count of at least ``errors`` and a rate above ``percent``."""

    errors: int = 3
    percent: int = 10

    def is_exceeded(self, row_count: Column, error_count: Column) -> Column:
        """Return a predicate that is true when the counts exceed this threshold."""
        return (error_count >= self.errors) & (
            error_count * 100 > row_count * self.percent
        )


DEFAULT_THRESHOLD = ErrorThreshold()


def hourly_counts(logs: DataFrame) -> DataFrame:
    """Count rows and errors per service and ``hour`` bucket index."""
    return (
        filter_valid_time(logs, "service")
        .groupBy("service", event_hour())
        .agg(count("*").alias("total_logs"), count_if(is_error()).alias("error_count"))
    )


def trailing_error_rates(logs: DataFrame, hours: int = 24) -> DataFrame:
    """Compute trailing-window and cumulative error rates per service and clock hour."""
    cumulative_window = Window.partitionBy("service").orderBy("hour")
    trailing_window = cumulative_window.rangeBetween(1 - hours, 0)
    row_count = F.sum("total_logs")
    error_count = F.sum("error_count")
    return hourly_counts(logs).select(
        "service",
        time_bucket_start(col("hour"), HOUR).alias("hour_start"),
        row_count.over(trailing_window).alias(f"logs_{hours}h"),
        error_count.over(trailing_window).alias(f"errors_{hours}h"),
        (error_count.over(trailing_window) / row_count.over(trailing_window)).alias(
            f"error_rate_{hours}h"
        ),
        (error_count.over(cumulative_window) / row_count.over(cumulative_window)).alias(
            "error_rate_to_date"
        ),
    )


def find_incidents(
    logs: DataFrame, threshold: ErrorThreshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find each service's consecutive hours above the error threshold and count affected users."""
    hour = col("hour")
    # Gaps and islands: hour minus row number is constant across consecutive hours.
    island_id = hour - row_number().over(Window.partitionBy("service").orderBy(hour))
    exceeds_threshold = threshold.is_exceeded(col("total_logs"), col("error_count"))
    incident_hours = (
        hourly_counts(logs).filter(exceeds_threshold).withColumn("run", island_id)
    )
    totals = incident_hours.groupBy("service", "run").agg(
        time_bucket_start(F.min(hour), HOUR).alias("started_at"),
        time_bucket_start(F.max(hour) + 1, HOUR).alias("ended_at"),
        F.sum("total_logs").alias("total_logs"),
        F.sum("error_count").alias("error_count"),
        F.max(error_rate()).alias("peak_error_rate"),
    )
    affected_users = (
        filter_valid_time(filter_errors(logs), "service", "user_id")
        .select("service", event_hour(), "user_id")
        .distinct()
        .join(incident_hours, ["service", "hour"])
        .groupBy("service", "run")
        .agg(count_distinct("user_id").alias("users_hit"))
    )
    return totals.join(affected_users, ["service", "run"], "left").select(
        "service",
        "started_at",
        "ended_at",
        "total_logs",
        "error_count",
        coalesce("users_hit", lit(0)).alias("users_hit"),
        "peak_error_rate",
    )


def find_log_gaps(logs: DataFrame, threshold_seconds: int = 1_800) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` in each service's logs.

    No such gap fits within a bucket of that length, so only each bucket's min and max times matter.
    """
    event_time = col("event_time")
    last_seen = lag("last").over(Window.partitionBy("service").orderBy("slot"))
    gap_seconds = epoch_seconds(col("next_seen")) - epoch_seconds(col("last_seen"))
    return (
        filter_valid_time(logs, "service")
        .groupBy("service", time_bucket(event_time, threshold_seconds).alias("slot"))
        .agg(F.min(event_time).alias("next_seen"), F.max(event_time).alias("last"))
        .select("service", last_seen.alias("last_seen"), "next_seen")
        .withColumn("gap_seconds", gap_seconds)
        .filter(col("gap_seconds") > threshold_seconds)
    )


def find_anomalous_hours(
    logs: DataFrame, mad_threshold: float = 6, min_samples: int = 7
) -> DataFrame:
    """Find hours whose log volume is far from the service's median for that hour of the day.

    Distance is measured in units of median absolute deviation (MAD), which is robust to outliers.
    """
    window = Window.partitionBy("service", "hour_of_day")
    abs_deviation = F.abs(col("total_logs") - col("usual_logs"))
    return (
        hourly_counts(logs)
        .withColumn("hour_of_day", pmod("hour", lit(24)))
        .withColumns(
            {
                "usual_logs": median("total_logs").over(window),
                "peers": count("*").over(window),
            }
        )
        .filter(col("peers") >= min_samples)
        .withColumn("spread", median(abs_deviation).over(window))
        .filter(abs_deviation > mad_threshold * greatest("spread", lit(1)))
        .select(
            "service",
            time_bucket_start(col("hour"), HOUR).alias("hour_start"),
            "total_logs",
            "usual_logs",
            "spread",
        )
    )
