"""Alerts for services whose error rate is high in a sliding window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.measures import error_rate, is_error
from tidemark.functions.times import (
    HOUR,
    MINUTE,
    month_label,
    time_bucket,
    time_bucket_start,
)
from tidemark.operators.health import DEFAULT_THRESHOLD, ErrorThreshold
from tidemark.operators.selection import filter_valid_time
from tidemark.sinks.merged import MergedTable
from tidemark.streaming.runner import merge_batch, for_each_batch

_KEY = ["service", "window_start", "window_end"]
_SCHEMA = (
    "service string, window_start timestamp_ntz, window_end timestamp_ntz, total_logs bigint, "
    "error_count bigint, is_active boolean"
)


def start_error_alerts(
    logs: DataFrame,
    output: str,
    interval: str | None = None,
    threshold: ErrorThreshold = DEFAULT_THRESHOLD,
    slide_seconds: int = 15 * MINUTE,
    slides_per_window: int = 4,
    max_lag_seconds: int = HOUR,
) -> StreamingQuery:
    """Maintain counts per service and window, flagging those over the threshold as active alerts.

    An alert is stored as soon as its window exceeds the threshold, and becomes inactive if later
    rows bring the rate back down. Rows received more than ``max_lag_seconds`` from their event time
    are dropped. Each batch adds its counts to the stored totals, so files may arrive in any order.
    """
    table = _table(logs.sparkSession, output, threshold)
    event_time = col("event_time")
    is_on_time = F.abs(event_time - col("received_at")) <= lit(
        timedelta(seconds=max_lag_seconds)
    )
    bucket = col("slot")
    first_bucket = col("first_slot")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = (
            batch_df.groupBy("service", bucket)
            .agg(
                count("*").alias("total_logs"),
                count_if(is_error()).alias("error_count"),
            )
            .withColumn(
                "first_slot", explode(sequence(bucket - slides_per_window + 1, bucket))
            )
            .groupBy(
                "service",
                time_bucket_start(first_bucket, slide_seconds).alias("window_start"),
                time_bucket_start(
                    first_bucket + slides_per_window, slide_seconds
                ).alias("window_end"),
            )
        )
        merge_batch(table, windows.agg(*table.combine), batch_id)

    valid_df = filter_valid_time(logs, "service").filter(is_on_time)
    bucketed_df = valid_df.select(
        "service", "level", time_bucket(event_time, slide_seconds).alias("slot")
    )
    return for_each_batch(bucketed_df, output, process_batch, interval)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the active alerts."""
    active_df = _table(spark, output).read().filter("is_active")
    return active_df.select(*_KEY, "total_logs", "error_count", error_rate())


def _table(
    spark: SparkSession, output: str, threshold: ErrorThreshold = DEFAULT_THRESHOLD
) -> MergedTable:
    total_logs = F.sum("total_logs")
    error_count = F.sum("error_count")
    is_active = threshold.is_exceeded(total_logs, error_count).alias("is_active")
    agg_exprs = [
        total_logs.alias("total_logs"),
        error_count.alias("error_count"),
        is_active,
    ]
    return MergedTable(
        spark, output, _SCHEMA, _KEY, agg_exprs, month_label("window_start")
    )
