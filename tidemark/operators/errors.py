"""Error analysis: hot spots, message signatures and recovery metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    grouping,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from tidemark.functions.general import exact_product
from tidemark.functions.measures import error_rate, is_error
from tidemark.functions.text import normalize_endpoint, message_signature
from tidemark.functions.times import MINUTE, epoch_seconds
from tidemark.operators.selection import (
    filter_errors,
    filter_not_null,
    filter_valid_time,
    with_event_time,
)


def group_by_signature(logs: DataFrame) -> DataFrame:
    """Compute the error count, affected users and time range per service and message signature."""
    return (
        with_event_time(filter_errors(logs))
        .groupBy("service", message_signature(col("message")).alias("signature"))
        .agg(
            count("*").alias("error_count"),
            count_distinct("user_id").alias("users_hit"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def status_classes_by_route(logs: DataFrame) -> DataFrame:
    """Count requests by HTTP status class for each method and route."""
    status = col("status")
    class_counts = [
        count_if(status.between(100 * digit, 100 * digit + 99)).alias(
            f"status_{digit}xx"
        )
        for digit in (2, 3, 4, 5)
    ]
    other_count = count("*") - count_if(status.between(200, 599))
    return (
        filter_not_null(logs, "endpoint")
        .groupBy("method", normalize_endpoint(col("endpoint")).alias("route"))
        .agg(
            count("*").alias("total_logs"),
            *class_counts,
            other_count.alias("status_other"),
        )
    )


def find_hot_spots(
    logs: DataFrame,
    dimensions: Sequence[str],
    min_error_percent: int = 1,
    min_lift: int = 2,
) -> DataFrame:
    """Find combinations of dimension values with a disproportionate share of errors.

    A combination qualifies with at least ``min_error_percent`` of all errors and an error rate of
    at least ``min_lift`` times the overall rate. Rolled-up dimensions are null. The cube runs on
    pre-aggregated counts to avoid replicating the log rows for every grouping set.
    """
    counts = logs.groupBy(*dimensions).agg(
        count("*").alias("total_logs"), count_if(is_error()).alias("error_count")
    )
    sums = [F.sum(name).alias(name) for name in ("total_logs", "error_count")]
    overall = counts.select(struct(*sums)).scalar()
    # Unlike the cube's subtotal nulls, nulls in the source data do not identify a slice.
    data_nulls = sum(
        (isnull(name) & (grouping(name) == 0)).cast("int") for name in dimensions
    )

    row_count = col("total_logs")
    error_count = col("error_count")
    total_rows = col("overall.total_logs")
    total_errors = col("overall.error_count")
    return (
        counts.cube(*dimensions)
        .agg(*sums, data_nulls.alias("data_nulls"))
        .filter((col("data_nulls") == 0) & (error_count > 0))
        .dropna("all", subset=list(dimensions))
        .withColumn("overall", overall)
        .filter(error_count * 100 >= total_errors * min_error_percent)
        .filter(
            exact_product(error_count, total_rows)
            >= exact_product(total_errors * min_lift, row_count)
        )
        .select(
            *dimensions,
            row_count,
            error_count,
            error_rate(),
            (error_rate() / (total_errors / total_rows)).alias("lift"),
        )
    )


def recovery_metrics(logs: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Measure per service how often, and how soon, a user's error is followed by an ``INFO`` row.

    Successes are aggregated into a bitmap per user, service and minute, with one bit per second.
    Each error then joins to a few bitmaps instead of every success for that user.
    """
    key_cols = ["user_id", "service"]
    second = col("second")

    def filter_by_level(level: str) -> DataFrame:
        df = filter_valid_time(logs.filter(col("level") == level), *key_cols)
        return df.withColumn("second", epoch_seconds(col("event_time")))

    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(second, MINUTE).cast("int")
    )
    success_bitmaps = (
        filter_by_level("INFO")
        .groupBy(*key_cols, floor(second / MINUTE).alias("minute"))
        .agg(bit_or(bit_mask).alias("success_bits"))
    )
    minutes = sequence(
        *[floor((second + offset) / MINUTE) for offset in (1, within_seconds)]
    )
    errors = (
        filter_by_level("ERROR")
        .groupBy(*key_cols, second)
        .agg(count("*").alias("errors"))
    )

    start = greatest(col("minute") * MINUTE, second + 1)
    shifted = call_function(
        "shiftright", col("success_bits"), pmod(start, MINUTE).cast("int")
    )
    # ``x & -x`` isolates the lowest set bit, so ``bit_count((x & -x) - 1)`` counts trailing zeros.
    wait_seconds = when(
        shifted != 0, start + bit_count(shifted.bitwiseAND(-shifted) - 1) - second
    )
    recovered_count = F.sum(when(isnotnull("wait"), col("errors")).otherwise(0))
    return (
        errors.withColumn("minute", explode(minutes))
        .join(success_bitmaps, [*key_cols, "minute"], "left")
        .groupBy(*key_cols, second, "errors")
        .agg(F.min(when(wait_seconds <= within_seconds, wait_seconds)).alias("wait"))
        .groupBy("service")
        .agg(
            F.sum("errors").alias("error_count"),
            recovered_count.alias("recovered_count"),
            (recovered_count / F.sum("errors")).alias("recovery_rate"),
            try_divide(F.sum(col("wait") * col("errors")), recovered_count).alias(
                "avg_wait_seconds"
            ),
        )
    )
