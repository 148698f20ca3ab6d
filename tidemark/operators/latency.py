"""Exact statistics on the response time distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from tidemark.functions.measures import is_error
from tidemark.functions.times import event_date
from tidemark.operators.joins import lookup_join
from tidemark.operators.ranks import exact_percentiles, running_totals
from tidemark.operators.selection import filter_complete_rows, filter_valid_time
from tidemark.scratch import checkpoint_to_scratch


def percentiles(logs: DataFrame, percents: Sequence[int] = (50, 95, 99)) -> DataFrame:
    """Compute exact response time percentiles per service, without interpolation."""
    value_col = "response_time_ms"
    counts = (
        filter_complete_rows(logs)
        .groupBy("service", value_col)
        .agg(count("*").alias("total_logs"))
    )
    named_percents = {
        "min_ms": 0,
        **{f"p{percent}_ms": percent for percent in percents},
        "max_ms": 100,
    }
    return exact_percentiles(counts, ["service"], value_col, named_percents)


def histogram(
    logs: DataFrame, width_ms: int = 100, limit_ms: int = 10_000
) -> DataFrame:
    """Build a response time histogram per service, with the cumulative share for each bucket.

    Negative values go to bucket -1, and values above the limit go to bucket ``limit_ms + 1``.
    """
    latency = col("response_time_ms")
    bucket = (
        when(latency < 0, -1)
        .when(latency > limit_ms, limit_ms + 1)
        .otherwise(latency - latency % width_ms)
    )
    window = Window.partitionBy("service")
    row_count = F.sum("total_logs")
    cumulative_share = row_count.over(window.orderBy("bucket_ms")) / row_count.over(
        window
    )
    return (
        filter_complete_rows(logs)
        .groupBy("service", bucket.alias("bucket_ms"))
        .agg(count("*").alias("total_logs"), count_if(is_error()).alias("error_count"))
        .withColumn("cumulative_share", cumulative_share)
    )


def rank_slowest_requests(logs: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the ``top_n`` slowest distinct requests per service and day.

    A day's ``top_n`` largest distinct response times cover at least that many distinct requests,
    so no faster request can qualify. A first pass finds this lower bound, and only the rows at or
    above it are shuffled.
    """
    key_cols = ["service", "event_date"]
    latency = col("response_time_ms")
    requests = filter_valid_time(filter_complete_rows(logs)).select(
        "service",
        event_date(),
        "response_time_ms",
        "timestamp",
        "request_id",
        "user_id",
    )

    def select_top_n(df: DataFrame, *tie_breakers: str) -> DataFrame:
        sort_order = [latency.desc(), *map(asc_nulls_last, tie_breakers)]
        window = Window.partitionBy(*key_cols).orderBy(*sort_order)
        # Spark applies the window group limit within each task before the shuffle.
        ranked = df.distinct().withColumn("place", row_number().over(window))
        return ranked.filter(col("place") <= top_n)

    cutoffs = (
        select_top_n(requests.select(*key_cols, latency))
        .groupBy(*key_cols)
        .agg(F.min(latency).alias("floor"))
    )
    candidates = lookup_join(
        requests, checkpoint_to_scratch(cutoffs), key_cols, "inner"
    )
    detail_cols = ["timestamp", "request_id", "user_id"]
    return select_top_n(
        candidates.filter(latency >= col("floor")), *detail_cols
    ).select(*key_cols, "place", "response_time_ms", *detail_cols)


def daily_drift(logs: DataFrame) -> DataFrame:
    """Compare each service's response time distribution with the previous calendar day's.

    ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum absolute difference between
    the two days' cumulative distributions.
    """
    key_cols = ["service", "event_date"]
    latency = col("response_time_ms")
    row_count = col("count")
    # Emit each count twice: for its own date, and as the baseline for the next date.
    paired_counts = (
        filter_valid_time(filter_complete_rows(logs))
        .groupBy("service", event_date(), latency)
        .count()
        .withColumn("days_later", explode(lit([0, 1])))
        .select(
            "service",
            date_add("event_date", "days_later").alias("event_date"),
            latency,
            (row_count * (1 - col("days_later"))).alias("today"),
            (row_count * col("days_later")).alias("previous"),
        )
    )
    cdf_diff = try_divide("today_through", "today_total") - try_divide(
        "previous_through", "previous_total"
    )

    def weighted_mean(weight_col: str) -> Column:
        return try_divide(
            F.sum(latency.cast("double") * col(weight_col)), F.sum(weight_col)
        )

    return (
        running_totals(
            paired_counts, key_cols, "response_time_ms", ["today", "previous"]
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("today").alias("total_logs"),
            F.sum("previous").alias("previous_logs"),
            weighted_mean("today").alias("avg_ms"),
            weighted_mean("previous").alias("previous_avg_ms"),
            F.max(F.abs(cdf_diff)).alias("distance"),
        )
        .filter(isnotnull("distance"))
    )
