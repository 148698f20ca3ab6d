"""Per-user activity, sessionization and active user counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    equal_null,
    explode,
    floor,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    size,
    try_divide,
    when,
)

from tidemark.functions.measures import is_error, partial_aggregates
from tidemark.functions.times import epoch_seconds, event_date, from_epoch_seconds
from tidemark.operators.selection import (
    filter_not_null,
    filter_valid_time,
    with_event_time,
)


def activity_by_user(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate activity for every user who is registered, appears in the logs, or both."""
    count_cols = ["total_logs", "error_count", "services", "active_days"]
    avg_response_time = try_divide(F.sum("response_sum_ms"), F.sum("timed_logs"))
    activity = (
        with_event_time(filter_not_null(logs, "user_id"))
        .groupBy("user_id", "service", event_date())
        .agg(
            *partial_aggregates(),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("total_logs").alias("total_logs"),
            F.sum("error_count").alias("error_count"),
            size(collect_set("service")).cast("bigint").alias("services"),
            avg_response_time.alias("avg_response_time_ms"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            size(collect_set("event_date")).cast("bigint").alias("active_days"),
        )
    )
    registered = filter_not_null(users, "user_id").select(
        "user_id", lit(True).alias("registered")
    )
    return (
        registered.distinct()
        .join(activity, "user_id", "full")
        .fillna({"registered": False, **dict.fromkeys(count_cols, 0)})
    )


def sessionize(logs: DataFrame, gap_seconds: int = 1_800) -> DataFrame:
    """Split each user's logs into sessions at inactivity gaps longer than ``gap_seconds``.

    Rows in the same time bucket of that length always share a session. Pre-aggregating by bucket
    and service limits the per-user window to a few rows per bucket, even for high-volume users.
    """
    second = col("second")
    buckets = (
        filter_valid_time(logs, "user_id")
        .withColumn("second", epoch_seconds(col("event_time")))
        .groupBy("user_id", floor(second / gap_seconds).alias("slot"), "service")
        .agg(
            F.min(second).alias("first"),
            F.max(second).alias("last"),
            F.max(when(is_error(), second)).alias("last_error"),
            count("*").alias("total_logs"),
            count_if(is_error()).alias("error_count"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    idle_seconds = col("first") - F.max("last").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("idle", idle_seconds)
        .withColumn("session", count_if(col("idle") > gap_seconds).over(user_window))
        .groupBy("user_id", "session")
        .agg(
            from_epoch_seconds(F.min("first")).alias("started_at"),
            from_epoch_seconds(F.max("last")).alias("ended_at"),
            F.sum("total_logs").alias("total_logs"),
            F.sum("error_count").alias("error_count"),
            count_distinct("service").alias("services"),
            equal_null(F.max("last_error"), F.max("last")).alias("ended_in_error"),
        )
        .drop("session")
    )


def active_users(
    logs: DataFrame, users: DataFrame, trailing_days: int = 7
) -> DataFrame:
    """Compute exact daily and trailing-window active user counts per date and plan.

    Each active day starts an interval that runs until the user's next active day, capped at
    ``trailing_days``. The intervals do not overlap, so sums replace a distinct count per window.
    """
    day = col("event_date")
    next_active_date = lead(day).over(Window.partitionBy("user_id").orderBy(day))
    intervals = (
        filter_valid_time(logs, "user_id")
        .groupBy("user_id", event_date())
        .agg(bool_or(is_error()).alias("met_error"))
        .withColumn("days", least(datediff(next_active_date, day), lit(trailing_days)))
        .join(users.select("user_id", "plan").distinct(), "user_id", "left")
        .groupBy("event_date", "plan", "days")
        .agg(count("*").alias("users"), count_if("met_error").alias("error_users"))
    )
    is_same_day = col("offset") == 0
    return (
        intervals.withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add(day, "offset").alias("event_date"), "plan")
        .agg(
            F.sum(when(is_same_day, col("users"))).alias("active_users"),
            F.sum(when(is_same_day, col("error_users"))).alias("error_users"),
            F.sum("users").alias(f"active_users_{trailing_days}d"),
        )
        .filter(isnotnull("active_users"))
    )
