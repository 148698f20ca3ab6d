"""Enrich logs with user plans and compute metrics per plan.

The users table has no uniqueness constraint. A log row is counted once per matching users row, or
once under a null plan if there is no match. When only totals are needed, both sides are
pre-aggregated by user before the join, so a high-volume account or a heavily duplicated users row
contributes a single row to the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tidemark.functions.measures import (
    PARTIAL_AGG_COLUMNS,
    merge_partial_aggregates,
    metric_columns,
    partial_aggregates,
)
from tidemark.functions.times import DAY, epoch_seconds, from_epoch_seconds
from tidemark.operators.change_feed import is_delete
from tidemark.operators.joins import lookup_join
from tidemark.operators.selection import filter_not_null, filter_valid_time
from tidemark.scratch import checkpoint_to_scratch


def attach_plan(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``plan`` to each log row, and ``known_user`` to distinguish a null plan from no match."""
    plans = filter_not_null(users, "user_id").select(
        "user_id", "plan", lit(True).alias("known_user")
    )
    joined = lookup_join(logs, plans, ["user_id"], "left")
    return joined.select(
        *logs.columns, "plan", isnotnull("known_user").alias("known_user")
    )


def count_plan_listings(users: DataFrame) -> DataFrame:
    """Count the rows of the users table per user and plan, as ``listings``."""
    return (
        filter_not_null(users, "user_id")
        .groupBy("user_id", "plan")
        .agg(count("*").alias("listings"))
    )


def aggregate_by_plan(
    logs: DataFrame, users: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute partial aggregates over all log rows per plan and optional ``keys``."""
    return (
        logs.groupBy(*keys, "user_id")
        .agg(*partial_aggregates())
        .join(count_plan_listings(users), "user_id", "left")
        .groupBy(*keys, "plan")
        .agg(*merge_partial_aggregates(coalesce("listings", lit(1))))
    )


def metrics_by_plan(
    logs: DataFrame, users: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute volume, mean response time and errors per plan, including incomplete log rows."""
    return aggregate_by_plan(logs, users, keys).select(*keys, "plan", *metric_columns())


def service_plan_cube(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Compute metrics per service and plan, with subtotals for each and a grand total."""
    grain = get(
        lit(["service_plan", "service", "plan", "all"]), grouping_id().cast("int")
    )
    return (
        aggregate_by_plan(logs, users, ["service"])
        .cube("service", "plan")
        .agg(grain.alias("grain"), *merge_partial_aggregates())
        .select("grain", "service", "plan", *metric_columns())
    )


def running_metrics(batch_aggregates: DataFrame, key: str, batch_col: str) -> DataFrame:
    """Compute cumulative metrics from one row of partial aggregates per key and batch."""
    cumulative_window = Window.partitionBy(key).orderBy(batch_col)
    return batch_aggregates.select(
        batch_col,
        key,
        col("total_logs").alias("batch_logs"),
        *[
            F.sum(name).over(cumulative_window).alias(name)
            for name in PARTIAL_AGG_COLUMNS
        ],
    ).select(batch_col, key, "batch_logs", *metric_columns())


def point_in_time_plan_metrics(
    logs: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute metrics per plan, attributing each row to its user's plan as of the event time.

    Requests and plan changes are unioned into one timeline per user, and the latest change is
    forward-filled. The fill runs in two stages so that no task holds a user's full history: first
    within each day, with at most two rows per second; then across days, with one row per day and
    plan. Requests before a user's first change fall back to the users table.
    """
    plan_changes = checkpoint_to_scratch(_effective_plan_changes(changes))
    timeline = (
        _aggregate_between_changes(logs, plan_changes)
        .unionByName(plan_changes, allowMissingColumns=True)
        .withColumn("day", floor(col("second") / DAY))
    )

    latest_change = last("step", ignorenulls=True)
    # Sort a change before the requests in the same second, since it applies to them.
    day_window = Window.partitionBy("user_id", "day").orderBy("second", isnull("step"))
    user_plan_aggregates = (
        timeline.withColumn("step", latest_change.over(day_window))
        .groupBy("user_id", "day", "step")
        .agg(F.max("second").alias("until"), *merge_partial_aggregates())
        .withColumn(
            "step", latest_change.over(Window.partitionBy("user_id").orderBy("until"))
        )
        .groupBy("user_id", "step")
        .agg(*merge_partial_aggregates())
        .filter(col("total_logs") > 0)
    )

    fallback_plans = count_plan_listings(users).withColumnRenamed(
        "user_id", "listed_id"
    )
    fallback_condition = (col("user_id") == col("listed_id")) & isnull("step")
    return (
        user_plan_aggregates.join(fallback_plans, fallback_condition, "left")
        .groupBy(coalesce("step.plan", "plan").alias("plan"))
        .agg(*merge_partial_aggregates(coalesce("listings", lit(1))))
        .select("plan", *metric_columns())
    )


def _aggregate_between_changes(logs: DataFrame, plan_changes: DataFrame) -> DataFrame:
    """Pre-aggregate requests per user and second, clamped to the range of the user's changes.

    The exact second matters only between a user's first and last change. Earlier requests collapse
    into one row, as do later ones, which leaves one or two rows for most users.
    """
    change_bounds = plan_changes.groupBy("user_id").agg(
        (F.min("second") - 1).alias("before_first"), F.max("second").alias("last")
    )
    clamped_second = greatest(
        least(epoch_seconds(col("event_time")), "last"), "before_first"
    )
    return (
        filter_valid_time(lookup_join(logs, change_bounds, ["user_id"], "left"))
        .groupBy("user_id", when(isnotnull("last"), clamped_second).alias("second"))
        .agg(*partial_aggregates())
    )


def _effective_plan_changes(changes: DataFrame) -> DataFrame:
    """Keep the latest change per user and effective second (``changed_at`` rounded up)."""
    changed_at = col("changed_at")
    floor_second = epoch_seconds(changed_at)
    effective_second = floor_second + (
        from_epoch_seconds(floor_second) < changed_at
    ).cast("bigint")
    # The struct distinguishes a change to a null plan from no change at all.
    plan_change = struct(when(~is_delete(), col("plan")).alias("plan"))
    return changes.groupBy("user_id", effective_second.alias("second")).agg(
        max_by(plan_change, struct("changed_at", "change_id")).alias("step")
    )


def audit_user_keys(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Find user IDs that distort plan metrics: those duplicated in or missing from ``users``."""
    user_counts = (
        count_plan_listings(users)
        .groupBy("user_id")
        .agg(F.sum("listings").alias("user_rows"), count("plan").alias("plans"))
    )
    log_counts = (
        filter_not_null(logs, "user_id")
        .groupBy("user_id")
        .agg(count("*").alias("log_rows"))
    )
    user_rows = col("user_rows")
    return (
        user_counts.join(log_counts, "user_id", "full")
        .fillna(0, ["user_rows", "plans", "log_rows"])
        .filter(user_rows != 1)
        .select(
            "user_id",
            when(user_rows > 1, "repeated").otherwise("unknown").alias("issue"),
            "user_rows",
            "plans",
            "log_rows",
            (col("log_rows") * greatest(user_rows - 1, lit(0))).alias("extra_rows"),
        )
    )
