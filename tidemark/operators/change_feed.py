"""Change data capture (CDC) for the users table. Delivery is at-least-once and unordered."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from tidemark.functions.times import HOUR, time_bucket
from tidemark.operators.joins import lookup_join


def is_delete() -> Column:
    """Return a predicate matching deletes; all other change types upsert the user's plan."""
    return col("change_type") == "delete"


def to_initial_snapshot(users: DataFrame) -> DataFrame:
    """Convert a snapshot of the users table to the schema that :func:`apply_changes` expects."""
    return users.select(
        "user_id",
        "plan",
        lit(None).cast("bigint").alias("last_change_id"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(False).alias("is_deleted"),
    )


def apply_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into one row per changed user (latest change wins), keeping all other rows.

    Deleted users remain as tombstones flagged ``is_deleted``, so an older change arriving in a
    later batch cannot restore them.
    """
    incoming = changes.select(
        "user_id",
        "plan",
        col("change_id").alias("last_change_id"),
        "changed_at",
        is_delete().alias("is_deleted"),
    )
    latest_change = F.max(struct("changed_at", "last_change_id", "plan", "is_deleted"))
    changed_users = (
        users.filter(isnotnull("last_change_id"))
        .unionByName(incoming)
        .groupBy("user_id")
        .agg(latest_change.alias("latest"))
        .select("user_id", "latest.*")
    )
    unchanged_users = lookup_join(
        users.filter(isnull("last_change_id")),
        changes.select("user_id").distinct(),
        ["user_id"],
        "left_anti",
    )
    return unchanged_users.unionByName(changed_users)


def build_plan_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period a user spent on a plan.

    To avoid sorting all changes for a hot key in one task, periods are first built within each
    hour. Only the first and last of each hour, which may cross its boundaries, are then merged.
    """
    state = struct(
        (~is_delete()).alias("is_present"),
        when(~is_delete(), col("plan")).alias("plan"),
    )
    hour_window = Window.partitionBy("user_id", "hour").orderBy("valid_from")
    hourly_periods = (
        changes.groupBy("user_id", col("changed_at").alias("valid_from"))
        .agg(max_by(state, "change_id").alias("state"))
        .withColumn("hour", time_bucket(col("valid_from"), HOUR))
        .withColumn("previous", lag("state").over(hour_window))
        .filter(~equal_null("state", "previous"))
        .withColumn("valid_to", lead("valid_from").over(hour_window))
    )
    is_first_in_hour = isnull("previous")
    is_last_in_hour = isnull("valid_to")

    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    is_continuation = is_first_in_hour & equal_null(
        "state", lag("state").over(user_window)
    )
    merged_periods = (
        hourly_periods.filter(is_first_in_hour | is_last_in_hour)
        .withColumns(
            {
                "starts": (~is_continuation).cast("int"),
                "valid_to": coalesce("valid_to", lead("valid_from").over(user_window)),
            }
        )
        .withColumn("period", F.sum("starts").over(user_window))
        .groupBy("user_id", "period", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .drop("period")
    )
    return (
        hourly_periods.filter(~is_first_in_hour & ~is_last_in_hour)
        .select(*merged_periods.columns)
        .unionByName(merged_periods)
        .filter("state.is_present")
        .select(
            "user_id",
            "state.plan",
            "valid_from",
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
    )
