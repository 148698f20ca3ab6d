"""Track each user's latest activity and latest error from a possibly out-of-order stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.general import nulls_last_sort_fields
from tidemark.functions.measures import is_error
from tidemark.functions.times import epoch_seconds
from tidemark.operators.selection import filter_valid_time
from tidemark.sinks.swapped import UpsertTable
from tidemark.streaming.runner import for_each_batch

_SCHEMA = (
    "user_id bigint, total_logs bigint, last_seen timestamp_ntz, last_service string, "
    "last_error_at timestamp_ntz"
)


def start_last_seen(
    logs: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains a last-seen table with one row per user.

    Running aggregates are held in Spark's state store. Each batch looks up and upserts only the
    users it contains, so its cost is independent of the total number of users.
    """
    event_time = col("event_time")
    latest_first_key = struct(
        (-epoch_seconds(event_time)).alias("age"), *nulls_last_sort_fields("service")
    )
    grouped_by_user = filter_valid_time(logs, "user_id").groupBy("user_id")
    last_seen_df = grouped_by_user.agg(
        count("*").alias("total_logs"),
        F.max(event_time).alias("last_seen"),
        F.min(latest_first_key)["service"].alias("last_service"),
        F.max(when(is_error(), event_time)).alias("last_error_at"),
    )
    table = _table(logs.sparkSession, output)
    return for_each_batch(last_seen_df, output, table.upsert, interval, mode="update")


def read_last_seen(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_last_seen`."""
    return _table(spark, output).read()


def _table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, output, _SCHEMA, ["user_id"])
