"""Tables of service metrics per event date, with strategies for handling late-arriving data.

A watermark drops late rows. These tables include them instead, by merging each delivery,
backfilling a date range, or committing a new snapshot version.
"""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, isnull, lit, when

from tidemark.functions.measures import (
    PARTIAL_AGG_SCHEMA,
    mean_response_time,
    merge_partial_aggregates,
    metric_columns,
    metric_schema,
    partial_aggregates,
)
from tidemark.functions.times import delivery_date, event_date, month_label
from tidemark.operators.selection import (
    filter_complete_rows,
    filter_not_null,
    filter_date_range,
    filter_valid_time,
)
from tidemark.scratch import temporary_table
from tidemark.sinks.merged import MergedTable
from tidemark.sinks.snapshots import SnapshotTable
from tidemark.sinks.tables import replace_partitions
from tidemark.sources.tables import read_stored

_KEY = ["event_date", "service"]
_MERGED_SCHEMA = (
    f"event_date date, service string, {PARTIAL_AGG_SCHEMA}, "
    "first_delivery date, last_delivery date, deliveries bigint"
)
_REBUILT_SCHEMA = f"service string, {metric_schema()}, rebuilt boolean, event_date date"


def _aggregate_daily(logs: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        filter_valid_time(filter_complete_rows(logs))
        .groupBy(*extra_keys, event_date(), "service")
        .agg(*partial_aggregates())
    )


def merge_deliveries(logs: DataFrame, path: str) -> None:
    """Merge each complete delivery in ``logs``, oldest first, into the table at ``path``.

    The logs are read once; each merge then rewrites only the affected month partitions of the small
    aggregate table. The table tracks which deliveries it has merged, so none is counted twice.
    """
    table = _merged_table(logs.sparkSession, path)
    merged_days = table.progress() or []
    delivery = col("delivery")
    delivered = filter_not_null(logs, "received_at").withColumn(
        "delivery", delivery_date().cast("string")
    )
    aggregates = _aggregate_daily(
        delivered.filter(~delivery.isin(merged_days)), "delivery"
    ).withColumns(
        {
            "first_delivery": delivery.cast("date"),
            "last_delivery": delivery.cast("date"),
            "deliveries": lit(1),
        }
    )
    with temporary_table(aggregates) as updates:
        months = defaultdict(list)
        for day, month in updates.select(delivery, table.part).distinct().collect():
            months[day].append(month)
        for day in sorted(months):
            merged_days.append(day)
            table.merge(
                updates.filter(delivery == day).drop("delivery"),
                merged_days,
                months[day],
            )


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`merge_deliveries`."""
    rows = _merged_table(spark, path).read()
    return rows.select(
        *_KEY, *metric_columns(), "first_delivery", "last_delivery", "deliveries"
    )


def _merged_table(spark: SparkSession, path: str) -> MergedTable:
    merge_exprs = [
        *merge_partial_aggregates(),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
        F.sum("deliveries").alias("deliveries"),
    ]
    return MergedTable(
        spark, path, _MERGED_SCHEMA, _KEY, merge_exprs, month_label("event_date")
    )


def store_same_day_metrics(logs: DataFrame, path: str) -> None:
    """Write end-of-day metrics for each event date, using only the rows delivered that day."""
    _replace_dates(
        filter_valid_time(logs).filter(event_date() == delivery_date()),
        path,
        rebuilt=False,
    )


def backfill(logs: DataFrame, path: str, start_date: date, end_date: date) -> None:
    """Recompute only the partitions from ``start_date`` to ``end_date``, using all their rows.

    A date with no rows in ``logs``, because its raw data has expired, keeps its existing metrics.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    _replace_dates(filter_date_range(logs, start_date, end_date), path, rebuilt=True)


def _replace_dates(logs: DataFrame, path: str, rebuilt: bool) -> None:
    metrics = _aggregate_daily(logs).select(
        *_KEY, *metric_columns(), lit(rebuilt).alias("rebuilt")
    )
    replace_partitions(metrics.hint("rebalance", "event_date"), path, "event_date")


def read_backfilled(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`store_same_day_metrics` and :func:`backfill`."""
    table = read_stored(spark, path, _REBUILT_SCHEMA)
    return table.select("event_date", *table.drop("event_date").columns)


def add_version(table: SnapshotTable, new_logs: DataFrame) -> int:
    """Commit a snapshot that merges ``new_logs`` into the latest one; return its version number.

    The stored partial aggregates are reused, so no log row is aggregated twice.
    """
    aggregates = _aggregate_daily(new_logs)
    if table.versions():
        combined = table.read().select(*aggregates.columns).unionByName(aggregates)
        aggregates = combined.groupBy(*_KEY).agg(*merge_partial_aggregates())
    return table.commit(aggregates.select("*", mean_response_time()))


def find_changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys whose row count differs between two versions from :func:`add_version`."""

    def prefix_metrics(metrics: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "total_logs": f"{prefix}_logs",
            "avg_response_time_ms": f"{prefix}_avg_ms",
        }
        return metrics.select(*_KEY, *renames).withColumnsRenamed(renames)

    change_kind = when(isnull("old_logs"), "added").when(isnull("new_logs"), "removed")
    return (
        prefix_metrics(old, "old")
        .join(prefix_metrics(new, "new"), _KEY, "full")
        .filter(~equal_null("old_logs", "new_logs"))
        .select(
            *_KEY,
            change_kind.otherwise("revised").alias("change_kind"),
            "old_logs",
            "new_logs",
            "old_avg_ms",
            "new_avg_ms",
        )
    )
