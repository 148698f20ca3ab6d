"""Service and plan metrics updated incrementally from a stream.

Streams track progress by file rather than event time, so unlike loads based on a high-water mark,
they never drop late-arriving rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.measures import (
    PARTIAL_AGG_SCHEMA,
    merge_partial_aggregates,
    metric_columns,
    metric_schema,
)
from tidemark.functions.times import event_date, month_label
from tidemark.operators.records import parse_records
from tidemark.operators.selection import with_event_time
from tidemark.operators.sketches import service_summaries, summary_metrics
from tidemark.operators.user_plans import aggregate_by_plan
from tidemark.sinks.merged import MergedTable
from tidemark.sinks.swapped import AtomicSwapTable
from tidemark.streaming.runner import merge_batch, for_each_batch


def start_service_metrics(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains cumulative service metrics in ``<output>/metrics``.

    The streaming state is one bounded-size summary per service. Each batch replaces the table
    atomically, so readers never see partial results.
    """

    def publish_metrics(metrics_df: DataFrame, _: int) -> None:
        _service_table(lines.sparkSession, output).replace(metrics_df)

    service_metrics_df = summary_metrics(service_summaries(parse_records(lines)))
    return for_each_batch(
        service_metrics_df, output, publish_metrics, interval, mode="complete"
    )


def read_service_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_service_metrics`."""
    return _service_table(spark, output).read()


def _service_table(spark: SparkSession, output: str) -> AtomicSwapTable:
    schema = f"service string, {metric_schema(with_p95=True)}"
    return AtomicSwapTable(spark, f"{output}/metrics", schema)


def start_plan_metrics(
    logs: DataFrame,
    output: str,
    users: Callable[[], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains metrics per event date and plan.

    ``users`` is reloaded for every batch. The join runs inside the micro-batch so that rows can
    be pre-aggregated per user.
    """
    table = _plan_table(logs.sparkSession, output)

    def aggregate_and_merge(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(
            table, aggregate_by_plan(batch_df, users(), ["event_date"]), batch_id
        )

    events_df = with_event_time(logs).select(
        event_date(), "user_id", "level", "response_time_ms"
    )
    return for_each_batch(events_df, output, aggregate_and_merge, interval)


def read_plan_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`start_plan_metrics`."""
    return (
        _plan_table(spark, output)
        .read()
        .select("event_date", "plan", *metric_columns())
    )


def _plan_table(spark: SparkSession, output: str) -> MergedTable:
    return MergedTable(
        spark,
        output,
        schema=f"event_date date, plan string, {PARTIAL_AGG_SCHEMA}",
        keys=["event_date", "plan"],
        combine=merge_partial_aggregates(),
        part=month_label("event_date"),
    )
