"""Streaming queries over the stored logs.

JSON lines are replayed as batches of files. After each batch, the stream starts, processes the
available data and stops, which exercises recovery from the checkpoint. Log rows are already stored
as Parquet and are streamed in place, unless ``waves`` sets a number of replay batches.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.queries import sql
from tidemark.queries.quality import FILE_QUALITY_REPORTS_SQL
from tidemark.scratch import new_folder
from tidemark.sources.json_lines import stream_lines
from tidemark.sources.replay import replay_files, replay_lines, replay_rows
from tidemark.sources.tables import read_table, stream_rows
from tidemark.streaming import alerts, gated, last_seen, metrics, routing

_StreamStarter = Callable[[DataFrame, str], StreamingQuery]


def _replay_to_stream(
    table: DataFrame, replay: Callable, read_stream: Callable, start: _StreamStarter
) -> str:
    """Replay a table through a file stream and return the stream's output directory."""
    spark = table.sparkSession
    output_dir = new_folder(spark, "stream-output")
    for landing_dir in replay(table):
        start(read_stream(spark, landing_dir), output_dir).awaitTermination()
    return output_dir


def _stream_lines(spark: SparkSession, data_dir: str, start: _StreamStarter) -> str:
    return _replay_to_stream(
        read_table(spark, data_dir, "log_lines"), replay_lines, stream_lines, start
    )


def _stream_logs(
    spark: SparkSession, data_dir: str, start: _StreamStarter, waves: int
) -> str:
    if waves:
        logs = read_table(spark, data_dir, "app_logs")
        return _replay_to_stream(
            logs, partial(replay_rows, waves=waves), stream_rows, start
        )
    output_dir = new_folder(spark, "stream-output")
    start(
        stream_rows(spark, f"{data_dir}/app_logs.parquet"), output_dir
    ).awaitTermination()
    return output_dir


def stream_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update service metrics from incoming JSON-lines files."""
    output_dir = _stream_lines(spark, data_dir, metrics.start_service_metrics)
    return metrics.read_service_metrics(spark, output_dir)


def stream_plan_metrics(
    spark: SparkSession, data_dir: str, waves: int = 0
) -> DataFrame:
    """Incrementally update daily metrics per plan from a stream-static join of logs and users."""
    users = read_table(spark, data_dir, "app_users")
    start = partial(metrics.start_plan_metrics, users=lambda: users)
    output_dir = _stream_logs(spark, data_dir, start, waves)
    return metrics.read_plan_metrics(spark, output_dir)


STREAM_PLAN_METRICS_SQL = f"""
SELECT event_date, plan, {sql.METRICS}
FROM {sql.APP_LOGS} LEFT JOIN app_users USING (user_id) GROUP BY ALL
"""


def stream_gated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service metrics from incoming canary files that pass the per-file quality gate."""
    lines = read_table(spark, data_dir, "canary_lines")
    output_dir = _replay_to_stream(
        lines, replay_files, stream_lines, gated.start_gated_metrics
    )
    return gated.read_validated_metrics(spark, output_dir)


STREAM_GATED_METRICS_SQL = f"""
SELECT service, {sql.METRICS} FROM {sql.parsed_lines("canary_lines")}
WHERE {sql.IS_COMPLETE}
  AND file_name IN (SELECT file_name FROM ({FILE_QUALITY_REPORTS_SQL}) WHERE quality_passed)
GROUP BY service
"""


def stream_error_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route error records from incoming JSON-lines files to an output directory exactly once."""
    output_dir = _stream_lines(spark, data_dir, routing.start_error_route)
    return routing.read_routed_rows(spark, output_dir)


STREAM_ERROR_LOGS_SQL = (
    f"SELECT {sql.FIELDS} FROM {sql.parsed_lines('log_lines')} WHERE level = 'ERROR'"
)


def stream_dedupe_logs(spark: SparkSession, data_dir: str, waves: int = 0) -> DataFrame:
    """Deduplicate the log stream, regardless of how far apart duplicates arrive."""
    output_dir = _stream_logs(spark, data_dir, routing.start_distinct_events, waves)
    return routing.read_routed_rows(spark, output_dir)


STREAM_DEDUPE_LOGS_SQL = f"SELECT DISTINCT {sql.FIELDS} FROM app_logs"


def stream_error_alerts(
    spark: SparkSession, data_dir: str, waves: int = 0
) -> DataFrame:
    """Emit alerts for one-hour sliding windows in which a service's error rate is high."""
    output_dir = _stream_logs(spark, data_dir, alerts.start_error_alerts, waves)
    return alerts.read_alerts(spark, output_dir)


STREAM_ERROR_ALERTS_SQL = f"""
SELECT service, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_logs,
       {sql.ERROR_COUNT} AS error_count, error_count / total_logs AS error_rate
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, event_time)
                - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM {sql.TIMED_LOGS}
      WHERE service IS NOT NULL
        AND event_time BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR)
GROUP BY service, window_start HAVING error_count >= 3 AND error_count * 10 > total_logs
"""


def stream_user_last_seen(
    spark: SparkSession, data_dir: str, waves: int = 0
) -> DataFrame:
    """Track each user's latest activity and latest error, handling out-of-order events."""
    output_dir = _stream_logs(spark, data_dir, last_seen.start_last_seen, waves)
    return last_seen.read_last_seen(spark, output_dir)


STREAM_USER_LAST_SEEN_SQL = f"""
SELECT user_id, count(*) AS total_logs, max(event_time) AS last_seen,
       first(service ORDER BY event_time DESC, service NULLS LAST) AS last_service,
       max(event_time) FILTER (level = 'ERROR') AS last_error_at
FROM {sql.TIMED_LOGS} WHERE user_id IS NOT NULL GROUP BY user_id
"""
