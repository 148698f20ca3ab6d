"""Queries on watermark progress and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import EPOCH
from tidemark.operators import lateness
from tidemark.queries import sql
from tidemark.sources.marks import WATERMARK_KEY, parse_consumer_watermarks
from tidemark.sources.tables import read_table

# Default watermark delays to compare, from zero to three days.
SETTLE_MINUTES = (0, 5, 15, 60, 180, 720, 1_440, 4_320)


def max_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid event time, which is the watermark after a run over all logs."""
    return lateness.latest_event_time(read_table(spark, data_dir, "app_logs"))


MAX_EVENT_TIME_SQL = f"""
SELECT max(event_time) AS max_event_time, max(timestamp) AS mark FROM {sql.TIMED_LOGS}
"""


def pending_rows_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's pending row count and the watermark its next run would reach."""
    watermarks = parse_consumer_watermarks(read_table(spark, data_dir, "state_files"))
    return lateness.count_pending_rows(
        read_table(spark, data_dir, "app_logs"), watermarks
    )


PENDING_ROWS_BY_MARK_SQL = f"""
WITH marks AS (
    SELECT consumer,
           CASE coalesce(json_type(doc, '{WATERMARK_KEY}'), 'absent')
                WHEN 'absent' THEN '{EPOCH}' WHEN 'VARCHAR' THEN doc ->> '{WATERMARK_KEY}' END AS mark
    FROM (SELECT consumer, {sql.json_object("body")} AS doc FROM state_files))
SELECT consumer, mark, count(received_at) AS pending_rows,
       coalesce({sql.format_time("max(event_time)")}, mark) AS next_mark
FROM (SELECT *, {sql.valid_time("mark")} AS mark_time FROM marks)
LEFT JOIN {sql.APP_LOGS} ON coalesce(mark, '') = '' OR event_time > mark_time
GROUP BY consumer, mark
"""


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows a daily watermark silently skips per delivery: late, tied or invalid times."""
    return lateness.audit_late_rows(read_table(spark, data_dir, "app_logs"))


LATE_ROW_AUDIT_SQL = f"""
WITH logs AS (
    SELECT *, CAST(received_at AS DATE) AS run_date,
           run_date = min(run_date) OVER (PARTITION BY {sql.FIELDS}) AS is_first
    FROM {sql.APP_LOGS}),
marks AS (
    SELECT run_date, greatest(TIMESTAMP '{EPOCH}', max(max(event_time)) OVER (
               ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark_time
    FROM logs GROUP BY run_date)
SELECT run_date, {sql.format_time("mark_time")} AS mark, count(*) AS received_rows,
       count(*) FILTER (event_time IS NULL) AS bad_time_rows,
       count(*) FILTER (event_time > mark_time) AS taken_rows,
       count(*) FILTER (event_time = mark_time) AS tied_rows,
       count(*) FILTER (event_time < mark_time) AS late_rows,
       count(*) FILTER (event_time <= mark_time AND is_first) AS lost_rows
FROM logs JOIN marks USING (run_date) GROUP BY run_date, mark_time
"""


def delivery_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag percentiles per delivery, to help choose a watermark delay."""
    return lateness.delivery_lag(read_table(spark, data_dir, "app_logs"))


DELIVERY_LAG_PERCENTILES_SQL = f"""
SELECT CAST(received_at AS DATE) AS delivery_date, count(*) AS total_logs,
       count(*) FILTER (lag < 0) AS early_rows, {sql.exact_percentile("lag", 50)} AS p50_seconds,
       {sql.exact_percentile("lag", 95)} AS p95_seconds, {sql.exact_percentile("lag", 99)} AS p99_seconds,
       max(lag) AS max_seconds
FROM (SELECT *, date_diff('second', event_time, received_at) AS lag FROM {sql.TIMED_LOGS})
GROUP BY delivery_date
"""


def settle_time_losses(
    spark: SparkSession, data_dir: str, minutes: Sequence[int] = SETTLE_MINUTES
) -> DataFrame:
    """Count the late rows a nightly job would still skip at each watermark delay."""
    return lateness.losses_by_watermark_delay(
        read_table(spark, data_dir, "app_logs"), minutes
    )


SETTLE_TIME_LOSSES_SQL = f"""
SELECT settle_minutes, count(*) AS total_logs,
       count(*) FILTER (event_time <= CAST(received_at AS DATE) - to_minutes(settle_minutes))
           AS skipped_rows,
       skipped_rows / total_logs AS skipped_share
FROM (SELECT *, unnest({list(SETTLE_MINUTES)}) AS settle_minutes FROM {sql.TIMED_LOGS})
GROUP BY settle_minutes
"""
