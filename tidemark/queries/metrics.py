"""Metrics and distributions computed over the full log tables."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import latency, metrics
from tidemark.queries import sql
from tidemark.scratch import new_folder
from tidemark.sinks.tables import save_table
from tidemark.sources.tables import read_table


def service_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = "parquet",
    mode: str = "overwrite",
) -> DataFrame:
    """Write and return the log count, mean and p95 response time, and error rate per service."""
    result = metrics.metrics_by_service(read_table(spark, data_dir, "app_logs"))
    return save_table(
        result, output or new_folder(spark, "service-metrics"), table_format, mode
    )


SERVICE_METRICS_SQL = f"""
SELECT service, {sql.METRICS_WITH_P95} FROM app_logs WHERE {sql.IS_COMPLETE} GROUP BY service
"""


def hourly_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly service metrics. Late-arriving rows are bucketed by event time."""
    return metrics.hourly_metrics(read_table(spark, data_dir, "app_logs"))


HOURLY_SERVICE_METRICS_SQL = f"""
SELECT service, date_trunc('hour', event_time) AS hour_start, {sql.METRICS_WITH_P95}
FROM {sql.TIMED_LOGS} WHERE {sql.IS_COMPLETE} GROUP BY ALL
"""


def service_summary_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and mean response time per service as a baseline before cleaning."""
    return metrics.raw_summary(read_table(spark, data_dir, "app_logs"), "service")


SERVICE_SUMMARY_RAW_SQL = """
SELECT service, count(*) AS total_logs, avg(response_time_ms) AS avg_response_time_ms
FROM app_logs GROUP BY service
"""


def endpoint_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return metrics per HTTP endpoint, without normalizing the endpoint."""
    logs = read_table(spark, data_dir, "http_logs")
    result = metrics.sketched_latency_metrics(logs, ["endpoint"])
    return save_table(result, new_folder(spark, "endpoint-stats"))


ENDPOINT_STATS_SQL = f"""
SELECT endpoint, {sql.METRICS_WITH_P95} FROM http_logs
WHERE endpoint IS NOT NULL AND response_time_ms IS NOT NULL GROUP BY endpoint
"""


def level_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distribution of log levels, including invalid and null values."""
    result = metrics.distribution(read_table(spark, data_dir, "app_logs"), "level")
    return save_table(result, new_folder(spark, "level-stats"))


LEVEL_STATS_SQL = """
SELECT level, count(*) AS total_logs, count(*) / sum(count(*)) OVER () AS share
FROM app_logs GROUP BY level
"""


def status_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distribution of HTTP status codes."""
    result = metrics.distribution(read_table(spark, data_dir, "http_logs"), "status")
    return save_table(result, new_folder(spark, "status-stats"))


STATUS_STATS_SQL = """
SELECT status, count(*) AS total_logs, count(*) / sum(count(*)) OVER () AS share
FROM http_logs GROUP BY status
"""


def exact_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p95, p99, minimum and maximum response time per service."""
    return latency.percentiles(read_table(spark, data_dir, "app_logs"))


EXACT_LATENCY_PERCENTILES_SQL = f"""
SELECT service, count(*) AS total_logs, min(response_time_ms) AS min_ms,
       {sql.exact_percentile("response_time_ms", 50)} AS p50_ms,
       {sql.exact_percentile("response_time_ms", 95)} AS p95_ms,
       {sql.exact_percentile("response_time_ms", 99)} AS p99_ms,
       max(response_time_ms) AS max_ms
FROM app_logs WHERE {sql.IS_COMPLETE} GROUP BY service
"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each service's latencies into 100 ms buckets, with error counts and cumulative shares."""
    return latency.histogram(read_table(spark, data_dir, "app_logs"))


LATENCY_HISTOGRAM_SQL = f"""
SELECT *, sum(total_logs) OVER (PARTITION BY service ORDER BY bucket_ms)
          / sum(total_logs) OVER (PARTITION BY service) AS cumulative_share
FROM (SELECT service,
             CASE WHEN response_time_ms < 0 THEN -1 WHEN response_time_ms > 10000 THEN 10001
                  ELSE response_time_ms // 100 * 100 END AS bucket_ms,
             count(*) AS total_logs, {sql.ERROR_COUNT} AS error_count
      FROM app_logs WHERE {sql.IS_COMPLETE} GROUP BY ALL)
"""


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest distinct requests per service and day."""
    return latency.rank_slowest_requests(read_table(spark, data_dir, "app_logs"))


SLOWEST_REQUESTS_SQL = f"""
SELECT service, event_date,
       CAST(row_number() OVER (
           PARTITION BY service, event_date
           ORDER BY response_time_ms DESC, timestamp, request_id NULLS LAST, user_id NULLS LAST
       ) AS INT) AS place,
       response_time_ms, timestamp, request_id, user_id
FROM (SELECT DISTINCT service, event_date, response_time_ms, timestamp, request_id, user_id
      FROM {sql.TIMED_LOGS} WHERE {sql.IS_COMPLETE})
QUALIFY place <= 10
"""


def latency_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each service's log volume and latency distribution."""
    return latency.daily_drift(read_table(spark, data_dir, "app_logs"))


LATENCY_DRIFT_SQL = f"""
WITH used AS (SELECT * FROM {sql.TIMED_LOGS} WHERE {sql.IS_COMPLETE}),
days AS (SELECT service, event_date, count(*) AS n, avg(response_time_ms) AS mean
         FROM used GROUP BY ALL),
pairs AS (SELECT d.service, d.event_date, d.n AS total_logs, p.n AS previous_logs,
                 d.mean AS avg_ms, p.mean AS previous_avg_ms
          FROM days d JOIN days p ON d.service = p.service AND d.event_date = p.event_date + 1),
gaps AS (SELECT pairs.*,
                sum(if(used.event_date = pairs.event_date, 1 / total_logs, -1 / previous_logs))
                    OVER (PARTITION BY pairs.service, pairs.event_date
                          ORDER BY response_time_ms) AS gap
         FROM pairs JOIN used ON used.service = pairs.service
                             AND pairs.event_date - used.event_date IN (0, 1))
SELECT * EXCLUDE (gap), max(abs(gap)) AS distance FROM gaps GROUP BY ALL
"""
