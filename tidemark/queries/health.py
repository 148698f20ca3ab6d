"""Service health queries: errors, outages and traffic anomalies."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import errors, health
from tidemark.queries import sql
from tidemark.sources.tables import read_table

_SERVICE_HOURS_SQL = f"""(
    SELECT service, date_trunc('hour', event_time) AS hour_start, count(*) AS total_logs,
           {sql.ERROR_COUNT} AS error_count, list(user_id) FILTER (level = 'ERROR') AS users
    FROM {sql.TIMED_LOGS} WHERE service IS NOT NULL GROUP BY ALL)"""


def rolling_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour and cumulative error rates per service and hour."""
    return health.trailing_error_rates(read_table(spark, data_dir, "app_logs"))


ROLLING_ERROR_RATE_SQL = f"""
SELECT service, hour_start, CAST(sum(total_logs) OVER last_day AS BIGINT) AS logs_24h,
       CAST(sum(error_count) OVER last_day AS BIGINT) AS errors_24h,
       errors_24h / logs_24h AS error_rate_24h,
       sum(error_count) OVER so_far / sum(total_logs) OVER so_far AS error_rate_to_date
FROM {_SERVICE_HOURS_SQL}
WINDOW so_far AS (PARTITION BY service ORDER BY hour_start),
       last_day AS (so_far RANGE INTERVAL 23 HOURS PRECEDING)
"""


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive hours with a high error rate per service and count the affected users."""
    return health.find_incidents(read_table(spark, data_dir, "app_logs"))


ERROR_INCIDENTS_SQL = f"""
SELECT service, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       CAST(sum(total_logs) AS BIGINT) AS total_logs,
       CAST(sum(error_count) AS BIGINT) AS error_count,
       CAST(list_unique(flatten(list(users))) AS BIGINT) AS users_hit,
       max(error_count / total_logs) AS peak_error_rate
FROM (SELECT *, hour_start - to_hours(row_number() OVER (
                    PARTITION BY service ORDER BY hour_start)) AS run
      FROM {_SERVICE_HOURS_SQL} WHERE error_count >= 3 AND error_count * 10 > total_logs)
GROUP BY service, run
"""


def service_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps over 30 minutes in each service's logs, which suggest an outage or data loss."""
    return health.find_log_gaps(read_table(spark, data_dir, "app_logs"))


SERVICE_SILENCES_SQL = f"""
SELECT service, lag(event_time) OVER (PARTITION BY service ORDER BY event_time) AS last_seen,
       event_time AS next_seen, date_diff('second', last_seen, next_seen) AS gap_seconds
FROM {sql.TIMED_LOGS} WHERE service IS NOT NULL QUALIFY gap_seconds > 1800
"""


def anomalous_service_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a service's log volume is an outlier for that hour of the day."""
    return health.find_anomalous_hours(read_table(spark, data_dir, "app_logs"))


ANOMALOUS_SERVICE_HOURS_SQL = f"""
SELECT service, hour_start, total_logs, usual_logs,
       median(abs(total_logs - usual_logs)) OVER peers AS spread
FROM (SELECT *, median(total_logs) OVER (PARTITION BY service, hour(hour_start)) AS usual_logs
      FROM {_SERVICE_HOURS_SQL})
WINDOW peers AS (PARTITION BY service, hour(hour_start))
QUALIFY count(*) OVER peers >= 7 AND abs(total_logs - usual_logs) > 6 * greatest(spread, 1)
"""


def error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-service recovery rate and mean time from a user's error to their next success."""
    return errors.recovery_metrics(read_table(spark, data_dir, "app_logs"))


ERROR_RECOVERY_SQL = f"""
WITH logs AS (SELECT * FROM {sql.TIMED_LOGS} WHERE service IS NOT NULL AND user_id IS NOT NULL),
waits AS (
    SELECT failed.service, date_diff('second', failed.event_time, later.event_time) AS wait
    FROM (SELECT * FROM logs WHERE level = 'ERROR') AS failed
    ASOF LEFT JOIN (SELECT * FROM logs WHERE level = 'INFO') AS later
         ON failed.user_id = later.user_id AND failed.service = later.service
        AND failed.event_time < later.event_time)
SELECT service, count(*) AS error_count, count(*) FILTER (wait <= 300) AS recovered_count,
       recovered_count / error_count AS recovery_rate,
       avg(wait) FILTER (wait <= 300) AS avg_wait_seconds
FROM waits GROUP BY service
"""


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group HTTP log errors by message after normalizing numbers, case and whitespace."""
    return errors.group_by_signature(read_table(spark, data_dir, "http_logs"))


ERROR_SIGNATURES_SQL = rf"""
SELECT service,
       trim(regexp_replace(regexp_replace(
           translate(string_split(message, chr(10))[1],
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[0-9]+', '#', 'g'), '[ \t\r]+', ' ', 'g'), ' ') AS signature,
       count(*) AS error_count, count(DISTINCT user_id) AS users_hit,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {sql.with_times("http_logs")} WHERE level = 'ERROR' GROUP BY ALL
"""


def error_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of service, method and endpoint with elevated error rates."""
    logs = read_table(spark, data_dir, "http_logs")
    return errors.find_hot_spots(logs, ["service", "method", "endpoint"])


ERROR_DRIVERS_SQL = f"""
WITH slices AS (
    SELECT service, method, endpoint, count(*) AS total_logs, {sql.ERROR_COUNT} AS error_count,
           (SELECT count(*) FROM http_logs) AS all_logs,
           (SELECT {sql.ERROR_COUNT} FROM http_logs) AS all_errors
    FROM http_logs GROUP BY CUBE (service, method, endpoint)
    HAVING grouping(service, method, endpoint) < 7
       AND list_count([service, method, endpoint])
           = 3 - bit_count(grouping(service, method, endpoint)))
SELECT service, method, endpoint, total_logs, error_count, error_count / total_logs AS error_rate,
       error_rate / (all_errors / all_logs) AS lift
FROM slices
WHERE error_count > 0 AND error_count * 100 >= all_errors
  AND error_count * all_logs >= 2 * all_errors * total_logs
"""


def route_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per method and route, pivoted by HTTP status class."""
    return errors.status_classes_by_route(read_table(spark, data_dir, "http_logs"))


ROUTE_STATUS_BREAKDOWN_SQL = """
SELECT method,
       array_to_string(list_transform(
           string_split(string_split(endpoint, '?')[1], '/'),
           lambda part: if(regexp_full_match(part, '[0-9]+'), '{id}', part)), '/') AS route,
       count(*) AS total_logs,
       count(*) FILTER (status // 100 = 2) AS status_2xx,
       count(*) FILTER (status // 100 = 3) AS status_3xx,
       count(*) FILTER (status // 100 = 4) AS status_4xx,
       count(*) FILTER (status // 100 = 5) AS status_5xx,
       count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 599) AS status_other
FROM http_logs WHERE endpoint IS NOT NULL GROUP BY 1, 2
"""
