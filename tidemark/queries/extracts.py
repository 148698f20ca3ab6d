"""Queries that return parsed, filtered or deduplicated log rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.operators import selection
from tidemark.operators.duplicates import deduplicate_requests
from tidemark.operators.records import parse_lines
from tidemark.queries import sql
from tidemark.scratch import new_folder
from tidemark.sinks.tables import save_table
from tidemark.sources.tables import LOG_FIELDS, read_table

# Default starting watermark for the queries.
SAVED_MARK = "2025-02-23T12:00:00"


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse production and canary lines into typed rows, keeping malformed records' raw text."""
    production, canary = (
        read_table(spark, data_dir, name).withColumn("source", lit(name))
        for name in ("log_lines", "canary_lines")
    )
    return (
        parse_lines(production.unionByName(canary))
        .filter("is_record OR is_broken")
        .select("source", "line_id", *LOG_FIELDS, "line_state", "corrupt_record")
    )


_REFUSED_SQL = [
    f"{name} IS NULL AND json_type(doc, '{name}') <> 'NULL'" for name in LOG_FIELDS
]

PARSE_LOG_LINES_SQL = f"""
WITH lines AS (SELECT 'log_lines' AS source, * FROM log_lines
               UNION ALL SELECT 'canary_lines', * FROM canary_lines)
SELECT source, line_id, {sql.FIELDS},
       CASE WHEN doc IS NULL THEN 'broken'
            WHEN {" OR ".join(_REFUSED_SQL)} THEN 'mistyped' ELSE 'ok' END AS line_state,
       CASE WHEN line_state <> 'ok' THEN line END AS corrupt_record
FROM {sql.parsed_lines("lines")}
"""


def logs_after_mark(
    spark: SparkSession, data_dir: str, mark: str | None = SAVED_MARK
) -> DataFrame:
    """Return log rows strictly after the watermark, with their parsed event time."""
    logs = selection.rows_after(read_table(spark, data_dir, "app_logs"), mark)
    return logs.select(*LOG_FIELDS, "event_time")


LOGS_AFTER_MARK_SQL = f"""
SELECT {sql.FIELDS}, event_time FROM {sql.APP_LOGS} WHERE event_time > TIMESTAMP '{SAVED_MARK}'
"""


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows used for service metrics: those with a service and a response time."""
    return selection.filter_complete_rows(
        read_table(spark, data_dir, "app_logs")
    ).select(*LOG_FIELDS)


CLEAN_LOGS_SQL = f"SELECT {sql.FIELDS} FROM app_logs WHERE {sql.IS_COMPLETE}"


def auth_logs(spark: SparkSession, data_dir: str, service: str = "auth") -> DataFrame:
    """Return the log rows for one service, ``auth`` by default."""
    logs = selection.filter_by_service(read_table(spark, data_dir, "app_logs"), service)
    return logs.select(*LOG_FIELDS)


AUTH_LOGS_SQL = f"SELECT {sql.FIELDS} FROM app_logs WHERE service = 'auth'"


def error_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract error rows from the HTTP logs to Parquet, overwriting any previous extract."""
    errors = selection.filter_errors(read_table(spark, data_dir, "http_logs"))
    return save_table(errors, output or new_folder(spark, "error-logs"))


ERROR_LOGS_SQL = f"""
SELECT {sql.FIELDS}, method, endpoint, status, message, received_at
FROM http_logs WHERE level = 'ERROR'
"""


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate logs by request ID, counting each request's copies and distinct variants."""
    return deduplicate_requests(read_table(spark, data_dir, "app_logs"))


DEDUPE_REQUESTS_SQL = f"""
SELECT {sql.FIELDS}, received_at, count(*) OVER request AS copies,
       count(DISTINCT (timestamp, service, level, response_time_ms, user_id))
           OVER request AS variants
FROM app_logs WHERE request_id <> ''
WINDOW request AS (PARTITION BY request_id)
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY received_at, timestamp, service, level, response_time_ms, user_id) = 1
UNION ALL
SELECT {sql.FIELDS}, received_at, 1, 1 FROM app_logs WHERE coalesce(request_id, '') = ''
"""
