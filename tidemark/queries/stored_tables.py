"""Queries that maintain persistent tables through appends, upserts, backfills and versioning."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, equal_null, lit

from tidemark.functions.times import delivery_date, time_literal
from tidemark.plans import archive, event_days, upkeep
from tidemark.queries import sql
from tidemark.scratch import checkpoint_to_scratch, new_folder
from tidemark.sinks.dated import FILE_BYTES
from tidemark.sinks.snapshots import SnapshotTable
from tidemark.sinks.widening import SchemaEvolvingTable
from tidemark.sources.replay import replay_files
from tidemark.sources.tables import literal_table, read_table


def typed_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON-lines files into a Parquet archive and return its inventory by date."""
    path = new_folder(spark, "archive")
    for landing_dir in replay_files(read_table(spark, data_dir, "log_lines"), waves=1):
        archive.load_new_files(spark, landing_dir, path)
    return archive.build_inventory(archive.read_records(spark, path))


TYPED_LOG_ARCHIVE_SQL = f"""
SELECT event_date, count(*) AS total_logs, count(*) FILTER ({sql.IS_COMPLETE}) AS complete_logs,
       count(DISTINCT file_name) AS source_files,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM {sql.with_times(sql.parsed_lines("log_lines"))} WHERE doc IS NOT NULL GROUP BY event_date
"""


def late_data_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery in turn into the daily service metrics, and return the final table."""
    path = new_folder(spark, "merged-days")
    event_days.merge_deliveries(read_table(spark, data_dir, "app_logs"), path)
    return event_days.read_merged(spark, path)


LATE_DATA_UPSERT_SQL = f"""
SELECT event_date, service, {sql.METRICS}, min(day) AS first_delivery, max(day) AS last_delivery,
       count(DISTINCT day) AS deliveries
FROM (SELECT *, CAST(received_at AS DATE) AS day FROM {sql.TIMED_LOGS})
WHERE {sql.IS_COMPLETE} GROUP BY ALL
"""


def metrics_version_diff(
    spark: SparkSession, data_dir: str, first_version_until: date = date(2025, 3, 3)
) -> DataFrame:
    """Snapshot the daily metrics at a cutoff date and with all data, and return the diff."""
    logs = read_table(spark, data_dir, "app_logs")
    table = SnapshotTable(spark, new_folder(spark, "versioned-days"))
    is_before_cutoff = col("received_at") < time_literal(first_version_until)
    old_version = event_days.add_version(table, logs.filter(is_before_cutoff))
    new_version = event_days.add_version(table, logs.filter(~is_before_cutoff))
    return event_days.find_changed_days(
        table.read(old_version), table.read(new_version)
    )


METRICS_VERSION_DIFF_SQL = f"""
SELECT event_date, service, if(bool_or(is_early), 'revised', 'added') AS change_kind,
       nullif(count(*) FILTER (is_early), 0) AS old_logs, count(*) AS new_logs,
       avg(response_time_ms) FILTER (is_early) AS old_avg_ms, avg(response_time_ms) AS new_avg_ms
FROM (SELECT *, received_at < TIMESTAMP '2025-03-03' AS is_early FROM {sql.TIMED_LOGS})
WHERE {sql.IS_COMPLETE} GROUP BY event_date, service HAVING NOT bool_and(is_early)
"""


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 2, 24),
    last: date = date(2025, 3, 2),
) -> DataFrame:
    """Write daily metrics without late rows, backfill a date range, and return the table."""
    logs = read_table(spark, data_dir, "app_logs")
    path = new_folder(spark, "backfilled-days")
    event_days.store_same_day_metrics(logs, path)
    event_days.backfill(logs, path, first, last)
    return event_days.read_backfilled(spark, path)


BACKFILL_DATE_RANGE_SQL = f"""
SELECT event_date, service, {sql.METRICS},
       event_date BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AS rebuilt
FROM {sql.TIMED_LOGS}
WHERE {sql.IS_COMPLETE} AND (rebuilt OR event_date = CAST(received_at AS DATE))
GROUP BY event_date, service
"""


def schema_evolution_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append HTTP logs to app logs with schema evolution, and count rows across both versions."""
    table = SchemaEvolvingTable(spark, new_folder(spark, "all-logs"))
    table.append(read_table(spark, data_dir, "app_logs"), "v1", load_id=1)
    table.append(read_table(spark, data_dir, "http_logs"), "v2", load_id=2)
    return (
        table.read()
        .groupBy("schema_version", "service", "method", "status")
        .agg(
            count("*").alias("total_logs"),
            count("endpoint").alias("with_endpoint"),
            count("message").alias("with_message"),
        )
    )


SCHEMA_EVOLUTION_APPEND_SQL = """
SELECT schema_version, service, method, status, count(*) AS total_logs,
       count(endpoint) AS with_endpoint, count(message) AS with_message
FROM (SELECT 'v1' AS schema_version, * FROM app_logs
      UNION ALL BY NAME SELECT 'v2' AS schema_version, * FROM http_logs)
GROUP BY ALL
"""


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both log tables, erase deleted users' rows from them, and return the erasure counts."""
    deleted_users = checkpoint_to_scratch(
        upkeep.deleted_users(read_table(spark, data_dir, "user_changes"))
    )

    def erase_from_source(source: str) -> DataFrame:
        logs = read_table(spark, data_dir, source)
        table = upkeep.store_by_delivery(logs, new_folder(spark, source))
        return upkeep.erase_users(table, deleted_users).select(
            lit(source).alias("source"), "*"
        )

    return erase_from_source("app_logs").unionByName(erase_from_source("http_logs"))


ERASE_DELETED_USERS_SQL = """
WITH deleted AS (
    SELECT user_id, user_id AS erased FROM user_changes GROUP BY user_id
    HAVING last(change_type ORDER BY changed_at, change_id) = 'delete')
SELECT source, CAST(received_at AS DATE) AS delivery_date, count(*) AS rows_before,
       count(erased) AS erased_rows, count(DISTINCT erased) AS erased_users,
       rows_before - erased_rows AS rows_after
FROM (SELECT 'app_logs' AS source, user_id, received_at FROM app_logs
      UNION ALL SELECT 'http_logs', user_id, received_at FROM http_logs)
LEFT JOIN deleted USING (user_id) GROUP BY source, delivery_date
"""


def compact_log_archive(
    spark: SparkSession, data_dir: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Simulate daily appends to a log archive, compact small files, and return partition stats."""
    logs = read_table(spark, data_dir, "app_logs")
    table = upkeep.append_deliveries(logs, new_folder(spark, "log-archive"))
    partitions_before = table.folders()
    upkeep.compact(table, file_bytes)
    file_counts = [
        {
            "day": day,
            "files_before": partitions_before[day].files,
            "files_after": partition.files,
        }
        for day, partition in table.folders().items()
    ]
    file_stats = literal_table(
        spark, file_counts, "day date, files_before bigint, files_after bigint"
    )
    logs_by_date = table.read().groupBy("event_date")
    log_stats = logs_by_date.agg(
        count("*").alias("total_logs"),
        count_distinct(delivery_date()).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return log_stats.join(file_stats, equal_null("event_date", "day")).drop("day")
