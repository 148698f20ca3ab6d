"""Queries that run the batch jobs end to end in a new directory and return their output."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tidemark import storage
from tidemark.functions.times import EPOCH
from tidemark.operators.joins import lookup_join
from tidemark.operators.ranks import exact_percentiles
from tidemark.plans import catalog, daily
from tidemark.plans.full_refresh import refresh_service_metrics
from tidemark.plans.incremental import (
    MetricsJob,
    publish_catalog,
    read_metrics,
    run_bounded,
    run_metrics_job,
)
from tidemark.plans.ledger import FileLedger
from tidemark.plans.reconciliation import reconcile
from tidemark.plans.reports import STOPPED_SUMMARY, Outcome
from tidemark.queries import sql
from tidemark.queries.extracts import SAVED_MARK
from tidemark.scratch import checkpoint_to_scratch, new_folder
from tidemark.sources.marks import (
    DamagedStateError,
    batch_id_from_watermark,
    load_watermark,
    save_mark,
)
from tidemark.sources.replay import landed_lines, replay_growing_files
from tidemark.sources.schemas import LOG_SCHEMA
from tidemark.sources.tables import literal_table, read_table
from tidemark.sources.users import parquet_users

UPPER_BOUNDS = ("2025-03-09T07:00:00", "2025-03-17T00:00:00")


@contextmanager
def _metrics_job(
    spark: SparkSession, data_dir: str, mark: str | None
) -> Iterator[MetricsJob]:
    """Set up the metrics job in a new directory. Its input files exist only within the context."""
    job_dir = new_folder(spark, "metrics-job")
    with landed_lines(read_table(spark, data_dir, "log_lines")) as landing_dir:
        job = MetricsJob(
            input_path=landing_dir,
            users=parquet_users(spark, f"{data_dir}/app_users.parquet"),
            service_table=f"{job_dir}/service_metrics",
            plan_table=f"{job_dir}/user_metrics",
            schema_path=f"{job_dir}/schema.json",
            reports_dir=f"{job_dir}/reports",
            state_path=f"{job_dir}/state.json",
        )
        storage.write_document(spark, job.schema_path, LOG_SCHEMA.to_document())
        if mark:
            save_mark(spark, job.state_path, mark)
        yield job


def _count_stored_logs(spark: SparkSession, job: MetricsJob) -> int:
    service_metrics = read_metrics(spark, job).filter(
        col("dataset") == "service_metrics"
    )
    return service_metrics.select(F.sum("total_logs")).first()[0] or 0


def _gated_batch_sql(mark: str, condition: str = "true") -> str:
    """Build the CTEs ``batch`` (records after the watermark) and ``report`` (quality results)."""
    return f"""
    WITH batch AS (
        SELECT * FROM {sql.with_times(sql.parsed_lines("log_lines"))}
        WHERE event_time > TIMESTAMP '{mark}' AND {condition}),
    names AS (
        SELECT {sql.FIELD_LISTS}
        FROM {sql.top_level_values("log_lines")} LEFT JOIN {sql.EXPECTED_FIELDS} USING (field)),
    measures AS (SELECT {sql.QUALITY_METRICS}, max(timestamp) AS latest FROM batch),
    report AS (
        SELECT *, len(missing_fields) + len(mistyped_fields) = 0 AS schema_ok,
               {sql.FAILED_CHECKS} AS failed_checks,
               total_rows > 0 AND len(failed_checks) = 0 AS written
        FROM names POSITIONAL JOIN measures)"""


def incremental_metrics_job(
    spark: SparkSession, data_dir: str, mark: str = SAVED_MARK
) -> DataFrame:
    """Run the metrics job from a saved watermark and return both tables with the new watermark."""
    with _metrics_job(spark, data_dir, mark) as job:
        run_metrics_job(spark, job)
    new_watermark = lit(load_watermark(spark, job.state_path))
    return (
        read_metrics(spark, job).drop("batch_id").withColumn("new_mark", new_watermark)
    )


INCREMENTAL_METRICS_JOB_SQL = f"""
{_gated_batch_sql(SAVED_MARK)}
SELECT *, (SELECT latest FROM report) AS new_mark
FROM (SELECT 'service_metrics' AS dataset, service AS group_value, {sql.METRICS_WITH_P95}
      FROM batch WHERE {sql.IS_COMPLETE} GROUP BY service
      UNION ALL BY NAME
      SELECT 'user_metrics' AS dataset, plan AS group_value, {sql.METRICS}
      FROM batch LEFT JOIN app_users USING (user_id) GROUP BY plan)
WHERE (SELECT written FROM report)
"""


def bounded_metrics_job(
    spark: SparkSession,
    data_dir: str,
    mark: str = SAVED_MARK,
    upper_bounds: Sequence[str] = UPPER_BOUNDS,
) -> DataFrame:
    """Run the metrics job up to each upper bound in turn, deferring newer records to later runs."""
    batches = []
    with _metrics_job(spark, data_dir, mark) as job:
        for bound in upper_bounds:
            run = run_bounded(spark, job, datetime.fromisoformat(bound))
            if run.outcome is Outcome.WRITTEN:
                batch = {
                    "batch_id": batch_id_from_watermark(run.mark_before),
                    "upper_bound": bound,
                }
                batches.append(
                    batch | {"new_mark": load_watermark(spark, job.state_path)}
                )
    runs = literal_table(
        spark, batches, "batch_id string, upper_bound string, new_mark string"
    )
    metrics = read_metrics(spark, job).drop("p95_response_time_ms")
    metric_columns = metrics.drop("batch_id").columns
    return metrics.join(runs, "batch_id").select(
        "upper_bound", *metric_columns, "new_mark"
    )


def _bounded_run_sql(bound: str, after: str) -> str:
    return f"""
    {_gated_batch_sql(SAVED_MARK, f"timestamp > {after} AND timestamp <= '{bound}'")}
    SELECT '{bound}' AS upper_bound, *, (SELECT latest FROM report) AS new_mark
    FROM (SELECT 'service_metrics' AS dataset, service AS group_value, {sql.METRICS}
          FROM batch WHERE {sql.IS_COMPLETE} GROUP BY service
          UNION ALL
          SELECT 'user_metrics', plan, {sql.METRICS}
          FROM batch LEFT JOIN app_users USING (user_id) GROUP BY plan)
    WHERE (SELECT written FROM report)"""


BOUNDED_METRICS_JOB_SQL = f"""
WITH first_run AS ({_bounded_run_sql(UPPER_BOUNDS[0], "''")})
FROM first_run UNION ALL
FROM ({_bounded_run_sql(UPPER_BOUNDS[1], "(SELECT coalesce(max(new_mark), '') FROM first_run)")})
"""


def first_run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metrics job with no saved state and return its report, exit code and watermark."""
    with _metrics_job(spark, data_dir, mark=None) as job:
        run = run_metrics_job(spark, job)
    rows = []
    if run.outcome is not Outcome.EMPTY:
        report = storage.read_document(spark, job.report_path)
        outcome = {
            "mistyped_fields": [
                mismatch["field"] for mismatch in report["type_mismatches"]
            ],
            "exit_code": run.exit_code,
            "mark_after": load_watermark(spark, job.state_path),
        }
        rows.append(report | report["dq"] | report["dq"]["null_counts"] | outcome)
    schema = """
        schema_version string, schema_ok boolean, missing_fields array<string>,
        extra_fields array<string>, mistyped_fields array<string>, total_rows bigint,
        service_nulls bigint, response_time_ms_nulls bigint, negative_response_time_count bigint,
        response_time_over_10s_count bigint, invalid_level_count bigint, service_null_rate double,
        response_time_ms_null_rate double, failed_checks array<string>, quality_passed boolean,
        exit_code int, mark_after string"""
    return literal_table(spark, rows, schema)


FIRST_RUN_QUALITY_REPORT_SQL = f"""
{_gated_batch_sql(EPOCH)}
SELECT 'v1' AS schema_version, schema_ok, missing_fields, extra_fields, mistyped_fields, total_rows,
       service_nulls, response_time_ms_nulls, negative_response_time_count,
       response_time_over_10s_count, invalid_level_count,
       round_even(service_nulls / total_rows, 6) AS service_null_rate,
       round_even(response_time_ms_nulls / total_rows, 6) AS response_time_ms_null_rate,
       failed_checks, written AS quality_passed, if(written, 0, 1) AS exit_code,
       if(written, latest, '{EPOCH}') AS mark_after
FROM report WHERE total_rows > 0
"""


def rerun_without_new_data(
    spark: SparkSession, data_dir: str, mark: str = SAVED_MARK
) -> DataFrame:
    """Run the metrics job twice on the same files to show the watermark avoids double counting."""
    rows = []
    with _metrics_job(spark, data_dir, mark) as job:
        for run_no in (1, 2):
            run = run_metrics_job(spark, job)
            stored_logs = _count_stored_logs(spark, job)
            rows.append({"run_no": run_no, **run.summary(), "stored_logs": stored_logs})
    schema = """
        run_no int, mark_before string, batch_rows bigint, outcome string, exit_code int,
        mark_after string, stored_logs bigint"""
    return literal_table(spark, rows, schema)


RERUN_WITHOUT_NEW_DATA_SQL = f"""
{_gated_batch_sql(SAVED_MARK)}
SELECT run_no, if(written AND run_no = 2, latest, '{SAVED_MARK}') AS mark_before,
       if(written AND run_no = 2, 0, total_rows) AS batch_rows,
       CASE WHEN batch_rows = 0 THEN 'empty' WHEN written THEN 'written'
            ELSE 'failed' END AS outcome,
       if(outcome = 'failed', 1, 0) AS exit_code, if(written, latest, '{SAVED_MARK}') AS mark_after,
       if(written, (SELECT count(*) FROM batch WHERE {sql.IS_COMPLETE}), 0) AS stored_logs
FROM (SELECT *, unnest([1, 2]) AS run_no FROM report)
"""


def stop_on_damaged_state(
    spark: SparkSession, data_dir: str, mark: str = SAVED_MARK
) -> DataFrame:
    """Test recovery by running the metrics job with an intact, truncated, then restored state."""

    def attempt_run(run_no: int) -> dict:
        try:
            summary = run_metrics_job(spark, job).summary()
        except DamagedStateError:
            summary = STOPPED_SUMMARY
        return {
            "run_no": run_no,
            **summary,
            "stored_logs": _count_stored_logs(spark, job),
        }

    with _metrics_job(spark, data_dir, mark) as job:
        rows = [attempt_run(1)]
        state = storage.read_text(spark, job.state_path)
        for run_no, text in ((2, state[: len(state) // 2]), (3, state)):
            storage.write_text(spark, job.state_path, [text])
            rows.append(attempt_run(run_no))
    schema = "run_no int, outcome string, exit_code int, mark_after string, stored_logs bigint"
    return literal_table(spark, rows, schema)


STOP_ON_DAMAGED_STATE_SQL = f"""
WITH undisturbed AS ({RERUN_WITHOUT_NEW_DATA_SQL})
SELECT 2 * run_no - 1 AS run_no, outcome, exit_code, mark_after, stored_logs FROM undisturbed
UNION ALL SELECT 2, 'stopped', 1, NULL, stored_logs FROM undisturbed WHERE run_no = 1
"""


def landing_file_ledger(
    spark: SparkSession,
    data_dir: str,
    first_name: str = "2025-02-24",
    growing_from: str = "2025-03-09",
    end_name: str = "2025-03-10",
) -> DataFrame:
    """Track landing files in a ledger over three runs, with late-arriving and appended files.

    The first run sees file names in ``[first_name, end_name)``; those from ``growing_from`` onward
    contain only the first half of their lines. The other two runs see all files in full.
    """
    lines = read_table(spark, data_dir, "log_lines")
    file_name = col("file_name")
    in_range = (file_name >= first_name) & (file_name < end_name)
    growing = lines.filter(in_range & (file_name >= growing_from)).withColumn(
        "total_logs", lit(1)
    )
    midpoints = exact_percentiles(
        growing.drop("line"), ["file_name"], "line_id", {"middle": 50}
    )
    joined = lookup_join(lines, checkpoint_to_scratch(midpoints), ["file_name"], "left")
    in_first_run = in_range & (isnull("middle") | (col("line_id") <= col("middle")))

    ledger = FileLedger(spark, new_folder(spark, "file-ledger"))
    arrivals = replay_growing_files(
        joined.filter(in_first_run), joined.filter(~in_first_run)
    )
    for landing_dir, run_numbers in zip(arrivals, [(1,), (2, 3)]):
        for run_no in run_numbers:
            ledger.update(landing_dir, run_no)
    return ledger.read()


LANDING_FILE_LEDGER_SQL = f"""
WITH files AS (
    SELECT file_name, if(file_name >= '2025-02-24' AND file_name < '2025-03-10', 1, 2) AS first_run,
           if(file_name >= '2025-03-09' AND count(*) > 1, 2, first_run) AS last_read_run
    FROM log_lines GROUP BY file_name)
SELECT file_name, first_run, last_read_run, count(doc) AS records,
       count(*) FILTER ({sql.IS_MISTYPED}) AS mistyped_records,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM files LEFT JOIN {sql.with_times(sql.parsed_lines("log_lines"))} USING (file_name) GROUP BY ALL
"""


class _UsersOutage(Exception):
    """A simulated outage of the users source, injected to test recovery."""


def _raise_users_outage() -> DataFrame:
    raise _UsersOutage


def restart_after_stop(
    spark: SparkSession, data_dir: str, mark: str = SAVED_MARK
) -> DataFrame:
    """Fail the metrics job between its two table writes, restart it and return both tables.

    The first attempt hits a simulated users source outage after writing the service metrics.
    """
    with _metrics_job(spark, data_dir, mark) as job:
        with suppress(_UsersOutage):
            run_metrics_job(spark, replace(job, users=_raise_users_outage))
        run_metrics_job(spark, job)
    saved_watermark = lit(load_watermark(spark, job.state_path)).alias("saved_mark")
    return read_metrics(spark, job).select(
        "dataset", "group_value", "total_logs", "error_count", saved_watermark
    )


RESTART_AFTER_STOP_SQL = f"""
SELECT dataset, group_value, total_logs, error_count, new_mark AS saved_mark
FROM ({INCREMENTAL_METRICS_JOB_SQL})
"""


def catalog_document(
    spark: SparkSession, data_dir: str, mark: str = SAVED_MARK
) -> DataFrame:
    """Publish the metrics job's catalog and return the columns it lists for each dataset."""
    with _metrics_job(spark, data_dir, mark) as job:
        if run_metrics_job(spark, job).outcome is not Outcome.WRITTEN:
            publish_catalog(spark, job)
    return catalog.read_columns(spark, job.catalog_path)


CATALOG_DOCUMENT_SQL = f"""
WITH metrics (position, name, type) AS (VALUES
    (2, 'total_logs', 'bigint'), (3, 'avg_response_time_ms', 'double'),
    (5, 'error_count', 'bigint'), (6, 'error_rate', 'double')),
outputs (dataset, position, name, type) AS (
    SELECT unnest(['service_metrics', 'user_metrics']), * FROM metrics
    UNION ALL VALUES ('service_metrics', 1, 'service', 'string'),
                     ('service_metrics', 4, 'p95_response_time_ms', 'bigint'),
                     ('user_metrics', 1, 'plan', 'string'))
SELECT 'raw_logs' AS dataset, 'input' AS role,
       CAST(row_number() OVER (ORDER BY field) AS INT) AS ordinal, field AS column_name,
       {sql.FIELD_TYPE} AS column_type, true AS nullable, 'v1' AS schema_version, 'jsonl' AS format
FROM {sql.top_level_values("log_lines")} GROUP BY field
UNION ALL
SELECT dataset, 'output', CAST(row_number() OVER (PARTITION BY dataset ORDER BY position) AS INT),
       name, type, name <> 'total_logs', 'v1', 'parquet'
FROM outputs
"""


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh over all log lines, print the results and return the stored metrics."""
    with landed_lines(read_table(spark, data_dir, "log_lines")) as landing_dir:
        refresh = refresh_service_metrics(
            spark, landing_dir, new_folder(spark, "service-metrics")
        )
    refresh.show()
    return refresh.metrics


FULL_REFRESH_JOB_SQL = f"""
SELECT service, {sql.METRICS_WITH_P95} FROM {sql.parsed_lines("log_lines")}
WHERE {sql.IS_COMPLETE} GROUP BY service
"""


def _daily_job(spark: SparkSession) -> daily.DailyJob:
    root = new_folder(spark, "daily-job")
    return daily.DailyJob(
        f"{root}/service_metrics", f"{root}/reports", f"{root}/state.json"
    )


def daily_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job per delivery and return each run's batch size, outcome and watermarks."""
    runs = daily.run_daily(read_table(spark, data_dir, "app_logs"), _daily_job(spark))
    schema = """
        run_date date, mark_before string, batch_rows bigint, failed_checks array<string>,
        outcome string, exit_code int, mark_after string"""
    rows = [{"run_date": run_date, **run.summary()} for run_date, run in runs.items()]
    return literal_table(spark, rows, schema)


_DAILY_RUNS_SQL = f"""
WITH RECURSIVE
logs AS MATERIALIZED (SELECT *, CAST(received_at AS DATE) AS day FROM {sql.APP_LOGS}),
days AS (SELECT day AS run_date, row_number() OVER (ORDER BY day) AS step FROM logs GROUP BY day),
runs (step, run_date, mark_before, batch_rows, failed_checks, mark_after) AS (
    SELECT 0::BIGINT, NULL::DATE, '{EPOCH}', 0::BIGINT, []::VARCHAR[], '{EPOCH}'
    UNION ALL
    SELECT days.step, days.run_date, runs.mark_after, total_rows, {sql.FAILED_CHECKS} AS failed,
           if(total_rows > 0 AND len(failed) = 0, latest, runs.mark_after)
    FROM runs JOIN days ON days.step = runs.step + 1,
         LATERAL (SELECT true AS schema_ok, coalesce(COLUMNS(* EXCLUDE (latest)), 0), latest
                  FROM (SELECT {sql.QUALITY_METRICS}, max(timestamp) AS latest FROM logs
                        WHERE day <= days.run_date
                          AND event_time > CAST(runs.mark_after AS TIMESTAMP)))),
written AS (
    SELECT run_date, logs.*
    FROM runs JOIN logs ON day <= run_date AND event_time > CAST(mark_before AS TIMESTAMP)
    WHERE step > 0 AND mark_after <> mark_before)
"""

DAILY_RUN_HISTORY_SQL = f"""
{_DAILY_RUNS_SQL}
SELECT run_date, mark_before, batch_rows, failed_checks,
       CASE WHEN batch_rows = 0 THEN 'empty' WHEN len(failed_checks) > 0 THEN 'failed'
            ELSE 'written' END AS outcome,
       if(outcome = 'failed', 1, 0) AS exit_code, mark_after
FROM runs WHERE step > 0
"""


def daily_service_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job per delivery and return the service metrics it appended."""
    job = _daily_job(spark)
    daily.run_daily(read_table(spark, data_dir, "app_logs"), job)
    return daily.read_service_table(spark, job)


DAILY_SERVICE_METRICS_TABLE_SQL = f"""
{_DAILY_RUNS_SQL}
SELECT run_date, service, {sql.METRICS_WITH_P95} FROM written WHERE {sql.IS_COMPLETE} GROUP BY ALL
"""


def daily_plan_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job per delivery and return the plan metrics it appended."""
    job = replace(
        _daily_job(spark),
        plan_table=new_folder(spark, "daily-plan-metrics"),
        users=lambda: read_table(spark, data_dir, "app_users"),
    )
    daily.run_daily(read_table(spark, data_dir, "app_logs"), job)
    return daily.read_plan_table(spark, job)


DAILY_PLAN_METRICS_TABLE_SQL = f"""
{_DAILY_RUNS_SQL}
SELECT run_date, plan, {sql.METRICS} FROM written LEFT JOIN app_users USING (user_id) GROUP BY ALL
"""


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job per delivery and reconcile received and published row counts by service."""
    logs = read_table(spark, data_dir, "app_logs")
    job = _daily_job(spark)
    runs = daily.run_daily(logs, job)
    return reconcile(logs, daily.read_service_table(spark, job), runs)


ROW_RECONCILIATION_SQL = f"""
{_DAILY_RUNS_SQL}
SELECT service, count(*) AS received_rows,
       count(*) FILTER (is_new AND is_settled AND {sql.IS_COMPLETE}) AS published_rows,
       count(*) FILTER (event_time IS NULL) AS bad_time_rows,
       count(*) FILTER (NOT is_new) AS skipped_rows,
       count(*) FILTER (is_new AND NOT is_settled) AS held_rows,
       count(*) FILTER (is_new AND is_settled AND NOT ({sql.IS_COMPLETE})) AS incomplete_rows,
       0::BIGINT AS unexplained_rows
FROM (SELECT logs.*, event_time > CAST(mark_before AS TIMESTAMP) AS is_new,
             coalesce(day <= (SELECT max(run_date) FROM written), false) AS is_settled
      FROM logs JOIN runs ON day = run_date)
GROUP BY service
"""
