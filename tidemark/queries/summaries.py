"""Metrics rolled up from pre-aggregated summaries without rescanning the logs."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import delivery_date
from tidemark.operators import sketches
from tidemark.operators.user_plans import aggregate_by_plan, running_metrics
from tidemark.plans.summaries import store_summaries
from tidemark.queries import sql
from tidemark.scratch import new_folder
from tidemark.sources.tables import read_table


def merged_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summaries per delivery and service, then merge them into all-time service metrics."""
    batch_summaries = sketches.service_summaries(
        read_table(spark, data_dir, "app_logs"), [delivery_date()]
    )
    stored = store_summaries(
        batch_summaries, new_folder(spark, "service-batches"), "delivery_date"
    )
    return sketches.summary_metrics(sketches.merge_service_summaries(stored))


def running_plan_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summaries per delivery and plan, then return each plan's running totals by delivery."""
    logs = read_table(spark, data_dir, "app_logs").select(
        "*", delivery_date("run_date")
    )
    batch_summaries = aggregate_by_plan(
        logs, read_table(spark, data_dir, "app_users"), ["run_date"]
    )
    stored = store_summaries(
        batch_summaries, new_folder(spark, "plan-batches"), "run_date"
    )
    return running_metrics(stored, "plan", "run_date")


RUNNING_PLAN_METRICS_SQL = f"""
WITH logs AS (SELECT *, CAST(received_at AS DATE) AS day
              FROM app_logs LEFT JOIN app_users USING (user_id)),
batches AS (SELECT day AS run_date, plan, count(*) AS batch_logs FROM logs GROUP BY ALL)
SELECT batches.*, {sql.METRICS}
FROM batches JOIN logs ON logs.plan IS NOT DISTINCT FROM batches.plan AND day <= run_date
GROUP BY ALL
"""


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches per service, then estimate daily and all-time distinct users."""
    daily_sketches = sketches.daily_user_sketches(
        read_table(spark, data_dir, "app_logs")
    )
    stored = store_summaries(
        daily_sketches, new_folder(spark, "user-sketches"), "event_date"
    )
    return sketches.distinct_user_estimates(stored)


def approx_rolling_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily latency sketches per service, then estimate trailing seven-day percentiles."""
    daily_sketches = sketches.daily_response_sketches(
        read_table(spark, data_dir, "app_logs")
    )
    stored = store_summaries(
        daily_sketches, new_folder(spark, "response-sketches"), "event_date"
    )
    return sketches.trailing_percentiles(stored)


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who account for at least 1% of a service's rows, with approximate counts."""
    return sketches.frequent_users(read_table(spark, data_dir, "app_logs"))
