"""Models fitted to the logs. They have no reference SQL; tests recompute or score the results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.models.baselines import compute_clipped_baselines
from tidemark.models.change_points import find_stable_periods
from tidemark.models.error_risk import ErrorRiskModel, request_counts
from tidemark.models.forecast import forecast_week
from tidemark.models.latency_factors import fit_latency_multipliers
from tidemark.models.segments import segment_users
from tidemark.models.templates import mine_templates
from tidemark.scratch import new_folder
from tidemark.sources.tables import read_table

# Default start of the holdout period. Predictive models train on the days before it.
HELD_OUT_FROM = date(2025, 3, 10)


def latency_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's baseline latency, iteratively removing outliers until none remain."""
    return compute_clipped_baselines(read_table(spark, data_dir, "app_logs"))


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each service's periods of stable latency to locate sustained slowdowns."""
    return find_stable_periods(read_table(spark, data_dir, "app_logs"))


def latency_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the multiplicative effects of service, user plan and hour of day on latency."""
    logs, users = (
        read_table(spark, data_dir, name) for name in ("app_logs", "app_users")
    )
    return fit_latency_multipliers(logs, users)


def error_risk_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_FROM
) -> DataFrame:
    """Fit and save a model of request failure probability, then score the holdout period."""
    logs = read_table(spark, data_dir, "app_logs")
    # Valid timestamps sort lexicographically, so this predicate can be pushed down to the scan.
    is_held_out = col("timestamp") >= held_out_from.isoformat()
    path = new_folder(spark, "error-risk-model")
    ErrorRiskModel.fit(request_counts(logs.filter(~is_held_out))).save(path)
    return ErrorRiskModel.load(spark, path).score(
        request_counts(logs.filter(is_held_out))
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, start: date = HELD_OUT_FROM
) -> DataFrame:
    """Forecast each service's hourly log volume for one week and return it with the actuals."""
    return forecast_week(read_table(spark, data_dir, "app_logs"), start)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by request volume, error rate and latency."""
    return segment_users(read_table(spark, data_dir, "app_logs"))


def message_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract HTTP log message templates and all tokens matched by their ``<*>`` wildcards."""
    return mine_templates(read_table(spark, data_dir, "http_logs"))
