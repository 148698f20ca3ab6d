"""Quality-gated daily job over a table of delivered logs, with one run per ``received_at`` date.

On a daily schedule, it executes that day's run. After downtime, it catches up on all missed runs
with the same results and the same few passes over the data. This works because a written run always
advances the watermark to the latest timestamp delivered so far. The first pass finds these
candidate watermarks; the second counts rows by delivery and by how many candidates precede them.
Each run's quality gate result and service metrics are derived from those counts. Plan metrics need
one more pass.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, greatest, lit
from pyspark.sql.types import StructType

from tidemark import storage
from tidemark.functions.general import bucket_index
from tidemark.functions.measures import metric_schema
from tidemark.functions.times import delivery_date, is_valid_time
from tidemark.operators.lateness import Delivery, list_deliveries
from tidemark.operators.metrics import latency_metrics
from tidemark.operators.quality import DEFAULT_GATE, QualityGate
from tidemark.operators.selection import (
    filter_not_null,
    is_received_after,
    rows_after,
    filter_received_by,
)
from tidemark.operators.user_plans import metrics_by_plan
from tidemark.plans.reports import (
    REPORT_FILE,
    Outcome,
    Run,
    SchemaCheck,
    describe_fields,
    build_quality_report,
)
from tidemark.scratch import temporary_table
from tidemark.sources.marks import (
    batch_id_from_watermark,
    load_watermark,
    load_state,
    get_watermark,
    save_mark,
)
from tidemark.sources.schemas import LOG_SCHEMA
from tidemark.sources.tables import literal_table, read_stored

# Stored with the watermark. It determines which runs are pending; only the watermark selects rows.
LAST_RUN_KEY = "last_written_run"

# Rows with the same cohort key belong to the same runs, regardless of the quality gate results.
_COHORT_KEY = ("delivery_date", "marks_below")


@dataclass(frozen=True)
class DailyJob:
    """Daily job configuration. Plan metrics are written if ``plan_table`` and ``users`` are set."""

    service_table: str
    reports_dir: str
    state_path: str
    plan_table: str | None = None
    users: Callable[[], DataFrame] | None = None
    gate: QualityGate = DEFAULT_GATE

    def __post_init__(self) -> None:
        if (self.plan_table is None) != (self.users is None):
            raise ValueError("plan_table and users must be given together")

    def report_path(self, run_date: date) -> str:
        """Return the path of the quality report for ``run_date``."""
        return f"{self.reports_dir}/{run_date}/{REPORT_FILE}"


def run_daily(
    logs: DataFrame, job: DailyJob, end_date: date | None = None
) -> dict[date, Run]:
    """Execute the pending runs in order. ``end_date`` is the last fully delivered date.

    Each run writes its report, appends its metrics if it passes the quality gate, and only then
    saves its watermark. Rows from a failed run carry over to the next run. So do rows newer than
    the watermark that arrive after the run for their date has been written.
    """
    spark = logs.sparkSession
    state = load_state(spark, job.state_path)
    watermark = get_watermark(state)
    if not (watermark and is_valid_time(watermark)):
        raise ValueError(
            f"the mark in {job.state_path} is not a valid time: {watermark!r}"
        )

    logs = filter_not_null(logs, "received_at")
    last_run = (
        date.fromisoformat(state[LAST_RUN_KEY]) if LAST_RUN_KEY in state else None
    )
    if last_run:
        logs = logs.filter(is_received_after(last_run) | (col("timestamp") > watermark))
    if end_date:
        logs = filter_received_by(logs, end_date)

    schema_check = SchemaCheck.of(LOG_SCHEMA, describe_fields(logs.schema))
    if not schema_check.ok:
        raise ValueError(f"the table does not hold log records: {schema_check}")

    deliveries = list_deliveries(logs, watermark)
    watermarks = sorted({delivery.mark_before for delivery in deliveries})
    pending = [
        delivery
        for delivery in deliveries
        if not last_run or delivery.run_date > last_run
    ]
    watermark_bucket = bucket_index(col("timestamp"), watermarks).alias("marks_below")
    first_pending_date = lit(pending[0].run_date if pending else None).cast("date")
    effective_date = greatest(delivery_date(), first_pending_date).alias(
        "delivery_date"
    )
    rows = rows_after(logs, watermark).select("*", effective_date, watermark_bucket)
    aggregated = rows.groupBy(
        *_COHORT_KEY, "service", "level", "response_time_ms"
    ).count()

    with temporary_table(aggregated) as counts, ExitStack() as stack:
        runs = _evaluate_runs(counts, pending, watermarks, job.gate)
        staged = {}
        for table, metrics in _compute_written_run_metrics(
            rows, counts, runs, watermarks, job
        ).items():
            staging_dir = (
                stack.enter_context(storage.staging_folder(spark, table)) + "/runs"
            )
            by_run = metrics.withColumn("run", col("run_date")).hint("rebalance", "run")
            by_run.write.parquet(staging_dir, partitionBy="run")
            staged[table] = staging_dir, metrics.schema
        for run_date, run in runs.items():
            _commit(spark, job, run_date, run, schema_check, staged)
    return runs


def read_service_table(spark: SparkSession, job: DailyJob) -> DataFrame:
    """Read the service metrics of all written runs."""
    return _read_runs(
        spark, job.service_table, f"service string, {metric_schema(with_p95=True)}"
    )


def read_plan_table(spark: SparkSession, job: DailyJob) -> DataFrame:
    """Read the plan metrics of all written runs."""
    return _read_runs(spark, job.plan_table, f"plan string, {metric_schema()}")


def _read_runs(spark: SparkSession, path: str, columns: str) -> DataFrame:
    return read_stored(spark, path, f"run_date date, {columns}, batch_id string").drop(
        "batch_id"
    )


def _evaluate_runs(
    counts: DataFrame,
    deliveries: Sequence[Delivery],
    watermarks: Sequence[str],
    gate: QualityGate,
) -> dict[date, Run]:
    """Evaluate each run's quality gate from per-cohort measures, collecting a few rows per day."""
    cohorts = defaultdict(list)
    for cohort in counts.groupBy(*_COHORT_KEY).agg(*gate.measures("count")).collect():
        cohorts[cohort.delivery_date].append(cohort)
    runs = {}
    watermark = min(watermarks, default=None)
    carryover = []
    for delivery in deliveries:
        run_date, rank = delivery.run_date, watermarks.index(watermark)
        batch = carryover + [
            cohort for cohort in cohorts[run_date] if cohort.marks_below > rank
        ]
        measures = {
            name: sum(cohort[name] for cohort in batch) for name in gate.measure_names
        }
        runs[run_date] = Run(
            watermark, delivery.mark_after, measures, gate.failed_in(measures)
        )
        watermark = runs[run_date].mark_after
        carryover = [] if runs[run_date].outcome is Outcome.WRITTEN else [measures]
    return runs


def _compute_written_run_metrics(
    rows: DataFrame,
    counts: DataFrame,
    runs: Mapping[date, Run],
    watermarks: Sequence[str],
    job: DailyJob,
) -> dict[str, DataFrame]:
    """Compute each table's metrics for all written runs at once, keyed by ``run_date``."""
    assignments, pending_dates = [], []
    for run_date, run in runs.items():
        pending_dates.append(run_date)
        if run.outcome is Outcome.WRITTEN:
            target_run = {
                "run_date": run_date,
                "mark_rank": watermarks.index(run.mark_before),
            }
            assignments += [
                {"delivery_date": day, **target_run} for day in pending_dates
            ]
            pending_dates = []
    if not assignments:
        return {}

    # The lookup has one row per calendar day, so the broadcast does not grow with log volume.
    schema = "delivery_date date, run_date date, mark_rank int"
    run_lookup = broadcast(literal_table(rows.sparkSession, assignments, schema))

    def join_runs(df: DataFrame) -> DataFrame:
        return df.join(run_lookup, "delivery_date").filter("marks_below > mark_rank")

    tables = {
        job.service_table: latency_metrics(
            join_runs(counts), ["run_date", "service"], "count"
        )
    }
    if job.plan_table:
        tables[job.plan_table] = metrics_by_plan(
            join_runs(rows), job.users(), ["run_date"]
        )
    return tables


def _commit(
    spark: SparkSession,
    job: DailyJob,
    run_date: date,
    run: Run,
    schema_check: SchemaCheck,
    staged: Mapping[str, tuple[str, StructType]],
) -> None:
    if load_watermark(spark, job.state_path) != run.mark_before:
        raise RuntimeError(f"another job moved the mark in {job.state_path}")
    if run.outcome is not Outcome.EMPTY:
        report = build_quality_report(run, schema_check, job.gate)
        storage.write_document(spark, job.report_path(run_date), report)
    if run.outcome is Outcome.WRITTEN:
        for table, (staging_dir, schema) in staged.items():
            source = f"{staging_dir}/run={run_date}"
            target = f"{table}/batch_id={batch_id_from_watermark(run.mark_before)}"
            if storage.exists(spark, target):
                # An interrupted attempt from the same watermark may have written fewer rows.
                read_stored(spark, source, schema).write.parquet(
                    target, mode="overwrite"
                )
            elif storage.exists(spark, source):
                storage.move(spark, source, target)
        save_mark(
            spark,
            job.state_path,
            run.mark_after,
            **{LAST_RUN_KEY: run_date.isoformat()},
        )
