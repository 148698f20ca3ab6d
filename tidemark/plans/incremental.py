"""The main incremental job: validate logs newer than the watermark, then append their metrics.

The watermark is saved last, and each table's batch ID is derived from the run's starting watermark.
An interrupted run is therefore safe to retry: it reads the same watermark and overwrites whatever
the first attempt wrote. A file ledger lets a run skip input files that are unchanged and have no
records after the watermark.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tidemark import storage
from tidemark.functions.measures import metric_schema
from tidemark.functions.times import is_valid_time
from tidemark.operators import sketches
from tidemark.operators.metrics import metrics_by_service
from tidemark.operators.quality import DEFAULT_GATE, QualityGate
from tidemark.operators.user_plans import metrics_by_plan
from tidemark.plans import catalog
from tidemark.plans.intake import ParsedInput
from tidemark.plans.ledger import FileLedger
from tidemark.plans.reports import (
    REPORT_FILE,
    Outcome,
    Run,
    SchemaCheck,
    describe_fields,
    build_quality_report,
)
from tidemark.sinks.tables import append_batch
from tidemark.sources.marks import batch_id_from_watermark, load_watermark, save_mark
from tidemark.sources.schemas import ExpectedSchema, load_expected_schema
from tidemark.sources.tables import read_stored
from tidemark.sources.users import UsersSource, database_users

_log = logging.getLogger(__name__)

_SERVICE_STEPS = (
    "keep the records after the mark that have a service and a response time",
    "aggregate them per service",
)
_PLAN_STEPS = (
    "match the records after the mark to the users table by user_id, keeping unmatched ones",
    "aggregate them per plan",
)


@dataclass(frozen=True)
class MetricsJob:
    """Input and output configuration for the incremental job.

    ``users`` is called only after a batch passes the quality gate; by default, users are read from
    the database configured in the environment. If ``summary_table`` is set, each batch also writes
    the summaries that :func:`read_all_time_metrics` needs.
    """

    users: Callable[[], DataFrame] | None = None
    # Default paths, relative to the working directory.
    input_path: str = "data/raw/logs.jsonl"
    service_table: str = "data/processed/service_metrics"
    plan_table: str = "data/processed/user_metrics"
    schema_path: str = "schemas/expected_schema.json"
    reports_dir: str = "reports"
    state_path: str = "state/last_run.json"
    table_format: str = "parquet"
    gate: QualityGate = DEFAULT_GATE
    summary_table: str | None = None

    @property
    def ledger_path(self) -> str:
        """Path of the input file ledger, next to the state file."""
        return f"{self.state_path.removesuffix('.json')}-files"

    @property
    def report_path(self) -> str:
        """Path of the quality report for the latest non-empty run."""
        return f"{self.reports_dir}/{REPORT_FILE}"

    @property
    def catalog_path(self) -> str:
        """Path of the catalog for the latest written run."""
        return f"{self.reports_dir}/{catalog.CATALOG_FILE}"


def run_metrics_job(
    spark: SparkSession, job: MetricsJob, until: datetime | None = None
) -> Run:
    """Process one batch. An empty batch writes nothing, and a failed one writes only its report.

    Records after ``until``, a naive UTC datetime, are deferred to a later run. Setting it slightly
    in the past gives late records time to arrive, and stops a single clock-skewed record from
    advancing the watermark past data that has yet to arrive. A corrupt state file raises
    :class:`~tidemark.sources.marks.DamagedStateError` before anything is written.
    """
    mark = load_watermark(spark, job.state_path)
    if mark and not is_valid_time(mark):
        _log.warning(
            "no row is newer than the malformed mark %r in %s", mark, job.state_path
        )
    expected = load_expected_schema(spark, job.schema_path)
    ledger = FileLedger(spark, job.ledger_path)
    with ledger.take_in(job.input_path, mark, until, gate=job.gate) as intake:
        _log.info("parsed %s", job.input_path)
        run = _evaluate_batch(spark, job, intake, mark, expected)
        if run.outcome is Outcome.WRITTEN:
            outputs = []
            for dataset, metrics in _build_outputs(spark, job, intake):
                append_batch(
                    metrics,
                    dataset.path,
                    batch_id_from_watermark(mark),
                    job.table_format,
                )
                _log.info("appended %s to %s", dataset.name, dataset.path)
                outputs.append(dataset)
            _write_catalog(spark, job, intake, outputs, expected)
            save_mark(spark, job.state_path, run.mark_after)
    _log.info("metrics job finished: %s", run.summary())
    return run


def run_bounded(
    spark: SparkSession, job: MetricsJob, upper_bound: datetime | None = None
) -> Run:
    """Process the records up to ``upper_bound``, by default the start of this run in UTC."""
    return run_metrics_job(
        spark, job, upper_bound or datetime.now(UTC).replace(tzinfo=None)
    )


def publish_catalog(spark: SparkSession, job: MetricsJob) -> None:
    """Write the catalog on its own, for a job that has not passed its quality gate yet."""
    expected = load_expected_schema(spark, job.schema_path)
    with FileLedger(spark, job.ledger_path).take_in(job.input_path) as intake:
        outputs = [dataset for dataset, _ in _build_outputs(spark, job, intake)]
        _write_catalog(spark, job, intake, outputs, expected)


def read_metrics(spark: SparkSession, job: MetricsJob) -> DataFrame:
    """Read the union of both metrics tables, with the service or plan in ``group_value``."""

    def read_table(dataset: str, path: str, key: str, metrics_ddl: str) -> DataFrame:
        schema = f"{key} string, {metrics_ddl}, batch_id string"
        table = read_stored(spark, path, schema, job.table_format)
        labelled = table.select(lit(dataset).alias("dataset"), "*")
        return labelled.withColumnRenamed(key, "group_value")

    services = read_table(
        "service_metrics", job.service_table, "service", metric_schema(with_p95=True)
    )
    plans = read_table("user_metrics", job.plan_table, "plan", metric_schema())
    return services.unionByName(plans, allowMissingColumns=True)


def read_all_time_metrics(spark: SparkSession, job: MetricsJob) -> DataFrame:
    """Merge all batch summaries into one row of metrics per service, without reading raw logs."""
    if job.summary_table is None:
        raise ValueError(
            "the means and percentiles of batches combine only through summary_table"
        )
    summaries = read_stored(
        spark, job.summary_table, sketches.SUMMARY_SCHEMA, job.table_format
    )
    return sketches.summary_metrics(sketches.merge_service_summaries(summaries))


def _resolve_users_source(spark: SparkSession, job: MetricsJob) -> UsersSource:
    users = job.users or database_users(spark)
    return users if isinstance(users, UsersSource) else UsersSource(users)


def _evaluate_batch(
    spark: SparkSession,
    job: MetricsJob,
    intake: ParsedInput,
    mark: str | None,
    expected: ExpectedSchema,
) -> Run:
    """Evaluate the quality gate and write the report, unless the batch is empty."""
    # These rows are excluded from every batch, so they appear only in the report.
    error_cols = {
        "broken_line_count": "broken_lines",
        "bad_timestamp_count": "bad_time_records",
    }
    error_counts = [
        zeroifnull(F.sum(column)).alias(name) for name, column in error_cols.items()
    ]
    measures = {
        **intake.measures,
        **intake.summaries.select(*error_counts).first().asDict(),
    }
    latest_time = intake.latest_time
    if not measures["total_rows"]:
        return Run(mark, latest_time, measures)

    names = set(expected.names)
    schema_check = SchemaCheck.of(
        expected, [field for field in intake.fields() if field.name in names]
    )
    extras = (field.name for field in intake.fields() if field.name not in names)
    run = Run(
        mark, latest_time, measures, job.gate.failed_in(measures, schema_check.ok)
    )
    report = build_quality_report(
        run, replace(schema_check, extra_fields=extras), job.gate, job.schema_path
    )
    storage.write_document(spark, job.report_path, report)
    return run


def _build_outputs(
    spark: SparkSession, job: MetricsJob, intake: ParsedInput
) -> Iterator[tuple[catalog.Dataset, DataFrame]]:
    def make_output(name: str, path: str, metrics: DataFrame, steps: tuple[str, ...]):
        fields = describe_fields(metrics.schema)
        return catalog.Dataset(name, path, job.table_format, fields, steps), metrics

    batch = intake.batch
    yield make_output(
        "service_metrics", job.service_table, metrics_by_service(batch), _SERVICE_STEPS
    )
    users = _resolve_users_source(spark, job).read()
    yield make_output(
        "user_metrics", job.plan_table, metrics_by_plan(batch, users), _PLAN_STEPS
    )
    if job.summary_table:
        summaries = sketches.service_summaries(batch)
        yield make_output(
            "service_summaries", job.summary_table, summaries, _SERVICE_STEPS
        )


def _write_catalog(
    spark: SparkSession,
    job: MetricsJob,
    intake: ParsedInput,
    outputs: list[catalog.Dataset],
    expected: ExpectedSchema,
) -> None:
    logs = catalog.Dataset("raw_logs", job.input_path, "jsonl", intake.fields())
    users_source = _resolve_users_source(spark, job)
    users = catalog.Dataset("users", users_source.path, users_source.format)
    document = catalog.build_catalog(logs, users, outputs, expected.version)
    storage.write_document(spark, job.catalog_path, document)
