"""The command line: ``python -m tidemark <command>``, alone or under ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from tidemark.operators.selection import filter_received_by
from tidemark.plans import archive, daily, event_days, upkeep
from tidemark.plans.full_refresh import refresh_service_metrics
from tidemark.plans.incremental import MetricsJob, run_bounded, run_metrics_job
from tidemark.plans.quarantine import separate_bad_rows
from tidemark.plans.reports import STOPPED_SUMMARY
from tidemark.queries.registry import QUERIES
from tidemark.session import build_session
from tidemark.sinks.tables import save_table
from tidemark.sources.json_lines import stream_lines
from tidemark.sources.marks import DamagedStateError
from tidemark.sources.schemas import LOG_SCHEMA
from tidemark.sources.tables import stream_rows
from tidemark.sources.users import UsersSource, database_users, parquet_users
from tidemark.streaming import alerts, gated, last_seen, metrics, routing

# Each stream's reader, of JSON lines or of Parquet rows, and the function that starts it.
_STREAMS = {
    "service-metrics": (stream_lines, metrics.start_service_metrics),
    "gated-metrics": (stream_lines, gated.start_gated_metrics),
    "errors": (stream_lines, routing.start_error_route),
    "plan-metrics": (stream_rows, metrics.start_plan_metrics),
    "distinct-events": (stream_rows, routing.start_distinct_events),
    "alerts": (stream_rows, alerts.start_error_alerts),
    "last-seen": (stream_rows, last_seen.start_last_seen),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 for a failed gate or damaged state, else 0."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except DamagedStateError as error:
        print(json.dumps({**STOPPED_SUMMARY, "reason": str(error)}))
        return STOPPED_SUMMARY["exit_code"]


def _run(options: argparse.Namespace) -> int:
    """Check the JSON lines newer than the saved mark and append their metrics."""
    spark = _get_or_create_session()
    job = MetricsJob(
        input_path=options.input,
        users=_get_users_source(spark, options),
        service_table=options.service_table,
        plan_table=options.plan_table,
        schema_path=options.schema,
        reports_dir=options.reports,
        state_path=options.state,
        table_format=options.format,
        summary_table=options.summary_table,
    )
    until = options.until
    if options.settle_minutes is not None:
        until = datetime.now(UTC).replace(tzinfo=None) - timedelta(
            minutes=options.settle_minutes
        )
    run = (
        run_metrics_job(spark, job)
        if options.unbounded
        else run_bounded(spark, job, until)
    )
    print(json.dumps(run.summary()))
    return run.exit_code


def _daily(options: argparse.Namespace) -> int:
    """Make the gated runs that are due over a Parquet table of delivered logs."""
    spark = _get_or_create_session()
    job = daily.DailyJob(
        service_table=options.service_table,
        reports_dir=options.reports,
        state_path=options.state,
        plan_table=options.plan_table,
        users=_get_users_source(spark, options),
    )
    runs = daily.run_daily(spark.read.parquet(options.input), job, options.through)
    for run_date, run in runs.items():
        print(json.dumps({"run_date": run_date.isoformat(), **run.summary()}))
    return runs[max(runs)].exit_code if runs else 0


def _refresh(options: argparse.Namespace) -> None:
    """Replace the service metrics by those of all JSON lines, with no mark and no gate."""
    refresh_service_metrics(
        _get_or_create_session(), options.input, options.output
    ).show()


def _archive(options: argparse.Namespace) -> None:
    """Add new JSON-lines files to a typed Parquet archive."""
    archive.load_new_files(_get_or_create_session(), options.input, options.output)


def _quarantine(options: argparse.Namespace) -> None:
    """Split a Parquet table of logs into the clean rows and those that break a rule."""
    separate_bad_rows(
        _get_or_create_session().read.parquet(options.input), options.output
    )


def _merge(options: argparse.Namespace) -> None:
    """Merge the new deliveries in a Parquet table of logs into metrics per event date."""
    logs = filter_received_by(
        _get_or_create_session().read.parquet(options.input), options.through
    )
    event_days.merge_deliveries(logs, options.output)


def _backfill(options: argparse.Namespace) -> None:
    """Rebuild a range of dates in the daily metrics from a Parquet table of logs."""
    logs = _get_or_create_session().read.parquet(options.input)
    event_days.backfill(logs, options.output, options.first, options.last)


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files of a Parquet table that is in folders by date."""
    upkeep.compact(
        upkeep.open_table(_get_or_create_session(), options.table),
        options.file_megabytes << 20,
    )


def _erase(options: argparse.Namespace) -> None:
    """Erase the rows of deleted accounts from a Parquet table that is in folders by date."""
    spark = _get_or_create_session()
    users = upkeep.deleted_users(spark.read.parquet(options.changes))
    for row in upkeep.erase_users(
        upkeep.open_table(spark, options.table), users
    ).collect():
        print(json.dumps(row.asDict(), default=str))


def _stream(options: argparse.Namespace) -> None:
    """Process the files that arrive in a folder, resuming after the last start."""
    spark = _get_or_create_session()
    watch, start = _STREAMS[options.job]
    if start is metrics.start_plan_metrics:
        start = partial(start, users=_get_users_source(spark, options))
    arriving = watch(spark, options.input, options.files_per_batch)
    start(arriving, options.output, interval=options.interval).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    result = QUERIES[options.name](_get_or_create_session(), options.data_dir)
    if options.output:
        save_table(result, options.output, mode="errorifexists")
    else:
        result.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _schema(_: argparse.Namespace) -> None:
    """Print version 1 of the log schema, as a start for the document that the gate enforces."""
    print(json.dumps(LOG_SCHEMA.to_document(), indent=2))


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_users_source(spark: SparkSession, options: argparse.Namespace) -> UsersSource:
    if options.users_parquet:
        return parquet_users(spark, options.users_parquet)
    return database_users(spark, options.users_table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tidemark", description="Turn logs into trusted metrics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *paths: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        summary = command.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        return added

    run, defaults = add(_run), MetricsJob()
    default_paths = {
        "input": defaults.input_path,
        "service-table": defaults.service_table,
        "plan-table": defaults.plan_table,
        "schema": defaults.schema_path,
        "reports": defaults.reports_dir,
        "state": defaults.state_path,
    }
    for name, path in default_paths.items():
        run.add_argument(
            f"--{name}", default=path, metavar="PATH", help=f"by default {path}"
        )
    run.add_argument("--format", default="parquet", help="format of the tables")
    run.add_argument(
        "--summary-table", metavar="PATH", help="also keep summaries that combine"
    )
    bound = run.add_mutually_exclusive_group()
    bound.add_argument(
        "--until", type=datetime.fromisoformat, help="in UTC; by default, now"
    )
    bound.add_argument(
        "--settle-minutes", type=float, help="leave younger records for later"
    )
    bound.add_argument(
        "--unbounded", action="store_true", help="take records from the future too"
    )

    gated_paths = ("input", "service-table", "plan-table", "reports", "state")
    each_day = add(_daily, *gated_paths)
    merge = add(_merge, "input", "output")
    for job in (each_day, merge):
        job.add_argument(
            "--through",
            type=date.fromisoformat,
            default=datetime.now(UTC).date() - timedelta(days=1),
            help="last fully delivered date; by default, yesterday in UTC",
        )

    for command in (_refresh, _archive, _quarantine):
        add(command, "input", "output")

    add(_compact, "table").add_argument("--file-megabytes", type=int, default=128)
    add(_erase, "table", "changes")

    backfill = add(_backfill, "input", "output")
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)

    stream = add(_stream, "input", "output")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--interval", help="keep running, e.g. '5 minutes'; by default, run once"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )

    for job in (run, each_day, stream):
        users = job.add_mutually_exclusive_group()
        users.add_argument(
            "--users-table", default="users", help="table in the PG* database"
        )
        users.add_argument(
            "--users-parquet", metavar="PATH", help="read the users from files"
        )

    query = add(_query, "data-dir")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--output", metavar="PATH", help="new Parquet folder for the whole result"
    )

    add(_list)
    add(_schema)
    return parser
