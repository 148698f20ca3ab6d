"""Tests for streaming jobs across restarts, failures and different micro-batch boundaries."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tests.support import (
    Outage,
    assert_matches_sql,
    break_down,
    get_parquet_mtimes,
    create_df,
    json_line,
    make_log_row,
    rows_of,
    write_lines,
    write_rows,
)
from tidemark import storage
from tidemark.queries.registry import QUERIES, get_query_sql
from tidemark.sources.json_lines import stream_lines
from tidemark.sources.tables import stream_rows
from tidemark.streaming import alerts, gated, last_seen, metrics, routing, runner


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path, output):
    """Write input files of lines or rows, then stream the new files, one per micro-batch."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(read_stream, start_query, *files) -> StreamingQuery:
        write = write_lines if read_stream is stream_lines else write_rows
        for content in files:
            write(landing_dir / f"file-{len(list(landing_dir.iterdir()))}", content)
        query = start_query(
            read_stream(spark, str(landing_dir), files_per_batch=1), output
        )
        query.awaitTermination()
        return query

    return run


@pytest.fixture
def feed_with_crash(feed, monkeypatch):
    """Like ``feed``, but fail between writing a batch and committing it, then restart."""

    def failing_for_each_batch(stream, output, handle, *args, **kwargs):
        def handle_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise Outage

        return runner.for_each_batch(stream, output, handle_then_fail, *args, **kwargs)

    def run(module, read_stream, start_query, *files) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Outage"
        ):
            patch.setattr(module, "for_each_batch", failing_for_each_batch)
            feed(read_stream, start_query, *files)
        feed(read_stream, start_query)

    return run


def test_service_metrics_count_each_file_once(spark, feed, feed_with_crash, output):
    job = stream_lines, metrics.start_service_metrics
    feed(*job, [json_line(), json_line(service=5)])
    feed_with_crash(
        metrics, *job, [json_line("soon", response_time_ms=300, level="ERROR")]
    )
    assert rows_of(metrics.read_service_metrics(spark, output)) == [
        ("auth", 2, 200, 300, 1, 0.5)
    ]

    old_mtimes = get_parquet_mtimes(output)
    feed(*job)
    assert get_parquet_mtimes(output) == old_mtimes


def test_failed_publish_preserves_previous_metrics(spark, feed, output, monkeypatch):
    job = stream_lines, metrics.start_service_metrics
    feed(*job, [json_line()])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Outage"
    ):
        patch.setattr(storage, "write_document", break_down)
        feed(*job, [json_line()])
    previous_snapshot_df = metrics.read_service_metrics(spark, output)
    feed(*job)
    assert previous_snapshot_df.first().total_logs == 1
    assert metrics.read_service_metrics(spark, output).first().total_logs == 2


@pytest.mark.parametrize("job", ["dedupe_logs", "error_alerts", "user_last_seen"])
def test_incremental_results_match_sql_across_restarts(spark, awkward_dir, job):
    name = f"stream_{job}"
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir, waves=2), awkward_dir, get_query_sql(name)
    )


def test_plan_metrics_count_each_row_once_including_late_data(
    spark, feed, feed_with_crash, output
):
    users_df = create_df(spark, "app_users", [{"user_id": 1, "plan": "plus"}])
    job = stream_rows, partial(metrics.start_plan_metrics, users=lambda: users_df)
    feed(*job, [make_log_row(), make_log_row("soon", user_id=None)])
    feed_with_crash(
        metrics,
        *job,
        [make_log_row(), make_log_row("2020-01-01T00:00:00"), make_log_row(None)],
    )
    stored_rows = metrics.read_plan_metrics(spark, output).collect()
    assert {(row.event_date, row.plan): row.total_logs for row in stored_rows} == {
        (date(2025, 3, 1), "plus"): 2,
        (date(2020, 1, 1), "plus"): 1,
        (None, "plus"): 1,
        (None, None): 1,
    }


def test_quality_gate_rejects_invalid_file_and_continues(
    spark, feed, feed_with_crash, output
):
    job = stream_lines, gated.start_gated_metrics
    feed(*job, [json_line(), json_line(level="DEBUG")])
    feed_with_crash(
        gated, *job, [json_line()] * 199 + [json_line(response_time_ms=None)]
    )
    results_df = gated.read_validation_results(spark, output).select(
        "quality_passed", "failed_checks"
    )
    assert rows_of(results_df) == [(False, ["invalid_level_count"]), (True, [])]
    assert rows_of(gated.read_validated_metrics(spark, output)) == [
        ("auth", 199, 100.0, 0, 0.0)
    ]


def test_errors_are_routed_once_even_if_their_level_is_escaped(spark, feed, output):
    job = stream_lines, routing.start_error_route
    error_line = json_line(level="ERROR")
    feed(
        *job,
        [
            error_line,
            error_line,
            json_line(request_id="ERROR"),
            json_line(level="error"),
        ],
    )
    feed(*job, [error_line.replace("ERROR", f"ERR\\u{ord('O'):04x}R")])
    feed(*job)
    assert [row.level for row in routing.read_routed_rows(spark, output).collect()] == [
        "ERROR"
    ] * 3


def test_deduplicates_across_batches_and_restarts(spark, feed, feed_with_crash, output):
    job = stream_rows, routing.start_distinct_events
    events = [
        make_log_row(),
        make_log_row(None, request_id=None),
        make_log_row(user_id=None),
        make_log_row("soon"),
    ]
    feed(*job, events[:2] * 2)
    feed_with_crash(
        routing, *job, [row | {"received_at": datetime(2030, 1, 1)} for row in events]
    )
    stored_rows = rows_of(routing.read_routed_rows(spark, output))
    assert stored_rows == rows_of(
        create_df(spark, "app_logs", events).drop("received_at")
    )


def test_deduplication_reads_state_only_for_keys_in_batch(spark, feed, output):
    job = stream_rows, routing.start_distinct_events
    history = [
        make_log_row(f"2025-03-{1 + n % 28:02}T10:00:00", user_id=n)
        for n in range(20_000)
    ]
    feed(*job, history)
    progress = feed(*job, history[:28] * 100 + [make_log_row("soon")]).lastProgress
    assert progress.stateOperators[0].numRowsUpdated == 29
    assert progress.stateOperators[0].customMetrics["rocksdbGetCount"] <= 2 * 29
    assert routing.read_routed_rows(spark, output).count() == 20_001


def test_last_seen_writes_only_changed_users(spark, feed, output):
    job = stream_rows, last_seen.start_last_seen
    feed(*job, [make_log_row(user_id=n) for n in range(50_000)])
    old_mtimes = get_parquet_mtimes(output)
    feed(*job, [make_log_row(user_id=500 * n) for n in range(100)])
    written_files = [
        f"{output}/{name}"
        for name, _ in get_parquet_mtimes(output).items() - old_mtimes.items()
    ]
    assert len(written_files) <= 3 and spark.read.parquet(*written_files).count() == 100
    user_counts_df = (
        last_seen.read_last_seen(spark, output).groupBy("total_logs").count()
    )
    assert rows_of(user_counts_df) == [(1, 49_900), (2, 100)]


def test_late_row_does_not_overwrite_newer_record(spark, feed, feed_with_crash, output):
    job = stream_rows, last_seen.start_last_seen
    feed(*job, [make_log_row(service=None)], [make_log_row(service="feed")])
    late_row = make_log_row("2025-02-01T00:00:00", service="a", level="ERROR")
    feed_with_crash(
        last_seen,
        *job,
        [late_row, make_log_row(service="search"), make_log_row("soon")],
    )
    assert rows_of(last_seen.read_last_seen(spark, output)) == [
        (1, 4, datetime(2025, 3, 1, 10), "feed", datetime(2025, 2, 1))
    ]


def test_alert_fires_immediately_and_updates_with_error_rate(
    spark, feed, feed_with_crash, output
):
    job = stream_rows, alerts.start_error_alerts

    def get_active_alerts() -> list[tuple]:
        return rows_of(
            alerts.read_alerts(spark, output).select("error_count", "total_logs")
        )

    too_late_row = make_log_row(
        level="ERROR", received_at=datetime(2025, 3, 1, 11, 0, 1)
    )
    feed(*job, [make_log_row(level="ERROR")] * 3)
    assert get_active_alerts() == [(3, 3)] * 4
    feed_with_crash(alerts, *job, [make_log_row()] * 27)
    assert get_active_alerts() == []
    feed(*job, [make_log_row(level="ERROR"), too_late_row])
    assert get_active_alerts() == [(4, 31)] * 4


def test_alerts_are_independent_of_file_order(spark, feed, output):
    older, newer = (
        make_log_row(f"2025-03-0{day}T10:00:00", level="ERROR") for day in (1, 9)
    )
    feed(
        stream_rows,
        alerts.start_error_alerts,
        [newer, older],
        [newer],
        [older, newer],
        [older],
    )
    active_alerts_df = alerts.read_alerts(spark, output).select(
        "error_count", "total_logs"
    )
    assert rows_of(active_alerts_df) == [(3, 3)] * 8


def test_alerts_do_not_treat_pre_epoch_events_as_late(spark, feed, output):
    errors = [make_log_row("1969-07-20T20:17:00", level="ERROR")] * 3
    feed(stream_rows, alerts.start_error_alerts, errors)
    window_starts = [
        row.window_start for row in alerts.read_alerts(spark, output).collect()
    ]
    assert len(window_starts) == 4 and max(window_starts) == datetime(
        1969, 7, 20, 20, 15
    )


def test_stream_with_trigger_interval_stays_active(spark, tmp_path, output):
    write_lines(tmp_path / "landing" / "first", [json_line()])
    lines_df = stream_lines(spark, str(tmp_path / "landing"))
    query = metrics.start_service_metrics(lines_df, output, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert metrics.read_service_metrics(spark, output).first().total_logs == 1
