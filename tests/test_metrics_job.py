"""Integration tests for the incremental job and full refresh. Malformed lines are synthetic."""

import json
import os
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    Outage,
    break_down,
    get_parquet_mtimes,
    create_df,
    json_line,
    rows_of,
    write_lines,
)
from tidemark.operators.quality import QualityGate
from tidemark.plans import incremental
from tidemark.plans.full_refresh import refresh_service_metrics
from tidemark.plans.incremental import (
    MetricsJob,
    read_metrics,
    run_bounded,
    run_metrics_job,
)
from tidemark.plans.ledger import FileLedger
from tidemark.plans.reports import Outcome
from tidemark.sources.json_lines import read_lines
from tidemark.sources.marks import DamagedStateError, load_watermark, save_mark
from tidemark.sources.schemas import LOG_SCHEMA, load_expected_schema
from tidemark.sources.users import UsersSource

TEN, ELEVEN, NOON = (f"2025-03-01T{hour}:00:00" for hour in (10, 11, 12))


@pytest.fixture
def job(spark, tmp_path) -> MetricsJob:
    (tmp_path / "schema.json").write_text(json.dumps(LOG_SCHEMA.to_document()))
    users_df = create_df(spark, "app_users", [{"user_id": 1, "plan": "plus"}])
    return MetricsJob(
        input_path=str(tmp_path / "landing"),
        users=UsersSource(lambda: users_df, "accounts", "memory"),
        service_table=str(tmp_path / "services"),
        plan_table=str(tmp_path / "plans"),
        schema_path=str(tmp_path / "schema.json"),
        reports_dir=str(tmp_path / "reports"),
        state_path=str(tmp_path / "state" / "mark.json"),
    )


def write_input_file(job: MetricsJob, name: str, *lines: str) -> Path:
    write_lines(Path(job.input_path, name), lines)
    return Path(job.input_path, name)


def read_json(path: str) -> dict:
    return json.loads(Path(path).read_text())


def get_existing_outputs(job: MetricsJob) -> set[str]:
    outputs = (
        "report_path",
        "service_table",
        "plan_table",
        "catalog_path",
        "state_path",
    )
    return {name for name in outputs if Path(getattr(job, name)).exists()}


def read_stored_counts(spark, job: MetricsJob) -> list[tuple]:
    return rows_of(read_metrics(spark, job).select("group_value", "total_logs"))


def test_successful_run_writes_metrics_report_catalog_and_watermark(spark, job):
    lines = [
        json_line(TEN, level="ERROR"),
        json_line(ELEVEN, host="a"),
        json_line("soon"),
        "{cut",
    ]
    input_file = write_input_file(job, "a.jsonl", *lines)
    run = run_metrics_job(spark, job)

    assert (run.outcome, run.exit_code) == (Outcome.WRITTEN, 0)
    assert rows_of(read_metrics(spark, job).drop("batch_id")) == [
        ("service_metrics", "auth", 2, 100.0, 100, 1, 0.5),
        ("user_metrics", "plus", 2, 100.0, None, 1, 0.5),
    ]
    assert read_json(job.state_path) == {"last_processed_timestamp": ELEVEN}
    assert input_file.read_text().splitlines() == lines

    report = read_json(job.report_path)
    assert report["quality_passed"] and report["extra_fields"] == ["host"]
    assert report["dq"]["total_rows"] == 2
    assert report["dq"]["broken_line_count"] == report["dq"]["bad_timestamp_count"] == 1

    catalog = read_json(job.catalog_path)
    assert datetime.now(UTC) - datetime.fromisoformat(
        catalog["created_at"]
    ) < timedelta(minutes=10)
    assert [c["name"] for c in catalog["raw_schema"]] == sorted(
        [*LOG_SCHEMA.names, "host"]
    )
    assert [d["path"] for d in catalog["lineage"]["inputs"]] == [
        job.input_path,
        "accounts",
    ]
    assert [d["path"] for d in catalog["lineage"]["outputs"]] == [
        job.service_table,
        job.plan_table,
    ]
    assert len(catalog["metrics"]) == len(catalog["processed_schema"]) - 1


def test_incremental_run_appends_only_records_after_watermark(spark, job):
    write_input_file(job, "a.jsonl", json_line(ELEVEN))
    run_metrics_job(spark, job)
    initial_mtimes = get_parquet_mtimes(job.service_table)

    write_input_file(job, "b.jsonl", *map(json_line, (TEN, ELEVEN, NOON, NOON)))
    assert run_metrics_job(spark, job).mark_after == NOON
    assert read_stored_counts(spark, job) == [
        ("auth", 1),
        ("auth", 2),
        ("plus", 1),
        ("plus", 2),
    ]
    assert initial_mtimes.items() < get_parquet_mtimes(job.service_table).items()


@pytest.mark.parametrize("lines", [[], ["", "{cut", json_line("soon", level=5)]])
def test_empty_batch_writes_nothing(spark, job, lines):
    write_input_file(job, "a.jsonl", *lines)
    run = run_metrics_job(spark, replace(job, users=break_down))
    assert (run.outcome, run.exit_code, get_existing_outputs(job)) == (
        Outcome.EMPTY,
        0,
        set(),
    )


def test_failed_quality_gate_writes_only_report(spark, job):
    write_input_file(
        job, "a.jsonl", json_line(service=None), json_line(level="DEBUG"), json_line()
    )
    run = run_metrics_job(spark, replace(job, users=break_down))
    assert (run.outcome, run.exit_code, get_existing_outputs(job)) == (
        Outcome.FAILED,
        1,
        {"report_path"},
    )
    report = read_json(job.report_path)
    assert report["failed_checks"] == ["service_nulls_rate", "invalid_level_count"]
    assert report["service_null_rate"] == 0.333333


def test_schema_validation_uses_schema_file_and_includes_records_before_watermark(
    spark, job
):
    expected_schema = LOG_SCHEMA.to_document()
    expected_schema["fields"].append(
        {"name": "host", "type": "string", "nullable": True}
    )
    expected_schema["fields"].append(
        {"name": "level", "type": "string", "nullable": False}
    )
    Path(job.schema_path).write_text(json.dumps({"fields": expected_schema["fields"]}))
    save_mark(spark, job.state_path, ELEVEN)
    write_input_file(job, "a.jsonl", json_line(TEN, user_id="1"), json_line(NOON))

    assert run_metrics_job(spark, job).failed_checks == ["schema_ok"]
    report = read_json(job.report_path)
    assert (report["schema_version"], report["missing_fields"]) == ("unknown", ["host"])
    assert [mismatch["field"] for mismatch in report["type_mismatches"]] == ["user_id"]
    assert report["nullable_mismatches"] == [
        {"field": "level", "expected": False, "actual": True}
    ]
    assert load_watermark(spark, job.state_path) == ELEVEN


@pytest.mark.parametrize(
    ("step", "reached"),
    [
        ("metrics_by_plan", {"service_table"}),
        ("save_mark", {"service_table", "plan_table", "catalog_path"}),
    ],
)
def test_restart_counts_each_row_exactly_once(spark, job, monkeypatch, step, reached):
    write_input_file(job, "a.jsonl", json_line(TEN))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(incremental, step, break_down)
        run_metrics_job(spark, job)
    assert get_existing_outputs(job) == {"report_path", *reached}

    write_input_file(job, "meanwhile.jsonl", json_line(ELEVEN))
    assert run_metrics_job(spark, job).mark_after == ELEVEN
    assert read_stored_counts(spark, job) == [("auth", 2), ("plus", 2)]


def fail_between_table_writes(spark, job: MetricsJob) -> None:
    with pytest.raises(Outage):
        run_metrics_job(spark, replace(job, users=break_down))


def test_restart_produces_same_quality_report_as_first_attempt(spark, job):
    job = replace(job, gate=QualityGate(max_null_rate=0.5, levels=("INFO", "DEBUG")))
    save_mark(spark, job.state_path, TEN)
    line_with_nulls = json_line(NOON, service=None, level=None, user_id=None, host="a")
    excluded_lines = [
        json_line(TEN, response_time_ms=-1),
        json_line("soon"),
        json_line(None),
        "{cut",
        "",
    ]
    write_input_file(
        job,
        "a.jsonl",
        *[json_line(ELEVEN, level="DEBUG")] * 2,
        line_with_nulls,
        *excluded_lines,
    )
    file_to_delete = write_input_file(job, "gone.jsonl", json_line(TEN))
    fail_between_table_writes(spark, job)
    report = read_json(job.report_path)
    assert report["dq"] == {
        "total_rows": 3,
        "negative_response_time_count": 0,
        "response_time_over_10s_count": 0,
        "invalid_level_count": 0,
        "broken_line_count": 1,
        "bad_timestamp_count": 2,
        "null_counts": {"service_nulls": 1, "response_time_ms_nulls": 0},
    }

    file_to_delete.unlink()
    assert run_metrics_job(spark, job).mark_after == NOON
    assert read_json(job.report_path) == report
    assert read_stored_counts(spark, job) == [("auth", 2), ("plus", 2), (None, 1)]
    assert rows_of(FileLedger(spark, job.ledger_path).read().select("records")) == [
        (6,)
    ]


def test_restart_validates_record_appended_after_file_listing(spark, job, monkeypatch):
    def append_record_then_read_lines(*args):
        write_input_file(job, "a.jsonl", json_line(TEN), json_line(ELEVEN, user_id="1"))
        return read_lines(*args)

    write_input_file(job, "a.jsonl", json_line(TEN))
    fail_between_table_writes(spark, job)
    monkeypatch.setattr(
        "tidemark.plans.ledger.read_lines", append_record_then_read_lines
    )
    assert run_metrics_job(spark, job).failed_checks == ["schema_ok"]


def test_batch_summaries_merge_into_all_time_metrics(spark, job, tmp_path):
    job = replace(job, summary_table=str(tmp_path / "summaries"))
    write_input_file(
        job, "a.jsonl", json_line(TEN, response_time_ms=2_100, level="ERROR")
    )
    run_metrics_job(spark, job)
    write_input_file(job, "a.jsonl", *[json_line(ELEVEN)] * 19)
    run_metrics_job(spark, job)
    totals_df = incremental.read_all_time_metrics(spark, job)
    assert rows_of(totals_df) == [("auth", 20, 200.0, 100, 1, 0.05)]
    assert read_json(job.catalog_path)["outputs"][-1]["path"] == job.summary_table


def test_records_arriving_mid_run_are_deferred_to_next_run(spark, job):
    def append_record_then_load_users():
        write_input_file(
            job, "a.jsonl", json_line(TEN), json_line(NOON, response_time_ms=-1)
        )
        return job.users()

    write_input_file(job, "a.jsonl", json_line(TEN))
    assert (
        run_metrics_job(
            spark, replace(job, users=append_record_then_load_users)
        ).mark_after
        == TEN
    )
    assert read_stored_counts(spark, job) == [("auth", 1), ("plus", 1)]


def test_upper_bound_prevents_clock_skew_from_advancing_watermark(spark, job):
    write_input_file(
        job, "a.jsonl", *map(json_line, (TEN, ELEVEN, "2026-03-01T10:00:00"))
    )
    run = run_metrics_job(spark, job, until=datetime.fromisoformat(ELEVEN))
    assert (run.measures["total_rows"], load_watermark(spark, job.state_path)) == (
        2,
        ELEVEN,
    )


def test_empty_watermark_includes_rows_with_invalid_timestamps(spark, job):
    save_mark(spark, job.state_path, "")
    write_input_file(job, "a.jsonl", json_line(TEN), json_line("soon"), json_line(None))
    assert run_metrics_job(spark, job).mark_after == TEN
    assert read_stored_counts(spark, job) == [("auth", 3), ("plus", 3)]


def corrupt_preserving_metadata(path: Path) -> None:
    """Corrupt a file but preserve its size and mtime, so only reading it reveals the change."""
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_bounded_run_defers_future_records_by_default(spark, job):
    write_input_file(job, "a.jsonl", json_line(TEN), json_line("2999-01-01T00:00:00"))
    assert run_bounded(spark, job).mark_after == TEN
    ledger_mtimes = get_parquet_mtimes(job.ledger_path)
    assert run_bounded(spark, job).outcome is Outcome.EMPTY
    assert get_parquet_mtimes(job.ledger_path) == ledger_mtimes
    assert run_bounded(spark, job, datetime(2999, 1, 1)).measures["total_rows"] == 1


def test_skips_unchanged_file_when_only_future_records_remain(spark, job):
    write_input_file(job, "a.jsonl", *map(json_line, (ELEVEN, "2999-01-01T00:00:00")))
    ledger = FileLedger(spark, job.ledger_path)
    ledger.update(job.input_path)
    assert run_bounded(spark, job).mark_after == ELEVEN
    ledger_mtimes = get_parquet_mtimes(ledger.path)
    assert run_bounded(spark, job).outcome is Outcome.EMPTY
    assert get_parquet_mtimes(ledger.path) == ledger_mtimes


def test_skips_processed_files_but_reads_backdated_and_appended_files(spark, job):
    old_file = write_input_file(job, "old [1] *.jsonl", json_line(TEN, host="a"))
    write_input_file(job, "growing.jsonl", json_line(TEN))
    run_metrics_job(spark, job)
    corrupt_preserving_metadata(old_file)
    ledger_mtimes = get_parquet_mtimes(job.ledger_path)
    assert run_metrics_job(spark, job).outcome is Outcome.EMPTY
    assert get_parquet_mtimes(job.ledger_path) == ledger_mtimes

    os.utime(write_input_file(job, "restored.jsonl", json_line(NOON)), (1, 1))
    write_input_file(job, "growing.jsonl", json_line(TEN), json_line(ELEVEN))
    run = run_metrics_job(spark, job)
    assert (run.measures["total_rows"], run.measures["broken_line_count"]) == (2, 0)
    assert read_json(job.report_path)["extra_fields"] == ["host"]
    ledger_df = FileLedger(spark, job.ledger_path).read()
    runs_df = ledger_df.select("first_run", "last_read_run", "records")
    assert rows_of(runs_df) == [(1, 1, 1), (1, 2, 2), (2, 2, 1)]


def test_type_mismatch_before_watermark_fails_validation_until_file_is_deleted(
    spark, job
):
    save_mark(spark, job.state_path, ELEVEN)
    old_file = write_input_file(job, "old.jsonl", json_line(TEN, user_id="1"))
    assert run_metrics_job(spark, job).outcome is Outcome.EMPTY
    corrupt_preserving_metadata(old_file)
    write_input_file(job, "new.jsonl", json_line(NOON))
    assert run_metrics_job(spark, job).failed_checks == ["schema_ok"]
    old_file.unlink()
    assert run_metrics_job(spark, job).outcome is Outcome.WRITTEN


def test_report_and_catalog_list_all_fields_without_truncation(spark, job):
    field_names = [f"trace_{i:05}" for i in range(20_000)]
    write_input_file(
        job, "a.jsonl", *[json_line(**{name: 1}) for name in reversed(field_names)]
    )
    assert run_metrics_job(spark, job).outcome is Outcome.WRITTEN
    assert read_json(job.report_path)["extra_fields"] == field_names
    assert len(read_json(job.catalog_path)["raw_schema"]) == 20_006


@pytest.mark.parametrize(
    "content", [b"", b'{"last_processed_timestamp": "20', b"[]", b"\xff"]
)
def test_corrupt_state_file_raises_without_writing_output(spark, job, content):
    write_input_file(job, "a.jsonl", json_line())
    save_mark(spark, job.state_path, TEN)
    Path(job.state_path).write_bytes(content)
    with pytest.raises(DamagedStateError):
        run_metrics_job(spark, job)
    assert (
        get_existing_outputs(job) == {"state_path"}
        and Path(job.state_path).read_bytes() == content
    )


def test_default_schema_file_is_version_one(spark):
    path = Path(__file__).parents[1] / MetricsJob().schema_path
    assert load_expected_schema(spark, str(path)) == LOG_SCHEMA


def test_catalog_records_actual_table_format(spark, job):
    write_input_file(job, "a.jsonl", json_line())
    run_metrics_job(spark, replace(job, table_format="orc"))
    assert {output["format"] for output in read_json(job.catalog_path)["outputs"]} == {
        "orc"
    }
    assert spark.read.orc(job.service_table).first().total_logs == 1


def test_full_refresh_profiles_input_and_overwrites_table(spark, job, capsys):
    write_input_file(job, "a.jsonl", json_line(service="retired"))
    refresh_service_metrics(spark, job.input_path, job.service_table)
    lines = [
        json_line("soon"),
        *[json_line(service="feed")] * 2,
        '{"host": 1.5}',
        "{cut",
    ]
    write_input_file(job, "a.jsonl", *lines)

    refresh = refresh_service_metrics(spark, job.input_path, job.service_table)
    expected = [(field.name, field.type, 1) for field in LOG_SCHEMA.fields]
    assert refresh.total_rows == 4
    assert rows_of(refresh.columns) == sorted([*expected, ("host", "double", 3)])
    assert rows_of(refresh.metrics.select("service", "total_logs")) == [
        ("auth", 1),
        ("feed", 2),
    ]
    refresh.show()
    stdout = capsys.readouterr().out
    assert stdout.index("4 records") < stdout.index("feed") < stdout.index("auth")


def test_full_refresh_counts_type_mismatches_as_null_and_shows_all_services(
    spark, job, capsys
):
    records = [{"service": f"service-{i}", "response_time_ms": 1} for i in range(60)]
    records += [
        {"service": 5, "response_time_ms": 1},
        {"service": "x", "response_time_ms": "1"},
    ]
    write_input_file(job, "a.jsonl", *map(json.dumps, records))
    refresh = refresh_service_metrics(spark, job.input_path, job.service_table)
    null_counts = dict(refresh.columns.select("field", "null_count").collect())
    assert null_counts == dict.fromkeys(LOG_SCHEMA.names, 62) | {
        "service": 1,
        "response_time_ms": 1,
    }
    refresh.show()
    assert capsys.readouterr().out.count("service-") == 60
