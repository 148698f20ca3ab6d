"""CLI commands, invoked as a scheduler would call them."""

import json

import pytest

from tests.support import json_line, make_log_row, write_lines, write_rows
from tidemark.cli import main
from tidemark.plans import archive, event_days
from tidemark.queries.registry import QUERIES
from tidemark.streaming import metrics, routing

GATED_JOB_PATHS = {
    "service_table": "services",
    "plan_table": "plans",
    "reports": "reports",
    "state": "state.json",
    "users_parquet": "users",
}


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner; each keyword argument becomes a path option under ``tmp_path``."""
    write_lines(tmp_path / "lines" / "a.jsonl", [json_line(level="ERROR")])
    write_rows(tmp_path / "rows" / "a.parquet", [make_log_row()])
    write_rows(
        tmp_path / "users" / "a.parquet", [{"user_id": 1, "plan": "plus"}], "app_users"
    )

    def run_cli(*args: str, **paths: str) -> int:
        options = [
            f"--{key.replace('_', '-')}={tmp_path / name}"
            for key, name in paths.items()
        ]
        return main([*args, *options])

    return run_cli


def read_parquet(spark, path: str):
    return spark.read.parquet(path)


def test_exit_code_reports_quality_gate_failure(command, tmp_path, capsys):
    command("schema")
    (tmp_path / "schema.json").write_text(capsys.readouterr().out)

    def run_job(*args: str) -> tuple[int, str]:
        exit_code = command(
            "run", *args, input="lines", schema="schema.json", **GATED_JOB_PATHS
        )
        return exit_code, json.loads(capsys.readouterr().out)["outcome"]

    assert run_job() == (0, "written")
    write_lines(
        tmp_path / "lines" / "b.jsonl",
        [json_line("2999-01-01T00:00:00", level="DEBUG")],
    )
    assert run_job("--settle-minutes=10") == (0, "empty")
    assert run_job() == (0, "empty")
    assert (
        run_job("--unbounded")
        == run_job("--until=2999-01-01T00:00:00")
        == (1, "failed")
    )
    (tmp_path / "state.json").write_text("{")
    assert run_job() == (1, "stopped")


def test_compact_merges_files_and_erase_deletes_user_rows(
    spark, command, tmp_path, capsys
):
    for user_id in (1, 2, 3):
        file = tmp_path / "table" / "day=2025-03-01" / f"{user_id}.parquet"
        write_rows(file, [make_log_row(user_id=user_id)])
    write_rows(
        tmp_path / "changes", [{"user_id": 2, "change_type": "delete"}], "user_changes"
    )
    assert command("compact", table="table") == 0
    assert len(read_parquet(spark, str(tmp_path / "table")).inputFiles()) == 1
    assert command("erase", table="table", changes="changes") == 0
    assert json.loads(capsys.readouterr().out)["rows_after"] == 2


def test_daily_command_prints_one_line_per_run(command, capsys):
    assert command("daily", input="rows", **GATED_JOB_PATHS) == 0
    assert json.loads(capsys.readouterr().out)["run_date"] == "2025-03-01"
    assert command("daily", input="rows", **GATED_JOB_PATHS) == 0
    assert capsys.readouterr().out == ""


@pytest.mark.parametrize(
    ("words", "source", "read"),
    [
        ("refresh", "lines", read_parquet),
        ("archive", "lines", archive.read_records),
        ("quarantine", "rows", read_parquet),
        ("merge", "rows", event_days.read_merged),
        (
            "backfill --first 2025-03-01 --last 2025-03-01",
            "rows",
            event_days.read_backfilled,
        ),
        ("stream errors --files-per-batch 1", "lines", routing.read_routed_rows),
    ],
)
def test_command_writes_output(spark, command, tmp_path, words, source, read):
    assert command(*words.split(), input=source, output="out") == 0
    assert read(spark, str(tmp_path / "out")).count() == 1


def test_plan_metrics_stream_joins_users_table(spark, command, tmp_path):
    command("stream", "plan-metrics", input="rows", output="out", users_parquet="users")
    assert (
        metrics.read_plan_metrics(spark, str(tmp_path / "out")).first().plan == "plus"
    )


def test_queries_are_listed_and_run_by_name(
    spark, command, tmp_path, awkward_dir, capsys
):
    command("list")
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    command("query", "dq_summary", "--data-dir", awkward_dir, output="out")
    assert read_parquet(spark, str(tmp_path / "out")).first().total_rows > 0
