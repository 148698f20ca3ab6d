"""Tests for state files, schema documents, sources, replays and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    Outage,
    assert_same_rows,
    create_df,
    json_line,
    rows_of,
    run_sql,
    write_lines,
)
from tidemark import scratch, storage
from tidemark.functions.times import EPOCH
from tidemark.plans import archive
from tidemark.session import settings_applied
from tidemark.sources.json_lines import read_lines, stream_lines
from tidemark.sources.marks import (
    DamagedStateError,
    parse_consumer_watermarks,
    load_watermark,
    save_mark,
)
from tidemark.sources.replay import (
    landed_lines,
    replay_files,
    replay_lines,
    replay_rows,
)
from tidemark.sources.schemas import LOG_SCHEMA, load_expected_schema
from tidemark.sources.tables import read_table
from tidemark.streaming import gated


def test_watermark_can_be_saved_overwritten_and_manually_edited(spark, tmp_path):
    path = tmp_path / "new folder" / "state.json"
    assert load_watermark(spark, str(path)) == EPOCH
    for watermark in ("2025-03-01T10:00:00", "2025-03-02T10:00:00"):
        save_mark(spark, str(path), watermark)
        assert load_watermark(spark, str(path)) == watermark
    path.write_text(path.read_text().replace("03-02", "02-01"))
    assert load_watermark(spark, str(path)) == "2025-02-01T10:00:00"
    assert list(path.parent.iterdir()) == [path]


def test_valid_state_gives_same_watermark_from_file_and_table(
    spark, awkward_dir, tmp_path
):
    states_df = read_table(spark, awkward_dir, "state_files")
    watermarks = dict(parse_consumer_watermarks(states_df).collect())
    for consumer, body in states_df.collect():
        if body is not None:
            (tmp_path / consumer).write_text(body)
        if body in ("", "[]", "{cut off"):
            assert watermarks[consumer] == EPOCH
            with pytest.raises(DamagedStateError):
                load_watermark(spark, str(tmp_path / consumer))
        else:
            assert (
                load_watermark(spark, str(tmp_path / consumer)) == watermarks[consumer]
            ), body


def test_load_expected_schema_requires_valid_document(spark, tmp_path):
    path = str(tmp_path / "schema.json")
    with pytest.raises(FileNotFoundError):
        load_expected_schema(spark, path)
    storage.write_document(spark, path, [])
    with pytest.raises(ValueError, match="JSON object"):
        load_expected_schema(spark, path)
    storage.write_document(spark, path, LOG_SCHEMA.to_document())
    assert load_expected_schema(spark, path) == LOG_SCHEMA


def test_read_lines_accepts_file_glob_or_directory(spark, tmp_path):
    for name in ("a.jsonl", "b.jsonl", "deeper/c.jsonl"):
        write_lines(tmp_path / name, [json_line()])
    counts = [
        read_lines(spark, str(tmp_path / path)).count()
        for path in ("a.jsonl", "*.jsonl", "")
    ]
    assert counts == [1, 2, 3]


def test_replay_files_preserves_names_and_lines_and_cleans_up(spark, awkward_dir):
    for landing_dir in replay_files(
        read_table(spark, awkward_dir, "log_lines"), waves=3
    ):
        replayed_rows = read_lines(spark, landing_dir).collect()
    assert_same_rows(
        replayed_rows, run_sql(awkward_dir, "SELECT file_name, line FROM log_lines")
    )
    assert not storage.exists(spark, landing_dir)


def test_archive_and_quality_gate_preserve_overlong_file_names(spark, tmp_path):
    names = ["ログ" * 200 + suffix for suffix in "aab"] + [
        "ロ" * 27,
        "ロ" * 26,
        "x" * 241,
    ]
    lines_df = create_df(
        spark, "log_lines", [{"file_name": name, "line": json_line()} for name in names]
    )
    archive_dir = str(tmp_path / "archive")
    gate_dir = str(tmp_path / "gate")
    for landing_dir in replay_files(lines_df, waves=1):
        archive.load_new_files(spark, landing_dir, archive_dir)
        gated.start_gated_metrics(
            stream_lines(spark, landing_dir), gate_dir
        ).awaitTermination()
    records = archive.read_records(spark, archive_dir).collect()
    assert sorted(row.file_name for row in records) == sorted(names)
    assert {
        row.file_name
        for row in gated.read_validation_results(spark, gate_dir).collect()
    } == set(names)


def test_landed_and_replayed_lines_preserve_byte_order_mark(spark):
    bom_line = "\ufeff" + json_line()
    lines_df = create_df(
        spark, "log_lines", [{"file_name": "a", "line": bom_line}] * 2
    ).coalesce(1)

    def read_nonempty_lines(landing_dir: str) -> list[str]:
        return [
            row.line for row in read_lines(spark, landing_dir).collect() if row.line
        ]

    with landed_lines(lines_df) as landing_dir:
        assert read_nonempty_lines(landing_dir) == [bom_line] * 2
    for replay in (replay_lines, replay_files):
        assert [read_nonempty_lines(path) for path in replay(lines_df, waves=1)] == [
            [bom_line] * 2
        ]


def test_replay_rows_delivers_in_received_at_order(spark, awkward_dir):
    logs_df = read_table(spark, awkward_dir, "app_logs")
    sorted_times = sorted(row.received_at for row in logs_df.collect())
    row_counts = []
    for landing_dir in replay_rows(logs_df, waves=3):
        replayed_rows = spark.read.parquet(
            landing_dir, recursiveFileLookup=True
        ).collect()
        assert (
            sorted(row.received_at for row in replayed_rows)
            == sorted_times[: len(replayed_rows)]
        )
        row_counts.append(len(replayed_rows))
    assert row_counts[0] < row_counts[1] < row_counts[2]
    assert_same_rows(replayed_rows, rows_of(logs_df))


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with pytest.raises(Outage), scratch.temporary_table(spark.range(3)) as temp_df:
        file = Path(temp_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
        raise Outage
    assert not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_move_fails_if_target_exists(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()
    target.mkdir()
    with pytest.raises(FileExistsError):
        storage.move(spark, str(source), str(target))


def test_config_overrides_are_reverted_on_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.files.minPartitionNum": "99",
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(Outage), settings_applied(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["99", "99"]
        raise Outage
    assert [spark.conf.get(key, None) for key in overrides] == original_values
