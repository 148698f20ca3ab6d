"""Tests for compaction and user erasure on stored log tables."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Outage,
    break_down,
    get_parquet_mtimes,
    create_df,
    make_log_row,
    rows_of,
    run_sql,
)
from tidemark.plans import upkeep
from tidemark.queries import sql
from tidemark.queries.stored_tables import compact_log_archive
from tidemark.sinks import dated
from tidemark.sources.tables import read_table

MAR_1, MAR_2, MAR_3 = (date(2025, 3, day) for day in (1, 2, 3))


def lose_a_folder_and_die(rows, path: str, column: str) -> None:
    """Simulate a worst-case overwrite: delete a partition's files, then fail before writing."""
    for file in Path(path, f"{column}={MAR_1}").glob("*.parquet"):
        file.unlink()
    break_down()


def test_compaction_preserves_rows_and_writes_one_file_per_date(spark, awkward_dir):
    partition_stats = compact_log_archive(spark, awkward_dir).collect()
    reference_sql = f"""
        SELECT event_date, count(*), count(DISTINCT CAST(received_at AS DATE)),
               min(received_at), max(received_at)
        FROM {sql.APP_LOGS} GROUP BY event_date"""
    assert {row[:5] for row in partition_stats} == set(
        run_sql(awkward_dir, reference_sql)
    )
    assert all(
        row.files_before >= row.deliveries and row.files_after == 1
        for row in partition_stats
    )


def test_compaction_keeps_multiple_files_for_large_partition_and_is_idempotent(
    spark, tmp_path
):
    rows = [
        make_log_row(
            request_id=str(hash((n, n))), received_at=datetime(2025, 3, 1 + n % 20)
        )
        for n in range(8_000)
    ]
    logs_df = create_df(
        spark,
        "app_logs",
        [*rows, make_log_row("soon"), make_log_row("2025-03-02T10:00:00")],
    )
    table = upkeep.append_deliveries(logs_df, str(tmp_path / "archive"))
    stats_before = table.folders()[MAR_1]
    unaffected_mtimes = get_parquet_mtimes(f"{table.path}/event_date={MAR_2}")
    for name in get_parquet_mtimes(table.path):
        assert (
            len(pq.ParquetFile(f"{table.path}/{name}").read()["received_at"].unique())
            == 1
        )

    upkeep.compact(table, file_bytes=stats_before.bytes // 4)
    assert 1 < table.folders()[MAR_1].files <= 5 < stats_before.files
    assert get_parquet_mtimes(f"{table.path}/event_date={MAR_2}") == unaffected_mtimes
    assert rows_of(table.read().drop("event_date")) == rows_of(logs_df)
    compacted_mtimes = get_parquet_mtimes(table.path)
    upkeep.compact(table, file_bytes=stats_before.bytes // 4)
    assert get_parquet_mtimes(table.path) == compacted_mtimes


def test_failed_compaction_preserves_rows(spark, awkward_dir, tmp_path, monkeypatch):
    logs_df = read_table(spark, awkward_dir, "app_logs").filter("day(received_at) <= 3")
    table = upkeep.append_deliveries(logs_df, str(tmp_path / "archive"))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(dated, "replace_partitions", lose_a_folder_and_die)
        upkeep.compact(table)
    assert rows_of(table.read().drop("event_date")) == rows_of(logs_df)
    upkeep.compact(table)
    assert rows_of(spark.read.parquet(table.path).drop("event_date")) == rows_of(
        logs_df
    )


@pytest.mark.parametrize("folders", [["id"], ["id", "day"], []])
def test_open_table_rejects_unsupported_partitioning(spark, tmp_path, folders):
    df = spark.range(1).selectExpr("'x' AS text", "id", "DATE '2025-03-01' AS day")
    df.write.parquet(str(tmp_path / "table"), partitionBy=folders)
    with pytest.raises(ValueError, match="one date column"):
        upkeep.open_table(spark, str(tmp_path / "table"))


def test_deleted_users_uses_latest_change_per_user(spark):
    changes = [
        (1, 1, "delete", 2),
        (2, 1, "update", 1),
        (3, 2, "delete", 1),
        (4, 2, "insert", 1),
        (5, 3, "update", 1),
        *[(6, 3, "delete", 1)] * 2,
        (7, 4, "DELETE", 1),
    ]
    rows = [
        {
            "change_id": n,
            "user_id": user_id,
            "change_type": op,
            "changed_at": datetime(2025, 3, day),
        }
        for n, user_id, op, day in changes
    ]
    assert rows_of(upkeep.deleted_users(create_df(spark, "user_changes", rows))) == [
        (1,),
        (3,),
    ]


@pytest.mark.parametrize("dies_first", [False, True])
def test_erase_users_removes_rows_from_all_files(
    spark, tmp_path, monkeypatch, dies_first
):
    users_by_date = {MAR_1: [7, 7, 8, 1, None], MAR_2: [7], MAR_3: [1, 1]}
    rows = [
        make_log_row(f"{day}T10:00:00", user_id=n)
        for day in users_by_date
        for n in users_by_date[day]
    ]
    logs_df = create_df(spark, "app_logs", rows)
    users_df = spark.range(7, 10).toDF("user_id")
    table = upkeep.store_by_delivery(logs_df, str(tmp_path / "logs"))
    unaffected_mtimes = get_parquet_mtimes(f"{table.path}/delivery_date={MAR_3}")
    first_report = [(MAR_1, 5, 3, 2, 2), (MAR_2, 1, 1, 1, 0), (MAR_3, 2, 0, 0, 2)]
    rerun_report = [(MAR_1, 2, 0, 0, 2), (MAR_3, 2, 0, 0, 2)]
    if dies_first:
        with monkeypatch.context() as patch, pytest.raises(Outage):
            patch.setattr(dated, "replace_partitions", lose_a_folder_and_die)
            upkeep.erase_users(table, users_df)
    assert rows_of(upkeep.erase_users(table, users_df)) == (
        rerun_report if dies_first else first_report
    )

    file_mtimes = get_parquet_mtimes(table.path)
    id_columns = [
        pq.ParquetFile(f"{table.path}/{name}").read()["user_id"] for name in file_mtimes
    ]
    assert sorted(str(user_id) for column in id_columns for user_id in column) == [
        "1",
        "1",
        "1",
        "None",
    ]
    assert (
        get_parquet_mtimes(f"{table.path}/delivery_date={MAR_3}") == unaffected_mtimes
    )
    assert rows_of(upkeep.erase_users(table, users_df)) == rerun_report
    assert get_parquet_mtimes(table.path) == file_mtimes


@pytest.mark.parametrize(
    ("erased", "report"),
    [
        ([7, 7, None], [(None, 3, 2, 1, 1), (MAR_1, 1, 1, 1, 0), (MAR_2, 1, 0, 0, 1)]),
        ([7, 8], [(None, 3, 3, 2, 0), (MAR_1, 1, 1, 1, 0), (MAR_2, 1, 0, 0, 1)]),
        ([7, 8, 9], [(None, 3, 3, 2, 0), (MAR_1, 1, 1, 1, 0), (MAR_2, 1, 1, 1, 0)]),
    ],
)
def test_erase_users_handles_null_partition_and_can_empty_table(
    spark, tmp_path, erased, report
):
    null_date_rows = [make_log_row(received_at=None, user_id=n) for n in (7, 7, 8)]
    rows = [
        *null_date_rows,
        make_log_row(user_id=7),
        make_log_row(f"{MAR_2}T10:00:00", user_id=9),
    ]
    table = upkeep.store_by_delivery(
        create_df(spark, "app_logs", rows), str(tmp_path / "logs")
    )
    users_df = create_df(spark, "app_users", [{"user_id": n} for n in erased])
    assert rows_of(upkeep.erase_users(table, users_df)) == report
    expected_df = create_df(
        spark, "app_logs", [row for row in rows if row["user_id"] not in erased]
    )
    assert rows_of(table.read().drop("delivery_date")) == rows_of(expected_df)


def test_erase_users_preserves_other_rows_in_extreme_date_partitions(spark, tmp_path):
    days = [date(1, 1, 1), date(1582, 10, 10), date(1969, 12, 31), date(9999, 12, 31)]
    rows = [make_log_row(f"{day}T10:00:00", user_id=n) for day in days for n in (1, 7)]
    table = upkeep.store_by_delivery(
        create_df(spark, "app_logs", rows), str(tmp_path / "logs")
    )
    report_df = upkeep.erase_users(table, spark.range(7, 8).toDF("user_id"))
    assert rows_of(report_df) == [(day, 2, 1, 1, 1) for day in days]
