"""Tests for sink idempotency and failure recovery."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring

from tests.support import Outage, break_down, get_parquet_mtimes, rows_of
from tidemark import storage
from tidemark.sinks.merged import MergedTable
from tidemark.sinks.snapshots import SnapshotTable
from tidemark.sinks.swapped import UpsertTable
from tidemark.sinks.tables import append_batch, save_table
from tidemark.sinks.widening import SchemaEvolvingTable
from tidemark.sources.tables import literal_table, read_stored

SCHEMA = "name string, total bigint"


def create_totals_df(spark, **rows: int):
    return literal_table(
        spark, [{"name": k, "total": v} for k, v in rows.items()], SCHEMA
    )


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def merged(spark, path) -> MergedTable:
    aggregations = [F.sum("total").alias("total")]
    partition_expr = substring("name", 1, 1)
    return MergedTable(spark, path, SCHEMA, ["name"], aggregations, partition_expr)


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json", "csv"])
def test_table_round_trips_across_formats_and_save_modes(spark, path, table_format):
    df = create_totals_df(spark, größe=2**63 - 1, unknown=None)
    assert rows_of(save_table(df, path, table_format)) == rows_of(df)
    assert save_table(df, path, table_format, "append").count() == 4
    assert save_table(df, path, table_format).count() == 2
    with pytest.raises(AnalysisException):
        save_table(df, path, table_format, "errorifexists")


def test_append_batch_overwrites_existing_batch_id(spark, path):
    assert read_stored(spark, path, SCHEMA).isEmpty()
    for batch_id, total in ((1, 10), (2, 20), (2, 21)):
        append_batch(create_totals_df(spark, a=total), path, batch_id)
    assert rows_of(read_stored(spark, path, SCHEMA)) == [("a", 10, 1), ("a", 21, 2)]


def test_merge_upserts_without_rewriting_other_partitions(spark, merged):
    assert merged.read().isEmpty() and merged.progress() is None
    merged.merge(create_totals_df(spark, a1=1, a2=1, b1=1), "first")
    initial_mtimes = get_parquet_mtimes(f"{merged.path}/part=b")
    for progress in ("second", "third"):
        merged.merge(create_totals_df(spark, a1=1, a3=1), progress)
    merged.merge(create_totals_df(spark), "nothing new")

    assert rows_of(merged.read()) == [("a1", 3), ("a2", 1), ("a3", 2), ("b1", 1)]
    assert merged.progress() == "nothing new"
    assert (
        initial_mtimes and get_parquet_mtimes(f"{merged.path}/part=b") == initial_mtimes
    )


def test_merge_failure_before_commit_leaves_table_unchanged(spark, merged, monkeypatch):
    merged.merge(create_totals_df(spark, a=1), 1)
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(storage, "write_document", break_down)
        merged.merge(create_totals_df(spark, a=1, b=1), 2)
    assert (rows_of(merged.read()), merged.progress()) == ([("a", 1)], 1)

    pre_merge_df = merged.read()
    merged.merge(create_totals_df(spark, a=1, b=1), 2)
    assert rows_of(merged.read()) == [("a", 2), ("b", 1)]
    assert rows_of(pre_merge_df) == [("a", 1)]


def test_upsert_handles_replayed_batches_and_directory_reuse(spark, path):
    table = UpsertTable(spark, path, SCHEMA, ["name"], ring_size=2)
    assert table.read().isEmpty()
    batches = [{"a": 9, "b": 1}, {"a": 2}, {"c": 3}, {}, {"c": None}]
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.upsert(create_totals_df(spark, **batches[batch_id]), batch_id)
    assert rows_of(table.read()) == [("a", 2), ("b", 1), ("c", None)]
    assert len(storage.list_names(spark, f"{path}/changes")) == 2


def test_snapshots_stay_readable_and_failed_commit_is_not_visible(
    spark, path, monkeypatch
):
    table = SnapshotTable(spark, path)
    first_version = table.commit(create_totals_df(spark, a=1))
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(storage, "write_document", break_down)
        table.commit(create_totals_df(spark, a=2))
    assert rows_of(table.read()) == [("a", 1)]
    with pytest.raises(LookupError):
        table.read(first_version + 1)

    latest_version = table.commit(create_totals_df(spark, a=3))
    assert table.versions() == [first_version, latest_version]
    assert [rows_of(table.read(v)) for v in (first_version, None)] == [
        [("a", 1)],
        [("a", 3)],
    ]


def test_schema_evolution_adds_columns_without_rewriting_existing_files(spark, path):
    table = SchemaEvolvingTable(spark, path)
    table.append(create_totals_df(spark, a=1), "v1", load_id=1)
    initial_mtimes = get_parquet_mtimes(path)
    for _ in range(2):
        table.append(
            create_totals_df(spark, b=2).withColumn("host", lit("x")), "v2", load_id=2
        )

    result_df = table.read().select("schema_version", "name", "host")
    assert rows_of(result_df) == [("v1", "a", None), ("v2", "b", "x")]
    assert initial_mtimes.items() < get_parquet_mtimes(path).items()
    with pytest.raises(ValueError, match="total"):
        table.append(
            create_totals_df(spark, c=3).withColumn("total", lit("3")), "v3", load_id=3
        )
