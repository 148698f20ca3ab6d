"""Tests for skewed keys (a third of all rows) and lookup tables too large to broadcast."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, count_if, expr, lit, repeat, spark_partition_id

from tests.support import (
    assert_matches_sql,
    create_df,
    make_log_row,
    rows_of,
    write_tables,
)
from tidemark.operators.joins import fits_broadcast, lookup_join
from tidemark.operators.skew import has_hot_key
from tidemark.queries.registry import QUERIES, get_query_sql

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def facts(spark):
    """Return a skewed fact table whose user IDs are a third 7, a third null and a third unique."""
    user_id = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 2 THEN id END")
    return spark.range(0, 3_000, numPartitions=12).withColumn("user_id", user_id)


@pytest.fixture
def users(spark):
    user_plans = [
        (7, "plus"),
        (7, "team"),
        (2, "plus"),
        (2, "plus"),
        (None, "ghost"),
        (-1, "idle"),
    ]
    rows = [{"user_id": user_id, "plan": plan} for user_id, plan in user_plans]
    return create_df(spark, "app_users", rows).select("user_id", "plan")


def test_hot_keys_include_null(facts):
    hot_keys_df = facts.filter(has_hot_key(facts, ["user_id"]))
    assert {row.user_id for row in hot_keys_df.collect()} == {7, None}


def test_fits_broadcast_respects_threshold(spark, setting):
    df = spark.range(10).withColumn("text", repeat(lit("x"), 1_000))
    for threshold, expected in {
        "1m": True,
        "11kb": True,
        "9k": False,
        "-1": False,
    }.items():
        setting(BROADCAST_THRESHOLD_KEY, threshold)
        assert fits_broadcast(df) is expected


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(facts, users, setting, how, threshold):
    setting(BROADCAST_THRESHOLD_KEY, threshold)
    expected = rows_of(facts.join(users, "user_id", how))
    assert rows_of(lookup_join(facts, users, ["user_id"], how)) == expected


def test_shuffled_lookup_join_spreads_hot_key_across_partitions(facts, users, setting):
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    setting("spark.sql.shuffle.partitions", "12")
    setting("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(facts, users, ["user_id"], "left")
    counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("user_id") == 7)
    )
    partition_counts = [count for _, count in counts_df.collect()]
    assert sum(partition_counts) == 2_000
    assert max(partition_counts) < 0.4 * sum(partition_counts)


@pytest.mark.parametrize(
    "name",
    ["slowest_requests", "late_row_audit"],
)
def test_queries_match_sql_with_broadcast_disabled(spark, awkward_dir, setting, name):
    setting(BROADCAST_THRESHOLD_KEY, "-1")
    setting("spark.sql.shuffle.partitions", "8")
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_query_sql(name)
    )


@pytest.mark.parametrize("flooded", ["a", "other", "", None])
def test_dedupe_requests_handles_skewed_request_id(spark, tmp_path, flooded):
    variants = [
        {},
        {},
        {"service": None},
        {"service": "Auth", "user_id": None},
        {"service": "A", "received_at": datetime(2025, 3, 2)},
        {"received_at": datetime(2025, 3, 2)},
        *[dict.fromkeys(["service", "level", "response_time_ms", "user_id"])] * 2,
    ]
    ids = ["a", "A", "a ", "", None, *[flooded] * 30, *[f"req_{n}" for n in range(30)]]
    logs = [
        make_log_row(request_id=req_id, **variant)
        for req_id in ids
        for variant in variants
    ]
    data_dir = write_tables(tmp_path, app_logs=logs)
    query_name = "dedupe_requests"
    assert_matches_sql(
        QUERIES[query_name](spark, data_dir), data_dir, get_query_sql(query_name)
    )
