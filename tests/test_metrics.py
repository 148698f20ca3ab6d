"""Check service and plan metrics against hand-computed values, and percentiles against a sort."""

import random

from tests.support import (
    assert_percentile,
    assert_same_rows,
    create_df,
    make_log_row,
    rows_of,
)
from tidemark.operators import latency
from tidemark.operators.metrics import (
    sort_by_volume,
    metrics_by_service,
    sketched_latency_metrics,
)
from tidemark.operators.user_plans import metrics_by_plan


def test_service_metrics_exclude_only_incomplete_rows(spark):
    rows = [
        make_log_row(response_time_ms=-20, level="ERROR"),
        make_log_row("soon", response_time_ms=20, level="error"),
        make_log_row(response_time_ms=30, level=None),
        make_log_row(response_time_ms=50_010),
        make_log_row(response_time_ms=None, level="ERROR"),
        make_log_row(service=None),
        make_log_row(service=""),
    ]
    assert rows_of(metrics_by_service(create_df(spark, "app_logs", rows))) == [
        ("", 1, 100.0, 100, 0, 0.0),
        ("auth", 4, 12_510.0, 50_010, 1, 0.25),
    ]


def test_error_metrics_are_null_when_all_levels_are_null(spark):
    logs = create_df(spark, "app_logs", [make_log_row(level=None)] * 2)
    assert rows_of(metrics_by_service(logs)) == [("auth", 2, 100.0, 100, None, None)]


def test_mean_response_time_does_not_overflow_at_max_bigint(spark):
    logs = create_df(spark, "app_logs", [make_log_row(response_time_ms=2**63 - 1)] * 3)
    assert rows_of(metrics_by_service(logs)) == [
        ("auth", 3, 2.0**63, 2**63 - 1, 0, 0.0)
    ]


def test_plan_metrics_count_log_row_once_per_matching_user_row(spark):
    user_plans = [
        (1, "plus"),
        (1, "plus"),
        (1, "team"),
        (2, None),
        (None, "ghost"),
        (9, "idle"),
    ]
    users = create_df(
        spark, "app_users", [{"user_id": u, "plan": plan} for u, plan in user_plans]
    )
    rows = [
        make_log_row(level="ERROR"),
        make_log_row(service=None, response_time_ms=None),
        *[
            make_log_row(user_id=user_id, response_time_ms=None)
            for user_id in (2, 3, None)
        ],
    ]
    assert_same_rows(
        metrics_by_plan(create_df(spark, "app_logs", rows), users).collect(),
        [
            ("plus", 4, 100.0, 2, 0.5),
            ("team", 2, 100.0, 1, 0.5),
            (None, 3, None, 0, 0.0),
        ],
    )


def test_sort_by_volume_breaks_ties_by_name(spark):
    logs = create_df(
        spark, "app_logs", [make_log_row(service=name) for name in "cbcadd"]
    )
    ordered = sort_by_volume(metrics_by_service(logs)).collect()
    assert [row.service for row in ordered] == ["c", "d", "a", "b"]


def test_percentiles_are_exact_for_every_group_size_and_range(spark):
    rng = random.Random(1)
    groups = {
        f"{size}-{limit}": [rng.randint(-limit, limit) for _ in range(size)]
        for size in (*range(1, 42), 99, 100, 101, 1_000)
        for limit in (2, 500, 2**63 - 1)
    }
    rows = [
        make_log_row(service=name, response_time_ms=ms)
        for name in groups
        for ms in groups[name]
    ]
    actual = latency.percentiles(create_df(spark, "app_logs", rows)).collect()
    assert len(actual) == len(groups)
    for service, total_logs, *values in actual:
        assert total_logs == len(groups[service])
        for percent, value in zip((0, 50, 95, 99, 100), values, strict=True):
            assert_percentile(value, groups[service], percent)


def test_approximate_percentile_is_within_rank_error_bound(spark):
    logs = spark.range(0, 400_000, numPartitions=13).selectExpr(
        "CASE WHEN id < 9999 THEN 'small' WHEN id % 3 = 0 THEN 'third' ELSE 'most' END AS endpoint",
        "IF(id % 2 = 0, id, pmod(hash(id), 400000)) AS response_time_ms",
        "'INFO' AS level",
    )
    values = logs.toPandas().groupby("endpoint")["response_time_ms"].apply(list)
    for row in sketched_latency_metrics(logs, ["endpoint"]).collect():
        assert_percentile(
            row.p95_response_time_ms, values[row.endpoint], 95, slack=1e-4
        )
