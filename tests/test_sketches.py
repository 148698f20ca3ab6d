"""Compare approximate queries against exact results computed from the full dataset."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_percentile,
    assert_same_rows,
    make_log_row,
    rows_of,
    run_sql,
    write_tables,
)
from tidemark.functions.times import delivery_date
from tidemark.operators import sketches
from tidemark.operators.selection import is_received_after, filter_received_by
from tidemark.plans.summaries import store_summaries
from tidemark.queries import sql, streams, summaries
from tidemark.queries.jobs import FULL_REFRESH_JOB_SQL
from tidemark.queries.metrics import SERVICE_METRICS_SQL
from tidemark.sources.tables import read_table

RANK_TOLERANCE = 1 / 200


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write more response times and users than the sketches store exactly, plus small groups."""
    rng = random.Random(2)
    # These users account for a third, exactly 1% and just under 0.5% of the 60,000 rows.
    user_ids = [-1] * 20_000 + [-2] * 600 + [-3] * 299
    user_ids += [rng.randrange(30_000) for _ in range(60_000 - len(user_ids))]
    rows = [
        make_log_row(
            f"2025-03-{rng.choice([1, 2, 7, 8, 20]):02}T10:00:00",
            response_time_ms=rng.randrange(10**9),
            user_id=user_id,
        )
        for user_id in rng.sample(user_ids, len(user_ids))
    ]
    for size in (1, 2, 19, 20, 21, 60, 100, 180):
        rows += [
            make_log_row(service=f"{size}", response_time_ms=n, user_id=n)
            for n in range(size)
        ]
    return write_tables(tmp_path_factory.mktemp("crowded"), app_logs=rows)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def collect_values_by_key(
    data_dir: str, keys: str, column: str, table: str = "app_logs"
) -> dict[tuple, list]:
    query = f"""
        SELECT {keys}, list({column}) FROM {table}
        WHERE service IS NOT NULL AND {column} IS NOT NULL GROUP BY ALL"""
    return {row[:-1]: row[-1] for row in run_sql(data_dir, query)}


def test_merged_metrics_match_full_aggregation(spark, data_dir):
    merged_df = summaries.merged_service_metrics(spark, data_dir)
    exact_sql = f"SELECT * EXCLUDE (p95_response_time_ms) FROM ({SERVICE_METRICS_SQL})"
    assert_same_rows(
        merged_df.drop("p95_response_time_ms").collect(), run_sql(data_dir, exact_sql)
    )
    response_times = collect_values_by_key(data_dir, "service", "response_time_ms")
    for row in merged_df.collect():
        assert_percentile(
            row.p95_response_time_ms, response_times[row.service,], 95, RANK_TOLERANCE
        )


def test_store_summaries_is_idempotent(spark, awkward_dir, tmp_path):
    logs_df = read_table(spark, awkward_dir, "app_logs")
    overlapping_dfs = (
        filter_received_by(logs_df, date(2025, 3, 5)),
        logs_df.filter(is_received_after(date(2025, 3, 1))),
    )
    for df in overlapping_dfs:
        summaries_df = sketches.service_summaries(df, [delivery_date()])
        stored_df = store_summaries(
            summaries_df, str(tmp_path / "batches"), "delivery_date"
        )
    totals_df = sketches.summary_metrics(sketches.merge_service_summaries(stored_df))
    assert_same_rows(totals_df.collect(), run_sql(awkward_dir, SERVICE_METRICS_SQL))


def test_streaming_metrics_are_exact_within_sketch_capacity(spark, awkward_dir):
    metrics_df = streams.stream_service_metrics(spark, awkward_dir)
    assert_same_rows(metrics_df.collect(), run_sql(awkward_dir, FULL_REFRESH_JOB_SQL))


def test_rolling_percentiles_cover_seven_calendar_days(spark, data_dir):
    daily_values = collect_values_by_key(
        data_dir, "service, event_date", "response_time_ms", sql.TIMED_LOGS
    )
    rows = rows_of(summaries.approx_rolling_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(daily_values)
    for service, day, window_logs, *estimates in rows:
        window_keys = [
            key
            for key in daily_values
            if key[0] == service and (day - key[1]).days in range(7)
        ]
        window_values = [ms for key in window_keys for ms in daily_values[key]]
        assert window_logs == len(window_values)
        for percentile, estimate in zip((50, 95, 99), estimates, strict=True):
            assert_percentile(estimate, window_values, percentile, RANK_TOLERANCE)


def test_distinct_user_estimates_are_within_five_percent(spark, data_dir):
    daily_user_ids = collect_values_by_key(
        data_dir, "service, event_date", "user_id", sql.TIMED_LOGS
    )
    groups = defaultdict(list, daily_user_ids)
    for (service, _), user_ids in daily_user_ids.items():
        groups[service, None] += user_ids
    rows = rows_of(summaries.approx_distinct_users(spark, data_dir))
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for service, day, total_logs, estimate in rows:
        assert total_logs == len(groups[service, day])
        assert estimate == pytest.approx(len(set(groups[service, day])), rel=0.05)


@pytest.mark.parametrize("splits", [1, 7])
def test_frequent_users_finds_all_heavy_hitters_and_no_infrequent_users(
    spark, data_dir, splits
):
    logs_df = read_table(spark, data_dir, "app_logs").repartition(
        splits, col("response_time_ms")
    )
    rows = rows_of(sketches.frequent_users(logs_df))
    heavy_hitters = {(service, user_id): counts for service, user_id, *counts in rows}
    assert len(heavy_hitters) == len(rows)
    for (service,), user_ids in collect_values_by_key(
        data_dir, "service", "user_id"
    ).items():
        for user_id, count in Counter(user_ids).items():
            if (service, user_id) in heavy_hitters:
                total, estimate = heavy_hitters.pop((service, user_id))
                assert total == len(user_ids) and count >= total / 200
                assert abs(estimate - count) <= total / 200
            else:
                assert count < len(user_ids) / 100
    assert not heavy_hitters
