"""Holdout tests for the risk model and traffic forecast, and quality tests for user segments."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_log_row,
    rows_of,
    run_sql,
    sample_dir,
    write_tables,
)
from tidemark.queries import models, sql

START = datetime(2025, 2, 17)
HELD_OUT = datetime(2025, 3, 10)
LABELLED_LOGS_SQL = f"""(SELECT * FROM {sql.TIMED_LOGS} WHERE service IS NOT NULL
    AND response_time_ms BETWEEN 0 AND 10000 AND level IN ('INFO', 'WARN', 'ERROR'))"""


def generate_four_weeks_of_logs() -> list[dict]:
    """Generate logs with daily seasonality, a high error rate on timeouts and a few edge cases."""
    rng, rows = random.Random(4), []
    for _ in range(12_000):
        event_time = START + timedelta(
            days=rng.randrange(28), hours=rng.triangular(0, 24)
        )
        service, typical_ms = rng.choice(
            [("auth", 50), ("auth", 50), ("feed", 400), ("", 150)]
        )
        timed_out = rng.random() < 0.06
        fields = {
            "service": service,
            "level": "ERROR" if rng.random() < (0.8 if timed_out else 0.03) else "INFO",
            "response_time_ms": (
                5_000 if timed_out else int(typical_ms * rng.uniform(0.5, 2))
            ),
            "user_id": int(rng.paretovariate(0.4)),
        }
        rows.append(make_log_row(event_time.isoformat(timespec="seconds"), **fields))
    new_service = make_log_row("2025-03-12T00:00:00", service="new", response_time_ms=0)
    return [
        *rows,
        new_service,
        make_log_row("soon"),
        make_log_row(service=None),
        make_log_row(level=None),
    ]


@pytest.fixture(scope="module")
def built_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("four-weeks"), app_logs=generate_four_weeks_of_logs()
    )


@pytest.fixture(params=["built", "sample"])
def data_dir(request, built_dir) -> str:
    return built_dir if request.param == "built" else sample_dir("sf0.01")


def log_loss(rows: list[tuple], base_rate: float | None = None) -> float:
    return -sum(
        errors * math.log(base_rate or risk)
        + (total - errors) * math.log(1 - (base_rate or risk))
        for *_, total, errors, risk in rows
    )


def test_risk_model_beats_base_rate_on_holdout(spark, data_dir):
    scored_rows = rows_of(models.error_risk_model(spark, data_dir))
    holdout_sql = f"""
        SELECT service, hour(event_time), response_time_ms, count(*), {sql.ERROR_COUNT}
        FROM {LABELLED_LOGS_SQL} WHERE event_time >= '{HELD_OUT}' GROUP BY ALL"""
    assert_same_rows([row[:-1] for row in scored_rows], run_sql(data_dir, holdout_sql))
    base_rate_sql = f"SELECT {sql.ERROR_COUNT} / count(*) FROM {LABELLED_LOGS_SQL} WHERE event_time < '{HELD_OUT}'"
    [(base_rate,)] = run_sql(data_dir, base_rate_sql)
    assert log_loss(scored_rows) <= 0.92 * log_loss(scored_rows, base_rate)


@pytest.mark.parametrize(
    "training",
    [
        pytest.param([], id="nothing"),
        pytest.param([make_log_row(level="ERROR")], id="only errors"),
        pytest.param([make_log_row(), make_log_row(level="ERROR")], id="one cell"),
        pytest.param(
            [make_log_row(), make_log_row(level="ERROR", response_time_ms=9)] * 500,
            id="separable",
        ),
    ],
)
def test_risk_stays_between_zero_and_one_with_degenerate_training_data(
    spark, tmp_path, training
):
    holdout = [
        make_log_row("2025-03-11T10:00:00", service=name) for name in ("auth", "new")
    ]
    scored_df = models.error_risk_model(
        spark, write_tables(tmp_path, app_logs=training + holdout)
    )
    assert [0 < row.error_probability < 1 for row in scored_df.collect()] == [
        True,
        True,
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    hours_sql = f"""
        SELECT service, date_trunc('hour', event_time) FROM {sql.TIMED_LOGS}
        WHERE service IS NOT NULL"""
    counts = Counter(run_sql(data_dir, hours_sql))
    known_services = {service for service, hour in counts if START <= hour < HELD_OUT}
    holdout_keys = [
        (service, HELD_OUT + timedelta(hours=i))
        for service in known_services
        for i in range(168)
    ]

    rows = rows_of(models.traffic_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, counts[key]) for key in holdout_keys]
    )
    assert all(0 <= row[3] < math.inf for row in rows)
    forecast_sse = sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
    naive_sse = sum(
        (counts[name, hour - timedelta(7)] - actual) ** 2
        for name, hour, actual, _ in rows
    )
    assert forecast_sse <= 0.9 * naive_sse


def test_forecast_does_not_learn_single_spike_as_seasonality(
    spark, built_dir, tmp_path
):
    spike_rows = [make_log_row("2025-02-20T03:00:00")] * 5_000
    data_dirs = built_dir, write_tables(
        tmp_path, app_logs=generate_four_weeks_of_logs() + spike_rows
    )
    baseline, with_spike = (
        rows_of(models.traffic_forecast(spark, path)) for path in data_dirs
    )
    assert [row[3] for row in with_spike] == pytest.approx(
        [row[3] for row in baseline], abs=1
    )


def test_holdout_rows_do_not_leak_into_either_model(spark, built_dir, tmp_path):
    holdout = [
        make_log_row(HELD_OUT.isoformat(), level="ERROR", response_time_ms=9_999)
    ] * 3_000
    data_dirs = built_dir, write_tables(
        tmp_path, app_logs=generate_four_weeks_of_logs() + holdout
    )
    forecast_dfs = [
        models.traffic_forecast(spark, path).drop("actual_logs") for path in data_dirs
    ]
    assert_same_rows(*map(rows_of, forecast_dfs))
    risk_dfs = [models.error_risk_model(spark, path) for path in data_dirs]
    assert_same_rows(
        *(rows_of(df.filter("response_time_ms <> 9999")) for df in risk_dfs)
    )


def assert_good_segments(spark, data_dir: str) -> None:
    rows = rows_of(models.user_segments(spark, data_dir))
    user_metrics_sql = f"""
        SELECT user_id, count(*), {sql.ERROR_COUNT} / count(*), avg(response_time_ms) FROM app_logs
        WHERE user_id IS NOT NULL AND response_time_ms BETWEEN 0 AND 10000 GROUP BY user_id"""
    assert_same_rows([row[:4] for row in rows], run_sql(data_dir, user_metrics_sql))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})

    labels = np.array([row[4] for row in rows])
    points = np.array(
        [(math.log(n), rate, math.log1p(mean)) for _, n, rate, mean, _ in rows]
    )
    points = points[:, np.ptp(points, axis=0) > 0]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    assigned_sq_dist = ((points - [centroids[label] for label in labels]) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = np.min(
        [((points - c) ** 2).sum(axis=1) for c in centroids.values()], axis=0
    )
    assert centroids.keys() <= set(range(5))
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    assert assigned_sq_dist.sum() <= 0.5 * (points**2).sum()


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, data_dir):
    assert_good_segments(spark, data_dir)


def test_segments_on_edge_case_tables(spark, awkward_dir):
    assert_good_segments(spark, awkward_dir)


@pytest.mark.parametrize("responses", [[7], [7, 7, 7], [7, 7, 900]])
def test_segments_with_fewer_distinct_points_than_clusters(spark, tmp_path, responses):
    rows = [
        make_log_row(user_id=i, response_time_ms=ms) for i, ms in enumerate(responses)
    ]
    assert_good_segments(spark, write_tables(tmp_path, app_logs=rows))
