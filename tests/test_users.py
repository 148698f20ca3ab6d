"""Tests for sessionization, active users and plan history against hand-computed results."""

from datetime import date, datetime, timedelta

from tests.support import create_df, make_log_row
from tidemark.operators.activity import active_users, sessionize
from tidemark.operators.change_feed import build_plan_history
from tidemark.operators.user_plans import point_in_time_plan_metrics

START = datetime(2025, 3, 1, 23, 50)
DAY = 86_400


def timestamp_at(offset_seconds: float) -> datetime:
    return START + timedelta(seconds=offset_seconds)


def make_request(offset_seconds: int, **overrides) -> dict:
    return make_log_row(timestamp_at(offset_seconds).isoformat(), **overrides)


def create_change_feed(spark, *changes: tuple[float, str, str | None]):
    """Build a CDC feed for user 1 in capture order, with every record duplicated."""
    rows = [
        {
            "change_id": n,
            "user_id": 1,
            "change_type": op,
            "plan": plan,
            "changed_at": timestamp_at(seconds),
        }
        for n, (seconds, op, plan) in enumerate(changes)
    ]
    return create_df(spark, "user_changes", rows * 2)


def test_gap_of_exactly_30_minutes_continues_session(spark):
    rows = [
        make_request(0, level="ERROR"),
        make_request(1_800, service="feed"),
        make_request(3_600, service=None),
        make_request(5_401),
        make_request(5_401, level="ERROR"),
    ]
    sessions_df = sessionize(create_df(spark, "app_logs", rows)).orderBy("started_at")
    assert sessions_df.collect() == [
        (1, timestamp_at(0), timestamp_at(3_600), 3, 1, 2, False),
        (1, timestamp_at(5_401), timestamp_at(5_401), 2, 1, 1, True),
    ]


def test_active_users_counts_distinct_users_in_rolling_7_day_window(spark):
    visits = [(0, 1), (1, 1), (0, 2), (6, 3), (7, 3), (8, 3)]
    logs_df = create_df(
        spark,
        "app_logs",
        [make_request(day * DAY, user_id=user_id) for day, user_id in visits],
    )
    active_users_df = active_users(logs_df, create_df(spark, "app_users", []))
    assert dict(active_users_df.select("event_date", "active_users_7d").collect()) == {
        date(2025, 3, day): count
        for day, count in {1: 2, 2: 2, 7: 3, 8: 2, 9: 1}.items()
    }


def test_plan_history_closes_period_only_on_plan_change_or_delete(spark):
    changes_df = create_change_feed(
        spark,
        (0, "insert", "plus"),
        (DAY, "update", "plus"),
        (2 * DAY, "delete", None),
        (3 * DAY, "insert", "overruled"),
        (3 * DAY, "insert", "plus"),
        (3 * DAY + 1, "update", None),
    )
    assert build_plan_history(changes_df).orderBy("valid_from").collect() == [
        (1, "plus", timestamp_at(0), timestamp_at(2 * DAY), False),
        (1, "plus", timestamp_at(3 * DAY), timestamp_at(3 * DAY + 1), False),
        (1, None, timestamp_at(3 * DAY + 1), None, True),
    ]


def test_point_in_time_metrics_use_plan_at_event_time(spark):
    users_df = create_df(
        spark, "app_users", [{"user_id": n, "plan": "trial"} for n in (1, 1, 2)]
    )
    changes_df = create_change_feed(
        spark, (0, "update", "plus"), (9.5, "update", "team"), (DAY, "delete", None)
    )
    rows = [make_request(seconds) for seconds in (-1, 0, 9, 10, DAY - 1, DAY, 9 * DAY)]
    logs_df = create_df(spark, "app_logs", [*rows, make_request(5, user_id=2)])
    metrics_df = point_in_time_plan_metrics(logs_df, users_df, changes_df).select(
        "plan", "total_logs"
    )
    assert dict(metrics_df.collect()) == {"trial": 3, "plus": 2, "team": 2, None: 2}
