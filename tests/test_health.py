"""Incidents, log gaps, error recovery and late-arriving rows, with hand-computed expectations."""

from datetime import date, datetime, timedelta

from tests.support import create_df, make_log_row, rows_of
from tidemark.operators import errors, health, lateness

MIDNIGHT = datetime(2025, 3, 2)
HOUR = 3_600


def timestamp_at(seconds: int) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def make_request(seconds: int, level: str = "INFO", **overrides) -> dict:
    return make_log_row(timestamp_at(seconds).isoformat(), level=level, **overrides)


def test_incident_ends_at_empty_hour_or_error_rate_of_exactly_ten_percent(spark):
    rows = [
        make_request(h * HOUR, "ERROR", user_id=user)
        for h in (0, 1, 3, 4)
        for user in (h, 9, None)
    ]
    rows += [make_request(HOUR)] * 26 + [make_request(4 * HOUR)] * 27
    assert health.find_incidents(create_df(spark, "app_logs", rows)).orderBy(
        "started_at"
    ).collect() == [
        ("auth", timestamp_at(0), timestamp_at(2 * HOUR), 32, 6, 3, 1.0),
        ("auth", timestamp_at(3 * HOUR), timestamp_at(4 * HOUR), 3, 3, 2, 1.0),
    ]


def test_log_gap_must_exceed_30_minutes(spark):
    logs = create_df(
        spark,
        "app_logs",
        [make_request(seconds) for seconds in (5, 1_805, 3_606, 3_606)],
    )
    assert rows_of(health.find_log_gaps(logs)) == [
        ("auth", timestamp_at(1_805), timestamp_at(3_606), 1_801)
    ]


def test_recovery_must_follow_error_by_1_to_300_seconds(spark):
    delays = {1: [0], 2: [1, 2], 3: [300], 4: [301], 5: [-1]}
    rows = [make_request(59, "ERROR", user_id=user) for user in delays]
    rows += [
        make_request(59 + delay, user_id=user)
        for user in delays
        for delay in delays[user]
    ]
    rows += [
        make_request(60, "WARN", user_id=4),
        make_request(60, user_id=5, service="feed"),
    ]
    result = errors.recovery_metrics(create_df(spark, "app_logs", rows))
    assert rows_of(result) == [("auth", 5, 2, 0.4, 150.5)]


def test_skipped_row_counts_as_lost_unless_previously_delivered(spark):
    first_day = [make_request(-100), make_request(-10)]
    next_day = [
        *first_day,
        make_request(-10, user_id=2),
        *[make_request(-50)] * 2,
        make_request(0),
        make_log_row(None),
    ]
    logs = create_df(
        spark,
        "app_logs",
        first_day + [row | {"received_at": timestamp_at(1)} for row in next_day],
    )
    assert rows_of(lateness.audit_late_rows(logs)) == [
        (date(2025, 3, 1), "1970-01-01T00:00:00", 2, 0, 2, 0, 0, 0),
        (date(2025, 3, 2), "2025-03-01T23:59:50", 7, 1, 1, 2, 3, 3),
    ]


def test_longer_watermark_delay_skips_fewer_rows(spark):
    rows = [
        make_request(seconds, received_at=timestamp_at(10))
        for seconds in (1, 0, -299, -300, -99 * HOUR)
    ]
    losses = lateness.losses_by_watermark_delay(
        create_df(spark, "app_logs", rows), [0, 5, 60]
    )
    assert dict(losses.select("settle_minutes", "skipped_rows").collect()) == {
        0: 4,
        5: 2,
        60: 1,
    }
