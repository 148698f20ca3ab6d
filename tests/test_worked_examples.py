"""Tests for queries on small inputs with hand-computed results. Malformed lines are synthetic."""

import json
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, make_log_row, write_tables
from tidemark.queries.registry import QUERIES

MAR_1, MAR_2, MAR_3 = (date(2025, 3, day) for day in (1, 2, 3))
BASE_TIME = datetime(2025, 3, 1, 10)


def make_log_row_at(hours: float = 0, **changes) -> dict:
    """Build a log row with an event time ``hours`` hours after :data:`BASE_TIME`."""
    return make_log_row((BASE_TIME + timedelta(hours=hours)).isoformat(), **changes)


def files(**file_lines: list[str]) -> list[dict]:
    return [
        {"file_name": name, "line": line}
        for name in file_lines
        for line in file_lines[name]
    ]


def make_user_rows(*users: tuple) -> list[dict]:
    return [{"user_id": user_id, "plan": plan} for user_id, plan in users]


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables and assert that it returns exactly the expected rows."""

    def run(name: str, expected: list[tuple], **tables) -> None:
        assert_same_rows(
            QUERIES[name](spark, write_tables(tmp_path, **tables)).collect(), expected
        )

    return run


def test_inferred_file_schemas(check):
    first_line = (
        '{"n": 1, "x": 1, "N": null, "a.b": true, "big": 9223372036854775808, "mix": 1}'
    )
    second_line = '{"\\u006e": -9223372036854775808, "x": 1e0, "mix": "1", "o": {"n": []}, "l": []}'
    fields = [
        ("N", "string", 1),
        ("a.b", "boolean", 1),
        ("big", "double", 1),
        ("l", "array", 2),
    ]
    fields += [
        ("mix", "string", 3),
        ("n", "bigint", 3),
        ("o", "struct", 2),
        ("x", "double", 3),
    ]
    check(
        "inferred_file_schemas",
        [
            ("a", name, position, *rest)
            for position, (name, *rest) in enumerate(fields, 1)
        ],
        canary_lines=files(
            a=[first_line, second_line, second_line, '{"cut": 1'], b=["[1]", "{}"]
        ),
    )


def test_schema_diff(check):
    fields = [
        {"name": "a", "type": "string"},
        {"name": "a", "type": "bigint"},
        {"name": "b", "type": "bigint", "nullable": False},
        {"name": "c", "type": "string", "nullable": False},
    ]
    bodies = {
        "one": json.dumps({"version": "v3", "fields": fields}),
        "two": '{"fields": 1}',
    }
    check(
        "schema_diff",
        [
            ("f", "one", "v3", "b", "type", "bigint", "double", True),
            ("f", "one", "v3", "b", "nullable", "false", "true", True),
            ("f", "one", "v3", "c", "missing", "string", None, True),
            ("f", "one", "v3", "C", "extra", None, "string", False),
            ("f", "two", "unknown", "a", "extra", None, "bigint", False),
            ("f", "two", "unknown", "b", "extra", None, "double", False),
            ("f", "two", "unknown", "C", "extra", None, "string", False),
            ("empty", "one", "v3", "a", "missing", "bigint", None, True),
            ("empty", "one", "v3", "b", "missing", "bigint", None, True),
            ("empty", "one", "v3", "c", "missing", "string", None, True),
        ],
        canary_lines=files(f=['{"a": 1, "b": 1.0, "C": null}'], empty=["text"]),
        schema_files=[
            {"schema_name": name, "body": body} for name, body in bodies.items()
        ],
    )


def test_schema_diff_handles_many_schema_documents(check):
    names = list(map(str, range(10_500)))
    check(
        "schema_diff",
        [("f", name, "unknown", "a", "extra", None, "bigint", False) for name in names],
        canary_lines=files(f=['{"a": 1}']),
        schema_files=[{"schema_name": name, "body": "{}"} for name in names],
    )


def test_field_conformity(check):
    values = ["9223372036854775807", "9223372036854775808", "1.0", '"1"', "null"]
    lines = [f'{{"user_id": {value}, "service": {value}}}' for value in values]
    missing_fields = ("timestamp", "level", "request_id", "response_time_ms")
    check(
        "field_conformity",
        [
            ("a", "user_id", 1, 1, 3, 1),
            ("a", "service", 1, 1, 3, 1),
            *[("a", field, 6, 0, 0, 0) for field in missing_fields],
            *[
                ("b", field, 0, 0, 0, 0)
                for field in (*missing_fields, "user_id", "service")
            ],
        ],
        canary_lines=files(
            a=[*lines, '{"Level": "x", "in": {"service": "x"}}'], b=["{cut"]
        ),
    )


def test_column_profile(check):
    values = [("a", 10), ("B", 9), ("", 10), ("a", 9), ("B", None), (None, None)]
    rows = [
        make_log_row(service=service, user_id=user_id, level=None)
        for service, user_id in values
    ]
    check(
        "column_profile",
        [
            ("request_id", 6, 0, 0, 1, "req_1", 6),
            ("timestamp", 6, 0, 0, 1, BASE_TIME.isoformat(), 6),
            ("service", 6, 1, 1, 3, "B", 2),
            ("level", 6, 6, 0, 0, None, 0),
            ("response_time_ms", 6, 0, 0, 1, "100", 6),
            ("user_id", 6, 2, 0, 2, "10", 2),
        ],
        app_logs=rows,
    )


def test_pending_rows_by_mark(check):
    before_base = "2025-03-01T09:59:59"
    base = BASE_TIME.isoformat()
    after_base = "2025-03-01T11:00:00"
    watermarks = {
        "a": before_base,
        "b": base,
        "c": after_base,
        "d": "",
        "e": 5,
        "f": "2025-03-01",
    }
    bodies = {
        name: json.dumps({"last_processed_timestamp": ts})
        for name, ts in watermarks.items()
    }
    bodies |= {"g": None, "h": "{}"}
    check(
        "pending_rows_by_mark",
        [
            ("a", before_base, 3, after_base),
            ("b", base, 1, after_base),
            ("c", after_base, 0, after_base),
            ("d", "", 5, after_base),
            ("e", None, 5, after_base),
            ("f", "2025-03-01", 0, "2025-03-01"),
            *[(name, "1970-01-01T00:00:00", 3, after_base) for name in "gh"],
        ],
        app_logs=[
            make_log_row_at(),
            make_log_row_at(),
            make_log_row_at(1),
            make_log_row("soon"),
            make_log_row("1970-01-01T00:00:00"),
        ],
        state_files=[{"consumer": name, "body": body} for name, body in bodies.items()],
    )


def test_dedupe_requests(check):
    earliest = make_log_row_at(service="z")
    redelivered = make_log_row_at(
        service="a", received_at=BASE_TIME + timedelta(seconds=1)
    )
    tied_rows = [
        make_log_row_at(request_id="tie", service=service)
        for service in (None, "a", "B", "B")
    ]
    missing_id_rows = [
        make_log_row_at(request_id=None),
        make_log_row_at(request_id=None),
        make_log_row_at(request_id=""),
    ]
    expected = [
        (earliest, 2, 2),
        (tied_rows[2], 4, 3),
        *[(row, 1, 1) for row in missing_id_rows],
    ]
    check(
        "dedupe_requests",
        [
            (*row.values(), copy_count, variant_count)
            for row, copy_count, variant_count in expected
        ],
        app_logs=[redelivered, earliest, *tied_rows, *missing_id_rows],
    )


def test_slowest_requests(check):
    ranked_rows = [
        *[
            make_log_row_at(response_time_ms=ms)
            for ms in (2**40, 900, 800, 700, 600, 500)
        ],
        *[
            make_log_row_at(request_id=req_id, user_id=user_id)
            for req_id, user_id in [("B", 2), ("B", None), ("a", 1)]
        ],
        make_log_row_at(request_id=None),
        make_log_row_at(1, request_id="A"),
    ]
    columns = ("response_time_ms", "timestamp", "request_id", "user_id")
    top_ten = enumerate(
        ([row[name] for name in columns] for row in ranked_rows[:10]), 1
    )
    check(
        "slowest_requests",
        [
            *[("auth", MAR_1, rank, *values) for rank, values in top_ten],
            ("auth", MAR_2, 1, -1, "2025-03-02T00:00:00", "req_1", 1),
        ],
        app_logs=[
            *reversed(ranked_rows),
            make_log_row_at(response_time_ms=900, level="WARN"),
            make_log_row_at(14, response_time_ms=-1),
            make_log_row("soon", response_time_ms=5_000),
        ],
    )


def test_latency_drift(check):
    daily_latencies = {
        0: [10, 20, 30, 40],
        1: [20, 50],
        2: [20, 20, 50, 50],
        4: [1],
        5: [2, None],
    }
    check(
        "latency_drift",
        [
            ("auth", MAR_2, 2, 4, 35.0, 25.0, 0.5),
            ("auth", MAR_3, 4, 2, 35.0, 35.0, 0.0),
            ("auth", date(2025, 3, 6), 1, 1, 2.0, 1.0, 1.0),
        ],
        app_logs=[
            make_log_row_at(24 * day, response_time_ms=ms)
            for day in daily_latencies
            for ms in daily_latencies[day]
        ],
    )


def test_latency_histogram(check):
    latencies = [-500, -1, 0, 99, 100, 9_999, 10_000, 10_001, 2**62, None]
    rows = [make_log_row("soon", response_time_ms=ms, level=None) for ms in latencies]
    buckets = [(-1, 2, 0, 0.2), (0, 2, 0, 0.4), (100, 2, 1, 0.6), (9_900, 1, 0, 0.7)]
    buckets += [(10_000, 1, 0, 0.8), (10_001, 2, 0, 1.0)]
    check(
        "latency_histogram",
        [("auth", *bucket) for bucket in buckets],
        app_logs=[*rows, make_log_row_at(level="ERROR"), make_log_row_at(service=None)],
    )


def test_rolling_error_rate(check):
    rows = [
        make_log_row_at(0.5, level="ERROR"),
        make_log_row_at(0, level=None),
        make_log_row_at(23.75),
        make_log_row_at(24),
        make_log_row_at(48, level="ERROR"),
    ]
    expected = {
        0: (2, 1, 1 / 2, 1 / 2),
        23: (3, 1, 1 / 3, 1 / 3),
        24: (2, 0, 0.0, 1 / 4),
    }
    expected[48] = 1, 1, 1.0, 2 / 5
    check(
        "rolling_error_rate",
        [
            ("auth", BASE_TIME + timedelta(hours=hour), *metrics)
            for hour, metrics in expected.items()
        ],
        app_logs=[*rows, make_log_row("soon", level="ERROR")],
    )


def test_anomalous_service_hours(check):
    counts_by_service = {
        "on the limit": [2] * 6 + [8],
        "beyond it": [2] * 6 + [9],
        "too few peers": [2] * 5 + [50],
        "even": [1, 18, 19, 20, 21, 22, 23, 32],
    }
    check(
        "anomalous_service_hours",
        [
            ("beyond it", BASE_TIME + timedelta(days=6), 9, 2.0, 0.0),
            ("even", BASE_TIME, 1, 20.5, 2.0),
        ],
        app_logs=[
            make_log_row_at(24 * day, service=service)
            for service, daily_counts in counts_by_service.items()
            for day, count in enumerate(daily_counts)
            for _ in range(count)
        ],
    )


def test_error_drivers(check):
    # The baseline error rate is 25% of 800 rows, so a slice needs at least 2 errors and a 50% rate.
    groups = [
        ({"service": "on both limits"}, 2, 2),
        ({"service": "too few errors"}, 1, 0),
        ({"service": "too low a share"}, 10, 11),
        ({"service": None, "method": "PUT", "endpoint": "/x"}, 187, 0),
        ({"service": None}, 0, 587),
    ]
    rows = [
        make_log_row_at(level=level, **dimensions)
        for dimensions, error_count, non_error_count in groups
        for level in ["ERROR"] * error_count + [None] * non_error_count
    ]
    slices = [("PUT", None), (None, "/x"), ("PUT", "/x")]
    check(
        "error_drivers",
        [
            ("on both limits", None, None, 4, 2, 0.5, 2.0),
            *[(None, *dimensions, 187, 187, 1.0, 4.0) for dimensions in slices],
        ],
        http_logs=rows,
    )


def test_error_signatures(check):
    rows = [
        make_log_row_at(message=" Timeout\tafter 30 s\r\nat line 1"),
        make_log_row_at(1, message="timeout  AFTER 5 s", user_id=None),
        make_log_row("soon", message="Ärger 1.5 ٣", service=None),
        make_log_row_at(message=None),
    ]
    check(
        "error_signatures",
        [
            (
                "auth",
                "timeout after # s",
                2,
                1,
                BASE_TIME,
                BASE_TIME + timedelta(hours=1),
            ),
            (None, "Ärger #.# ٣", 1, 1, None, None),
            ("auth", None, 1, 1, BASE_TIME, BASE_TIME),
        ],
        http_logs=[
            *[row | {"level": "ERROR"} for row in rows],
            make_log_row_at(level="error", message="x"),
        ],
    )


def test_route_status_breakdown(check):
    statuses = [199, 200, 299, 300, 399, 400, 499, 500, 599, 600, None]
    rows = [
        make_log_row_at(method="GET", endpoint=f"/a/{n}/7?p=/1", status=s)
        for n, s in enumerate(statuses)
    ]
    check(
        "route_status_breakdown",
        [
            ("GET", "/a/{id}/{id}", 11, 2, 2, 2, 2, 3),
            (None, "{id}/v2/٣/", 1, 1, 0, 0, 0, 0),
            (None, "", 1, 1, 0, 0, 0, 0),
        ],
        http_logs=[
            *rows,
            *[
                make_log_row_at(endpoint=path, status=200)
                for path in ("1/v2/٣/", "?x", None)
            ],
        ],
    )


def test_metrics_version_diff(check):
    cutoff = datetime(2025, 3, 3)
    check(
        "metrics_version_diff",
        [
            (MAR_1, "auth", "revised", 1, 2, 100.0, 200.0),
            (MAR_1, "new", "added", None, 1, None, 100.0),
        ],
        app_logs=[
            make_log_row_at(received_at=cutoff - timedelta(microseconds=1)),
            make_log_row_at(received_at=cutoff, response_time_ms=300),
            make_log_row_at(received_at=cutoff, service="new"),
            make_log_row_at(service="same"),
            make_log_row_at(service="same", received_at=cutoff, response_time_ms=None),
        ],
    )


def test_running_plan_metrics(check):
    check(
        "running_plan_metrics",
        [
            (MAR_1, "plus", 1, 1, None, None, None),
            (MAR_2, None, 1, 1, 100.0, 0, 0.0),
            (MAR_3, "plus", 3, 4, 200.0, 1, 0.25),
        ],
        app_logs=[
            make_log_row("soon", level=None, response_time_ms=None),
            make_log_row_at(24, user_id=None),
            *[make_log_row_at(48)] * 2,
            make_log_row_at(48, level="ERROR", response_time_ms=400),
        ],
        app_users=make_user_rows((1, "plus")),
    )


def test_gate_failure_sources(check):
    rows_at_threshold = [
        make_log_row_at(response_time_ms=None),
        *[make_log_row_at(response_time_ms=10_000)] * 199,
    ]
    failing_rows = [
        *[make_log_row_at(24, level="DEBUG")] * 3,
        make_log_row_at(24),
        make_log_row_at(24, service=None, level="info"),
    ]
    check(
        "gate_failure_sources",
        [
            (MAR_2, "auth", "invalid_level_count", 4, 3, 0.75),
            (MAR_2, None, "invalid_level_count", 1, 1, 0.25),
            (MAR_2, None, "service_nulls_rate", 1, 1, 1.0),
        ],
        app_logs=rows_at_threshold + failing_rows,
    )


def test_delivery_lag_percentiles(check):
    rows = [
        make_log_row_at(received_at=BASE_TIME + timedelta(seconds=lag))
        for lag in range(-1, 99)
    ]
    check(
        "delivery_lag_percentiles",
        [(MAR_1, 100, 1, 48, 93, 97, 98), (MAR_2, 1, 0, *[50_400] * 4)],
        app_logs=[
            *rows,
            make_log_row_at(received_at=datetime(2025, 3, 2)),
            make_log_row("soon"),
        ],
    )
