"""Small edge-case tables with ties, nulls, duplicates, boundary values and malformed text.

All data is synthetic, including the corrupted lines and messages.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import make_log_row, write_tables
from tidemark.sources.marks import WATERMARK_KEY
from tidemark.sources.schemas import LOG_SCHEMA
from tidemark.sources.tables import LOG_FIELDS

_START_DATE = datetime(2025, 2, 20)
_NUM_DAYS = 22
# Batches on other days are clean enough to pass the quality gate.
_DIRTY_DAYS = (14, 19, 21)
# Gaps between events fall exactly on, and one second past, the session and recovery thresholds.
_SECONDS = (0, 1, 59, 60, 300, 301, 1800, 1801, 3599)
# 02:00 on 9 March 2025 does not exist in the test session's time zone (DST gap).
_HOURS = (0, 2, 3, 12, 23)
_SERVICES = (
    ["auth"] * 8 + ["lookup"] * 3 + ["", "Auth", "auth ", "übersetzer", "𝒳", "～"]
)
_USERS = [7] * 6 + [None, -1, 2**63 - 1, *range(1, 12)]
INVALID_TIMESTAMPS = (
    None,
    "",
    "soon",
    "2025-02-30T10:00:00",
    "2025-03-01T24:00:00",
    "2025-03-01T23:59:60",
    "2025-03-01 10:00:00",
    "2025-03-01T10:00:00Z",
    "2025-03-01T10:00:00.5",
    "2025-03-01T10:00:00\n",
    " 2025-03-01T10:00:00",
    "2025-3-1T10:00:00",
    "２０２５-03-01T10:00:00",
)
_EPOCH_BOUNDARY_TIMESTAMPS = (
    "1970-01-01T00:00:00",
    "1969-12-31T23:59:59",
    "1969-12-31T23:55:01",
)
_EXTREME_TIMESTAMPS = (
    "0001-01-01T00:00:00",
    "1582-10-10T00:00:00",
    "9999-12-31T23:59:59",
)
_MESSAGES = (
    None,
    "",
    "\nonly a second line",
    "Timeout after 30 ms\n\tat a.b(c:1)",
    "timeout  after\t4500 MS \r\n\tat d.e(f:22)",
    "GRÖSSE 12 über Limit",
    "grÖsse ١٢ über limit",
)
_ENDPOINTS = (
    None,
    "",
    "/a/1/2/",
    "/a/12x?id=3/4",
    "12",
    "/a//007",
    "?",
    "/A/١",
    "/a/5\n",
    "/pay",
)
EDGE_CASE_LINES = (
    "",
    " \t ",
    "plain text",
    "null",
    "42",
    '[{"service": "auth"}]',
    '{"service": "auth"',
    '{"service": "auth"} trailing',
    '{"service": "auth"}{"service": "auth"}',
    '{"service": "auth"},{"end": 0}]',
    "{'service': 'auth'}",
)
_SCHEMA_DRIFT_OVERRIDES = (
    {},
    {},
    {"response_time_ms": "12"},
    {"response_time_ms": 12.0},
    {"response_time_ms": 2**63},
    {"response_time_ms": -1},
    {"response_time_ms": None},
    {"service": 5, "level": True},
    {"service": {"service": "x"}, "request_id": ["a"]},
    {"Level": "ERROR", "cpu.load": 0.5, "größe": 1, "": None, 'a"b\\': " x"},
    {"level": "error"},
)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write all tables to ``output_dir``. The rows are deterministic for a given seed."""
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        app_logs=_generate_logs(rng, 2_500),
        http_logs=[_generate_web_row(rng, row) for row in _generate_logs(rng, 600)],
        log_lines=_assign_line_ids(_generate_production_lines(rng)),
        canary_lines=_assign_line_ids(_generate_canary_lines(rng)),
        app_users=_generate_users(rng),
        user_changes=_generate_cdc_events(rng),
        schema_files=_build_schema_files(),
        state_files=_build_state_files(),
    )


def _generate_timestamp(rng: random.Random, day: int) -> datetime:
    hours = rng.choice(_HOURS)
    seconds = rng.choice(_SECONDS)
    return _START_DATE + timedelta(days=day, hours=hours, seconds=seconds)


def _generate_valid_row(rng: random.Random, day: int) -> dict:
    event_time = _generate_timestamp(rng, day)
    service = rng.choice(_SERVICES)
    delay = rng.choice([0] * 8 + [3_600, 3_600.000001, -3_600, -3_601, 90_000])
    return {
        "request_id": rng.choice(
            [None, "", "req_hot", *[f"req_{rng.randrange(900)}"] * 6]
        ),
        "timestamp": event_time.isoformat(),
        "service": service,
        "level": (
            None
            if service == "～"
            else rng.choice(["INFO", "INFO", "WARN", "ERROR", None])
        ),
        "response_time_ms": rng.choice(
            [0, 99, 100, 10_000, *[rng.randrange(1, 400)] * 12]
        ),
        "user_id": rng.choice(_USERS),
        "received_at": event_time + timedelta(seconds=delay),
    }


def _generate_logs(rng: random.Random, num_events: int) -> list[dict]:
    rows = []
    for _ in range(num_events):
        day = rng.randrange(_NUM_DAYS)
        row = _generate_valid_row(rng, day)
        if rng.random() < 0.05:
            row["timestamp"] = rng.choice(
                INVALID_TIMESTAMPS + _EPOCH_BOUNDARY_TIMESTAMPS
            )
        if day in _DIRTY_DAYS and rng.random() < 0.4:
            row |= rng.choice(
                [
                    {"service": None},
                    {"response_time_ms": rng.choice([None, -1, 10_001, 2**32, 2**45])},
                    {"level": rng.choice(["error", "DEBUG", "ERROR "])},
                    (
                        {"timestamp": "2026-03-16T19:07:16"}
                        if day == _NUM_DAYS - 1
                        else {}
                    ),
                ]
            )
        rows.append(row)
        for days_later in rng.choice([()] * 12 + [(0,), (1,), (0, 2, 2)]):
            rows.append(
                row | {"received_at": row["received_at"] + timedelta(days=days_later)}
            )
    # A single null fails a small batch on its own, but passes once later batches lower the null rate.
    rows.append(
        _generate_valid_row(rng, 3)
        | {"service": None, "timestamp": "2025-02-23T23:59:58"}
    )
    rows[-1]["received_at"] = datetime(2025, 2, 23, 23, 59, 59)
    # A batch with no valid timestamps produces an empty run.
    rows.append(_generate_valid_row(rng, -5) | {"timestamp": None})
    # Simulate extreme timestamps from uninitialized clocks.
    for timestamp in _EXTREME_TIMESTAMPS:
        rows.append(
            make_log_row(
                timestamp, received_at=_START_DATE + timedelta(days=_NUM_DAYS + 3)
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_web_row(rng: random.Random, row: dict) -> dict:
    endpoint = rng.choice(_ENDPOINTS)
    return row | {
        "level": "ERROR" if endpoint == "/pay" else row["level"],
        "method": rng.choice(["GET", "GET", "get", None]),
        "endpoint": endpoint,
        "status": rng.choice([None, 0, 199, 200, 299, 300, 404, 500, 599, 600]),
        "message": rng.choice(_MESSAGES),
    }


def _to_json_line(rng: random.Random, row: dict, overrides: dict) -> str:
    field_names = [
        name for name in LOG_FIELDS if row[name] is not None or rng.random() < 0.5
    ]
    record = {name: row[name] for name in field_names}
    entries = list((record | overrides).items())
    rng.shuffle(entries)
    separators = rng.choice([(",", ":"), (" , ", " :\t")])
    text = json.dumps(
        dict(entries), ensure_ascii=rng.random() < 0.5, separators=separators
    )
    return rng.choice(["", " "]) + text + rng.choice(["", " ", "\r"])


def _generate_production_lines(rng: random.Random) -> list[tuple[str, str]]:
    extras = [
        {},
        {},
        {"context": {"service": 1, "level": "ERROR"}},
        {"note": 1},
        {"note": 1.5},
    ]
    file_names = [
        "2025-02-20/a.jsonl",
        "2025-02-20/b c+d%20=e.jsonl",
        "_hidden",
        "2025",
    ]
    file_names += ["", "..", "größe/*[~]:日本", "a._COPYING_"]
    lines = list(EDGE_CASE_LINES)
    for _ in range(400):
        row = _generate_valid_row(rng, rng.randrange(8))
        if rng.random() < 0.1:
            row["timestamp"] = rng.choice(
                INVALID_TIMESTAMPS + _EPOCH_BOUNDARY_TIMESTAMPS
            )
        if rng.random() < 0.1:
            row["request_id"] = rng.choice(
                ['say "hi" ', "back\\", '\\" ', "123", "true", "a\nb"]
            )
        lines += [_to_json_line(rng, row, rng.choice(extras))] * rng.choice(
            [1, 1, 1, 2]
        )
    return [(rng.choice(file_names), line) for line in lines]


def _generate_canary_lines(rng: random.Random) -> list[tuple[str, str]]:
    lines = [("broken.jsonl", line) for line in EDGE_CASE_LINES]
    lines += [("blank.jsonl", " "), ("bare.jsonl", "{}"), ("build-0.jsonl", "{cut off")]
    for build_id, drift in enumerate(_SCHEMA_DRIFT_OVERRIDES * 2):
        drift_rate = 1 if build_id < len(_SCHEMA_DRIFT_OVERRIDES) else 0.3
        for _ in range(15):
            overrides = drift if rng.random() < drift_rate else {}
            lines.append(
                (
                    f"build-{build_id}.jsonl",
                    _to_json_line(rng, _generate_valid_row(rng, 1), overrides),
                )
            )
    return lines


def _assign_line_ids(lines: list[tuple[str, str]]) -> list[dict]:
    return [
        {"line_id": i, "file_name": name, "line": text}
        for i, (name, text) in enumerate(lines)
    ]


def _generate_users(rng: random.Random) -> list[dict]:
    plans = ["plus", "plus", "team", "", "Plus ", "größer", None]
    timestamps = [
        None,
        datetime(2024, 11, 3, 5, 30),
        datetime(2025, 3, 9, 2, 30, 0, 123_456),
    ]
    rows = [
        {
            "user_id": user_id,
            "plan": rng.choice(plans),
            "created_at": rng.choice(timestamps),
        }
        for user_id in [
            None,
            None,
            -(2**63),
            2**63 - 1,
            7,
            7,
            3,
            3,
            99,
            99,
            *range(1, 9),
        ]
    ]
    return rows + rows[3:6]


def _generate_cdc_events(rng: random.Random) -> list[dict]:
    rows = [
        {
            "change_id": change_id,
            "user_id": rng.choice([7, 7, 7, 7, 7, 7, 1, 2, 10, 500]),
            "change_type": rng.choice(
                ["insert", "update", "update", "delete", "DELETE"]
            ),
            "plan": rng.choice(["plus", "plus", "plus", "team", "", None]),
            "changed_at": _generate_timestamp(rng, rng.randrange(3, _NUM_DAYS, 7))
            + timedelta(microseconds=rng.choice([0, 0, 1, -1])),
        }
        for change_id in range(300)
    ]
    return rng.sample(rows + rows[::9], k=len(rows) + len(rows[::9]))


def _build_schema_files() -> list[dict]:
    fields_with_duplicates = [
        {"name": "service", "type": "bigint", "nullable": True},
        {"name": "service", "type": "double", "nullable": False},
        {"name": "cpu.load", "type": "double", "nullable": False},
    ]
    bodies = {
        "current": json.dumps(LOG_SCHEMA.to_document()),
        "twice": json.dumps({"fields": fields_with_duplicates}),
        "no_list": json.dumps({"version": "v9", "fields": "service"}),
        "garbled": "{not json",
    }
    return [{"schema_name": name, "body": body} for name, body in bodies.items()]


def _build_state_files() -> list[dict]:
    watermarks = [
        "2025-03-09T02:30:00",
        "2025-03-01T12:00:00",
        "2031-01-01T00:00:00",
        *_EPOCH_BOUNDARY_TIMESTAMPS,
    ]
    watermarks += [
        "2025-03-01 12:00",
        "2025-02-30T00:00:00",
        "",
        None,
        20250301,
        {"a": 1},
    ]
    bodies = [
        json.dumps({WATERMARK_KEY: watermark}, indent=2)
        for watermark in watermarks + watermarks[:1]
    ]
    bodies += [None, "", "[]", "{cut off", '{"other": "2025-03-01T00:00:00"}']
    return [{"consumer": f"job-{i}", "body": body} for i, body in enumerate(bodies)]
