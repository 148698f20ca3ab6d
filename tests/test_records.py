"""Compare JSON Lines parsing against Python's parser. Malformed lines are synthetic."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward_data import EDGE_CASE_LINES
from tests.support import create_df, json_line
from tidemark.operators.records import parse_lines
from tidemark.sources.schemas import LOG_SCHEMA, ExpectedField, ExpectedSchema

JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    dict: "struct",
    list: "array",
    type(None): "null",
}


def reference_json_type(value) -> str:
    if type(value) is int and -(2**63) <= value < 2**63:
        return "bigint"
    return JSON_TYPE_NAMES.get(type(value), "double")


def refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse_in_python(line: str, schema: ExpectedSchema) -> tuple:
    try:
        record = json.loads(line, parse_constant=refuse)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return (
            "broken" if line.strip(" \t") else "blank",
            [None] * len(schema.fields),
            None,
        )
    field_types = {name: reference_json_type(value) for name, value in record.items()}
    values = [
        record[f.name] if field_types.get(f.name) == f.type else None
        for f in schema.fields
    ]
    types_match = all(
        field_types.get(f.name) in (None, "null", f.type) for f in schema.fields
    )
    return "ok" if types_match else "mistyped", values, field_types


def assert_parsed_like_python(spark, lines, schema=LOG_SCHEMA):
    df = create_df(
        spark, "log_lines", [{"line_id": n, "line": x} for n, x in enumerate(lines)]
    )
    rows = parse_lines(df, schema).collect()
    assert len(rows) == len(lines)
    for row in rows:
        line = lines[row.line_id]
        values = [row[name] for name in schema.names]
        field_types = json.loads(row.shape or "null")
        assert (row.line_state, values, field_types) == parse_in_python(
            line, schema
        ), line
        assert row.corrupt_record == (None if row.line_state == "ok" else line)
        assert (row.is_record, row.is_broken) == (
            field_types is not None,
            row.line_state == "broken",
        )


def test_lines_that_are_not_a_single_json_object(spark):
    valid_line = json_line()
    suffixed_lines = [
        valid_line + suffix
        for suffix in (",", "]", "}", ",1", " // note", valid_line, "\r", "\x00")
    ]
    assert_parsed_like_python(
        spark, [*EDGE_CASE_LINES, *suffixed_lines, "{}", '{"a":1,}', "{a:1}", "1],[1"]
    )


def test_numbers_are_never_coerced(spark):
    numbers = [
        "0",
        "-0",
        "007",
        "+1",
        "1.",
        "1.0",
        "1e2",
        "1E400",
        '"5"',
        "true",
        "NaN",
        "null",
    ]
    numbers += [
        str(n) for n in (10**18 - 1, 2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 10**60)
    ]
    lines = [json_line(**{name: "@"}) for name in ("response_time_ms", "service")]
    assert_parsed_like_python(
        spark, [line.replace('"@"', n) for line in lines for n in numbers]
    )


def test_escapes_nesting_and_duplicate_keys(spark):
    lines = [
        r'{"service": "ü𝒳", "level": "a\"b\\", "request_id": "\/\n"}',
        json_line(service="ü𝒳").replace("level", f"l\\u{ord('e'):04x}vel"),
        '{"service": "first", "service": "last", "user_id": "x", "user_id": 4}',
        '{"context": {"service": "inner", "level": 1, "level": 2}, "Service": "other case"}',
        json_line(service='", "level": "ERROR'),
        json_line(service="x" * 200_000, trace="at a.b\n" * 50_000),
        json_line().replace("auth", "a\tb"),
    ]
    assert_parsed_like_python(spark, lines)


def test_truncations_and_single_character_mutations(spark):
    line, rng = json_line(), random.Random(0)
    lines = [line[:i] for i in range(len(line))]
    lines += [line[:i] + line[i + 1 :] for i in range(len(line))]
    lines += [line[:i] + c + line[i:] for i in range(len(line)) for c in '" ,:\\0-.}é']
    assert_parsed_like_python(spark, rng.sample(lines, len(lines)))


@pytest.mark.parametrize("order", [1, -1])
def test_custom_schema(spark, order):
    fields = (ExpectedField("cpu.name", "string"), ExpectedField("status", "bigint"))[
        ::order
    ]
    lines = [
        '{"cpu.name": "a", "status": -5}',
        '{"status":5,"cpu.name":"a"}',
        '{"status": "5"}',
    ]
    assert_parsed_like_python(spark, lines, ExpectedSchema("test", fields))


JSON_SCALARS = (
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=8)
)
FIELD_NAMES = st.sampled_from(LOG_SCHEMA.names) | st.text(max_size=4)
JSON_VALUES = (
    JSON_SCALARS
    | st.lists(JSON_SCALARS, max_size=2)
    | st.dictionaries(FIELD_NAMES, JSON_SCALARS, max_size=2)
)
JSON_LINES = st.builds(
    json.dumps, st.dictionaries(FIELD_NAMES, JSON_VALUES), ensure_ascii=st.booleans()
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(lines=st.lists(JSON_LINES, min_size=15, max_size=30))
def test_arbitrary_objects(spark, lines):
    assert_parsed_like_python(spark, lines)


def test_records_exceeding_parser_limits_are_marked_broken(spark):
    def make_json_values(length: int, depth: int, digits: int) -> list[str]:
        return [f'"{"x" * length}"', "[" * depth + "]" * depth, "9" * digits]

    extra_values = make_json_values(1_000_000, 500, 300) + make_json_values(
        21_000_000, 1_200, 1_200
    )
    lines = [
        {"line": f'{{"service": "auth", "extra": {value}}}'} for value in extra_values
    ]
    states = (
        parse_lines(create_df(spark, "log_lines", lines)).select("line_state").collect()
    )
    assert [row.line_state for row in states] == ["ok"] * 3 + ["broken"] * 3
