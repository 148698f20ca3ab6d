"""Shared fragments of the DuckDB reference SQL that tests use to verify query results."""


def valid_time(expr: str) -> str:
    """Build an expression that strictly parses ``expr`` as a timestamp; null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' "
        f"THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%S') END"
    )


def format_time(expr: str) -> str:
    """Build an expression that formats the timestamp ``expr`` as an ISO 8601 watermark string."""
    return f"replace(CAST({expr} AS VARCHAR), ' ', 'T')"


def with_times(table: str) -> str:
    """Build a subquery that adds ``event_time`` and ``event_date`` to a log table."""
    event_time_sql = f"SELECT *, {valid_time('timestamp')} AS event_time FROM {table}"
    return f"(SELECT *, CAST(event_time AS DATE) AS event_date FROM ({event_time_sql}))"


def exact_percentile(column: str, percentile: int) -> str:
    """Build an aggregate for the exact nearest-rank percentile of a column without nulls."""
    return f"list_sort(list({column}))[({percentile} * count(*) + 99) // 100]"


def json_kind(expr: str) -> str:
    """Build an expression for the type name of a JSON value; null if the value is missing."""
    return f"""CASE json_type({expr})
        WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array' WHEN 'DOUBLE' THEN 'double'
        ELSE CASE WHEN TRY_CAST(CAST({expr} AS VARCHAR) AS BIGINT) IS NOT NULL THEN 'bigint'
                  WHEN {expr} IS NOT NULL THEN 'double' END END"""


def json_object(expr: str) -> str:
    """Build an expression that casts ``expr`` to JSON; null unless it is exactly one object."""
    return (
        f"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\\s*[{{]') "
        f"THEN CAST({expr} AS JSON) END"
    )


def parsed_lines(table: str) -> str:
    """Build a subquery that adds ``doc`` and the six typed fields to a table's non-blank lines."""

    def extract_field(name: str, data_type: str) -> str:
        actual_type = json_kind(f"(doc -> '{name}')")
        return f"CASE WHEN {actual_type} = '{data_type}' THEN CAST(doc ->> '{name}' AS {data_type}) END AS {name}"

    fields = [
        extract_field(name, "string")
        for name in ("request_id", "timestamp", "service", "level")
    ]
    fields += [
        extract_field(name, "bigint") for name in ("response_time_ms", "user_id")
    ]
    return f"""(
        SELECT *, {", ".join(fields)}
        FROM (SELECT *, {json_object("line")} AS doc FROM {table}
              WHERE trim(line, ' ' || chr(9)) <> ''))"""


def top_level_values(table: str) -> str:
    """Build a subquery listing the ``field`` and ``kind`` of each line's top-level JSON values."""
    return f"""(
        SELECT file_name, entry.key AS field, {json_kind("entry.value")} AS kind
        FROM (SELECT file_name, {json_object("line")} AS doc FROM {table}) AS line,
             json_each(line.doc) AS entry)"""


APP_LOGS = with_times("app_logs")
TIMED_LOGS = f"(SELECT * FROM {APP_LOGS} WHERE event_time IS NOT NULL)"
IS_COMPLETE = "service IS NOT NULL AND response_time_ms IS NOT NULL"
FIELDS = "request_id, timestamp, service, level, response_time_ms, user_id"

# Matches :func:`parsed_lines` rows with a type mismatch: a field is null but its JSON value is not.
IS_MISTYPED = " OR ".join(
    f"({name} IS NULL AND json_type(doc -> '{name}') <> 'NULL')"
    for name in FIELDS.split(", ")
)

EXPECTED_FIELDS = """(
    SELECT unnest(['timestamp', 'service', 'level', 'request_id']) AS field, 'string' AS expected
    UNION ALL SELECT unnest(['response_time_ms', 'user_id']), 'bigint')"""

FIELD_LISTS = """list_filter(
        ['level', 'request_id', 'response_time_ms', 'service', 'timestamp', 'user_id'],
        lambda name: NOT list_contains(coalesce(list(DISTINCT field), []), name)) AS missing_fields,
    list_sort(coalesce(list(DISTINCT field) FILTER (field IS NOT NULL AND expected IS NULL), []))
        AS extra_fields,
    list_sort(coalesce(list(DISTINCT field) FILTER (kind <> 'null' AND kind <> expected), []))
        AS mistyped_fields"""

FIELD_TYPE = """CASE
    WHEN count(DISTINCT nullif(kind, 'null')) = 1 THEN min(nullif(kind, 'null'))
    WHEN bool_and(nullif(kind, 'null') IN ('bigint', 'double')) THEN 'double'
    ELSE 'string' END"""

ERROR_COUNT = "count(*) FILTER (level = 'ERROR')"
_VOLUME_METRICS = (
    "count(*) AS total_logs, avg(response_time_ms) AS avg_response_time_ms"
)
_ERROR_METRICS = """CAST(sum(CAST(level = 'ERROR' AS INT)) AS BIGINT) AS error_count,
    sum(CAST(level = 'ERROR' AS INT)) / count(*) AS error_rate"""
METRICS = f"{_VOLUME_METRICS}, {_ERROR_METRICS}"
METRICS_WITH_P95 = f"{_VOLUME_METRICS}, {exact_percentile('response_time_ms', 95)} AS p95_response_time_ms, {_ERROR_METRICS}"

QUALITY_METRICS = """count(*) AS total_rows,
    count(*) FILTER (service IS NULL) AS service_nulls,
    count(*) FILTER (response_time_ms IS NULL) AS response_time_ms_nulls,
    count(*) FILTER (response_time_ms < 0) AS negative_response_time_count,
    count(*) FILTER (response_time_ms > 10000) AS response_time_over_10s_count,
    count(*) FILTER (level NOT IN ('INFO', 'WARN', 'ERROR')) AS invalid_level_count"""

FAILED_CHECKS = """list_filter([
    CASE WHEN NOT schema_ok THEN 'schema_ok' END,
    CASE WHEN service_nulls * 200 > total_rows THEN 'service_nulls_rate' END,
    CASE WHEN response_time_ms_nulls * 200 > total_rows THEN 'response_time_ms_nulls_rate' END,
    CASE WHEN negative_response_time_count > 0 THEN 'negative_response_time_count' END,
    CASE WHEN response_time_over_10s_count > 0 THEN 'response_time_over_10s_count' END,
    CASE WHEN invalid_level_count > 0 THEN 'invalid_level_count' END
    ], lambda name: name IS NOT NULL)"""
