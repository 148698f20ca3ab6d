"""Helpers for building small test tables and comparing results against DuckDB."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import build_session
from tidemark.sources.schemas import LOG_SCHEMA
from tidemark.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def start_session(base_dir: Path) -> SparkSession:
    """Start a small local session in a DST time zone; results must not depend on the zone."""
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, so reduce allocation and compilation overhead.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[3]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_dir(name: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_log_row(timestamp: str | None = "2025-03-01T10:00:00", **changes) -> dict:
    """Build a valid log row, then apply ``changes`` as field overrides.

    ``received_at`` defaults to the event time, or to a fixed date if that cannot be parsed.
    """
    try:
        received_at = datetime.fromisoformat(timestamp).replace(tzinfo=None)
    except (TypeError, ValueError):
        received_at = datetime(2025, 3, 1)
    return {
        "request_id": "req_1",
        "timestamp": timestamp,
        "service": "auth",
        "level": "INFO",
        "response_time_ms": 100,
        "user_id": 1,
        "received_at": received_at,
        **changes,
    }


def json_line(timestamp: str | None = "2025-03-01T10:00:00", **changes) -> str:
    """Serialise a :func:`make_log_row` row in the logger's JSON format.

    Keys in ``changes`` that are not in the schema become extra fields.
    """
    row = make_log_row(timestamp)
    return json.dumps({name: row[name] for name in LOG_SCHEMA.names} | changes)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    """Write a JSON Lines file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_rows(path: Path, rows: Iterable[Mapping], name: str = "app_logs") -> None:
    """Write a Parquet file with the named table's schema, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, rows), path)


def get_parquet_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a directory, to detect rewrites."""
    files = Path(directory).rglob("*.parquet")
    return {str(file.relative_to(directory)): file.stat().st_mtime_ns for file in files}


class Outage(Exception):
    """A simulated failure injected by a test."""


def break_down(*_, **__):
    """Raise :class:`Outage`; patch this over any step to inject a failure."""
    raise Outage


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the named table's schema; missing keys become null."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named table's schema."""
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir``; tables not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), name)
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its rows."""
    return connect(data_dir).sql(statement).fetchall()


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted((tuple(row) for row in result.collect()), key=_row_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_percentile(
    value: int, values: Iterable[int], percent: int, slack: float = 0
) -> None:
    """Assert that ``value`` is the nearest-rank percentile, within relative rank error ``slack``."""
    ordered = sorted(values)
    rank = -(-len(ordered) * percent // 100)
    rank_tolerance = int(len(ordered) * slack)
    allowed = ordered[max(rank - 1 - rank_tolerance, 0) : max(rank, 1) + rank_tolerance]
    assert (
        value in allowed
    ), f"p{percent} of {len(ordered)} values is {value}, not in {allowed}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a result's column names, types and rows match those of a DuckDB statement."""
    connection = connect(data_dir)
    expected = connection.sql(statement)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    columns = list(zip(expected.columns, types))
    assert result.dtypes == columns, f"{result.dtypes} != {columns}"
    assert_same_rows(result.collect(), expected.fetchall())


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]
