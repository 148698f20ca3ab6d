"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, sample_dir

Document = tuple[int | None, str | None, str | None]

_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
_SYLLABLES = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiouä"]
# Names the operators use for output or intermediate columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"row key group lane draw amount before block root fingerprint text_sha256 keep_id".split(),
    *"kept place position size target site line numbers result votes tree length".split(),
    "with.dot",
    "with space",
)


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences and paragraphs of synthetic words, different for each seed."""
    rng = random.Random(seed)
    parts = []
    new_sentence = True
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.capitalize() if new_sentence else word) + separator)
        new_sentence = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls in each column, empty and long texts, and duplicate IDs and rows."""
    return [
        (1, prose(1), "a"),
        (2, prose(1), "b"),
        (3, None, "a"),
        (4, "", None),
        (5, " \t\n", "a"),
        (6, prose(6, 60_000), "b"),
        (7, prose(7), None),
        (7, prose(7), None),
        (8, prose(8), "a"),
        (8, prose(9), "c"),
        (None, prose(10), "c"),
        (None, prose(1), "a"),
        (None, None, None),
        (-(2**63), "Ünïcödé 日本語のテキスト 🙂\x00\r\nend", "é"),
    ]


def make_documents(texts: Iterable[str | None], source: str = "web") -> list[Document]:
    """Build documents for a single source with sequential IDs starting at zero."""
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def _table(documents: Sequence[Document]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in documents], _SCHEMA
    )


def create_corpus_df(spark: SparkSession, documents: Sequence[Document]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and ``source`` columns."""
    return spark.createDataFrame(_table(documents))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of :data:`CONFLICTING_COLUMN_NAMES`, set to its own name."""
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


def create_edge_case_corpus_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from :func:`make_edge_case_documents` with all conflicting columns added."""
    return with_conflicting_columns(create_corpus_df(spark, make_edge_case_documents()))


def collect_documents(result_df: DataFrame) -> list[Document]:
    """Collect documents, asserting that the :func:`create_edge_case_corpus_df` columns are preserved."""
    assert result_df.columns == [*_SCHEMA.names, *CONFLICTING_COLUMN_NAMES]
    rows = result_df.collect()
    assert all(row[3:] == CONFLICTING_COLUMN_NAMES for row in rows)
    return [row[:3] for row in rows]


def write_documents(output_dir: Path, documents: Sequence[Document]) -> str:
    """Write only the documents table to ``output_dir`` and return the directory path."""
    pq.write_table(_table(documents), output_dir / "documents.parquet")
    return str(output_dir)


def load_sample_documents(scale_factor: str) -> list[Document]:
    """Load the sample documents for the given scale factor."""
    table = pq.read_table(
        Path(sample_dir(scale_factor), "documents.parquet"), columns=_SCHEMA.names
    )
    return list(zip(*table.to_pydict().values()))


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame matches a DuckDB query over the documents in ``data_dir``."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(query)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
