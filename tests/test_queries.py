"""Compare every registered query that has a SQL equivalent against DuckDB."""

import pytest

from tests.support import assert_matches_sql, sample_dir
from tidemark.queries.registry import QUERIES, get_query_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_tables(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_query_sql(name)
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_tables(spark, name):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, get_query_sql(name))


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, empty_dir, get_query_sql(name))
    else:
        assert result_df.isEmpty()
