"""Tests for removing boilerplate lines shared across many sites."""

import pytest

from tests.llm.support import (
    assert_matches_sql,
    create_corpus_df,
    collect_documents,
    get_executed_plan,
    create_edge_case_corpus_df,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, sample_dir
from tidemark.llm.line_dedup import remove_boilerplate_lines, find_boilerplate_hashes
from tidemark.llm.queries import (
    TEXTS_WITHOUT_BOILERPLATE_SQL,
    texts_without_boilerplate,
)


def test_sample_matches_sql_without_python_udfs(spark):
    result_df = texts_without_boilerplate(spark, sample_dir("sf0.01"))
    assert_matches_sql(result_df, sample_dir("sf0.01"), TEXTS_WITHOUT_BOILERPLATE_SQL)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_threshold_counts_distinct_sites_not_occurrences(
    spark, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    documents = [
        (1, "Menu\nFirst.\n\nTwo sites\nMenu", "a"),
        (2, "  Menu\r\n\nSecond.\nTwo sites", "b"),
        (3, "\nmenu\nMenu", None),
        *[(doc_id, "Own footer\nMenu", "a") for doc_id in range(4, 60)],
    ]
    rows = sorted(
        remove_boilerplate_lines(
            create_corpus_df(spark, documents), min_sites=3
        ).collect()
    )
    assert [(row.text, row.removed_lines) for row in rows] == [
        ("First.\n\nTwo sites", [0, 4]),
        ("\nSecond.\nTwo sites", [0]),
        ("\nmenu", [2]),
        *[("Own footer", [1])] * 56,
    ]


def test_exact_counts_correct_low_precision_sketch_estimates(spark):
    lines_df = spark.range(1, 900).selectExpr(
        "id AS line_hash", "explode(sequence(1, id)) AS n"
    )
    occurrences_df = lines_df.selectExpr("line_hash", "xxhash64(line_hash, n) AS site")
    boilerplate_df = find_boilerplate_hashes(
        occurrences_df.union(occurrences_df), min_sites=300, sketch_bits=6
    )
    assert sorted(row.line_hash for row in boilerplate_df.collect()) == list(
        range(300, 900)
    )


def test_handles_edge_case_rows(spark):
    cleaned_df = remove_boilerplate_lines(
        create_edge_case_corpus_df(spark), min_sites=2
    )
    expected = [
        (doc_id, "" if text == prose(1) else text, site)
        for doc_id, text, site in make_edge_case_documents()
    ]
    assert_same_rows(collect_documents(cleaned_df.drop("removed_lines")), expected)
    assert remove_boilerplate_lines(cleaned_df.limit(0)).columns == cleaned_df.columns
    assert remove_boilerplate_lines(create_corpus_df(spark, [])).collect() == []
