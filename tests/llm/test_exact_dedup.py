"""Tests for exact deduplication."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    assert_matches_sql,
    create_corpus_df,
    collect_documents,
    get_executed_plan,
    make_documents,
    create_edge_case_corpus_df,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, sample_dir
from tidemark.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitters,
    materialize_digests,
)
from tidemark.llm.queries import EXACT_COPY_GROUPS_SQL, exact_copy_groups

# A third of the documents share one text (the hot key); each remaining text appears twice.
SKEWED_DOCUMENTS = make_documents(
    "hot" if i % 3 == 0 else f"text {i // 3}" for i in range(600)
)


def test_sample_matches_sql_without_python_udfs(spark):
    result_df = exact_copy_groups(spark, sample_dir("sf0.01"))
    assert_matches_sql(result_df, sample_dir("sf0.01"), EXACT_COPY_GROUPS_SQL)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_small_sketch_finds_heavy_hitter_with_exact_count(spark):
    digests_df = materialize_digests(create_corpus_df(spark, SKEWED_DOCUMENTS))
    heavy_hitters = find_heavy_hitters(digests_df.repartition(5), counters=4).collect()
    assert len(heavy_hitters) <= 4
    assert (sha256(b"hot").hexdigest(), 597, 200) in [row[:3] for row in heavy_hitters]


@pytest.mark.parametrize("doc_id", [7, None])
def test_identical_hot_key_rows_stay_spread_across_partitions(spark, doc_id):
    docs = create_corpus_df(spark, [(doc_id, "hot", "web")] * 300).repartition(5)
    flagged_rows = (
        find_exact_duplicates(docs).withColumn("task", spark_partition_id()).collect()
    )
    assert Counter(row[1:4] for row in flagged_rows) == {
        (doc_id, 300, True): 1,
        (doc_id, 300, False): 299,
    }
    assert len({row.task for row in flagged_rows}) == 5
    assert drop_exact_duplicates(docs).collect() == [(doc_id, "hot", "web")]


@pytest.mark.parametrize("counters", [4, 10_000])
def test_deduplicates_frequent_and_rare_texts_consistently(spark, counters):
    max_ids = {text: doc_id for doc_id, text, _ in SKEWED_DOCUMENTS}
    counts = Counter(text for _, text, _ in SKEWED_DOCUMENTS)
    expected = [
        (
            doc_id,
            max_ids[text],
            counts[text],
            doc_id == max_ids[text],
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, _ in SKEWED_DOCUMENTS
    ]
    assert_same_rows(
        find_exact_duplicates(
            create_corpus_df(spark, SKEWED_DOCUMENTS), counters
        ).collect(),
        expected,
    )
    deduped_rows = drop_exact_duplicates(
        create_corpus_df(spark, SKEWED_DOCUMENTS), counters
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(max_ids.values())


def test_near_duplicates_are_not_dropped(spark):
    texts = [
        "a b",
        "A b",
        "a  b",
        "a b ",
        "é",
        "e\u0301",
        prose(1, 9_000),
        prose(1, 9_000) + ".",
    ]
    assert drop_exact_duplicates(
        create_corpus_df(spark, make_documents(texts))
    ).count() == len(texts)


@pytest.mark.parametrize("counters", [1, 10_000])
def test_handles_edge_case_rows(spark, counters):
    flagged_rows = (
        find_exact_duplicates(create_edge_case_corpus_df(spark), counters)
        .drop("text_sha256")
        .collect()
    )
    unique = [(doc_id, doc_id, 1, True) for doc_id in (5, 6, 8, 8, None, -(2**63))]
    duplicates = [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    empty = [(3, 4, 3, False), (4, 4, 3, True), (None, 4, 3, False)]
    assert_same_rows(
        flagged_rows, [*unique, *duplicates, *empty, (7, 7, 2, True), (7, 7, 2, False)]
    )

    deduped_rows = collect_documents(
        drop_exact_duplicates(create_edge_case_corpus_df(spark), counters)
    )
    assert_same_rows(
        deduped_rows,
        [make_edge_case_documents()[i] for i in (1, 3, 4, 5, 6, 8, 9, 10, 13)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_corpus_df(spark, [])).collect() == []
    assert drop_exact_duplicates(create_corpus_df(spark, [])).collect() == []
