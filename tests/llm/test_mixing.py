"""Tests for curriculum-based source mixing."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    create_corpus_df,
    collect_documents,
    create_edge_case_corpus_df,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import assert_same_rows, sample_dir
from tidemark.llm.mixing import Curriculum, mix_sources, plan_mix
from tidemark.llm.queries import source_mix


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    targets, remaining_budget = {}, volume * sum(sizes.values())
    caps = {source: max_epochs * size for source, size in sizes.items()}
    while pending_sources := [source for source in sizes if source not in targets]:
        scale = remaining_budget / sum(weights[source] for source in pending_sources)
        capped_targets = {
            s: caps[s] for s in pending_sources if scale * weights[s] > caps[s]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in pending_sources
        }
        remaining_budget -= sum(capped_targets.values())
    return targets


def make_equal_length_documents(**counts: int) -> list[tuple]:
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (doc_id, f"w{doc_id} " * 10, source) for doc_id, source in enumerate(sources)
    ]


def test_sample_meets_iteratively_redistributed_targets(spark):
    documents = load_sample_documents("sf0.01")
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += count_words(text)
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, 1.5, 2)

    rows = source_mix(spark, sample_dir("sf0.01")).collect()
    expected = [
        (doc_id, count_words(text), sizes[s], float(targets[s]))
        for doc_id, text, s in documents
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_training_order_follows_weight_schedules(spark):
    curriculum = Curriculum(
        {"early": (2, 0, 0), "steady": (1, 1, 1), "late": (0, 0, 2)}, 0.5
    )
    docs = create_corpus_df(
        spark,
        make_equal_length_documents(early=400, steady=600, late=400, unlisted=200),
    )
    order = [row.source for row in mix_sources(docs, curriculum).collect()]
    assert Counter(order) == {"early": 200, "steady": 400, "late": 200}
    # A quarter into the schedule, "early" has reached 3/4 of its weight integral and "steady" 1/4.
    assert Counter(order[:250]) == {"early": 150, "steady": 100}
    assert Counter(order[:400]) == {"early": 200, "steady": 200}

    positions = sorted(
        pos for row in plan_mix(docs, curriculum).collect() for pos in row.positions
    )
    assert positions == pytest.approx(10 * np.arange(800) + 5, abs=10)


def test_epochs_do_not_overlap_and_order_is_deterministic(spark, setting):
    docs = create_corpus_df(spark, make_equal_length_documents(web=100))
    curriculum = Curriculum([(1, 3)], 2.5, 3)
    order = [row.doc_id for row in mix_sources(docs, curriculum).collect()]
    assert sorted(order[:100]) == list(range(100)) != order[:100]
    assert order == (order[:100] * 3)[:250]
    setting("spark.sql.shuffle.partitions", "17")
    assert [
        row.doc_id for row in mix_sources(docs.repartition(5), curriculum).collect()
    ] == order


def test_assigns_schedules_to_sources_in_code_point_order_nulls_last(spark):
    documents = [
        (doc_id, "w " * 100, source)
        for doc_id, source in enumerate(["Z", "a", "é", None])
    ]
    plan_df = plan_mix(
        create_corpus_df(spark, documents),
        Curriculum([(4, 4), (3, 3), (2, 2), (1, 1)], 0.5),
    )
    assert [row.target for row in sorted(plan_df.collect())] == pytest.approx(
        [80, 60, 40, 20]
    )


def test_ranks_many_sources_and_redistributes_targets_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {f"site{i}": 3_000 // (i + 1) for i in range(4_000)}
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    documents = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(
        create_corpus_df(spark, documents), Curriculum([(5, 5), (2, 2), (1, 1)], 1.5, 2)
    )
    targets = {row.source: row.target for row in plan_df.collect()}
    assert targets == pytest.approx(reference_targets(sizes, weights, 1.5, 2))


def test_handles_edge_case_rows(spark):
    two_epoch_curriculum = Curriculum([(1, 2), (3, 0)], volume=5, max_epochs=2)
    plan_df = plan_mix(create_edge_case_corpus_df(spark), two_epoch_curriculum).select(
        "doc_id", "source", "taken"
    )
    assert_same_rows(
        plan_df.collect(),
        [
            (doc_id, s, 2 * count_words(text))
            for doc_id, text, s in make_edge_case_documents()
        ],
    )
    mixed_rows = collect_documents(
        mix_sources(create_edge_case_corpus_df(spark), two_epoch_curriculum)
    )
    assert_same_rows(
        mixed_rows,
        2 * [row for row in make_edge_case_documents() if count_words(row[1])],
    )

    assert plan_mix(create_corpus_df(spark, []), two_epoch_curriculum).collect() == []
    [null_text_row] = plan_mix(
        create_corpus_df(spark, [(1, None, None)]), two_epoch_curriculum
    ).collect()
    assert (null_text_row.target, null_text_row.taken) == (0, 0)


@pytest.mark.parametrize(
    "schedules", [[], [(1,)], [(0, 0)], [(1, -1)], [(1, 1), (1, 1, 1)]]
)
def test_rejects_invalid_schedules(schedules):
    with pytest.raises(ValueError):
        Curriculum(schedules)
