"""The quality classifier and its label model. The low-quality texts here are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    create_corpus_df,
    collect_documents,
    make_documents,
    create_edge_case_corpus_df,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, sample_dir
from tidemark.llm.quality import drop_low_quality, score_quality, train_quality_model
from tidemark.llm.queries import quality_scores
from tidemark.llm.weak_labels import ABSTAIN, CLEAN, JUNK, fit_label_model, votes_on


def junk(seed: int) -> str:
    words = prose(seed).split()
    variants = (
        "~~@ ".join(words),
        " ".join(f"{word.upper()}!!!" for word in words[:15] * 8),
        " / ".join(words),
        " ".join(word for word in words[:12] for _ in range(10)),
    )
    return variants[seed % len(variants)]


TRAINING_TEXTS = [*map(prose, range(100, 400)), *map(junk, range(60))]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        create_corpus_df(spark, make_documents(TRAINING_TEXTS)), max_examples=250
    )


def test_predictions_match_held_out_labels(spark):
    labels = pq.read_table(Path(sample_dir("sf0.01"), "labels.parquet")).to_pylist()
    predictions = {
        row.doc_id: row.kept
        for row in quality_scores(spark, sample_dir("sf0.01")).collect()
    }
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"] == 1])
        >= 0.99
    )
    assert (
        np.mean([predictions[row["doc_id"]] for row in labels if row["quality"] == 0])
        <= 0.05
    )


def test_scorer_generalises_to_unseen_documents(spark, model):
    texts = [*map(prose, range(1_000, 1_040)), *map(junk, range(2_000, 2_040))]
    retained_rows = drop_low_quality(
        create_corpus_df(spark, make_documents(texts)), model
    ).collect()
    assert sorted(row.doc_id for row in retained_rows) == list(range(40))


def test_duplicate_documents_do_not_change_scorer_weights(spark, model):
    docs = create_corpus_df(spark, make_documents(TRAINING_TEXTS + [junk(1)] * 180))
    model_with_duplicates = train_quality_model(docs, max_examples=250)
    assert (model_with_duplicates.scorer.weights == model.scorer.weights).all()


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(1)
    class_priors = np.array([0.7, 0.2, 0.1])
    accuracy = np.array(
        [
            [0.99, 0.92, 0.95, 0.97, 0.93, 0.98],
            [0.95, 0.90, 0.70, 0.15, 0.20, 0.30],
            [0.20, 0.15, 0.30, 0.90, 0.80, 0.95],
        ]
    )
    classes = rng.choice(3, 400_000, p=class_priors)
    is_correct = rng.random((400_000, 6)) < accuracy[classes]
    votes = np.where(is_correct == (classes == 0)[:, None], CLEAN, JUNK)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    label_model = fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), accuracy[1:] > 0.5
    )
    assert label_model.shares == pytest.approx(class_priors, abs=0.01)
    assert label_model.accuracy[0] == pytest.approx(accuracy[0], abs=0.01)
    assert label_model.accuracy[1:] == pytest.approx(accuracy[1:], abs=0.02)


def test_labelling_functions_overlap_on_junk_and_abstain_on_short_texts():
    assert all(votes_on(junk(seed).encode()).count(JUNK) >= 2 for seed in range(4))
    assert JUNK not in votes_on(prose(1).encode())
    assert set(votes_on(b"Two words")) == set(votes_on(b"")) == {ABSTAIN}


@pytest.mark.parametrize("copies_of_junk", [0, 300])
def test_clean_texts_are_retained_with_or_without_duplicated_junk(
    spark, copies_of_junk
):
    docs = create_corpus_df(
        spark, make_documents([*map(prose, range(150)), *[junk(1)] * copies_of_junk])
    )
    retained_rows = drop_low_quality(docs, train_quality_model(docs)).collect()
    assert sorted(row.doc_id for row in retained_rows) == list(range(150))


def test_edge_cases(spark, model):
    scored_rows = score_quality(create_edge_case_corpus_df(spark), model).collect()
    assert [row[:3] for row in scored_rows] == make_edge_case_documents()
    assert [
        row.quality_score for row in scored_rows if not (row.text or "").strip()
    ] == [0] * 4

    retained_rows = collect_documents(
        drop_low_quality(
            create_edge_case_corpus_df(spark),
            train_quality_model(create_edge_case_corpus_df(spark)),
        )
    )
    assert_same_rows(
        retained_rows,
        [row for row in make_edge_case_documents() if (row[1] or "").strip()],
    )


def test_model_trained_on_empty_corpus_retains_non_blank_texts(spark):
    untrained_model = train_quality_model(create_corpus_df(spark, []))
    assert score_quality(create_corpus_df(spark, []), untrained_model).collect() == []
    assert (
        drop_low_quality(
            create_corpus_df(spark, make_documents(["word", ""])), untrained_model
        ).count()
        == 1
    )
