"""Tests for the label model on simulated votes and the classifier on held-out texts. All toxic texts are synthetic."""

import random

import numpy as np
import pytest

from cardlake.llm.toxicity.classifier import train_toxicity
from cardlake.llm.toxicity.label_model import LabelModel
from cardlake.sources.literals import create_local_df
from tests.llm.corpus import (
    make_documents,
    generate_text,
    with_edge_case_rows,
    make_word,
)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def make_toxic_text(seed, insults):
    rng = random.Random(seed)
    words = generate_text(seed, rng.randrange(20, 400)).split() + rng.choices(
        insults, k=4 * bool(insults)
    )
    rng.shuffle(words)
    return " ".join(words)


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.15
    recalls = np.array([0.8, 0.6, 0.7, 0.5])
    false_positive_rates = np.array([0.02, 0.01, 0.05, 0.1])
    votes = rng.random((len(is_toxic), 4)) < np.where(
        is_toxic[:, None], recalls, false_positive_rates
    )
    correlated_votes = votes[:, 3] ^ (rng.random(len(is_toxic)) < 0.01)
    vote_patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]).astype(int),
        axis=0,
        return_counts=True,
    )
    model = LabelModel.fit(vote_patterns, counts, np.full(len(counts), np.nan))

    assert model.prior[1] == pytest.approx(0.15, abs=0.03)
    assert model.firing_rates()[:, :4] == pytest.approx(
        np.stack([false_positive_rates, recalls]), abs=0.08
    )
    assert model.correlations()[3, 4] > 0.9 > 0.2 > abs(model.correlations()[0, 1])
    independent_posterior, correlated_posterior = model.posterior(
        np.array([[1, 1, 0, 0, 0], [0, 0, 0, 1, 1]])
    )
    assert independent_posterior > 0.8 > 0.2 > correlated_posterior


def test_detects_known_and_unknown_insults_in_held_out_texts(spark):
    insult_groups = {
        0: ["idiot", "Moron!", "scum", "pathetic"],
        1: [f"zorgl{make_word(i)}" for i in range(500)],
    }
    rows = [
        (doc_id, make_toxic_text(doc_id, insult_groups.get(doc_id % 11, [])))
        for doc_id in range(900)
    ]
    train_labels = [
        (doc_id, int(doc_id % 11 in insult_groups)) for doc_id in range(300)
    ]
    edge_case_labels = [train_labels[0], (0, 0), (None, 1), (5, None), (10**9, 1)]
    model = train_toxicity(
        make_documents(spark, [*rows, rows[0], (None, None)]),
        labels(spark, train_labels + edge_case_labels),
    )

    scores = dict(model.score(make_documents(spark, rows[300:])).collect())
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == {
        n for n in scores if n % 11 in insult_groups
    }
    edge_case_rows = with_edge_case_rows([generate_text("long", 200_000)])
    assert [
        0 <= row.score < 0.5
        for row in model.score(make_documents(spark, edge_case_rows)).collect()
    ] == [True] * len(edge_case_rows)


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    insults = ["idiot", "loser", "scum", "shut up", "grobnak grobnak"]
    rows = [
        (doc_id, make_toxic_text(doc_id, [] if doc_id % 6 else insults))
        for doc_id in range(900)
    ]
    model = train_toxicity(make_documents(spark, rows), labels(spark, []))
    eval_rows = [
        (1, make_toxic_text(1, [])),
        (2, make_toxic_text(1, ["grobnak"])),
        (3, make_toxic_text(1, insults[:3])),
    ]
    clean_score, unlisted_score, listed_score = (
        score
        for _, score in sorted(model.score(make_documents(spark, eval_rows)).collect())
    )
    assert clean_score < 0.1 and unlisted_score > 5 * clean_score and listed_score > 0.5


def test_handles_non_toxic_or_empty_corpus(spark):
    clean_df = make_documents(spark, with_edge_case_rows([generate_text(1, 50)]))
    for docs_df in (clean_df, make_documents(spark, [])):
        model = train_toxicity(docs_df, labels(spark, [(0, 0)]))
        assert all(0 <= row.score < 0.5 for row in model.score(clean_df).collect())
    assert model.score(docs_df).collect() == []
