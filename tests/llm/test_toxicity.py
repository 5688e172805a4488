"""Toxicity tests using held-out data and simulated labeling functions. Abusive text is synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    with_conflicting_columns,
)
from tidemart.llm.label_model import LabelModel
from tidemart.llm.queries import toxicity_scores
from tidemart.llm.tables import read_labels
from tidemart.llm.toxicity import ToxicityModel
from tidemart.llm.toxicity_voters import learn_word_lists

LABELS_SCHEMA = "doc_id long, toxic int"


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(50_000) < 0.2
    accuracies = np.array([0.9, 0.8, 0.85, 0.75, 0.7])
    votes = true_labels[:, None] == (rng.random((len(true_labels), 5)) < accuracies)
    correlated_votes = votes[:, 4] != (rng.random(len(true_labels)) < 0.02)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]), axis=0, return_counts=True
    )
    missing_labels = np.full(len(patterns), np.nan)
    model = LabelModel.fit(
        patterns, counts, missing_labels, guess=patterns.mean(axis=1) > 0.5
    )

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies[:5] == pytest.approx(accuracies, abs=0.03)
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.9 > 0.1 > abs(model.correlations[0, 1])
    baseline, with_correlated_vote = model.posterior(
        np.array([[0, 0, 1, 1, 1, 0], [0, 0, 1, 1, 1, 1]], bool)
    )
    assert with_correlated_vote == pytest.approx(baseline, abs=0.06)


def test_duplicate_toxic_texts_do_not_add_benign_terms_to_word_lists(spark):
    rng = random.Random(1)
    clean = [(" ".join(random_words(rng, 40, 50)), 0) for _ in range(200)]
    toxic = [
        (" ".join([*random_words(rng, 9, 50), f"Zorg{n} w1"]), 1) for n in range(12)
    ]
    duplicates = [("w1 w2 marmalade w3 zorg0", 1)] * 50
    labeled_df = spark.createDataFrame(
        clean + toxic + duplicates, "text string, toxic int"
    )
    learned_terms = sum(learn_word_lists(labeled_df).values(), [])
    assert "zorg*" in learned_terms and all(
        term.startswith("zorg") for term in learned_terms
    )


def test_learns_unlisted_toxic_terms_from_bounded_labeled_sample(spark):
    rng = random.Random(2)
    true_labels = [doc_id % 6 == 0 for doc_id in range(900)]
    texts = []
    for is_toxic in true_labels:
        words = random_words(rng, rng.randrange(10, 200), 300)
        words += [f"grok{rng.randrange(40)}" for _ in range(3 * is_toxic)]
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = [(doc_id, int(true_labels[doc_id])) for doc_id in range(450)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (5_000, 1)]
    docs = make_documents_df(spark, texts)
    model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), sample_documents=300
    )
    scores = collect_by_id(model.score(docs), "score")
    assert [scores[doc_id] >= 0.5 for doc_id in range(450, 900)] == true_labels[450:]


def test_empty_training_set_uses_default_word_lists_and_keeps_edge_case_rows(spark):
    model = ToxicityModel.fit(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    texts = [*EDGE_CASE_TEXTS, "one", "Shut up, you “stupid” IDIOT"]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [None] * len(texts)), "score", "row"
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(row.text or "" for row in filtered_df.collect()) == sorted(
        t or "" for t in texts[:-1]
    )
    assert all(0 <= row.score <= 1 for row in model.score(docs).collect())
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_query_recall_and_false_positive_rate_on_held_out_labels(spark, sample_data):
    rows = toxicity_scores(spark, sample_data).join(
        read_labels(spark, sample_data), "doc_id"
    )
    rows = rows.collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.5)
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.03
