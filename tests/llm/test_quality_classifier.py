from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.quality_classifier import (
    TrainingConfig,
    risk_gradient,
    score_quality,
    train_quality_model,
)
from rollbook.llm.quality_features import FEATURES, text_features
from tests.helpers import collect_tuples, values
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def text_of(number):
    """Generate a text seeded by ``number``. Three in ten are deliberately corrupted, each in one of three ways."""
    text = generate_text(number, 60 + number % 50)
    return {
        0: text.upper(),
        1: text.replace(" ", " ### "),
        2: " ".join(text.split()[:4] * 25),
    }.get(number % 10, text)


@pytest.fixture(scope="module")
def model(spark):
    positive_ids_df = (
        spark.range(900).where("id % 10 > 2 AND id % 3 = 0").toDF("doc_id")
    )
    return train_quality_model(
        documents(spark, map(text_of, range(900))),
        positive_ids_df,
        training=TrainingConfig(shard_rows=300),
    )


def test_estimates_prior_and_classifies_held_out_texts(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.04)
    scores = collect_tuples(
        score_quality(documents(spark, map(text_of, range(1000, 1300))), model),
        "doc_id",
        "score",
    )
    assert (
        np.mean([(score >= 0.3) == (doc_id % 10 > 2) for doc_id, score in scores])
        >= 0.98
    )


def test_estimates_low_prior_for_mostly_low_quality_corpus(spark):
    doc_ids = [doc_id for doc_id in range(2000) if doc_id % 10 < 3 or doc_id % 20 == 5]
    docs = documents(
        spark, [{"doc_id": doc_id, "text": text_of(doc_id)} for doc_id in doc_ids]
    )
    model = train_quality_model(docs, docs.where("doc_id % 20 = 5 AND doc_id < 1500"))
    assert model.prior == pytest.approx(1 / 7, abs=0.03)
    scores = collect_tuples(score_quality(docs, model), "doc_id", "score")
    assert (
        np.mean([(score >= 0.3) == (doc_id % 10 > 2) for doc_id, score in scores])
        >= 0.98
    )


@pytest.mark.parametrize(("prior", "overfitted"), [(0.2, False), (0.95, True)])
def test_risk_gradient_with_non_negative_correction_matches_finite_differences(
    prior, overfitted
):
    rng = np.random.default_rng(0)
    positive = rng.normal(1, 1, (40, 3))
    unlabelled = rng.normal(0, 1, (60, 3))
    weights = np.ones(3)

    def objective(weights):
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-features @ weights)))
            for features in (positive, unlabelled)
        )
        negative_class_risk = unlabelled_mean - prior * positive_mean
        assert (negative_class_risk < 0) == overfitted
        return (
            -negative_class_risk
            if overfitted
            else prior * (1 - positive_mean) + negative_class_risk
        )

    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert risk_gradient(weights, positive, unlabelled, prior) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_features_are_normalized_over_full_text_and_independent_across_rows():
    _, features = text_features(pa.array(["go", "Go go go go go #1!\nlonger."]))
    expected = [1 / 26] * 6 + [6 / 7, 4 / 7, 1 / 4, np.log1p(20 / 7), np.log1p(7)]
    assert dict(zip(FEATURES, features)) == pytest.approx(dict(zip(FEATURES, expected)))


def test_handles_edge_case_rows_and_scores_null_as_empty_text(spark, odd_docs):
    positive_ids_df = spark.range(3).selectExpr("array(-5L, -5L, NULL)[id] AS doc_id")
    scores = collect_tuples(
        score_quality(
            odd_docs, train_quality_model(odd_docs, positive_ids_df, prior=0.6)
        ),
        "doc_id",
        "score",
    )
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        row["doc_id"] for row in make_edge_case_rows()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1] < dict(scores)[-5]


def test_scores_are_one_half_without_positive_examples(odd_docs, no_docs, model):
    assert set(
        values(score_quality(odd_docs, train_quality_model(odd_docs, no_docs)), "score")
    ) == {0.5}
    assert score_quality(no_docs, train_quality_model(no_docs, no_docs)).isEmpty()
