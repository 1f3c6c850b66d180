"""Positive-unlabelled (PU) quality classifier, trained without negative examples.

It minimises the non-negative risk from Kiryo et al., "Positive-Unlabeled Learning with Non-Negative
Risk Estimator" (2017). The negative-class loss is estimated as the unlabelled loss minus the
contribution of positives, and is constrained to be non-negative. The class prior (the fraction of
positives) comes from the best-bin estimator in Garg et al., "Mixture Proportion Estimation and PU
Learning" (2021).

Training draws on all unlabelled rows. In each epoch, every shard runs gradient descent from the
current weights, and the resulting weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from rollbook.llm.quality_features import FEATURES, text_features
from rollbook.llm.tasks import flat_map, map_column
from rollbook.plans.lineage import scratch_tables
from rollbook.plans.skew import get_shuffle_partitions

_FEATURE_COLUMNS = ", ".join(f"{name} double" for name in FEATURES)
_TRUSTED_RANGE = (0.05, 0.95)
_MIN_SPREAD = 0.01
_SCORE_BINS = 200
_SIGNIFICANCE_LEVEL = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    Positives are broadcast to every task, so they are capped at `most_positives` and sampled by hash.
    Each of the `epochs` runs `steps` Adam steps on every shard of about `shard_rows` unlabelled
    documents. Each step samples `batch_rows` positive and `batch_rows` unlabelled examples.
    """

    most_positives: int = 50_000
    shard_rows: int = 50_000
    epochs: int = 2
    steps: int = 200
    batch_rows: int = 4096
    learning_rate: float = 0.1
    weight_decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Logistic model over each feature's distance above or below the typical range of positive examples."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    prior: float | None = None

    def inputs(self, features: np.ndarray) -> np.ndarray:
        spread = np.maximum(self.high - self.low, _MIN_SPREAD)
        deviations = np.hstack(
            [(features - self.high) / spread, (self.low - features) / spread]
        )
        return np.column_stack(
            [np.ones(len(features)), np.log1p(np.maximum(deviations, 0))]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(features) @ self.weights)


def train_quality_model(
    docs: DataFrame,
    positive_ids: DataFrame,
    prior: float | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a quality model on `docs`, using rows whose `doc_id` is in `positive_ids` as positives.

    `prior` is the fraction of high-quality documents in the corpus, and is estimated if omitted.
    Duplicates are counted individually, and documents with a null id are unlabelled. If there are no
    positives, the model is returned untrained and scores every text 0.5.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as materialize:
        corpus = materialize(_extract_features(docs))
        labelled = corpus.join(positive_ids.select("doc_id"), "doc_id", "semi").orderBy(
            xxhash64("doc_id"), *FEATURES
        )
        positives = _to_matrix(
            labelled.limit(training.most_positives).select(*FEATURES).toArrow().columns
        )
        low, high = (
            np.quantile(positives, _TRUSTED_RANGE, axis=0)
            if len(positives)
            else np.zeros((2, len(FEATURES)))
        )
        model = QualityModel(low, high, np.zeros(1 + 2 * len(FEATURES)))
        if not len(positives):
            return model

        # Collapse duplicates into one weighted row so they cannot skew shard sizes.
        deduplicated = materialize(corpus.groupBy(*FEATURES).count())
        n_shards = math.ceil(deduplicated.count() / training.shard_rows)
        positives_bc = spark.sparkContext.broadcast(positives)
        model = _train_epoch(model, positives_bc, deduplicated, n_shards, training)
        model = replace(
            model,
            prior=_estimate_prior(model, positives, corpus) if prior is None else prior,
        )
        for _ in range(training.epochs):
            model = _train_epoch(model, positives_bc, deduplicated, n_shards, training)
        return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Replace `text` with a quality `score` from 0 to 1 (higher is better), passing other columns through.

    Each row is scored independently and without truncation, so identical texts get identical scores.
    Null text is treated as empty. An existing `score` column is overwritten, and empty input produces
    empty output.
    """
    return map_column(
        docs, "text", lambda texts: [model.scores(text_features(texts))], "score double"
    )


def risk_gradient(
    weights: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float | None,
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under the sigmoid loss.

    A negative-class loss estimate below zero indicates overfitting, so that term's gradient is negated
    and returned instead. If `prior` is None, use the plain positive-versus-unlabelled classification risk.
    """
    positive_scores = _sigmoid(positive @ weights)
    unlabelled_scores = _sigmoid(unlabelled @ weights)
    positive_grad = (positive_scores * (1 - positive_scores)) @ positive / len(positive)
    unlabelled_grad = (
        (unlabelled_scores * (1 - unlabelled_scores)) @ unlabelled / len(unlabelled)
    )
    if prior is None:
        return unlabelled_grad - positive_grad
    pos_risk_grad = -prior * positive_grad
    neg_risk_grad = unlabelled_grad - prior * positive_grad
    return (
        pos_risk_grad + neg_risk_grad
        if unlabelled_scores.mean() >= prior * positive_scores.mean()
        else -neg_risk_grad
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _extract_features(docs: DataFrame) -> DataFrame:
    return map_column(
        docs.select("doc_id", "text"),
        "text",
        lambda texts: text_features(texts).T,
        _FEATURE_COLUMNS,
    )


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in columns])


def _train_epoch(
    model: QualityModel,
    positives_bc: Broadcast,
    corpus: DataFrame,
    n_shards: int,
    training: TrainingConfig,
) -> QualityModel:
    """Train on each shard independently and average the resulting weights, weighted by shard size."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        features = _to_matrix(shard.select(FEATURES).columns)
        counts = shard["count"].to_numpy()
        weights = _adam(
            model,
            model.inputs(positives_bc.value),
            model.inputs(features),
            counts / counts.sum(),
            training,
        )
        return pa.table(
            {
                "place": np.arange(len(weights)),
                "weight": weights,
                "size": [counts.sum()] * len(weights),
            }
        )

    key = xxhash64(*FEATURES)
    keyed = corpus.withColumns(
        {"key": key, "shard": pmod(key, lit(n_shards)).cast("int")}
    )
    partitioned = keyed.repartitionById(
        min(n_shards, get_shuffle_partitions(corpus.sparkSession)), "shard"
    )
    shard_weights = partitioned.groupBy("shard").applyInArrow(
        train_shard, "place bigint, weight double, size bigint"
    )
    averages = (
        shard_weights.groupBy("place")
        .agg(expr("sum(weight * size) / sum(size)"))
        .collect()
    )
    return replace(model, weights=np.array([weight for _, weight in sorted(averages)]))


def _adam(
    model: QualityModel,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    sample_probs: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping weights so out-of-range features can only lower a score."""
    rng = np.random.default_rng(training.seed)
    weights = model.weights.copy()
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, training.steps + 1):
        batches = rng.choice(positive, training.batch_rows), rng.choice(
            unlabelled, training.batch_rows, p=sample_probs
        )
        gradient = (
            risk_gradient(weights, *batches, model.prior)
            + training.weight_decay * weights
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights -= (
            training.learning_rate * (1 - step / (training.steps + 1)) * direction
        )
        weights[1:] = np.minimum(weights[1:], 0)
    return weights


def _estimate_prior(
    model: QualityModel, positives: np.ndarray, corpus: DataFrame
) -> float:
    """Estimate the class prior using best-bin estimation.

    The estimate is the fraction of the corpus above a score threshold that few negatives reach, divided
    by the fraction of positives above it. The threshold minimises that ratio's upper confidence bound.
    """

    def bin_scores(features: np.ndarray) -> np.ndarray:
        return np.rint((1 - model.scores(features)) * _SCORE_BINS).astype(np.int64)

    binned = flat_map(
        corpus.select(*FEATURES),
        lambda *columns: [bin_scores(_to_matrix(columns))],
        "bin bigint",
    )
    histogram = np.array(binned.groupBy("bin").count().collect()).T
    corpus_cumsum = np.cumsum(np.bincount(*histogram, minlength=_SCORE_BINS + 1))
    pos_cumsum = np.cumsum(
        np.bincount(bin_scores(positives), minlength=_SCORE_BINS + 1)
    )
    margin = sum(
        math.sqrt(math.log(4 / _SIGNIFICANCE_LEVEL) / (2 * totals[-1]))
        for totals in (corpus_cumsum, pos_cumsum)
    )
    corpus_fractions, pos_fractions = (
        totals[pos_cumsum > 0] / totals[-1] for totals in (corpus_cumsum, pos_cumsum)
    )
    best_bin = np.argmin((corpus_fractions + margin) / pos_fractions)
    return min(float(corpus_fractions[best_bin] / pos_fractions[best_bin]), 1.0)
