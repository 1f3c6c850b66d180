"""Detect and redact credentials using high-recall patterns and a random forest that filters out false positives.

The forest is trained with MLlib on labelled findings. Its trees are then exported to arrays, so that
extraction, classification and redaction run in a single pass, with no join back to the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, xxhash64

from rollbook.files import temporary_folder
from rollbook.llm.columns import unwrap, wrap
from rollbook.llm.secret_candidates import (
    FeatureExtractor,
    extract_candidates,
    may_have_candidates,
)
from rollbook.llm.secret_examples import synthetic_findings
from rollbook.llm.tasks import as_strings, map_column
from rollbook.llm.words import word_counts
from rollbook.plans.lineage import checkpoint, get_checkpoint_dir

MASK = "[REDACTED_SECRET]"
THRESHOLD = 0.5
DICTIONARY_SHARE = 2e-6
MAX_FINDINGS = 100_000

_CANDIDATES = "array<struct<start: bigint, end: bigint, kind: string, before: string, value: string, after: string>>"
_SECRETS = "array<struct<start: bigint, end: bigint, kind: string, score: double>>"


@dataclass(frozen=True)
class Forest:
    """Decision trees flattened into node arrays. A leaf's left and right children point to the leaf itself."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestClassificationModel) -> Forest:
        """Convert a binary MLlib classifier by saving it and reading back its node table."""
        with temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
            model.save(f"{temp_dir}/forest")
            nodes_df = spark.read.parquet(f"{temp_dir}/forest/data").select(
                "treeID", "nodeData.*"
            )
            nodes = nodes_df.selectExpr(
                "treeID",
                "id",
                "greatest(split.featureIndex, 0)",
                "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
                "greatest(leftChild, id)",
                "greatest(rightChild, id)",
                "impurityStats[1] / greatest(impurityStats[0] + impurityStats[1], 1)",
            ).collect()
        _, node_ids, features, thresholds, left_ids, right_ids, positive_rates = map(
            np.array, zip(*sorted(nodes))
        )
        roots = np.arange(len(node_ids)) - node_ids
        return cls(
            np.unique(roots),
            features,
            thresholds,
            roots + left_ids,
            roots + right_ids,
            positive_rates,
        )

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's probability of being a secret, averaged over all trees in one vectorized traversal."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (self.lefts[nodes] != nodes).any():
            values = np.take_along_axis(feature_matrix, self.features[nodes], axis=1)
            nodes = np.where(
                values <= self.thresholds[nodes], self.lefts[nodes], self.rights[nodes]
            )
        return self.shares[nodes].mean(axis=1)


@dataclass(frozen=True)
class SecretFilter:
    describer: FeatureExtractor
    forest: Forest

    def scan(
        self, text: str, path: str, threshold: float
    ) -> tuple[int, list[tuple], str]:
        """Return the candidate count, detected secrets and redacted text for one document."""
        candidates = extract_candidates(text)
        features = np.array(
            [
                self.describer.features(c.before, c.value, c.after, path)
                for c in candidates
            ]
        )
        scores = self.forest.probabilities(features)
        secrets = [
            (c.start, c.end, c.kind, score)
            for c, score in zip(candidates, scores)
            if score >= threshold
        ]
        ends = [0, *(secret[1] for secret in secrets)]
        starts = [*(secret[0] for secret in secrets), len(text)]
        return (
            len(candidates),
            secrets,
            MASK.join(text[end:start] for end, start in zip(ends, starts)),
        )


def corpus_dictionary(
    docs: DataFrame, min_frequency: float = DICTIONARY_SHARE
) -> list[str]:
    """Return words of 4 to 12 letters a-z that occur at least twice and meet `min_frequency`.

    Frequency is relative to all such words in the corpus, so at most 1 / `min_frequency` words are returned.
    """
    words = checkpoint(word_counts(docs).where(col("word").rlike("^[a-z]{4,12}$")))
    min_count = max(
        min_frequency * words.selectExpr("coalesce(sum(count), 0)").first()[0], 2
    )
    return sorted(words.where(col("count") >= min_count).toArrow()["word"].to_pylist())


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate for labelling. Add an `is_secret` column to use the result as training data."""

    def extract_batch(texts: pa.Array) -> tuple[list]:
        return (
            [
                extract_candidates(text) if has_match else []
                for text, has_match in zip(
                    as_strings(texts), may_have_candidates(texts)
                )
            ],
        )

    candidates = map_column(
        docs.selectExpr("doc_id", "source AS path", "text"),
        "text",
        extract_batch,
        f"found {_CANDIDATES}",
    )
    return candidates.selectExpr("doc_id", "path", "inline(found)")


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_findings: int = MAX_FINDINGS,
    num_trees: int = 30,
    depth: int = 12,
    seed: int = 0,
) -> SecretFilter:
    """Train a random forest on findings with `before`, `value`, `after`, `path` and `is_secret` columns.

    At most `max_findings` rows are sampled by hash. Null strings are treated as empty, and rows with a null
    label are dropped. Raises `ValueError` unless the sample contains both classes.
    """
    extractor = FeatureExtractor(dictionary)

    def extract_features(contexts: pa.StructArray) -> tuple[list]:
        return (
            [
                extractor.features(*row)
                for row in zip(*map(as_strings, contexts.flatten()))
            ],
        )

    labelled = findings.selectExpr(
        "struct(before, value, after, path) AS seen", "CAST(is_secret AS int) AS label"
    )
    sampled = (
        labelled.dropna(subset="label")
        .orderBy(xxhash64("seen"), "label")
        .limit(max_findings)
    )
    features_df = map_column(
        sampled, "seen", extract_features, "features array<double>"
    )
    training_df = checkpoint(
        features_df.withColumn("features", array_to_vector("features"))
    )
    if training_df.select("label").distinct().count() < 2:
        raise ValueError(
            "A secret filter needs both true and false findings to learn from"
        )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
    )
    return SecretFilter(
        extractor, Forest.of(findings.sparkSession, classifier.fit(training_df))
    )


def train_baseline_filter(docs: DataFrame) -> SecretFilter:
    """Train a filter on `synthetic_findings`, for a corpus that has no labelled findings yet."""
    dictionary = corpus_dictionary(docs)
    return train_secret_filter(
        synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def scan_secrets(
    docs: DataFrame, secret_filter: SecretFilter, threshold: float = THRESHOLD
) -> DataFrame:
    """Replace `text` with `n_candidates`, `secrets` and `redacted`. Other columns pass through.

    `secrets` holds the `start`, `end`, `kind` and `score` of each candidate that meets the threshold, with
    character offsets into the original text. `redacted` replaces those spans with `MASK`. `source` is used as
    the path and may be null. Each row, including duplicates, is scanned independently and without
    truncation. Null or empty text has no candidates and is returned unchanged. Output columns overwrite
    input columns of the same name, and empty input produces empty output.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(secret_filter)

    def scan_batch(documents: pa.StructArray) -> tuple:
        texts, paths = documents.flatten()
        match_flags = may_have_candidates(texts)
        counts, secrets, redacted = zip(
            *(
                (
                    broadcast_filter.value.scan(text, path, threshold)
                    if has_match
                    else (0, [], None)
                )
                for text, path, has_match in zip(
                    as_strings(texts), as_strings(paths), match_flags
                )
            )
        )
        return counts, secrets, pa.array(redacted, texts.type).fill_null(texts)

    documents = docs.withColumn("text", struct("text", "source"))
    return map_column(
        documents,
        "text",
        scan_batch,
        f"n_candidates bigint, secrets {_SECRETS}, redacted string",
    )


def redact_secrets(
    docs: DataFrame, secret_filter: SecretFilter, threshold: float = THRESHOLD
) -> DataFrame:
    """Redact secrets in `text` using `scan_secrets`, preserving all rows and columns.

    If an `n_chars` column is present, it is recomputed for the redacted rows.
    """
    rows = wrap(docs, without="text", text=col("text"), source=col("source"))
    scanned = scan_secrets(rows, secret_filter, threshold)
    updates = {"text": col("redacted")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = expr(
            "IF(size(secrets) > 0, char_length(redacted), carried.n_chars)"
        )
    return unwrap(scanned.withColumns(updates), *updates).to(docs.schema.toNullable())
