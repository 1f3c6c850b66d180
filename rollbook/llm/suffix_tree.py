"""A word-level language model based on a probabilistic suffix tree.

The method is from Ron, Singer and Tishby, "The Power of Amnesia" (1996). A node is a context (the
preceding few words), and its parent is that context without its first word. A frequent context becomes
a node if its next-token distribution diverges enough from its parent's. Each token is scored by
the node matching the longest suffix of the preceding words.

Tokens are ASCII-lowercased words, plus one end token per text. The root assigns a token with count `c` the
probability (c + 1) / (N + V + 1), for N training tokens and vocabulary size V. Every other node
stores its frequent continuations and backs off to its parent for the remaining probability mass.
The frequency threshold is a fixed count, so the model grows with the corpus and is kept as a distributed table.
Scoring broadcasts the most frequent n-grams in that table and joins the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    split,
)

from rollbook.functions.sql import exprs
from rollbook.llm.columns import unwrap, wrap
from rollbook.llm.runs import (
    END,
    NgramBloomFilter,
    Tokens,
    frequent_ngrams,
    hash_ngrams,
)
from rollbook.llm.tasks import as_lists, flat_map, map_column
from rollbook.llm.words import word_counts
from rollbook.plans.frames import union_all
from rollbook.plans.joins import lookup
from rollbook.plans.lineage import checkpoint, releasing_shuffles, scratch_tables

MAX_BROADCAST_NGRAMS = 500_000
# A long n-gram counts as one extra entry towards the broadcast limit per this many bytes.
_BYTES_PER_POSITION = 64


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for training a suffix tree.

    A context has at most `depth` words. An n-gram is frequent if it occurs at least `least_count`
    times, regardless of corpus size. A context is retained if its log-likelihood gain exceeds
    `penalty` times ln N per stored continuation; 0.5 gives the Bayesian information criterion. A node
    is smoothed with `parent_weight` pseudo-counts from its parent's distribution.
    """

    depth: int = 3
    least_count: int = 5
    penalty: float = 0.5
    parent_weight: float = 20.0

    def __post_init__(self) -> None:
        if self.parent_weight <= 0:
            raise ValueError(
                "parent_weight must be positive, or some tokens would have no probability"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A trained model. `runs` is the n-gram table: all unigrams, node contexts and their stored continuations.

    Its columns are `run` (the n-gram), `length`, `count`, `is_node` and `lift`. Summing the lifts of all
    n-grams in a text gives its log10 likelihood ratio between the full tree and the root (unigram) model.
    """

    train_tokens: int
    distinct_tokens: int
    depth: int
    runs: DataFrame


def train_suffix_tree(docs: DataFrame, config: TreeConfig = TreeConfig()) -> SuffixTree:
    """Count n-grams across all documents, one length per pass, and build the tree from the counts.

    Duplicate rows are all counted, and null or empty text is a single end token. Empty input gives a root-only tree.
    """
    spark = docs.sparkSession
    with releasing_shuffles(spark), scratch_tables(spark) as materialize:
        end_counts = docs.groupBy(lit(END).alias("word")).count()
        unigrams = materialize(
            word_counts(docs).unionByName(end_counts).withColumnRenamed("word", "run")
        )
        total_tokens, vocab_size = unigrams.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()

        root_probability = (
            f"(count + 1) / {total_tokens + vocab_size + 1} AS probability"
        )
        lower_order, levels = (
            unigrams.where(f"count >= {config.least_count}").selectExpr(
                "*", root_probability
            ),
            [],
        )
        for depth in range(1, config.depth + 1):
            higher_order = materialize(
                frequent_ngrams(
                    docs, depth + 1, config.least_count, lower_order, total_tokens
                )
            )
            if higher_order.isEmpty():
                break
            lower_order = materialize(
                _smooth(higher_order, lower_order, depth, config.parent_weight)
            )
            levels.append(lower_order)

        parts = [unigrams.selectExpr("run", "count", "false AS is_node", "0D AS lift")]
        if levels:
            parts.append(
                _select_nodes(
                    union_all(levels),
                    config.penalty * math.log(total_tokens),
                    config.parent_weight,
                    materialize,
                )
            )
        agg_exprs = exprs(
            "max(count) AS count", "bool_or(is_node) AS is_node", "sum(lift) AS lift"
        )
        ngrams = checkpoint(
            union_all(parts)
            .groupBy("run")
            .agg(*agg_exprs)
            .withColumn("length", size(split("run", " ")))
        )
    return SuffixTree(total_tokens, vocab_size, len(levels), ngrams)


def score_documents(
    docs: DataFrame, tree: SuffixTree, max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known`, `base_score` and `score`. Other columns pass through.

    `n_known` counts in-vocabulary tokens. `score` is the log10 probability of the full text, and
    `base_score` is the same under the root (unigram) model. Null or empty text is a single end token. Each row,
    including duplicates, is scored independently, regardless of ID or length. Output columns overwrite
    input columns of the same name, and empty input produces empty output. Up to `max_broadcast_ngrams`
    n-grams are broadcast rather than joined, which only affects performance.
    """
    spark = docs.sparkSession
    lengths = range(1, tree.depth + 2)
    with releasing_shuffles(spark), scratch_tables(spark) as materialize:
        top_ngrams = _collect_top_ngrams(tree.runs, max_broadcast_ngrams)
        bloom_filter = NgramBloomFilter.of(tree.runs.where("length > 1"))
        broadcast_model = spark.sparkContext.broadcast((top_ngrams, bloom_filter))
        rare_columns = ", ".join(f"rare_{length} string" for length in lengths)
        output_schema = f"n_tokens bigint, known bigint, log_counts double, lift double, {rare_columns}"
        texts = wrap(docs, without="text", text=col("text"))
        mapped = map_column(
            texts,
            "text",
            lambda texts: _compute_partial_scores(
                Tokens.of(texts), lengths, *broadcast_model.value
            ),
            output_schema,
        )
        partial_scores = checkpoint(
            mapped.withColumn("row", monotonically_increasing_id())
        )

        # Join one n-gram length at a time, so that only one of these shuffles is on disk.
        joined = union_all(
            [
                materialize(_join_rare_ngrams(partial_scores, tree.runs, length))
                for length in lengths
            ]
        )
        rare_scores = joined.groupBy("row").agg(
            *(F.sum(name).alias(f"rare_{name}") for name in joined.columns[1:])
        )
        log_denominator = f"log10({tree.train_tokens + tree.distinct_tokens + 1})"
        base_score = (
            f"log_counts + coalesce(rare_log_counts, 0) - n_tokens * {log_denominator}"
        )
        scored = partial_scores.join(rare_scores, "row", "left").selectExpr(
            "*",
            "known + coalesce(rare_known, 0) AS n_known",
            f"{base_score} AS base_score",
            f"{base_score} + lift + coalesce(rare_lift, 0) AS score",
        )
        return checkpoint(unwrap(scored, "n_tokens", "n_known", "base_score", "score"))


def _smooth(
    higher_order: DataFrame, lower_order: DataFrame, depth: int, parent_weight: float
) -> DataFrame:
    """Add each n-gram's `context` of `depth` words, the context's `total` count, and smoothed probabilities.

    `expected` is the last token's probability under the parent context, and `probability` under the context itself.
    """
    with_context = higher_order.selectExpr(
        "*",
        f"substring_index(run, ' ', {depth}) AS context",
        f"substring_index(run, ' ', -{depth}) AS suffix",
    )
    with_expected = lookup(
        with_context,
        lower_order.selectExpr("run AS suffix", "probability AS expected"),
        "suffix",
    ).drop("suffix")
    with_totals = lookup(
        with_expected,
        lower_order.selectExpr("run AS context", "count AS total"),
        "context",
    )
    return with_totals.selectExpr(
        "*",
        f"(count + {parent_weight}D * expected) / (total + {parent_weight}D) AS probability",
    )


def _select_nodes(
    ngrams: DataFrame,
    penalty: float,
    parent_weight: float,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Select contexts whose gain exceeds their penalty as nodes, and return them with their stored continuations.

    Lift is the log10 ratio of a node's probability to its parent's. A node row holds the backoff lift for
    tokens it does not store, and a continuation row holds its own lift minus that backoff lift.
    """
    agg_exprs = exprs(
        "total - sum(count) AS others",
        "1 - sum(expected) AS others_expected",
        f"sum({_divergence('count', 'expected')} - {penalty}D) AS listed_gain",
    )
    backoff_weight = f"IF(others > 0, others / others_expected, 0) + {parent_weight}D"
    backoff_lift = (
        f"log10(({backoff_weight}) / (total + {parent_weight}D)) AS other_lift"
    )
    gain = f"listed_gain + {_divergence('others', 'others_expected')} AS gain"
    contexts = materialize(
        ngrams.groupBy("context", "total")
        .agg(*agg_exprs)
        .selectExpr("context", "total", backoff_lift, gain)
    )

    # All ancestors of a retained context must also be nodes.
    suffixes = "transform(sequence(1, size(split(context, ' '))), n -> substring_index(context, ' ', -n))"
    retained_contexts = (
        contexts.where("gain > 0")
        .selectExpr(f"explode({suffixes}) AS context")
        .distinct()
    )
    nodes = materialize(contexts.join(retained_contexts, "context", "left_semi"))
    continuations = lookup(
        ngrams, nodes.select("context", "other_lift"), "context"
    ).selectExpr(
        "run",
        "count",
        "false AS is_node",
        "log10(probability / expected) - other_lift AS lift",
    )
    return continuations.unionByName(
        nodes.selectExpr(
            "context AS run", "total AS count", "true AS is_node", "other_lift AS lift"
        )
    )


def _divergence(observed: str, expected: str) -> str:
    """Return SQL for one Kullback-Leibler divergence term, weighted by the `total` observation count."""
    return f"IF({observed} > 0, {observed} * ln({observed} / (total * {expected})), 0)"


@dataclass(frozen=True)
class _BroadcastNgrams:
    """The broadcast subset of a model's n-grams, with `rows` aligned to `hashes`."""

    hashes: pd.Index
    rows: pa.RecordBatch

    def find(
        self, ngrams: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and lift of each n-gram, or zeros if there is no exact string match."""
        indices = self.hashes.get_indexer(hashes)
        candidates = self.rows.take(pa.array(indices, mask=indices < 0))
        is_match = pc.equal(candidates["run"], ngrams).fill_null(False)
        return (
            pc.if_else(is_match, candidates["count"], 0).to_numpy(),
            pc.if_else(is_match, candidates["lift"], 0.0).to_numpy(),
        )


def _collect_top_ngrams(ngrams: DataFrame, limit: int) -> _BroadcastNgrams:
    """Collect up to `limit` of the most frequent n-grams. On a hash collision, keep one and leave the rest to the join."""
    size_by_count = (
        ngrams.groupBy("count")
        .agg(expr(f"sum(1 + octet_length(run) DIV {_BYTES_PER_POSITION})"))
        .collect()
    )
    counts, sizes = (
        np.array(sorted(size_by_count, reverse=True), np.int64).reshape(-1, 2).T
    )
    count_cutoff = counts[np.cumsum(sizes) > limit].max(initial=0)
    top_ngrams = (
        ngrams.where(f"count > {count_cutoff}").select("run", "count", "lift").toArrow()
    )
    rows = pa.record_batch(
        {name: top_ngrams[name].combine_chunks() for name in top_ngrams.column_names}
    )
    hashes, first_indices = np.unique(hash_ngrams(rows["run"]), return_index=True)
    return _BroadcastNgrams(pd.Index(hashes), rows.take(first_indices))


def _compute_partial_scores(
    tokens: Tokens,
    lengths: range,
    top_ngrams: _BroadcastNgrams,
    bloom_filter: NgramBloomFilter,
) -> tuple:
    """Return each text's partial scores from the broadcast n-grams, plus its unresolved rare n-grams by length."""
    num_texts = len(tokens.counts)

    def pack_ngrams(ngrams: pa.Array, text_indices: np.ndarray) -> pa.Array:
        return pc.binary_join(
            as_lists(ngrams, np.bincount(text_indices, minlength=num_texts)), "\t"
        )

    hashes = np.empty(len(tokens.distinct), np.uint64)
    hashes[tokens.codes] = tokens.hashes
    counts, lifts = (
        values[tokens.codes] for values in top_ngrams.find(tokens.distinct, hashes)
    )
    rare_ngrams = [
        pack_ngrams(
            tokens.distinct.take(tokens.codes[counts == 0]), tokens.owners[counts == 0]
        )
    ]
    for length in lengths[1:]:
        end_indices = np.flatnonzero(tokens.may_end(length, bloom_filter))
        ngrams = tokens.spell(length, end_indices)
        ngram_counts, ngram_lifts = top_ngrams.find(
            ngrams, tokens.run_hashes(length)[end_indices]
        )
        lifts[end_indices] += ngram_lifts
        rare_ngrams.append(
            pack_ngrams(
                ngrams.filter(ngram_counts == 0),
                tokens.owners[end_indices[ngram_counts == 0]],
            )
        )

    offsets = np.cumsum(tokens.counts) - tokens.counts
    sums = (
        np.add.reduceat(values, offsets)
        for values in (counts > 0, np.log10(counts + 1), lifts)
    )
    return tokens.counts, *sums, *rare_ngrams


def _join_rare_ngrams(
    partial_scores: DataFrame, ngrams: DataFrame, length: int
) -> DataFrame:
    """Return the contribution of rare n-grams of `length` tokens to `known`, `log_counts` and `lift`, per `row`."""

    def unpack_ngrams(row_ids: pa.Array, packed: pa.Array) -> tuple[pa.Array, pa.Array]:
        ngram_lists = pc.split_pattern(packed, "\t")
        return row_ids.take(ngram_lists.value_parent_indices()), ngram_lists.flatten()

    packed = partial_scores.select("row", f"rare_{length}").where(
        f"rare_{length} != ''"
    )
    matched = lookup(
        flat_map(packed, unpack_ngrams, "row bigint, run string"),
        ngrams.where(f"length = {length}"),
        "run",
    )
    known, log_counts = (
        ("count(*)", "sum(log10(count + 1))") if length == 1 else ("0L", "0D")
    )
    return matched.groupBy("row").agg(
        *exprs(f"{known} AS known", f"{log_counts} AS log_counts", "sum(lift) AS lift")
    )
