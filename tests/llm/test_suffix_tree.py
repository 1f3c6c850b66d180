from __future__ import annotations

import math
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest

from rollbook.llm.runs import NgramBloomFilter
from rollbook.llm.suffix_tree import TreeConfig, score_documents, train_suffix_tree
from tests.helpers import collect_tuples
from tests.llm.corpora import documents, make_edge_case_rows, make_ngrams, split_words

END = "\n"
SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


class ReferenceSuffixTree:
    """Dictionary-based reference implementation of the suffix tree model that scores one token at a time."""

    def __init__(self, texts, config):
        self.growth = config
        tokenized_texts = [[*split_words(text), END] for text in texts]
        lengths = range(1, config.depth + 2)
        self.counts = Counter(
            ngram
            for tokens in tokenized_texts
            for length in lengths
            for ngram in make_ngrams(tokens, length)
        )
        self.total = sum(map(len, tokenized_texts))
        self.vocabulary = {token for tokens in tokenized_texts for token in tokens}
        self.listed = {}
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= config.least_count:
                self.listed.setdefault(ngram[:-1], {})[ngram[-1]] = count
        self.probability = cache(self._probability)
        retained_contexts = filter(self._diverges, self.listed)
        self.nodes = {
            (),
            *(
                context[start:]
                for context in retained_contexts
                for start in range(len(context))
            ),
        }

    def _others(self, context):
        residual_prob = 1 - sum(
            self.probability(context[1:], token) for token in self.listed[context]
        )
        return self.counts[context] - sum(self.listed[context].values()), residual_prob

    def _probability(self, context, token):
        if not context:
            return (self.counts[token,] + 1) / (self.total + len(self.vocabulary) + 1)
        parent_prob, (residual_count, residual_prob) = self.probability(
            context[1:], token
        ), self._others(context)
        count = self.listed[context].get(
            token, residual_count * parent_prob / residual_prob
        )
        return (count + self.growth.parent_weight * parent_prob) / (
            self.counts[context] + self.growth.parent_weight
        )

    def _diverges(self, context):
        count_prob_pairs = [
            (count, self.probability(context[1:], token))
            for token, count in self.listed[context].items()
        ]
        gain = sum(
            n * math.log(n / (self.counts[context] * p))
            for n, p in [*count_prob_pairs, self._others(context)]
            if n
        )
        return gain > self.growth.penalty * len(count_prob_pairs) * math.log(self.total)

    def scores(self, text):
        tokens, score = [*split_words(text), END], 0
        for index, token in enumerate(tokens):
            suffixes = (
                tuple(tokens[start:index])
                for start in range(max(index - self.growth.depth, 0), index + 1)
            )
            score += math.log10(
                self.probability(next(filter(self.nodes.__contains__, suffixes)), token)
            )
        base_score = sum(math.log10(self.probability((), token)) for token in tokens)
        known_count = sum(token in self.vocabulary for token in tokens)
        return (
            len(tokens),
            known_count,
            pytest.approx(base_score, rel=1e-9),
            pytest.approx(score, rel=1e-9),
        )


def generate_texts(seed, count):
    """Generate random texts from common words, rare words and two phrases whose last word depends on the first."""
    rng = Random(seed)
    parts = ["a", "b", "C", "É", "one and the same", "two and the other"]
    return [
        " ".join(
            rng.choice([*parts, f"rare{rng.randrange(900)}"])
            for _ in range(rng.randrange(40))
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "growth", [TreeConfig(), TreeConfig(depth=2, least_count=109, parent_weight=1)]
)
def test_scores_match_reference_implementation(strained_spark, growth):
    train_texts = generate_texts(1, 300)
    test_texts = generate_texts(2, 40)
    tree = train_suffix_tree(documents(strained_spark, train_texts), growth)
    reference = ReferenceSuffixTree(train_texts, growth)
    scores = collect_tuples(
        score_documents(documents(strained_spark, test_texts), tree).orderBy("doc_id"),
        *SCORE_COLUMNS,
    )

    assert scores == [reference.scores(text) for text in test_texts]
    assert (tree.train_tokens, tree.distinct_tokens) == (
        reference.total,
        len(reference.vocabulary),
    )
    assert 1 + tree.runs.where("is_node").count() == len(reference.nodes)
    assert sum(score for *_, score in scores) > 0.7 * sum(
        base_score for *_, base_score, _ in scores
    )


def test_learns_rare_bigram_in_large_corpus(spark):
    train_texts = ["filler " * 60_000] * 100 + ["seldom seen"] * 5
    tree = train_suffix_tree(documents(spark, train_texts))
    [(base_score, score)] = collect_tuples(
        score_documents(documents(spark, ["seldom seen"]), tree), "base_score", "score"
    )

    def smooth(parent_prob):
        """Smooth five out of five observations with 20 pseudo-counts from the parent distribution."""
        return (5 + 20 * parent_prob) / 25

    word_prob, end_prob = ((count + 1) / (6_000_115 + 4 + 1) for count in (5, 105))
    assert base_score == pytest.approx(
        math.log10(word_prob * word_prob * end_prob), rel=1e-9
    )
    assert score == pytest.approx(
        math.log10(word_prob * smooth(word_prob) * smooth(smooth(end_prob))), rel=1e-9
    )


def test_supports_long_words_as_contexts_and_continuations(spark):
    train_texts = [*generate_texts(1, 50), *[f"before {'long' * 50} after"] * 9]
    tree = train_suffix_tree(documents(spark, train_texts))
    reference = ReferenceSuffixTree(train_texts, TreeConfig())
    assert collect_tuples(
        score_documents(documents(spark, train_texts[-1:]), tree), *SCORE_COLUMNS
    ) == [reference.scores(train_texts[-1])]


@pytest.mark.parametrize("full_filter", [False, True])
def test_scores_are_independent_of_broadcast_limit_and_bloom_filter(
    strained_spark, monkeypatch, full_filter
):
    if full_filter:
        monkeypatch.setattr(
            NgramBloomFilter, "of", lambda ngrams: NgramBloomFilter(np.array([-1]))
        )
    train_texts = generate_texts(1, 300)
    test_texts = generate_texts(2, 40)
    tree = train_suffix_tree(documents(strained_spark, train_texts))
    reference = ReferenceSuffixTree(train_texts, TreeConfig())
    for broadcast_limit in (0, 40):
        scored_df = score_documents(
            documents(strained_spark, test_texts), tree, broadcast_limit
        )
        assert collect_tuples(scored_df.orderBy("doc_id"), *SCORE_COLUMNS) == [
            reference.scores(text) for text in test_texts
        ]


def test_prunes_uninformative_contexts_and_node_probabilities_sum_to_one():
    reference = ReferenceSuffixTree(generate_texts(1, 300), TreeConfig())
    assert {("one", "and", "the"), ("and", "the"), ("the",)} <= reference.nodes
    assert ("a", "b") in reference.listed and ("a", "b") not in reference.nodes
    for node in reference.nodes:
        assert sum(
            reference.probability(node, token)
            for token in [*reference.vocabulary, "unseen"]
        ) == pytest.approx(1)


def test_counts_and_scores_edge_case_rows_independently(odd_docs):
    reference = ReferenceSuffixTree(
        [row["text"] for row in make_edge_case_rows()], TreeConfig()
    )
    scored_df = score_documents(odd_docs, train_suffix_tree(odd_docs))
    expected = [
        (row["doc_id"], "extra", *reference.scores(row["text"]))
        for row in make_edge_case_rows()
    ]
    rows = collect_tuples(scored_df, "doc_id", "lift", *SCORE_COLUMNS)
    assert sorted(rows, key=lambda row: repr(row[:3])) == sorted(
        expected, key=lambda row: repr(row[:3])
    )


def test_handles_empty_training_and_scoring_input(spark, no_docs):
    tree = train_suffix_tree(no_docs)
    assert collect_tuples(
        score_documents(documents(spark, ["two words"]), tree), *SCORE_COLUMNS
    ) == [(3, 0, 0, 0)]
    assert score_documents(no_docs, tree).isEmpty()
