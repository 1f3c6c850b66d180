from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from rollbook.llm import exact_dedup
from rollbook.llm.exact_dedup import FILTER_WORDS, drop_duplicates, find_duplicates
from tests.helpers import collect_tuples, values
from tests.llm.corpora import documents, make_edge_case_rows, split_words


def compute_expected_dedup_results(rows):
    groups = defaultdict(list)
    for row in rows:
        groups["".join(split_words(row["text"], lower=False))].append(row)
    results = Counter()
    for text, group in groups.items():
        group.sort(
            key=lambda row: (
                -len(row["text"] or ""),
                row["doc_id"] is None,
                row["doc_id"] or 0,
            )
        )
        digest = sha256(text.encode()).hexdigest()
        results.update(
            (row["doc_id"], group[0]["doc_id"], len(group), n == 0, digest)
            for n, row in enumerate(group)
        )
    return results


@pytest.mark.parametrize("filter_words", [1, FILTER_WORDS])
def test_results_are_exact_even_when_filter_is_saturated(strained_spark, filter_words):
    rng = Random(3)
    texts = [
        "".join(rng.choices("aA𠮷\u00a0 \t\n\x0b\x0c\r", k=rng.randrange(12)))
        for _ in range(600)
    ]
    rows = [
        {"doc_id": -index, "text": text}
        for index, text in enumerate([*texts, *["hot copy"] * 300])
    ]
    docs_df = documents(strained_spark, rows)
    expected = compute_expected_dedup_results(rows)
    assert Counter(collect_tuples(find_duplicates(docs_df, filter_words))) == expected
    assert sorted(values(drop_duplicates(docs_df, filter_words), "doc_id")) == sorted(
        {row[1] for row in expected}
    )


def test_filter_prunes_most_unique_texts_before_lookup(spark, monkeypatch):
    original_lookup = exact_dedup.lookup
    candidate_counts = []

    def counting_lookup(df, *args):
        candidate_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(exact_dedup, "lookup", counting_lookup)
    find_duplicates(
        spark.range(21_000).selectExpr("id AS doc_id", "string(id % 20000) AS text"),
        filter_words=256,
    )
    assert 2000 <= candidate_counts[0] < 2400


def test_deduplicates_edge_case_rows_and_preserves_columns(odd_docs):
    expected = compute_expected_dedup_results(make_edge_case_rows())
    assert Counter(collect_tuples(find_duplicates(odd_docs))) == expected
    deduped_df = drop_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and set(
        collect_tuples(deduped_df)
    ) <= set(collect_tuples(odd_docs))
    assert Counter(values(deduped_df, "doc_id")) == Counter(
        row[0] for row in expected if row[3]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_duplicates(no_docs).isEmpty() and drop_duplicates(no_docs).isEmpty()
