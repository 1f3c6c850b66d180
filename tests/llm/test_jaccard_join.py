from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from rollbook.llm import jaccard_join
from rollbook.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from rollbook.llm.prefix_signatures import signatures
from tests.helpers import collect_tuples, values
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_ngrams,
    split_words,
)


def shingle_set(row, width=5):
    words = split_words(row["text"])
    return frozenset(make_ngrams(words, min(width, len(words))) if words else ())


def cluster_by_brute_force(rows, similarity):
    shingle_sets = [shingle_set(row, similarity.width) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= similarity.threshold * len(shingle_sets[a] | shingle_sets[b]):
            merged_group = groups[a] | groups[b]
            groups = [
                merged_group if index in merged_group else group
                for index, group in enumerate(groups)
            ]
    return Counter(
        (
            row["doc_id"],
            len(shingles),
            min({rows[index]["doc_id"] for index in group} - {None}, default=None),
            len(group),
        )
        for row, shingles, group in zip(rows, shingle_sets, groups)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = rng.choices(
            ["X", "x", "y", "É"], k=rng.randrange(3)
        )
    return " ".join(words)


def make_near_duplicate_clusters(seed):
    """Generate chains of near-duplicates above and below the threshold, some sharing a boilerplate prefix."""
    rng = Random(seed)
    texts = [generate_text(n, rng.choice([2, 5, 9, 30, 70, 200])) for n in range(12)]
    texts += [
        f"{generate_text(99, 60)} {generate_text(n, rng.randrange(25))}"
        for n in range(20, 50)
    ]
    for _ in range(230):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice([0, 1, 2, 3, 5]))
        )
    return [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(rng.sample(range(-500, 500), 272), texts)
    ]


@pytest.mark.parametrize(
    ("similarity", "few_pairs"),
    [
        (Similarity(), 16),
        (Similarity(class_bounds=(3, 20)), 0),
        (Similarity(2, Fraction(9, 10), (1,)), 16),
    ],
)
def test_groups_match_brute_force_clustering(spark, similarity, few_pairs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_FEW_PAIRS_PER_POSTING", few_pairs)
    monkeypatch.setattr(jaccard_join, "_TILE_POSTINGS", 10)
    rows = make_near_duplicate_clusters(sum(similarity.class_bounds))
    assert Counter(
        collect_tuples(similar_groups(documents(spark, rows), similarity))
    ) == cluster_by_brute_force(rows, similarity)


def test_returns_all_similar_pairs_of_distinct_sets_and_one_pair_per_duplicate(spark):
    rows = sorted(make_near_duplicate_clusters(1), key=lambda row: row["doc_id"])
    canonical_ids = {}
    expected = []
    for row in rows:
        if (
            canonical_id := canonical_ids.setdefault(shingle_set(row), row["doc_id"])
        ) != row["doc_id"] and shingle_set(row):
            expected.append((canonical_id, row["doc_id"], 1.0))
    scored_pairs = [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    ]
    expected += [pair for pair in scored_pairs if pair[2] >= 0.75]
    pairs = collect_tuples(
        similar_pairs(documents(spark, rows), Similarity(class_bounds=(8,)))
    )
    assert sorted((min(a, b), max(a, b), score) for a, b, score in pairs) == sorted(
        expected
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(2, 5), Fraction(1)])
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(threshold):
    rng = Random(4)
    for _ in range(1500):
        global_order = rng.sample(
            range(-(2**61), 2**61), rng.choice([1, 4, 12, 40, 100])
        )
        bounds = sorted(rng.choices(range(len(global_order) + 1), k=rng.randrange(3)))
        num_unshared = int((1 - threshold) * len(global_order))
        unshared = rng.sample(
            global_order[: rng.randint(num_unshared, len(global_order))], num_unshared
        )
        split_index = rng.randint(0, num_unshared)
        overlap_bounds = []
        for missing in (unshared[:split_index], unshared[split_index:]):
            shingles = [shingle for shingle in global_order if shingle not in missing]
            class_ends = [
                len(set(global_order[:bound]) - set(missing)) for bound in bounds
            ]
            overlap_bounds.append(
                signatures(shingles, class_ends, len(shingles), threshold)
            )
        overlap = len(global_order) - num_unshared
        assert any(
            min(overlap_bounds[0][signature], overlap_bounds[1][signature]) >= overlap
            for signature in overlap_bounds[0].keys() & overlap_bounds[1].keys()
        )


def test_rare_shingles_are_indexed_individually_and_frequent_ones_only_in_combination():
    shingles = Random(5).sample(range(2**60), 100)
    assert set(signatures(shingles, [100], 100, Fraction(3, 4))) == set(shingles[:26])
    assert set(signatures(shingles, [10], 100, Fraction(3, 4))) & set(shingles) == set(
        shingles[:10]
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g",
        "A b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "É",
        "é",
        "so  Short",
        "so short",
    ]
    assert values(
        similar_groups(documents(spark, texts)).orderBy("doc_id"), "component_id"
    ) == [0, 0, 2, 3, 4, 5, 6, 6]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs passed to each full-set verification."""
    original_verify = jaccard_join._verify
    pair_counts = []

    def counting_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", counting_verify)
    return pair_counts


def test_template_variants_just_below_threshold_avoid_all_pairs_comparison(
    spark, compared
):
    rng = Random(7)
    words = generate_text(6, 240).split()
    edit_positions = [set(rng.sample(range(4, 236, 5), 3)) for _ in range(500)]
    rows = [
        {
            "doc_id": n,
            "text": " ".join(
                f"edit{n}" if position in positions else word
                for position, word in enumerate(words)
            ),
        }
        for n, positions in enumerate(edit_positions)
    ]
    similarity = Similarity(threshold=Fraction(87, 100))
    assert Counter(
        collect_tuples(similar_groups(documents(spark, rows), similarity))
    ) == cluster_by_brute_force(rows, similarity)
    assert sum(compared) < 10_000


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    strained_spark, compared
):
    words = generate_text(6, 150).split()
    near_duplicates = [
        " ".join([*words[: n % 150], f"edit{n}", *words[n % 150 + 1 :]])
        for n in range(1000)
    ]
    shared_prefix_texts = [
        f"{' '.join(words[:100])} {generate_text(n, 25)}" for n in range(1000, 2000)
    ]
    group_sizes = Counter(
        values(
            similar_groups(
                documents(strained_spark, near_duplicates + shared_prefix_texts)
            ),
            "component_id",
        )
    )
    assert group_sizes == Counter([0] * 1000 + list(range(1000, 2000)))
    assert sum(compared) < 10_000


def test_groups_and_deduplicates_edge_case_rows_and_preserves_columns(odd_docs):
    assert Counter(collect_tuples(similar_groups(odd_docs))) == cluster_by_brute_force(
        make_edge_case_rows(), Similarity()
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and Counter(
        collect_tuples(deduped_df)
    ) == Counter(set(collect_tuples(odd_docs)))


def test_keeps_smallest_non_null_id_in_connected_component(spark):
    words = generate_text(7, 130).split()
    chain = [
        {"doc_id": doc_id, "text": " ".join(words[10 * n :][:100])}
        for n, doc_id in enumerate([9, None, 8, 3])
    ]
    assert values(drop_near_duplicates(documents(spark, chain)), "doc_id") == [3]


def test_handles_empty_input_and_rejects_zero_threshold(no_docs):
    assert similar_groups(no_docs).isEmpty()
    with pytest.raises(ValueError, match="above 0"):
        Similarity(threshold=Fraction(0))
