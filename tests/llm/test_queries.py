"""Test the saved corpus queries on a data directory against reference SQL, tokenizer libraries and labels."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from rollbook.llm import queries, queries_sql
from rollbook.llm.__main__ import main
from rollbook.llm.byte_bpe import ByteBpe
from rollbook.llm.corpus import TOKENIZER_FOLDER_VARIABLE, tokenizer_file
from rollbook.llm.tasks import WordCache
from rollbook.llm.token_counts import UnigramCounter
from tests.helpers import index_by_key, collect_tuples
from tests.llm import test_byte_bpe, test_packing
from tests.llm.corpora import stored, split_words


@pytest.fixture(scope="module")
def texts(medium_dir):
    return stored(medium_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="module")
def quality(medium_dir):
    return stored(medium_dir, "labels", "doc_id", "quality")


@pytest.fixture(scope="module")
def result(spark, medium_dir, texts):
    """Return a query runner that indexes rows by document ID and asserts one row per document."""

    def run_query(query):
        rows = index_by_key(query(spark, medium_dir), "doc_id")
        assert rows.keys() == texts.keys()
        return rows

    return run_query


def compute_hash_bucket(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact", "near"],
)
def test_deduplication_queries_match_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        actual_df = query(spark, medium_dir)
        expected = connection.sql(statement)
        assert actual_df.columns == expected.columns and sorted(
            collect_tuples(actual_df)
        ) == sorted(expected.fetchall())


def test_sharding_preserves_all_texts(result, texts):
    rows = result(queries.shuffled_shards)
    assert {(row["shard"], row["slot"]) for row in rows.values()} == {
        (n % 8, n // 8) for n in range(len(texts))
    }
    for doc_id, text in texts.items():
        assert (rows[doc_id]["size"], rows[doc_id]["text_crc32"]) == (
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
        )


def test_round_trip_digests_match_tiktoken_ids_and_original_text(result, texts):
    encode = test_byte_bpe.make_reference_encoder(
        ByteBpe.load(tokenizer_file(queries.BYTE_BPE_FILE)).ranks
    )
    for doc_id, row in result(queries.byte_bpe_round_trip).items():
        token_ids = encode(texts[doc_id])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), texts[doc_id])
        ]
        assert list(row.values()) == [doc_id, len(token_ids), *digests]


def test_quality_rules_keep_exactly_the_high_quality_texts_passing_base_rules(
    result, quality
):
    rows = result(queries.host_quality_rules)
    assert all(
        rows[doc_id]["kept"] == (label and not rows[doc_id]["base_failed"])
        for doc_id, label in quality.items()
    )


def test_predicts_quality_of_held_out_documents(result, quality):
    rows = result(queries.quality_scores)
    assert all(
        row["held_out"] == (compute_hash_bucket(doc_id, 5) == 0)
        for doc_id, row in rows.items()
    )
    assert (
        np.mean(
            [
                rows[doc_id]["predicted"] == label
                for doc_id, label in quality.items()
                if rows[doc_id]["held_out"]
            ]
        )
        >= 0.97
    )


def test_detected_secrets_match_token_assignments(result, texts):
    rows = result(queries.secret_findings)
    assert any(row["n_secrets"] for row in rows.values())
    for doc_id, text in texts.items():
        detected_secrets = [
            text[secret.start : secret.end] for secret in rows[doc_id]["secrets"]
        ]
        assert detected_secrets == re.findall(r'(?i)token = "(\w{40})"', text)


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_documents(result, texts):
    rows = result(queries.suffix_tree_scores)
    train_token_count = sum(
        len(split_words(text)) + 1
        for doc_id, text in texts.items()
        if compute_hash_bucket(doc_id, 7) != 2
    )
    assert {row["train_tokens"] for row in rows.values()} == {train_token_count}
    assert (
        np.mean(
            [
                row["score"] > row["base_score"]
                for row in rows.values()
                if row["held_out"]
            ]
        )
        > 0.8
    )


def test_token_counts_match_full_text_counts(result, texts):
    counter = UnigramCounter.load(tokenizer_file(queries.PIECES_FILE))
    rows = result(queries.unigram_token_counts)
    assert all(
        rows[doc_id]["n_tokens"] == counter.count(text)
        for doc_id, text in texts.items()
    )


def test_packing_is_within_one_sequence_of_lower_bound(spark, medium_dir, texts):
    encode = test_packing.library_encoder(queries.PACKING_FILE)
    total_tokens = sum(len(encode(text)) // 4 for text in texts.values())
    packing_stats = (
        queries.packed_pieces(spark, medium_dir)
        .selectExpr("sum(length)", "count(DISTINCT sequence_id)")
        .first()
    )
    assert (
        packing_stats[0] == total_tokens
        and packing_stats[1] <= total_tokens // 4096 + 2
    )


def test_cli_runs_query(spark, medium_dir, texts, tmp_path):
    main(
        [
            "exact_duplicates",
            "--data",
            medium_dir,
            "--output",
            str(tmp_path / "verdicts.parquet"),
        ]
    )
    assert stored(str(tmp_path), "verdicts", "doc_id", "kept").keys() == texts.keys()


def test_missing_tokenizer_folder_error_names_environment_variable(monkeypatch):
    monkeypatch.delenv(TOKENIZER_FOLDER_VARIABLE)
    with pytest.raises(RuntimeError, match=TOKENIZER_FOLDER_VARIABLE):
        tokenizer_file(queries.PACKING_FILE)


def test_word_cache_retains_oldest_entries_on_eviction_and_skips_long_words(
    monkeypatch,
):
    monkeypatch.setattr(WordCache, "MOST_ENTRIES", 4)
    cache = WordCache(len)
    assert [cache[word] for word in ["a", "bb", "c", "d", "e", "x" * 99]] == [
        1,
        2,
        1,
        1,
        1,
        99,
    ]
    assert list(cache) == ["a", "bb", "e"]
