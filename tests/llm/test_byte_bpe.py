from __future__ import annotations

import unicodedata
from collections import Counter
from itertools import product
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from rollbook.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    apply_edits,
    decode_documents,
    encode_documents,
)
from rollbook.llm.corpus import tokenizer_file
from rollbook.llm.queries import BYTE_BPE_FILE
from tests.helpers import collect_tuples, values
from tests.llm.corpora import documents, make_edge_case_rows

TRICKY_TEXT = st.text("ab sI'lt.1\n\té中\u00a0\x1c", max_size=30)


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load(tokenizer_file(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def expected(bpe):
    return make_reference_encoder(bpe.ranks)


@settings(deadline=None, database=None, max_examples=400)
@given(st.text(st.characters(exclude_categories=["Cn", "Cs"])) | TRICKY_TEXT)
def test_encode_matches_tiktoken_for_text_of_assigned_characters(bpe, expected, text):
    assert bpe.encode(text).tolist() == expected(text)


def test_pretokenization_matches_tiktoken_for_assigned_characters(bpe, expected):
    characters = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    text = "".join(f"{character}'s  {character}" for character in characters)
    assert bpe.encode(text).tolist() == expected(text)


@pytest.mark.parametrize("seed", range(12))
def test_encode_matches_tiktoken_with_shuffled_ranks_and_unreachable_tokens(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, 30),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    bpe = ByteBpe(ranks)
    reference_encoder = make_reference_encoder(ranks)
    for text in map("".join, product("ab", repeat=9)):
        assert bpe.encode(text).tolist() == reference_encoder(text)


def test_prefix_table_stays_correct_after_appends_and_edits(bpe, expected):
    word = "unbelievablyinternationalising" * 4
    prefix_table = []
    for size in range(20, len(word), 7):
        bpe.extend(prefix_table, word[:size].encode())
        assert bpe.read_back(prefix_table) == expected(word[:size])
    del prefix_table[70:]
    bpe.extend(prefix_table, (word[:70] + "otherwise").encode())
    assert bpe.read_back(prefix_table) == expected(word[:70] + "otherwise")


@settings(deadline=None, database=None, max_examples=600)
@given(TRICKY_TEXT, TRICKY_TEXT, TRICKY_TEXT, TRICKY_TEXT)
def test_splice_matches_encoding_edited_text(
    bpe, expected, prefix, removed, inserted, suffix
):
    start = len(prefix.encode())
    end = len((prefix + removed).encode())
    assert bpe.splice(
        expected(prefix + removed + suffix), start, end, inserted
    ) == expected(prefix + inserted + suffix)


def test_encode_decode_round_trips_edge_case_rows(odd_docs, bpe, expected):
    rows = collect_tuples(
        decode_documents(encode_documents(odd_docs, bpe), bpe),
        "doc_id",
        "token_ids",
        "decoded",
        "value",
    )
    assert Counter(
        (doc_id, tuple(ids), bytes(decoded), extra)
        for doc_id, ids, decoded, extra in rows
    ) == Counter(
        (
            row["doc_id"],
            tuple(expected(row["text"] or "")),
            (row["text"] or "").encode(),
            "extra",
        )
        for row in make_edge_case_rows()
    )


def test_apply_edits_updates_token_ids_and_handles_nulls(spark, bpe, expected):
    edits = {
        "edit_start": expr("array(4, 13, 3, NULL)[doc_id]"),
        "edit_end": expr("array(7, 13, 7, NULL)[doc_id]"),
        "edit_text": expr("array('twö', 'fold', NULL, 'x')[doc_id]"),
    }
    edited_df = apply_edits(
        encode_documents(documents(spark, ["one two three"] * 4), bpe).withColumns(
            edits
        ),
        bpe,
    )
    texts = ["one twö three", "one two threefold", "one three", "one two three"]
    assert values(edited_df.orderBy("doc_id"), "token_ids") == [
        expected(text) for text in texts
    ]


def test_decode_handles_null_token_ids_and_empty_input(spark, no_docs, bpe):
    null_ids_df = spark.range(1).selectExpr(
        "id", "CAST(NULL AS array<int>) AS token_ids"
    )
    assert values(decode_documents(null_ids_df, bpe), "decoded") == [None]
    assert decode_documents(encode_documents(no_docs, bpe), bpe).isEmpty()


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpe({b"a": 0})
