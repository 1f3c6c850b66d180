from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import packing
from rollbook.llm.corpus import tokenizer_file
from rollbook.llm.packing import (
    Capacity,
    DocumentEncoder,
    assemble_sequences,
    best_fit,
    pack_documents,
)
from rollbook.llm.queries import PACKING_FILE, packing_encoder
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def library_encoder(file_name):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(file_name)))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def encoder():
    return packing_encoder()


@pytest.fixture(scope="module", params=[PACKING_FILE, "byte_bpe_50k.json"])
def both_encoders(request):
    return DocumentEncoder.load(tokenizer_file(request.param), 1), library_encoder(
        request.param
    )


def assert_valid_packing(packed_df, rows, capacity):
    """Assert that pieces match the input rows, are contiguous and fit the capacity; return them by sequence ID."""
    encode = library_encoder(PACKING_FILE)
    piece_bytes = 4 * capacity.tokens
    expected = Counter(
        (
            row["doc_id"],
            start // piece_bytes,
            start // 4,
            encoded[start : start + piece_bytes],
        )
        for row in rows
        for encoded in [encode(row["text"])]
        for start in range(0, len(encoded), piece_bytes)
    )
    pieces = collect_dicts(packed_df)
    sequences = defaultdict(list)
    assert (
        Counter(
            (p["doc_id"], p["piece"], p["start"], bytes(p["token_ids"])) for p in pieces
        )
        == expected
    )
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (4 * piece["length"], piece["ids_crc32"]) == (
            len(piece["token_ids"]),
            zlib.crc32(piece["token_ids"]),
        )
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        lengths = [piece["length"] for piece in sequence]
        assert [piece["offset"] for piece in sequence] == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert (
            len(lengths) == 1
            or sum(n**2 for n in lengths)
            <= capacity.attention_share * capacity.tokens**2
        )
    return sequences


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.text() | st.text("\x01aΣİ's.1 \n\x0b\u0301\u00a0\x1c\x85")))
def test_token_ids_match_reference_with_or_without_whitespace_removal(
    both_encoders, texts
):
    document_encoder, reference_encode = both_encoders
    assert document_encoder.encode(pa.array(texts, pa.string())) == [
        reference_encode(text) for text in texts
    ]


def test_token_ids_match_reference_when_word_cache_overflows(monkeypatch):
    monkeypatch.setattr(packing, "_KNOWN_BYTES", 3000)
    document_encoder = packing_encoder()
    reference_encode = library_encoder(PACKING_FILE)
    for text in (generate_text(seed % 5, 150) for seed in range(15)):
        assert document_encoder.encode(pa.array([text])) == [reference_encode(text)]


@pytest.mark.parametrize(
    ("lengths", "capacity", "expected"),
    [
        ([6, 7, 3], Capacity(10), [0, 1, 1]),
        ([2, 2, 2], Capacity(10, documents=2), [0, 0, 1]),
        ([8, 5, 5, 3, 1], Capacity(10, attention_share=0.4), [0, 1, 2, 1, 1]),
        ([7, 4, 4, 1], Capacity(10, weights=(1, 0, 0)), [0, 1, 1, 1]),
        ([7, 4, 4, 1], Capacity(10, weights=(0, 0, 1)), [0, 1, 1, 0]),
        ([9, 4, 4, 1], Capacity(10, weights=(0, 1, 0)), [0, 1, 1, 1]),
    ],
)
def test_best_fit_respects_capacity_limits_and_weights(lengths, capacity, expected):
    assert (
        best_fit(np.array(lengths), np.arange(len(lengths)), capacity)[0].tolist()
        == expected
    )


def test_pooled_packing_is_near_optimal_and_independent_of_partitioning(spark, encoder):
    rng = Random(8)
    rows = [
        {"doc_id": n, "text": generate_text(n, int(rng.lognormvariate(3, 1)))}
        for n in range(900)
    ]
    docs = documents(spark, rows)
    capacity = Capacity(256)
    packed_df = pack_documents(docs, encoder, capacity, pool_pieces=500)
    sequences = assert_valid_packing(packed_df, rows, capacity)

    total_tokens = sum(
        piece["length"] for sequence in sequences.values() for piece in sequence
    )
    assert len(sequences) <= 1.02 * math.ceil(total_tokens / capacity.tokens)
    assert sorted(collect_tuples(packed_df)) == sorted(
        collect_tuples(pack_documents(docs.coalesce(1), encoder, capacity, 500))
    )
    assembled = dict(
        collect_tuples(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    assert assembled == {
        sequence_id: b"".join(piece["token_ids"] for piece in sequence)
        for sequence_id, sequence in sequences.items()
    }


def test_splits_only_oversized_documents_and_respects_tight_limits(spark, encoder):
    rows = [
        {"doc_id": word_count, "text": "a " * word_count} for word_count in range(34)
    ]
    capacity = Capacity(16, documents=3, attention_share=0.5)
    assert_valid_packing(
        pack_documents(documents(spark, rows), encoder, capacity), rows, capacity
    )


def test_packing_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, encoder):
    assert_valid_packing(
        pack_documents(odd_docs, encoder), make_edge_case_rows(), Capacity()
    )
    assert assemble_sequences(pack_documents(no_docs, encoder)).isEmpty()
