from __future__ import annotations

import struct
from collections import Counter
from itertools import product
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from rollbook.llm.corpus import tokenizer_file
from rollbook.llm.queries import PIECES_FILE
from rollbook.llm.token_counts import UnigramCounter, count_tokens
from tests.helpers import collect_tuples
from tests.llm.corpora import make_edge_case_rows, stored

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def build_unigram_model(scores: dict[str, float], byte_fallback: bool) -> bytes:
    """Build the serialized protobuf of a synthetic unigram model that normalizes only spaces."""

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            0x0A,
            encode_field(0x0A, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(text, score, NORMAL) for text, score in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)
    ]
    trainer_spec = encode_field(0x12, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    return (
        b"".join(pieces)
        + trainer_spec
        + encode_field(0x1A, encode_field(0x0A, b"identity") + b"\x20\x00")
    )


@pytest.fixture(scope="module")
def counter():
    return UnigramCounter.load(tokenizer_file(PIECES_FILE))


@pytest.fixture(scope="module")
def expected(counter):
    pieces = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
        *counter.scores.items(),
    ]
    model = Unigram(pieces, 0, True)
    return lambda text: len(model.tokenize(f" {text}".replace(" ", "▁"))) if text else 0


@pytest.mark.parametrize(
    ("seed", "byte_fallback"), list(product(range(8), [False, True]))
)
def test_counts_match_sentencepiece_with_tied_scores(seed, byte_fallback):
    rng = Random(seed)
    pieces = [
        "".join(letters)
        for length in range(2, 5)
        for letters in product("abé▁", repeat=length)
    ]
    if seed % 2:
        pieces = [piece for piece in pieces if "▁" not in piece.lstrip("▁")]
    scores = {
        piece: -rng.choice([len(piece), 2])
        for piece in ["a", "b", "▁", *rng.sample(pieces, 50)]
    }
    model = build_unigram_model(scores, byte_fallback)
    counter = UnigramCounter(model)
    reference = SentencePieceProcessor(model_proto=model)
    for _ in range(400):
        text = "".join(rng.choices("aabbé 中\n", k=rng.randrange(30)))
        assert counter.count(text) == len(reference.encode(text))


def test_counts_match_tokenizers_library_with_real_vocabulary(
    counter, expected, small_dir
):
    for text in stored(small_dir, "documents", "doc_id", "text").values():
        assert counter.count(text) == expected(text)


def test_count_tokens_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, counter, expected
):
    counts = Counter(
        collect_tuples(count_tokens(odd_docs, counter), "doc_id", "n_tokens", "count")
    )
    assert counts == Counter(
        (row["doc_id"], expected(row["text"]), "extra") for row in make_edge_case_rows()
    )
    assert count_tokens(no_docs, counter).isEmpty()
