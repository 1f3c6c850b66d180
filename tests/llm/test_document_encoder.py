"""Check the encoder's per-word fast paths against full-text tokenization."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from rollbook.llm.corpus import tokenizer_file
from rollbook.llm.packing import DocumentEncoder
from rollbook.llm.queries import PACKING_END_ID, PACKING_FILE
from tests.llm.test_packing import library_encoder

FRAGMENTS = [
    *"sSIİΣé7'.,!?;:)\u0301\x01\n",
    "the",
    "Taren",
    "LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    *" " * 8,
]


@pytest.mark.parametrize("name", [PACKING_FILE, "byte_bpe_50k.json"])
def test_matches_full_text_tokenization_with_mixed_case_and_trailing_punctuation(name):
    rng = Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    encoder = DocumentEncoder.load(tokenizer_file(name), PACKING_END_ID)
    reference_encoder = library_encoder(name)
    for batch in ([""], texts[:2500], texts[2500:]):
        assert encoder.encode(pa.array(batch)) == [
            reference_encoder(text) for text in batch
        ]
