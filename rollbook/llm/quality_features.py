"""Language-agnostic document features for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from rollbook.llm.tasks import as_bytes
from rollbook.llm.words import Words

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~",
    "line_breaks": "\n",
}
_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in members for members in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 4

FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "echoed_words",
    "repeated_phrases",
    "log_word_bytes",
    "log_words",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text: byte and word ratios, then log-scaled mean word length and word count."""
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in as_bytes(texts)
        ]
    )
    byte_ratios = (
        histograms
        @ _CLASS_OF_BYTE
        / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    )

    words = Words.of(texts)
    lengths = np.fromiter(map(len, as_bytes(words.distinct)), int)[words.codes]
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    short_ratio, repeat_ratio, mean_length = (
        np.bincount(words.owners, values, len(texts)) / np.maximum(words.counts, 1)
        for values in (lengths <= _SHORT_WORD_BYTES, repeats_previous, lengths)
    )
    n_ngrams = np.maximum(words.counts - _PHRASE_WORDS + 1, 1)
    dup_ngram_ratio = (
        1
        - np.maximum(
            [len(distinct) for distinct in words.shingle_sets(_PHRASE_WORDS)], 1
        )
        / n_ngrams
    )
    return np.column_stack(
        [
            byte_ratios,
            short_ratio,
            repeat_ratio,
            dup_ngram_ratio,
            np.log1p(mean_length),
            np.log1p(words.counts),
        ]
    )
