"""Word tokenization on ASCII whitespace, and word-level shingling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tasks import as_bytes, flat_map

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, in order and ASCII-lowercased by default.

    Word `i` is `distinct[codes[i]]` and belongs to text `owners[i]`. Text `t` has `counts[t]` words.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> Words:
        tokens = pc.ascii_split_whitespace(
            (pc.ascii_lower(texts) if lower else texts).fill_null("")
        )
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_idx = tokens.value_parent_indices().filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_idx,
            np.bincount(text_idx, minlength=len(texts)),
        )

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

        A text with fewer than `width` words produces a single shingle, or none if it has no words.
        """
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.distinct)),
            np.uint64,
            len(self.distinct),
        )
        # Zero-pad each text so that shingles don't cross text boundaries.
        padded = np.zeros(len(self.codes) + len(self.counts) * width, np.uint64)
        padded[np.arange(len(self.codes)) + self.owners * width] = hashes[self.codes]
        shingles = padded
        for offset in range(1, width):
            shingles = (shingles ^ (shingles >> np.uint64(29)))[
                :-1
            ] * _HASH_MULTIPLIER + padded[offset:]

        starts = np.cumsum(self.counts + width) - self.counts - width
        ends = starts + np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return [
            _distinct(shingles[start:end].view(np.int64))
            for start, end in zip(starts, ends)
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def word_counts(docs_df: DataFrame) -> DataFrame:
    """Return each ASCII-lowercased `word` and its `count` across all documents."""

    def count_batch(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = Words.of(texts)
        return words.distinct, np.bincount(words.codes, minlength=len(words.distinct))

    partial_counts_df = flat_map(
        docs_df.select("text"), count_batch, "word string, count bigint"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
