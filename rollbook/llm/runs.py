"""Token n-gram extraction, Bloom filter pruning, and exact counting.

Tokens are ASCII-lowercased words plus one end token per text. An n-gram (the `run` column) is
identified by its space-joined tokens. Hashes are used only for bucketing and pruning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.llm.tasks import as_bytes, as_lists, flat_map
from rollbook.llm.words import Words
from rollbook.plans.skew import get_shuffle_partitions

# The end-of-text token is a newline, which cannot collide with any word.
END = "\n"

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BLOCKS = 4096
_BLOCK_SLOTS = 512
_TOKENS_PER_BUCKET = 500_000
_BUCKETS_PER_PARTITION = 8


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts, in order.

    Token `i` is `distinct[codes[i]]`, has hash `hashes[i]`, and is at position `places[i]` in text
    `owners[i]`. Text `t` has `counts[t]` tokens.
    """

    distinct: pa.Array
    codes: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = Words.of(texts)
        vocab = pa.concat_arrays([words.distinct.cast(pa.string()), pa.array([END])])
        counts = words.counts + 1
        text_indices = np.repeat(np.arange(len(counts)), counts)
        codes = np.full(len(text_indices), len(words.distinct))
        codes[np.arange(len(words.codes)) + words.owners] = words.codes
        positions = (
            np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
        )
        return cls(
            vocab, codes, _token_hashes(vocab)[codes], positions, text_indices, counts
        )

    def run_hashes(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, ignoring text boundaries."""
        hashes = np.roll(self.hashes, n - 1)
        for lag in reversed(range(n - 1)):
            hashes = _extend_hashes(hashes, np.roll(self.hashes, lag))
        return hashes

    def may_end(self, n: int, runs: NgramBloomFilter) -> np.ndarray:
        """Return a mask of the tokens that end an n-gram possibly present in the Bloom filter `runs`."""
        return (self.places >= n - 1) & runs.may_hold(self.run_hashes(n))

    def spell(self, n: int, ends: np.ndarray) -> pa.Array:
        """Return the space-joined n-grams ending at the given token indices."""
        parts = (
            self.distinct.take(self.codes[ends - lag]) for lag in reversed(range(n))
        )
        return pc.binary_join_element_wise(*parts, " ")


@dataclass(frozen=True)
class NgramBloomFilter:
    """A 16 MB Bloom filter of n-grams. It has no false negatives, and its false positive rate grows as it fills."""

    slots: np.ndarray

    @classmethod
    def of(cls, runs: DataFrame) -> NgramBloomFilter:
        """Build a filter from the `run` column. Executors build the blocks, so the driver collects only those."""
        n_slots = _FILTER_BLOCKS * _BLOCK_SLOTS
        masks = flat_map(
            runs.select("run"),
            lambda ngrams: _bloom_slots_and_masks(hash_ngrams(ngrams), n_slots),
            "slot bigint, bits bigint",
        )
        merged = masks.groupBy("slot").agg(expr("bit_or(bits) AS bits"))
        by_block = merged.groupBy(expr(f"slot DIV {_BLOCK_SLOTS} AS block"))
        block_masks = by_block.agg(expr("collect_list(struct(slot, bits)) AS marks"))
        blocks = flat_map(
            block_masks, _fill_blocks, "block bigint, slots array<bigint>"
        ).toArrow()
        slots = np.zeros((_FILTER_BLOCKS, _BLOCK_SLOTS), np.int64)
        slots[blocks["block"].to_numpy()] = (
            pc.list_flatten(blocks["slots"]).to_numpy().reshape(-1, _BLOCK_SLOTS)
        )
        return cls(slots.ravel())

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slots, masks = _bloom_slots_and_masks(hashes, len(self.slots))
        return (self.slots[slots] & masks) == masks


def frequent_ngrams(
    docs: DataFrame, n: int, min_count: int, prev_ngrams: DataFrame, n_tokens: int
) -> DataFrame:
    """Return each n-gram (`run`) that occurs at least `min_count` times, with its `count`.

    `prev_ngrams` must hold all frequent (n-1)-grams in its `run` column. They are used for Apriori
    pruning: an n-gram can only be frequent if both its prefix and suffix are. Partial counts are
    packed by hash bucket for the shuffle, and the number of buckets scales with `n_tokens`.
    """
    spark = docs.sparkSession
    bloom_filter_bc = spark.sparkContext.broadcast(NgramBloomFilter.of(prev_ngrams))
    n_buckets = max(
        n_tokens // _TOKENS_PER_BUCKET,
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
    )

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        tokens = Tokens.of(texts)
        maybe_frequent = tokens.may_end(n - 1, bloom_filter_bc.value)
        ends = np.flatnonzero(
            maybe_frequent & np.roll(maybe_frequent, 1) & (tokens.places >= n - 1)
        )
        ngrams = tokens.spell(n, ends).dictionary_encode()
        codes = ngrams.indices.to_numpy()
        buckets = np.empty(len(ngrams.dictionary), np.int64)
        buckets[codes] = tokens.run_hashes(n)[ends] % np.uint64(n_buckets)
        order, (bucket_ids, sizes) = np.argsort(buckets), np.unique(
            buckets, return_counts=True
        )
        packed = pc.binary_join(as_lists(ngrams.dictionary.take(order), sizes), "\t")
        return (
            bucket_ids,
            packed,
            as_lists(np.bincount(codes)[order].astype(np.int32), sizes),
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        unpacked = pc.split_pattern(
            bucket["runs"].cast(pa.large_string()).combine_chunks(), "\t"
        )
        ngrams = unpacked.flatten().dictionary_encode()
        counts = np.bincount(
            ngrams.indices.to_numpy(), pc.list_flatten(bucket["counts"]).to_numpy()
        ).astype(np.int64)
        frequent = np.flatnonzero(counts >= min_count)
        return pa.table(
            {
                "run": ngrams.dictionary.take(frequent).cast(bucket["runs"].type),
                "count": counts[frequent],
            }
        )

    partial_counts = flat_map(
        docs.select("text"),
        count_batch,
        "bucket bigint, runs string, counts array<int>",
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "run string, count bigint"
    )


def _token_hashes(tokens: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(tokens)), np.uint64, len(tokens)
    )


def _extend_hashes(runs: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    return (runs ^ (runs >> np.uint64(29))) * _HASH_MULTIPLIER + token_hashes


def hash_ngrams(runs: pa.Array) -> np.ndarray:
    """Hash space-joined n-grams, producing the same values as `Tokens.run_hashes`."""
    split = pc.split_pattern(runs, " ")
    encoded = split.flatten().dictionary_encode()
    lengths = split.value_lengths().to_numpy()
    token_hashes = _token_hashes(encoded.dictionary)[encoded.indices.to_numpy()]
    starts = np.cumsum(lengths) - lengths
    hashes = token_hashes[starts]
    for position in range(1, lengths.max(initial=0)):
        has_token = lengths > position
        hashes[has_token] = _extend_hashes(
            hashes[has_token], token_hashes[starts[has_token] + position]
        )
    return hashes


def _bloom_slots_and_masks(
    hashes: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter slot index and a mask of the (up to) three bits it sets."""
    signed = hashes.view(np.int64)
    return (signed >> 18) % n_slots, (1 << (signed & 63)) | (
        1 << (signed >> 6 & 63)
    ) | (1 << (signed >> 12 & 63))


def _fill_blocks(blocks: pa.Array, marks: pa.Array) -> tuple[pa.Array, pa.Array]:
    slots, masks = (field.to_numpy() for field in marks.flatten().flatten())
    dense_blocks = np.zeros((len(blocks), _BLOCK_SLOTS), np.int64)
    dense_blocks[
        np.repeat(np.arange(len(blocks)), marks.value_lengths()), slots % _BLOCK_SLOTS
    ] = masks
    return blocks, as_lists(dense_blocks.ravel(), [_BLOCK_SLOTS] * len(blocks))
