"""Sort each document's shingles by ascending corpus frequency, without shuffling one row per shingle.

Documents are hashed into groups of a few megabytes. Each group sends its partial shingle counts to
reducers as arrays, and receives totals only for shingles that occur more than once in the corpus. Even
a shingle found in a third of all documents therefore costs only one entry per group.

Shingles are counted by a truncated hash key. A collision inflates the frequency of both shingles
equally for all documents, so it affects the ordering but never the results.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from rollbook.llm.scatter import KeyedRows
from rollbook.llm.tasks import as_lists, release_memory, ship_package, split_batch
from rollbook.llm.words import Words
from rollbook.plans.skew import get_shuffle_partitions

_GROUP_BYTES = (4 * 2**20, 64 * 2**20)
_BYTES_PER_ROW = 100
_GROUPS_PER_COUNTER = 3

_COUNTS = "sender int, counter int, cells array<int>, counts array<int>"
_ORDERED = "doc_id bigint, text_hash bigint, size bigint, digest binary, shingles array<bigint>, class_ends array<int>"


def ordered_shingles(
    docs: DataFrame,
    width: int,
    min_shared_fraction: Fraction,
    frequency_bounds: tuple[int, ...],
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the `size` of the shingle set for every row.

    If at least `min_shared_fraction` of a row's shingles occur in other rows, also return a `digest` of
    the full set, the sorted shared `shingles`, and `class_ends`: for each of `frequency_bounds`, the number
    of shared shingles with a document frequency at or below it. Otherwise these three columns are null.
    """
    spark = docs.sparkSession
    ship_package(spark)
    keyed = KeyedRows.of(
        docs.selectExpr(
            "CAST(doc_id AS bigint) AS doc_id", "xxhash64(text) AS text_hash", "text"
        )
    )
    num_partitions = get_shuffle_partitions(spark)
    total_bytes = keyed.text_bytes + keyed.count * _BYTES_PER_ROW + 1
    # Every group writes to every reducer. Scale group size with the square root of corpus size to avoid tiny arrays.
    group_bytes = np.clip(8 * math.isqrt(total_bytes), *_GROUP_BYTES)
    num_groups = num_partitions * math.ceil(total_bytes / group_bytes / num_partitions)
    num_reducers = num_partitions * math.ceil(
        num_groups / _GROUPS_PER_COUNTER / num_partitions
    )

    def count_shingles(group: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _counter_keys(np.concatenate(_shingle_sets(group, width)), num_reducers),
            return_counts=True,
        )
        reducer_ids, sizes = np.unique(keys >> 32, return_counts=True)
        return _pack_messages(
            np.full(len(reducer_ids), group["sender"][0].as_py()),
            reducer_ids,
            sizes,
            keys,
            counts,
        )

    def sort_shingles(group: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingle_sets = _shingle_sets(group, width)
        frequencies = _lookup_frequencies(
            _counter_keys(np.concatenate(shingle_sets), num_reducers), global_counts
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        digests, shared_shingles, class_ends = zip(
            *(
                _sort_by_frequency(
                    shingles, counts, min_shared_fraction, frequency_bounds
                )
                for shingles, counts in zip(
                    shingle_sets, np.split(frequencies, np.cumsum(sizes))
                )
            )
        )
        return pa.table(
            {
                "doc_id": group["doc_id"],
                "text_hash": group["text_hash"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": pa.array(shared_shingles, pa.list_(pa.int64())),
                "class_ends": pa.array(class_ends, pa.list_(pa.int32())),
            }
        )

    texts = keyed.rows.selectExpr(
        "carried.*", f"CAST(pmod(key, {num_groups}) AS int) AS sender"
    )
    # The counting and sorting passes reuse the same shuffle.
    grouped = texts.repartitionById(num_partitions, "sender").groupBy("sender")
    partial_counts = grouped.applyInArrow(count_shingles, _COUNTS).repartitionById(
        num_partitions, "counter"
    )
    global_counts = (
        partial_counts.groupBy("counter")
        .applyInArrow(_aggregate_cell_counts, _COUNTS)
        .repartitionById(num_partitions, "sender")
    )
    return grouped.cogroup(global_counts.groupBy("sender")).applyInArrow(
        sort_shingles, _ORDERED
    )


def _shingle_sets(group: pa.Table, width: int) -> list[np.ndarray]:
    """Return each text's shingle set, tokenizing a few megabytes at a time to limit memory use."""
    chunks = (
        chunk
        for batch in group.select(["text"]).to_batches()
        for chunk in split_batch(batch)
    )
    shingle_sets = [
        shingles
        for chunk in chunks
        for shingles in Words.of(chunk["text"]).shingle_sets(width)
    ]
    release_memory()
    return shingle_sets


def _counter_keys(shingles: np.ndarray, num_reducers: int) -> np.ndarray:
    """Return a key per shingle, with the reducer ID in the upper 32 bits and the hash cell in the lower 32."""
    return (shingles >> 32) % num_reducers << 32 | shingles & 0xFFFFFFFF


def _pack_messages(
    group_ids: np.ndarray,
    reducer_ids: np.ndarray,
    sizes: np.ndarray,
    cells: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Build one row per (group, reducer) pair, holding its cells and counts as arrays."""
    return pa.table(
        {
            "sender": group_ids.astype(np.int32),
            "counter": reducer_ids.astype(np.int32),
            "cells": as_lists(cells.astype(np.int32), sizes),
            "counts": as_lists(
                np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32), sizes
            ),
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten messages into parallel arrays of row indices, cells and counts."""
    cells = messages["cells"].combine_chunks()
    counts = messages["counts"].combine_chunks()
    return (
        cells.value_parent_indices().to_numpy(),
        cells.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    )


def _aggregate_cell_counts(messages: pa.Table) -> pa.Table:
    """Sum one reducer's counts by cell, and return the totals greater than one to each contributing group."""
    row_indices, cells, counts = _unpack_messages(messages)
    codes, _ = pd.factorize(cells)
    totals = np.bincount(codes, counts)[codes]
    is_shared = totals > 1
    shared_rows, sizes = np.unique(row_indices[is_shared], return_counts=True)
    group_ids, reducer_ids = (
        messages[name].to_numpy()[shared_rows] for name in ("sender", "counter")
    )
    return _pack_messages(
        group_ids, reducer_ids, sizes, cells[is_shared], totals[is_shared]
    )


def _lookup_frequencies(keys: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    """Look up each key's frequency, defaulting to 1 for keys missing from `global_counts`."""
    row_indices, cells, totals = _unpack_messages(global_counts)
    shared_keys = global_counts["counter"].to_numpy().astype(np.int64)[
        row_indices
    ] << 32 | cells.view(np.uint32)
    return np.append(totals, 1)[pd.Index(shared_keys).get_indexer(keys)]


def _sort_by_frequency(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    min_shared_fraction: Fraction,
    frequency_bounds: tuple[int, ...],
) -> tuple[bytes | None, np.ndarray | None, np.ndarray | None]:
    """Sort a hash-sorted set's shared shingles by frequency, then hash. All outputs are None if too few are shared."""
    shared_indices = np.flatnonzero(frequencies > 1)
    if len(shared_indices) < max(min_shared_fraction * len(shingles), 1):
        return None, None, None
    sorted_indices = shared_indices[
        np.argsort(frequencies[shared_indices], kind="stable")
    ]
    class_ends = np.searchsorted(
        frequencies[sorted_indices], frequency_bounds, side="right"
    ).astype(np.int32)
    return (
        xxhash.xxh3_128_digest(shingles.tobytes()),
        shingles[sorted_indices],
        class_ends,
    )
