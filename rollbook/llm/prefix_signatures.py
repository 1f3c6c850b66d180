"""Prefix-filter signatures for similarity joins: rare shingles are indexed singly, frequent ones in combination.

Based on Wang et al., "Local Similarity Search for Unstructured Text" (2016). Shingles are grouped
into frequency classes. Those in class k are indexed as k-combinations, which are far more
selective, and the prefix is extended to compensate so that no matches are missed.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor


def signatures(
    shingles: Sequence[int], class_ends: Sequence[int], size: int, threshold: Fraction
) -> dict[int, int]:
    """Return the signatures for a set of `size` shingles.

    `shingles` lists those that also occur in other sets, in global order. Any two sets that meet the
    threshold share a signature. Each signature maps to an upper bound on the overlap with any set
    for which it is the first common signature.

    Combinations are generated within hash buckets (cells) of each class, which keeps their number
    proportional to the set size. A pair is matched using the cell count of its smaller set, so
    signatures are generated for every cell count that a smaller matching set could use.
    """
    min_overlap = math.ceil(threshold * size)
    overlap_bounds: dict[int, int] = {}
    min_bits, max_bits = (
        _cell_bits(math.ceil(threshold * n), len(class_ends))
        for n in (min_overlap, size)
    )
    for bits in range(min_bits, max_bits + 1):
        for signature, max_overlap in _prefix(
            shingles, class_ends, min_overlap, cells=2**bits // 2
        ):
            overlap_bounds[signature] = max(
                max_overlap, overlap_bounds.get(signature, 0)
            )
    return overlap_bounds


def _cell_bits(min_overlap: int, n_frequent_classes: int) -> int:
    """Return the bit length of a cell count that extends the prefix by at most half of `min_overlap`."""
    extension_per_cell = max(math.comb(n_frequent_classes + 1, 2), 1)
    return (min_overlap // (2 * extension_per_cell)).bit_length()


def _prefix(
    shingles: Sequence[int], class_ends: Sequence[int], min_overlap: int, cells: int
) -> Iterator[tuple[int, int]]:
    """Yield (signature, overlap bound) pairs until a set matching none of them cannot reach `min_overlap`.

    A set that matches no k-combination from a cell has at most k - 1 of that cell's shingles, so each
    additional one decrements `max_overlap`. The input already excludes shingles unique to this set.
    """
    max_overlap = len(shingles)
    shingles_by_cell: dict[tuple[int, int], list[int]] = defaultdict(list)
    for position, shingle in enumerate(shingles):
        if max_overlap < min_overlap:
            return
        class_index = bisect_right(class_ends, position) if cells else 0
        cell = shingles_by_cell[class_index, shingle % cells] if class_index else []
        for others in combinations(cell, class_index):
            yield reduce(xor, others, shingle), max_overlap
        max_overlap -= len(cell) >= class_index
        cell.append(shingle)
