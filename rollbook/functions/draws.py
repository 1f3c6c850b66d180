"""Deterministic pseudorandom value generation.

Each value is derived from a hash of the seed, a label and the row key. Unlike `rand`, it does not
depend on partitioning, row order or task retries. Values with different labels are independent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from rollbook.functions.sql import first_match, text_list

_FRACTION_STEPS = 2**53


@dataclass(frozen=True)
class SeededRandom:
    """Builds SQL for random values determined by `seed` and the comma-separated expressions in `key`."""

    seed: int
    key: str

    def within(self, subkey: str) -> SeededRandom:
        """Return a generator with `subkey` appended to its key, such as a word's position in a sentence."""
        return SeededRandom(self.seed, f"{self.key}, {subkey}")

    def below(self, label: str, upper_bound: int | str) -> str:
        """Return SQL for a random integer in [0, `upper_bound`)."""
        return f"pmod(xxhash64({self.seed:d}L, '{label}', {self.key}), {upper_bound})"

    def between(self, label: str, low: int, high: int) -> str:
        """Return SQL for a random int between `low` and `high`, inclusive."""
        return f"CAST({low:d} + {self.below(label, high - low + 1)} AS int)"

    def day(self, label: str, start: date, end: date) -> str:
        """Return SQL for a random date between `start` and `end`, inclusive."""
        return f"date_add(DATE '{start.isoformat()}', {self.between(label, 0, (end - start).days)})"

    def choice(self, label: str, values: Sequence[str]) -> str:
        """Return SQL that samples uniformly from `values`."""
        return f"array({text_list(values)})[{self.between(label, 0, len(values) - 1)}]"

    def fraction(self, label: str) -> str:
        """Return SQL for a random double in [0, 1)."""
        return f"({self.below(label, _FRACTION_STEPS)} / {_FRACTION_STEPS})"

    def weighted(self, label: str, probabilities: Mapping[str, float]) -> str:
        """Return SQL for a weighted choice among the keys of `probabilities`, whose values must sum to 1."""
        *leading_values, last_value = probabilities
        thresholds = zip(leading_values, accumulate(probabilities.values()))
        return first_match(
            {
                value: f"{self.fraction(label)} < {bound}D"
                for value, bound in thresholds
            },
            last_value,
        )
