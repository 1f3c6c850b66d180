"""Small helpers for composing SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*fragments: str) -> list[Column]:
    """Convert SQL fragments to columns for DataFrame methods that do not accept SQL strings."""
    return [expr(fragment) for fragment in fragments]


def text_list(values: Iterable[str]) -> str:
    """Format constants as comma-separated SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def id_list(ids: Iterable[int]) -> str:
    """Format integers as comma-separated bigint literals."""
    return ", ".join(f"{value:d}L" for value in ids)


def one_of(column: str, values: Iterable[str]) -> str:
    """Return a SQL IN predicate that matches `column` against string constants."""
    return f"{column} IN ({text_list(values)})"


def one_of_ids(column: str, ids: Iterable[int]) -> str:
    """Return a SQL IN predicate that matches `column` against `ids`, or `false` if `ids` is empty."""
    id_literals = id_list(ids)
    return f"{column} IN ({id_literals})" if id_literals else "false"


def first_match(conditions: Mapping[str, str], default: str | None = None) -> str:
    """Return SQL for the first label whose condition is true, falling back to `default` or null."""
    fallback = "CAST(NULL AS string)" if default is None else f"'{default}'"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {fallback} END" if when_clauses else fallback


def with_optimizer_barrier(expression: str) -> str:
    """Wrap an expensive SQL expression so Spark cannot inline it into downstream filters and projections.

    Exploding a single-element array leaves the rows unchanged, but Spark does not push expressions through it.
    """
    return f"explode(array({expression}))"


def set_fingerprint(element: str) -> str:
    """Return an aggregate that computes an order-independent 128-bit hash of a group of distinct elements.

    This allows groups to be compared for set equality without collecting their elements.
    """
    hashes = [
        f"bit_xor(xxhash64({salt}, CAST({element} AS string)))" for salt in (1, 2)
    ]
    return f"named_struct('high', {hashes[0]}, 'low', {hashes[1]})"
