"""Join strategies for skewed keys, selective lookups and iterative algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from rollbook.functions.sql import one_of_ids
from rollbook.plans.skew import find_hot_keys, salt_hot_keys, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_PUSHDOWN_IDS = 10_000
MAX_PUSHDOWN_STRINGS = 500

_UNBOUNDED_PARTITIONS = 2**31 - 1
# Below this many rows per partition, the task overhead of pre-partitioning outweighs the savings.
_MIN_ROWS_PER_PARTITION = 50_000


def lookup(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a `summary` with few rows per key.

    Adaptive query execution broadcasts `summary` if it is small at runtime, and otherwise splits the
    skewed partitions of `rows`. This applies to any plain two-table join, unless one side is already
    partitioned by the join key (as an aggregate is) or the next step groups by that key.
    The two `coalesce` calls merge no partitions; they only hide the partitioning from the planner.
    """
    return rows.join(summary.coalesce(_UNBOUNDED_PARTITIONS), on, how).coalesce(
        _UNBOUNDED_PARTITIONS
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure a flat DataFrame derived from a checkpoint, and add a broadcast hint if it is small.

    Spark estimates a checkpoint to be as large as its source tables. It would learn the actual
    size only after shuffling the other side of the join, which may be the largest table.
    """
    return broadcast(rows) if fits_broadcast(rows) else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and a flat DataFrame's measured size is within the limit."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    size_exprs = (
        f"8 + coalesce(octet_length({name}), 0)" if dtype == "string" else "8"
        for name, dtype in rows.dtypes
    )
    return (
        rows.selectExpr(f"coalesce(sum(8L + {' + '.join(size_exprs)}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def hint_hash_join(parents: DataFrame) -> DataFrame:
    """Hint a flat DataFrame with about one row per key as the build side: broadcast if small, else shuffle hash.

    The larger child side is then streamed. A sort-merge join would sort it, with all rows of a hot key in one task.
    """
    return parents.hint("broadcast" if fits_broadcast(parents) else "shuffle_hash")


def prefilter_for_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table for a join with `keys_df` on the id or string column `key`.

    Spark cannot tell at planning time that a filtered side is small, and would shuffle the whole table.
    If `keys_df` has few keys, they are pushed down to the scan as a predicate. Otherwise `df` is
    returned unchanged, and the join does the filtering.
    """
    is_string = dict(keys_df.dtypes)[key] == "string"
    max_keys = MAX_PUSHDOWN_STRINGS if is_string else MAX_PUSHDOWN_IDS
    keys = [row[key] for row in keys_df.select(key).dropna().take(max_keys + 1)]
    if len(keys) > max_keys:
        return df
    return df.where(col(key).isin(keys) if is_string else one_of_ids(key, set(keys)))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to rows whose `key` is in `keys_df`, which should be checkpointed or cheap to read.

    Small key sets are pushed down to the scan and larger ones are broadcast. Only very large ones shuffle the table.
    """
    prefiltered = prefilter_for_join(df, keys_df, key)
    return (
        df.join(broadcast_if_small(keys_df.select(key)), key, "left_semi")
        if prefiltered is df
        else prefiltered
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Pre-partition `rows` once, and yield a function that joins them to a DataFrame with one row per `key`.

    `rows` stays partitioned and sorted by the join key, so each iteration shuffles only the other side.
    Hot keys are salted by `spread_by`, and their rows on the other side are replicated for each salt.
    `rows` should be checkpointed or read directly from files, so that partitions are cheap to
    recompute after an executor failure. Checkpoint the result before exiting the context.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_keys = find_hot_keys(rows, key)
    if not hot_keys and rows.count() < num_partitions * _MIN_ROWS_PER_PARTITION:
        yield lambda values_df: rows.join(values_df, key)
        return

    rows, join_keys = salt_hot_keys(rows, key, hot_keys, spread_by)
    partitioned = (
        rows.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    salt_expr = f"explode(sequence(0, IF({one_of_ids(key, hot_keys)}, {num_partitions - 1}, 0))) AS _salt"

    def join(values_df: DataFrame) -> DataFrame:
        replicated = values_df.selectExpr("*", salt_expr) if hot_keys else values_df
        return partitioned.join(replicated.hint("merge"), join_keys)

    try:
        yield join
    finally:
        partitioned.unpersist()
