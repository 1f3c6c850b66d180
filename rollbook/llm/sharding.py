"""A seeded two-pass external shuffle that produces shards of equal row counts. It runs no Python on executors.

The first pass partitions the documents into small buckets by a seeded hash, and the second applies
a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation
of the corpus, which is split into shards. Document text is sent over the network only once.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from rollbook.functions.sql import id_list
from rollbook.llm.columns import unwrap
from rollbook.llm.scatter import KeyedRows
from rollbook.plans.skew import get_shuffle_partitions

BUCKET_ROWS = 512
BUCKET_BYTES = 16 * 2**20


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int,
    bucket_rows: int = BUCKET_ROWS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the documents and assign each a `shard` and a consecutive `slot` within it, both zero-based.

    Shard sizes differ by at most one row. On average, a bucket holds at most `bucket_rows` rows
    and `bucket_bytes` of text. The order depends on these limits, the seed, the IDs and the texts,
    but not on input partitioning. Rows with nulls, or with empty or very long text, are shuffled
    normally, and duplicates are placed independently. All columns pass through, except that existing
    `shard` and `slot` columns are overwritten. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = KeyedRows.of(docs, seed)
    num_rows = max(keyed.count, 1)
    num_buckets = math.ceil(
        max(num_rows / bucket_rows, keyed.text_bytes / bucket_bytes)
    )
    num_partitions = min(num_buckets, get_shuffle_partitions(docs.sparkSession))

    # Each partition holds consecutive buckets, so per-partition counts are enough to compute global row offsets.
    bucket_expr = f"pmod(key, {num_buckets}L)"
    partition_expr = (
        f"CAST({bucket_expr} * {num_partitions} DIV {num_buckets}L AS int) AS task"
    )
    partition_counts = dict(
        keyed.keys.selectExpr(partition_expr).groupBy("task").count().collect()
    )
    offsets = accumulate(
        (partition_counts.get(index, 0) for index in range(num_partitions - 1)),
        initial=0,
    )

    bucketed = keyed.rows.selectExpr(
        "*", f"{bucket_expr} AS bucket", partition_expr
    ).repartitionById(num_partitions, "task")
    shuffled = _shuffle_buckets(bucketed, seed)
    indexed = shuffled.selectExpr(
        "carried", f"array({id_list(offsets)})[task] + place_in_task AS position"
    )
    sharded = indexed.selectExpr(
        "*", f"CAST(position * {num_shards} DIV {num_rows}L AS int) AS shard"
    )
    shard_offset = f"(shard * {num_rows}L + {num_shards - 1}) DIV {num_shards}"
    return unwrap(
        sharded.selectExpr("*", f"position - {shard_offset} AS slot"), "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, seed: int) -> DataFrame:
    """Write the result of `assign_shards` to the new directory `path` and read it back.

    Each shard is a Parquet partition `shard=<n>`. Reading its files in name order gives the rows in slot order.
    """
    sharded = assign_shards(docs, num_shards, seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _shuffle_buckets(bucketed: DataFrame, seed: int) -> DataFrame:
    """Add `place_in_task`, each row's index in its partition after a Fisher-Yates shuffle of every bucket.

    Step `s` swaps index `s` with a random index from 0 to `s`. That index is derived by hashing the step, so
    each row can replay the swaps independently, without collecting the bucket into an array.
    """
    bucket_window = "PARTITION BY task, bucket ORDER BY key"
    ranked = bucketed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY task ORDER BY bucket, key) - 1 AS rank_in_task",
        f"row_number() OVER ({bucket_window}) - 1L AS rank",
        f"count(*) OVER ({bucket_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS bucket_size",
    )
    swap_index = f"pmod(xxhash64({seed:d}L, bucket, step), step + 1)"
    swap_expr = f"CASE place WHEN step THEN {swap_index} WHEN {swap_index} THEN step ELSE place END"
    final_index = f"aggregate(sequence(rank, bucket_size - 1), rank, (place, step) -> {swap_expr})"
    return ranked.selectExpr(
        "*", f"rank_in_task - rank + {final_index} AS place_in_task"
    )
