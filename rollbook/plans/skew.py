"""Hot key detection, salting and repartitioning to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from rollbook.functions.sql import one_of_ids

HOT_ROWS_SETTING = "spark.rollbook.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000
TASK_ROWS_SETTING = "spark.rollbook.taskRows"
DEFAULT_TASK_ROWS = 700_000

_SAMPLED_ROWS_PER_HOT_KEY = 200


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return how many partitions keep all cores busy and give a task about `spark.rollbook.taskRows` rows at most.

    Adaptive execution sizes a task by compressed bytes. Rows of a few ids take ten times as much in a
    sort or a hash table, and more if they fan out, so such steps are sized by their rows instead.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def find_hot_keys(rows: DataFrame, key: str) -> list[int]:
    """Estimate which values of the id column `key` have more rows than `spark.rollbook.hotKeyRows`.

    The number of keys is capped at the shuffle partition count, since any further key has fewer rows
    than an average partition. The estimate is based on a sample, which affects only how rows are
    distributed across tasks, never query results.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    sample_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    counts = (
        rows.select(key)
        .sample(fraction=sample_threshold / threshold, seed=0)
        .groupBy(key)
        .count()
    )
    hot_key_counts = counts.where(
        f"count >= {sample_threshold} AND {key} IS NOT NULL"
    ).orderBy(desc("count"))
    return [row[key] for row in hot_key_counts.take(get_shuffle_partitions(spark))]


def split_off_hot(
    rows: DataFrame, key: str, hot: Sequence[int], partitions: int
) -> list[DataFrame]:
    """Return a DataFrame of non-skewed rows, followed by one of hot-key rows if there are any hot keys.

    The first is repartitioned by `key`, so per-key operations need no further shuffle. The second
    keeps its partitioning, so each downstream step can repartition it by a finer-grained key.
    """
    is_hot = one_of_ids(key, hot)
    non_skewed = rows.where(f"({is_hot}) IS NOT TRUE").repartition(partitions, key)
    return [non_skewed, rows.where(is_hot)] if hot else [non_skewed]


def deduplicate_rows(rows: DataFrame, partitions: int) -> DataFrame:
    """Deduplicate mostly unique rows. A plain `distinct` would first build a hash table of each input split."""
    return rows.repartition(partitions, *rows.columns).distinct()


def salt_hot_keys(
    rows: DataFrame, key: str, hot: Sequence[int], spread_by: str
) -> tuple[DataFrame, list[str]]:
    """Return `rows` and their partition columns: `key`, plus a new `_salt` column if there are any hot keys.

    The salt is 0 for non-skewed keys. For hot keys it is the hash of the `spread_by` column modulo
    the number of shuffle partitions.
    """
    if not hot:
        return rows, [key]
    salt = f"pmod(hash({spread_by}), {get_shuffle_partitions(rows.sparkSession)})"
    return rows.selectExpr("*", f"IF({one_of_ids(key, hot)}, {salt}, 0) AS _salt"), [
        key,
        "_salt",
    ]
