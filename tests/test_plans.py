"""Test the scaling and skew-handling utilities against plain Python reference results."""

from __future__ import annotations

from itertools import groupby
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import desc, expr, spark_partition_id

from rollbook.files import exists
from rollbook.plans.claims import find_rejected_claimants
from rollbook.plans.components import connected_components
from rollbook.plans.frames import create_literal_df
from rollbook.plans.joins import (
    MAX_BROADCAST_BYTES,
    MAX_PUSHDOWN_IDS,
    broadcast_if_small,
    lookup,
    prefilter_for_join,
    repeated_join,
)
from rollbook.plans.lineage import rolling_table, get_checkpoint_dir
from rollbook.plans.ordering import SkewAwareWindow, assign_row_numbers
from rollbook.plans.skew import find_hot_keys
from tests.helpers import get_final_plan, collect_tuples, values


def make_skewed_df(session, num_rows):
    """Return a DataFrame where a third of the rows have key 0 and the rest have unique keys."""
    return session.range(0, num_rows, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def max_partition_fraction(df):
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_row_numbers_are_contiguous_across_partitions(strained_spark):
    df = strained_spark.range(0, 20_000, 1, 7).selectExpr(
        "id", "id * 7919 % 20011 AS key"
    )
    numbered_df = assign_row_numbers(df, ["-key"], "number", after=2**40)
    assert max_partition_fraction(numbered_df) < 0.3
    assert values(numbered_df.orderBy(desc("key")), "number") == list(
        range(2**40 + 1, 2**40 + 20_001)
    )


def test_find_hot_keys_returns_only_keys_above_threshold(spark):
    assert find_hot_keys(make_skewed_df(spark, 600_000), "key") == [0]
    assert find_hot_keys(make_skewed_df(spark, 60_000), "key") == []


@pytest.mark.parametrize("hot", [[], [0], [0, 1, 2, 99]])
def test_skew_aware_window_matches_standard_window(strained_spark, hot):
    df = strained_spark.range(0, 12_000, 1, 5).selectExpr(
        "id",
        "IF(id % 5 < 3, 0, id % 7) AS team",
        "IF(id % 2500 < 2 OR id % 35 = 3, id, NULL) AS rare",
    )
    window = (
        SkewAwareWindow.of(df, "team", ["-id"], hot)
        .with_previous("before", "rare")
        .with_next("after", "rare")
    )
    result_df = (
        window.where("id % 11 > 0").with_position("position").with_size("size").rows()
    )

    expected = []
    for _, group_rows in groupby(
        sorted(collect_tuples(df), key=lambda row: (row[1], -row[0])),
        key=lambda row: row[1],
    ):
        group_rows = list(group_rows)
        non_null_values = [row[2] for row in group_rows if row[2] is not None]
        filtered_rows = [row for row in group_rows if row[0] % 11]
        for position, row in enumerate(filtered_rows, 1):
            previous_value = min(
                (value for value in non_null_values if value > row[0]), default=None
            )
            next_value = max(
                (value for value in non_null_values if value < row[0]), default=None
            )
            expected.append(
                (*row, previous_value, next_value, position, len(filtered_rows))
            )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_lookup_between_aggregations_on_join_key_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = make_skewed_df(session, 200_000)
    totals_df = (
        lookup(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(expr("sum(id + count) AS total"))
    )
    assert "skew=true" in get_final_plan(totals_df.selectExpr("max(total)"))


def test_repeated_join_distributes_hot_key_and_preserves_rows(strained_spark):
    df = make_skewed_df(strained_spark, 6000).withColumn(
        "key", expr("IF(id % 2 = 0, 0, key)")
    )
    with repeated_join(df, "key", spread_by="id") as join:
        joined_df = join(
            strained_spark.range(6000).selectExpr("id AS key", "2 * id AS value")
        )
        assert sorted(collect_tuples(joined_df, "id", "value")) == [
            (row_id, 2 * key) for row_id, key in collect_tuples(df)
        ]
        assert max_partition_fraction(joined_df) < 0.4


def test_repeated_join_does_not_reshuffle_large_table(spark):
    df = spark.range(500_000).selectExpr("id", "id % 1000 AS key")
    with repeated_join(df, "key", spread_by="id") as join:
        total_df = join(
            spark.range(1000).selectExpr("999 - id AS key", "2 AS value")
        ).selectExpr("sum(value)")
        join_subplan = get_final_plan(total_df).partition("SortMergeJoin")[2]
        assert "Exchange" not in join_subplan[: join_subplan.index("InMemoryTableScan")]
        assert total_df.first()[0] == 1_000_000


def test_prefilter_applies_only_within_pushdown_limit(spark):
    df = spark.range(2 * MAX_PUSHDOWN_IDS)
    assert values(prefilter_for_join(df, spark.range(3), "id"), "id") == [0, 1, 2]
    assert (
        prefilter_for_join(df, spark.range(MAX_PUSHDOWN_IDS + 1), "id").count()
        == 2 * MAX_PUSHDOWN_IDS
    )


def test_broadcasts_only_small_dataframes_and_only_when_enabled(spark, strained_spark):
    small_df = spark.range(5)
    assert broadcast_if_small(small_df) is not small_df
    tall_df = spark.range(MAX_BROADCAST_BYTES // 8)
    wide_df = spark.range(40).selectExpr("repeat('x', 1000000) AS text")
    assert all(
        broadcast_if_small(df) is df
        for df in (tall_df, wide_df, strained_spark.range(5))
    )


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = Random(1).sample(range(-50_000, 50_000), 3200)
    chain = nodes[:3000]
    star = nodes[3000:3190]
    cycle = nodes[3190:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    result_df = connected_components(
        create_literal_df(
            spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
        )
    )
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert sorted(collect_tuples(result_df)) == sorted(expected)


@pytest.mark.parametrize(("chain", "crowd"), [(7, 0), (7, 900), (3000, 0)])
def test_claim_resolution_matches_sequential_processing_for_hot_keys_and_chains(
    spark, chain, crowd
):
    rng = Random(2)
    requested_keys = {claimant: set(rng.sample(range(70), 2)) for claimant in range(60)}
    requested_keys |= {
        claimant: {claimant, claimant + 1} for claimant in range(100, 100 + chain)
    }
    requested_keys |= {
        claimant: {-1, claimant} for claimant in range(5000, 5000 + crowd)
    }
    assigned_keys, expected = set(), []
    for claimant, keys in requested_keys.items():
        if keys & assigned_keys:
            expected.append(claimant)
        else:
            assigned_keys |= keys

    claims = [
        {"claimant": claimant, "prize": key}
        for claimant, keys in requested_keys.items()
        for key in keys
    ]
    rejected_df = find_rejected_claimants(
        create_literal_df(spark, claims, "claimant bigint, prize int")
    )
    assert sorted(values(rejected_df, "claimant")) == expected


def test_cluster_without_checkpoint_dir_raises():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_rolling_table_retains_only_latest_successful_checkpoint(spark):
    with rolling_table(spark) as checkpoint:
        first_df = checkpoint(spark.range(0, 3, 1, 1))
        second_df = checkpoint(first_df.selectExpr("id + 1 AS id"))
        (first_file,), (second_file,) = first_df.inputFiles(), second_df.inputFiles()
        with pytest.raises(SparkRuntimeException):
            checkpoint(second_df.where("assert_true(id < 0) IS NULL"))
        assert not exists(spark, first_file) and values(second_df, "id") == [1, 2, 3]
    assert not exists(spark, second_file)
