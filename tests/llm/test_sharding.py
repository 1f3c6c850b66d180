from __future__ import annotations

from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from rollbook.llm.sharding import assign_shards, write_shards
from tests.helpers import get_final_plan, collect_tuples, values
from tests.llm.corpora import documents, make_edge_case_rows


def collect_ordered_doc_ids(sharded_df):
    return values(sharded_df.orderBy("shard", "slot"), "doc_id")


def assert_balanced_contiguous_shards(sharded_df, num_shards):
    assignments = collect_tuples(sharded_df, "shard", "slot")
    sizes = [
        sum(shard == index for shard, _ in assignments) for index in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_order_matches_fisher_yates_shuffle_per_hash_bucket(spark):
    docs = documents(spark, [f"text {n % 7}" for n in range(203)])
    hashed_rows = sorted(
        collect_tuples(
            docs.selectExpr(
                "xxhash64(9L, doc_id, text) AS key", "pmod(key, 5)", "doc_id"
            )
        )
    )
    steps_df = spark.range(5).selectExpr(
        "id AS bucket", "explode(sequence(0L, 202L)) AS step"
    )
    swap_indices = dict(
        collect_tuples(
            steps_df.selectExpr(
                "(bucket, step)", "pmod(xxhash64(9L, bucket, step), step + 1)"
            )
        )
    )

    expected = []
    for bucket, rows in groupby(
        sorted(hashed_rows, key=lambda row: row[1]), key=lambda row: row[1]
    ):
        doc_ids = [doc_id for *_, doc_id in rows]
        for step in range(len(doc_ids)):
            swap_index = swap_indices[bucket, step]
            doc_ids[step], doc_ids[swap_index] = doc_ids[swap_index], doc_ids[step]
        expected += doc_ids

    sharded_df = assign_shards(docs, 8, seed=9, bucket_rows=50)
    assert collect_ordered_doc_ids(sharded_df) == expected
    assert_balanced_contiguous_shards(sharded_df, 8)


def test_order_depends_only_on_seed_and_duplicates_spread_across_shards(spark):
    docs = documents(spark, ["copy"] * 400 + [f"text {n}" for n in range(800)])
    sharded_df = assign_shards(docs, 4, seed=1, bucket_bytes=500)
    assert collect_ordered_doc_ids(sharded_df) == collect_ordered_doc_ids(
        assign_shards(docs.coalesce(1), 4, seed=1, bucket_bytes=500)
    )
    assert collect_ordered_doc_ids(sharded_df) != collect_ordered_doc_ids(
        assign_shards(docs, 4, seed=2, bucket_bytes=500)
    )
    assert all(
        70 < count < 130
        for count in Counter(
            values(sharded_df.where("text = 'copy'"), "shard")
        ).values()
    )


def test_duplicate_rows_exceeding_bucket_size_spread_across_shards(spark):
    docs = documents(
        spark,
        [{"doc_id": None, "text": None}] * 400 + [f"text {n}" for n in range(800)],
    )
    sharded_df = assign_shards(docs, 4, seed=0, bucket_rows=20)
    assert_balanced_contiguous_shards(sharded_df, 4)
    assert all(
        70 < count < 130
        for count in Counter(values(sharded_df.where("text IS NULL"), "shard")).values()
    )
    assert collect_ordered_doc_ids(sharded_df) == collect_ordered_doc_ids(
        assign_shards(docs.coalesce(1), 4, seed=0, bucket_rows=20)
    )


def test_preserves_edge_case_rows_and_handles_conflicting_columns(odd_docs):
    sharded_df = assign_shards(odd_docs, 20, seed=0)
    assert_balanced_contiguous_shards(sharded_df, 20)
    expected = Counter(
        (row["doc_id"], row["text"], "extra", "extra") for row in make_edge_case_rows()
    )
    assert (
        Counter(collect_tuples(sharded_df, "doc_id", "text", "bucket", "a.b"))
        == expected
    )
    assert len(sharded_df.columns) == len(odd_docs.columns)


def test_plan_has_single_shuffle_and_no_python_udfs(spark):
    plan = get_final_plan(
        assign_shards(
            spark.range(2000).selectExpr("id AS doc_id", "'x' AS text"), 2, seed=0
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        documents(spark, [f"text {n}" for n in range(3000)]),
        str(tmp_path / "shards"),
        2,
        seed=0,
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1500))


def test_handles_empty_input_and_rejects_zero_shards(no_docs, tmp_path):
    assert (
        write_shards(no_docs, str(tmp_path / "shards"), 8, seed=0)
        .select("shard", "slot")
        .isEmpty()
    )
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(no_docs, 0, seed=0)
