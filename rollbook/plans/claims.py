"""First-come, first-served conflict resolution for all-or-nothing resource claims."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from rollbook.plans.components import connected_components
from rollbook.plans.frames import union_all
from rollbook.plans.joins import lookup
from rollbook.plans.lineage import checkpoint, scratch_tables


def find_rejected_claimants(claims: DataFrame) -> DataFrame:
    """Return each rejected `claimant`, given checkpointed, distinct rows of `claimant` and `prize` (the resource).

    Claimants are processed in ascending order, and one is rejected if an earlier, accepted
    claimant holds any of its resources. Each pass accepts the claimants that rank first for all their
    resources and rejects all that conflict with them. Passes continue while they at least halve the
    claims. Remaining conflict chains are resolved on executors, sequentially per connected component.
    """
    rejected_dfs = [claims.select("claimant").limit(0)]
    previous_count = float("inf")
    count = claims.count()
    with scratch_tables(claims.sparkSession) as materialize:
        while 0 < count <= previous_count / 2:
            blocked = checkpoint(_find_blocked_claimants(claims))
            rejected_dfs.append(blocked.where("beaten").select("claimant"))
            claims = materialize(
                claims.join(blocked.where("NOT beaten"), "claimant", "left_semi")
            )
            previous_count, count = count, claims.count()
        if count:
            rejected_dfs.append(checkpoint(_resolve_component_conflicts(claims)))
    return union_all(rejected_dfs)


def _pair_with_first_claimants(claims: DataFrame) -> DataFrame:
    """Pair each `claimant` with the first claimant (`front`) of each of its resources, excluding self-pairs."""
    first_claimants = claims.groupBy("prize").agg(expr("min(claimant) AS front"))
    return (
        lookup(claims, first_claimants, "prize")
        .where("claimant > front")
        .select("claimant", "front")
        .distinct()
    )


def _find_blocked_claimants(claims: DataFrame) -> DataFrame:
    """Return claimants blocked by an earlier claimant. `beaten` is true if any blocker is itself unblocked."""
    conflicts = _pair_with_first_claimants(claims)
    blocked_flags = conflicts.selectExpr(
        "claimant AS front", "true AS front_waits"
    ).distinct()
    by_claimant = lookup(conflicts, blocked_flags, "front", "left").groupBy("claimant")
    return by_claimant.agg(expr("bool_or(front_waits IS NULL) AS beaten"))


def _resolve_component_conflicts(claims: DataFrame) -> DataFrame:
    """Return each connected component's rejected claimants. A task tracks only its current component's allocations."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_root, allocated = None, set()
        for batch in batches:
            rejected_ids = []
            for root, claimant, resources in zip(
                *(batch[name].to_pylist() for name in ("root", "claimant", "prizes"))
            ):
                if root != current_root:
                    current_root, allocated = root, set()
                if allocated.isdisjoint(resources):
                    allocated.update(resources)
                else:
                    rejected_ids.append(claimant)
            yield pa.record_batch({"claimant": pa.array(rejected_ids, pa.int64())})

    roots = connected_components(
        _pair_with_first_claimants(claims).toDF("a", "b")
    ).toDF("claimant", "root")
    requests = claims.groupBy("claimant").agg(
        expr("collect_list(CAST(prize AS string)) AS prizes")
    )
    with_root = requests.join(roots, "claimant", "left").withColumn(
        "root", coalesce("root", "claimant")
    )
    return (
        with_root.repartition("root")
        .sortWithinPartitions("root", "claimant")
        .mapInArrow(resolve_partition, "claimant bigint")
    )
