"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path
lengths roughly halve in every iteration, and no step collects a node's neighbours in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.functions.sql import exprs
from rollbook.plans.joins import lookup
from rollbook.plans.lineage import checkpoint, rolling_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between ids `a` and `b`, return each `node` with its `root`, the lowest id in its component.

    Root nodes have no row of their own.
    """
    with rolling_table(input_edges.sparkSession) as materialize:
        edges = materialize(
            input_edges.where("a <> b")
            .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
            .distinct()
        )
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)))
        return checkpoint(edges.selectExpr("high AS node", "low AS root"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(expr("min(low) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour, if that is lower than the node."""
    with_min_neighbour = lookup(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return with_min_neighbour.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    with_min_neighbour = lookup(edges, _find_min_neighbours(edges), "high")
    return with_min_neighbour.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_higher)"
    )
    nodes = endpoints.groupBy("node").agg(
        *exprs("count(*) AS degree", "bool_or(is_higher) AS has_lower")
    )
    return nodes.where("has_lower AND degree > 1").isEmpty()
