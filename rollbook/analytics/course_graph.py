"""Course transition graph and PageRank, built from students' enrollment sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.model import Database
from rollbook.plans.joins import lookup, repeated_join
from rollbook.plans.lineage import iterate_with_checkpoints, checkpoint
from rollbook.plans.ordering import SkewAwareWindow
from rollbook.plans.skew import find_hot_keys


def course_transitions(db: Database) -> DataFrame:
    """Count transitions (`steps`) from course `source` to course `target` in students' consecutive enrollments."""
    enrollment = db.enrollment.select(
        "student_id", "enrollment_date", "id", "course_id"
    )
    valid_enrollments = enrollment.join(db.keyed("course"), "course_id", "left_semi")
    student_window = SkewAwareWindow.of(
        valid_enrollments,
        "student_id",
        ["enrollment_date", "id"],
        find_hot_keys(enrollment, "student_id"),
    )
    transitions = (
        student_window.with_previous("source", "course_id")
        .rows()
        .where("source <> course_id")
    )
    return transitions.groupBy("source", expr("course_id AS target")).agg(
        expr("count(*) AS steps")
    )


def course_path_rank(
    db: Database, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each course's PageRank `score` over the course transition graph.

    PageRank distributes the teleport mass (1 - `damping`) and the mass of dangling nodes evenly over
    all courses. Here that mass is held on a virtual node, whose transition probabilities are the average
    over all courses, and is redistributed only at the end. The scores are the same, but each iteration
    is a single join and needs no global sum.
    """
    course_count, min_id = db.course.selectExpr("count(*)", "min(id)").first()
    if course_count == 0:
        return db.course.selectExpr("id", "0D AS score")
    virtual_node = f"{min_id - 1}L"
    edges = _transition_probabilities(db, virtual_node, course_count, damping)

    initial_ranks = db.course.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"{virtual_node} AS source", "1D AS mass"
    )
    with repeated_join(edges, "source", spread_by="target") as join_edges:

        def propagate_ranks(ranks: DataFrame) -> DataFrame:
            new_ranks = (
                join_edges(ranks)
                .groupBy("target")
                .agg(expr("sum(mass * chance) AS mass"))
            )
            return new_ranks.withColumnRenamed("target", "source")

        ranks = iterate_with_checkpoints(initial_ranks, propagate_ranks, iterations)

    teleport_share = (
        ranks.where(f"source = {virtual_node}")
        .selectExpr(f"sum(mass) / {course_count}")
        .scalar()
    )
    scores = db.course.select("id").join(
        ranks.withColumnRenamed("source", "id"), "id", "left"
    )
    return scores.select(
        "id", (expr("coalesce(mass, 0)") + teleport_share).alias("score")
    )


def _transition_probabilities(
    db: Database, virtual_node: str, course_count: int, damping: float
) -> DataFrame:
    """Return the probability (`chance`) of each edge from `source` to `target`, including the virtual node's."""
    transitions = checkpoint(course_transitions(db))
    totals = transitions.groupBy("source").agg(expr("sum(steps) AS total"))
    probability = f"{damping}D * steps / total AS chance"
    transition_edges = lookup(transitions, totals, "source").selectExpr(
        "source", "target", probability
    )
    teleport_edges = (
        db.course.selectExpr("id AS source")
        .join(totals, "source", "left")
        .selectExpr(
            "source",
            f"{virtual_node} AS target",
            f"IF(total IS NULL, 1D, 1 - {damping}D) AS chance",
        )
    )
    course_edges = transition_edges.union(teleport_edges)
    avg_probabilities = course_edges.groupBy("target").agg(
        expr(f"sum(chance) / {course_count} AS chance")
    )
    return checkpoint(
        course_edges.union(
            avg_probabilities.selectExpr(
                f"{virtual_node} AS source", "target", "chance"
            )
        )
    )
