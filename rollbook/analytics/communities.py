"""Course community detection by label propagation on the bipartite course-student graph.

Course pairs are never generated, so the cost per enrollment does not depend on how many courses a
student takes. Nearly all courses converge in the first few iterations. After that, vote totals are
updated incrementally by recomputing only the students of courses whose label changed.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rollbook.functions.sql import exprs
from rollbook.model import Database
from rollbook.plans.frames import union_all
from rollbook.plans.joins import (
    fits_broadcast,
    hint_hash_join,
    lookup,
    repeated_join,
    filter_by_keys,
)
from rollbook.plans.lineage import checkpoint, scratch_tables
from rollbook.plans.ordering import top_n_rows_per_group
from rollbook.plans.skew import (
    deduplicate_rows,
    find_hot_keys,
    estimate_partition_count,
    split_off_hot,
)

logger = logging.getLogger(__name__)

Materializer = Callable[[DataFrame], DataFrame]
StudentLabeler = Callable[[DataFrame], list[DataFrame]]

# If relabeled courses exceed this share of the memberships, a full recount is cheaper than an incremental update.
_RECOUNT_SHARE = 0.05
_SPOKEN = ("course_id", "label", "voice")


def course_communities(db: Database) -> DataFrame:
    """Cluster courses into communities that share many students.

    Every course starts with a unique label. For each of their courses, a student votes for the
    highest-weighted label among their other courses, and the course adopts the label with the most
    votes. Large courses are down-weighted so that a course everyone takes does not merge unrelated
    programmes. Iteration continues until the labels converge.

    Returns `course_id`, `community_id` (the community's lowest course id) and `community_size`; a
    course that shares no students forms a singleton community.
    """
    spark = db.course.sparkSession
    enrollments = db.enrollment.select("student_id", "course_id")
    partitions = estimate_partition_count(spark, enrollments.count())
    hot_students = find_hot_keys(enrollments, "student_id")
    with scratch_tables(spark) as materialize:
        memberships = materialize(
            deduplicate_rows(enrollments, partitions).join(
                hint_hash_join(db.keyed("course")), "course_id"
            )
        )
        sizes = memberships.groupBy("course_id").agg(expr("count(*) AS size"))
        # Integer weights give the same sum in any order, which keeps ties deterministic.
        weights = sizes.selectExpr("*", "ceil(1e6 / sqrt(size)) AS voice")
        initial_exprs = (
            "course_id AS label",
            "array(course_id) AS tried",
            "0L AS returned_for",
        )
        labels = materialize(
            weights.selectExpr(
                "*", *initial_exprs, "struct(course_id AS heard, 0L AS votes) AS best"
            )
        )
        by_student = partial(
            split_off_hot, key="student_id", hot=hot_students, partitions=partitions
        )
        with _student_labeler(
            memberships, labels.select(*_SPOKEN), by_student
        ) as join_labels:
            changed_share, tallies = 1.0, []
            for iteration in itertools.count(1):
                if changed_share > _RECOUNT_SHARE:
                    labeled_parts = [
                        part.selectExpr("*", "1 AS sign")
                        for part in join_labels(labels.select(*_SPOKEN))
                    ]
                    tallies = [
                        materialize(
                            _sum_votes(_label_votes(*labeled_parts), "is_other")
                        )
                    ]
                    labels = _with_best_label(labels, tallies[0], materialize)
                elif changed_share > 0:
                    tallies.append(
                        materialize(
                            _vote_deltas(memberships, labels, hot_students, materialize)
                        )
                    )
                    labels = _with_best_label(
                        labels, _apply_vote_deltas(tallies, labels), materialize
                    )
                labels = materialize(
                    _update_labels(labels, only_downwards=iteration % 2 == 1)
                )
                convergence_stats = labels.selectExpr(
                    "any(restless)", "sum(IF(label = last_label, 0, size)) / sum(size)"
                )
                has_unconverged, changed_share = convergence_stats.first()
                if not has_unconverged:
                    break
        logger.info("Course communities settled after %d iterations", iteration)
        labels = checkpoint(labels.select("course_id", "label"))

    communities = labels.groupBy("label").agg(
        *exprs("min(course_id) AS community_id", "count(*) AS community_size")
    )
    assignments = db.keyed("course").join(
        lookup(labels, communities, "label"), "course_id", "left"
    )
    community_exprs = (
        "coalesce(community_id, course_id) AS community_id",
        "coalesce(community_size, 1) AS community_size",
    )
    return assignments.selectExpr("course_id", *community_exprs)


@contextmanager
def _student_labeler(
    memberships: DataFrame, labels: DataFrame, by_student: StudentLabeler
) -> Iterator[StudentLabeler]:
    """Partition memberships once, and yield a function that joins labels to them, split with `by_student`.

    If the labels can be broadcast, memberships are partitioned by student and never reshuffled. Otherwise
    they are partitioned by course and shuffled once per call.
    """
    if not fits_broadcast(labels):
        with repeated_join(memberships, "course_id", spread_by="student_id") as join:
            yield lambda current_labels: by_student(join(current_labels))
        return

    parts = [part.persist() for part in by_student(memberships)]
    try:
        yield lambda current_labels: [
            part.join(broadcast(current_labels), "course_id") for part in parts
        ]
    finally:
        for part in parts:
            part.unpersist()


def _label_votes(regular: DataFrame, *hot: DataFrame) -> DataFrame:
    """Return each student's candidate label (`heard`) for each course, with `votes` multiplied by `sign`."""
    candidates = []
    for top_label in ("two[0]", "element_at(two, -1)"):
        negated_votes = (
            f"IF({top_label}.label = label, voice, 0) - {top_label}.strength"
        )
        candidates.append(
            f"struct({negated_votes} AS against, -{top_label}.loudest AS quietest, {top_label}.label AS heard)"
        )
    with_top_labels = union_all(
        [_with_top_labels(regular), *map(_with_top_labels_skewed, hot)]
    )
    best_candidates = with_top_labels.selectExpr(
        "course_id", "label", "sign", f"inline(array(least({', '.join(candidates)})))"
    )
    return best_candidates.where("against < 0").selectExpr(
        "course_id", "heard", "heard <> label AS is_other", "-sign * against AS votes"
    )


def _with_top_labels(held: DataFrame) -> DataFrame:
    """Add each student's top two labels as `two`. Needs no shuffle, as the input is partitioned by student."""
    student_window = "OVER (PARTITION BY student_id, sign)"
    label_window = "OVER (PARTITION BY student_id, sign, label)"
    weighted = held.selectExpr(
        "*",
        f"struct(sum(voice) {label_window}, max(voice) {label_window}, ~label) AS weight",
    )
    with_leader = weighted.selectExpr("*", f"max(weight) {student_window} AS leader")
    ranked = with_leader.selectExpr(
        "*",
        f"coalesce(max(IF(weight = leader, NULL, weight)) {student_window}, leader) AS runner_up",
    )
    top_label_exprs = (
        f"struct({x}.col1 AS strength, {x}.col2 AS loudest, ~{x}.col3 AS label)"
        for x in ("leader", "runner_up")
    )
    return ranked.selectExpr(
        *held.columns, f"array({', '.join(top_label_exprs)}) AS two"
    )


def _with_top_labels_skewed(held: DataFrame) -> DataFrame:
    """Like `_with_top_labels`, for hot students with too many rows for one task."""
    student_keys = ["student_id", "sign"]
    label_weights = held.groupBy(*student_keys, "label").agg(
        *exprs("sum(voice) AS strength", "max(voice) AS loudest")
    )
    ranked = top_n_rows_per_group(
        label_weights, ", ".join(student_keys), ["-strength", "-loudest", "label"], 2
    )
    top_labels = ranked.groupBy(*student_keys).agg(
        expr("collect_list(struct(strength, loudest, label)) AS two")
    )
    return lookup(held, top_labels, student_keys)


def _sum_votes(votes: DataFrame, *carried: str) -> DataFrame:
    return (
        votes.groupBy("course_id", "heard", *carried)
        .agg(expr("sum(votes) AS votes"))
        .where("votes <> 0")
    )


def _vote_deltas(
    memberships: DataFrame, labels: DataFrame, hot: list[int], materialize: Materializer
) -> DataFrame:
    """Return the deltas from the latest label changes: the affected students' new votes minus their old ones."""
    changed_courses = labels.where("label <> last_label")
    affected_students = materialize(
        filter_by_keys(memberships, changed_courses, "course_id").select("student_id")
    )
    affected_rows = materialize(
        filter_by_keys(memberships, affected_students, "student_id")
    )
    labeled = affected_rows.join(
        hint_hash_join(
            filter_by_keys(
                labels.select(*_SPOKEN, "last_label"), affected_rows, "course_id"
            )
        ),
        "course_id",
    )
    parts = split_off_hot(
        labeled,
        "student_id",
        hot,
        estimate_partition_count(affected_rows.sparkSession, 2 * affected_rows.count()),
    )
    signed_labels = "stack(2, 1, label, -1, last_label) AS (sign, label)"
    return _sum_votes(
        _label_votes(
            *(
                part.selectExpr("student_id", "course_id", "voice", signed_labels)
                for part in parts
            )
        )
    )


def _apply_vote_deltas(tallies: list[DataFrame], labels: DataFrame) -> DataFrame:
    """Sum the last full count and its deltas for the courses in the latest delta."""
    latest_delta = tallies[-1]
    tally = _sum_votes(filter_by_keys(union_all(tallies), latest_delta, "course_id"))
    current_labels = hint_hash_join(
        filter_by_keys(labels.select("course_id", "label"), latest_delta, "course_id")
    )
    return tally.join(current_labels, "course_id").selectExpr(
        *tally.columns, "heard <> label AS is_other"
    )


def _with_best_label(
    labels: DataFrame, tally: DataFrame, materialize: Materializer
) -> DataFrame:
    """Update the `best` label of the courses in `tally`. Ties go to the current label, then to the lowest."""
    best = expr("min_by(struct(heard, votes), struct(-votes, is_other, heard)) AS best")
    best_labels = materialize(
        tally.groupBy("course_id").agg(best).select("course_id", "best.*")
    )
    updated_best = expr("IF(heard IS NULL, best, struct(heard, votes))")
    return (
        labels.join(hint_hash_join(best_labels), "course_id", "left")
        .withColumn("best", updated_best)
        .select(*labels.columns)
    )


def _update_labels(labels: DataFrame, only_downwards: bool) -> DataFrame:
    """Apply one round of label updates, flagging courses that had not converged on `last_label` as `restless`.

    A course reverts to an earlier label (`tried`) only with more votes than at its last revert
    (`returned_for`), which guarantees termination. On alternate iterations (`only_downwards`) it may
    only adopt a lower label, which prevents two courses from swapping labels.
    """
    is_revert = "array_contains(tried, best.heard)"
    is_unconverged = (
        f"best.heard <> label AND (NOT {is_revert} OR best.votes > returned_for)"
    )
    should_update = (
        f"{is_unconverged} AND best.heard < label" if only_downwards else is_unconverged
    )
    return labels.selectExpr(
        "course_id",
        "size",
        "voice",
        "best",
        "label AS last_label",
        f"IF({should_update}, best.heard, label) AS label",
        f"IF({should_update}, array_union(tried, array(best.heard)), tried) AS tried",
        f"IF({should_update} AND {is_revert}, best.votes, returned_for) AS returned_for",
        f"{is_unconverged} AS restless",
    )
