"""Bulk deletes. Student and course deletes cascade to enrollments; teachers with courses cannot be deleted.

`targets` is a DataFrame with an `id` column, in which nulls and duplicates are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.sql import first_match
from rollbook.model import Database, as_table
from rollbook.operators.changes import ChangeSet
from rollbook.plans.frames import union_with_label
from rollbook.plans.joins import broadcast_if_small
from rollbook.plans.lineage import checkpoint


def delete_students(db: Database, targets: DataFrame) -> ChangeSet:
    """Delete students with all their enrollments. See `delete_courses` for the outcomes."""
    return _cascade_delete(db, "student", targets)


def delete_courses(db: Database, targets: DataFrame) -> ChangeSet:
    """Delete courses with all their enrollments.

    Every row of both tables is 'kept' or 'deleted'. A target that does not exist is 'unknown'.
    """
    return _cascade_delete(db, "course", targets)


def delete_teachers(db: Database, targets: DataFrame) -> ChangeSet:
    """Delete the target teachers who have no courses.

    Every teacher is 'kept', 'deleted' or 'restricted'. A target that does not exist is 'unknown'.
    """
    assigned_teachers = db.course.selectExpr(
        "teacher_id AS id", "true AS teaches"
    ).distinct()
    outcome = first_match(
        {"unknown": "present IS NULL", "restricted": "teaches"}, "deleted"
    )
    target_outcomes = checkpoint(
        _lookup_targets(targets, db.teacher)
        .join(assigned_teachers, "id", "left")
        .selectExpr("id", f"{outcome} AS outcome")
    )
    untargeted = db.teacher.join(target_outcomes, "id", "left_anti").selectExpr(
        "id", "'kept' AS outcome"
    )
    deleted = target_outcomes.where("outcome = 'deleted'")
    return ChangeSet(
        outcomes=untargeted.union(target_outcomes),
        refused=target_outcomes.where("outcome <> 'deleted'").selectExpr(
            "id", "outcome AS reason"
        ),
        rewritten=(
            {}
            if deleted.isEmpty()
            else {"teacher": db.teacher.join(deleted, "id", "left_anti")}
        ),
        issued_ids=db.last_ids("teacher"),
    )


def _lookup_targets(targets: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct target ids, with `present` true for those in `existing` and null otherwise."""
    ids = targets.where("id IS NOT NULL").select("id").distinct()
    return ids.join(existing.selectExpr("id", "true AS present"), "id", "left")


def _cascade_delete(db: Database, parent: str, targets: DataFrame) -> ChangeSet:
    resolved_targets = checkpoint(_lookup_targets(targets, db[parent]))
    ids_to_delete = broadcast_if_small(
        resolved_targets.where("present").selectExpr("id", "true AS deleted")
    )
    unknown = resolved_targets.where("present IS NULL")
    flagged = {
        parent: db[parent].join(ids_to_delete, "id", "left"),
        "enrollment": db.enrollment.join(
            ids_to_delete.withColumnRenamed("id", f"{parent}_id"),
            f"{parent}_id",
            "left",
        ),
    }
    outcome = "IF(deleted, 'deleted', 'kept') AS outcome"
    outcomes = {table: df.selectExpr("id", outcome) for table, df in flagged.items()}
    outcomes[parent] = outcomes[parent].union(
        unknown.selectExpr("id", "'unknown' AS outcome")
    )
    remaining = {
        table: as_table(df.where("deleted IS NULL"), table)
        for table, df in flagged.items()
    }
    return ChangeSet(
        outcomes=union_with_label(outcomes),
        refused=unknown.selectExpr("id", "'unknown' AS reason"),
        rewritten={} if ids_to_delete.isEmpty() else remaining,
        issued_ids=db.last_ids(parent, "enrollment"),
    )
