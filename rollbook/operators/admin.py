"""Process the admin request queue, which mixes enrollments with student, course and teacher deletes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from rollbook.functions.measures import zero_if_missing
from rollbook.functions.sql import exprs, first_match, one_of
from rollbook.model import COLUMNS, TABLES, Database, as_table
from rollbook.operators.changes import (
    ChangeSet,
    deduplicate_requests,
    get_max_id,
    build_enrollments,
    assign_ids_to_accepted,
)
from rollbook.plans.frames import union_all
from rollbook.plans.joins import broadcast_if_small, lookup
from rollbook.plans.lineage import checkpoint
from rollbook.plans.ordering import assign_row_numbers

REQUEST_KINDS = ("enroll", "delete_student", "delete_course", "delete_teacher")

_REQUEST_COLUMNS = tuple(COLUMNS["admin_request"])
_IS_ENROLLED = "outcome = 'enrolled'"
# An enrollment is removed by the first request that deletes either its student or its course.
_FIRST_DELETE_REQUEST_ID = "least(student_deleted_by, course_deleted_by)"


def get_delete_targets(requests: DataFrame, table: str) -> DataFrame:
    """Return `request_id` and the target's `id` for the requests that delete from `table`."""
    return requests.where(f"kind = 'delete_{table}'").selectExpr(
        "request_id", f"{table}_id AS id"
    )


def enroll_students(db: Database, requests: DataFrame, today: date) -> ChangeSet:
    """Apply only the 'enroll' requests. An existing student-course pair gets an additional enrollment.

    Each outcome is 'unknown_student', 'unknown_course' or 'enrolled'.
    """
    outcome = first_match(
        {
            "unknown_student": "known_student IS NULL",
            "unknown_course": "known_course IS NULL",
        },
        "enrolled",
    )
    validated = (
        deduplicate_requests(requests.where("kind = 'enroll'").drop("kind"))
        .join(db.keyed("student", "true AS known_student"), "student_id", "left")
        .join(db.keyed("course", "true AS known_course"), "course_id", "left")
        .selectExpr("request_id", f"{outcome} AS outcome", "student_id", "course_id")
    )
    last_id = db.last_id("enrollment")
    numbered = assign_ids_to_accepted(
        validated, _IS_ENROLLED, ["request_id"], "enrollment_id", last_id
    )
    is_enrolled = expr(_IS_ENROLLED)
    new_enrollments = build_enrollments(numbered.where(is_enrolled), today)
    return ChangeSet(
        outcomes=numbered.withColumns(
            {
                "enrollment_date": when(is_enrolled, lit(today)),
                "status": when(is_enrolled, "active"),
            }
        ),
        refused=numbered.where(~is_enrolled).selectExpr(
            "request_id", "student_id", "course_id", "outcome AS reason"
        ),
        added={"enrollment": new_enrollments},
        issued_ids={"enrollment": get_max_id(new_enrollments, last_id)},
    )


def replay_admin_requests(db: Database, requests: DataFrame, today: date) -> ChangeSet:
    """Apply the whole queue so that every request sees the effects of all earlier ones.

    No request restores a deleted row, so it is enough to know which request deletes each row.
    Comparing request ids against that id avoids processing the queue sequentially.

    Each outcome is 'bad_kind', 'not_found', 'restricted' or 'applied', with the `enrollment_id` of an
    applied enrollment and the number of `removed_enrollments` of an applied delete.
    """
    last_ids = db.last_ids(*TABLES)
    deletes = {
        table: _get_earliest_deletes(get_delete_targets(requests, table), db, table)
        for table in ("student", "course")
    }
    teacher_deletes = _resolve_teacher_deletes(db, requests, deletes["course"])
    deletes["teacher"] = _get_earliest_deletes(
        teacher_deletes.where("NOT restricted"), db, "teacher"
    )
    delete_lookups = {table: broadcast_if_small(df) for table, df in deletes.items()}

    def with_deletes(df: DataFrame) -> DataFrame:
        return df.join(delete_lookups["student"], "student_id", "left").join(
            delete_lookups["course"], "course_id", "left"
        )

    candidates = (
        deduplicate_requests(
            requests.where("kind = 'enroll'").select(
                "request_id", "student_id", "course_id"
            )
        )
        .join(db.keyed("student"), "student_id")
        .join(db.keyed("course"), "course_id")
    )
    accepted = with_deletes(candidates).where(
        f"coalesce(request_id < {_FIRST_DELETE_REQUEST_ID}, true)"
    )
    enrolled = assign_row_numbers(
        accepted, ["request_id"], "enrollment_id", after=last_ids["enrollment"]
    )
    enrollments = with_deletes(
        db.enrollment.unionByName(build_enrollments(enrolled, today))
    )

    partial_outcomes = [
        enrolled.selectExpr("request_id", "'applied' AS verdict", "enrollment_id"),
        teacher_deletes.where("restricted").selectExpr(
            "request_id", "'restricted' AS verdict"
        ),
    ]
    remaining = {}
    for table, df in deletes.items():
        if not df.isEmpty():
            partial_outcomes.append(
                df.selectExpr(
                    f"{table}_deleted_by AS request_id", "'applied' AS verdict"
                )
            )
            remaining[table] = db[table].join(
                delete_lookups[table].selectExpr(f"{table}_id AS id"), "id", "left_anti"
            )
    if remaining.keys() - {"teacher"}:
        remaining["enrollment"] = as_table(
            enrollments.where(f"{_FIRST_DELETE_REQUEST_ID} IS NULL"), "enrollment"
        )

    outcomes = checkpoint(
        _assign_request_outcomes(requests, union_all(partial_outcomes), enrollments)
    )
    return ChangeSet(
        outcomes=outcomes.select(
            "request_id", "kind", "outcome", "enrollment_id", "removed_enrollments"
        ),
        refused=outcomes.where("outcome <> 'applied'").selectExpr(
            *_REQUEST_COLUMNS, "outcome AS reason"
        ),
        added=(
            {}
            if "enrollment" in remaining
            else {"enrollment": build_enrollments(enrolled, today)}
        ),
        rewritten=remaining,
        issued_ids={
            **last_ids,
            "enrollment": last_ids["enrollment"] + enrolled.count(),
        },
    )


def _get_earliest_deletes(targets: DataFrame, db: Database, table: str) -> DataFrame:
    """Return `<table>_id` and `<table>_deleted_by`, the earliest request id, for each existing target."""
    earliest = targets.groupBy(expr(f"id AS {table}_id")).agg(
        expr(f"min(request_id) AS {table}_deleted_by")
    )
    return checkpoint(earliest.join(db.keyed(table), f"{table}_id"))


def _resolve_teacher_deletes(
    db: Database, requests: DataFrame, deleted_courses: DataFrame
) -> DataFrame:
    """Flag deletes of existing teachers as `restricted` if the teacher still has a course at that point."""
    course_summary = (
        db.keyed("course", "teacher_id AS id")
        .join(deleted_courses, "course_id", "left")
        .groupBy("id")
        .agg(
            *exprs(
                "bool_or(course_deleted_by IS NULL) AS keeps_a_course",
                "max(course_deleted_by) AS freed_by",
            )
        )
    )
    teachers = db.teacher.select("id").join(course_summary, "id", "left")
    deletes = lookup(
        deduplicate_requests(get_delete_targets(requests, "teacher")), teachers, "id"
    )
    restricted = (
        "coalesce(keeps_a_course OR request_id < freed_by, false) AS restricted"
    )
    return checkpoint(deletes.selectExpr("request_id", "id", restricted))


def _assign_request_outcomes(
    requests: DataFrame, partial_outcomes: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Assign each request an outcome. Those missing from `partial_outcomes` are 'not_found' or 'bad_kind'."""
    removed_counts = (
        enrollments.selectExpr(f"{_FIRST_DELETE_REQUEST_ID} AS request_id")
        .where("request_id IS NOT NULL")
        .groupBy("request_id")
        .agg(expr("count(*) AS removed_enrollments"))
    )
    outcome = f"coalesce(verdict, IF({one_of('kind', REQUEST_KINDS)}, 'not_found', 'bad_kind')) AS outcome"
    return (
        deduplicate_requests(requests)
        .join(partial_outcomes, "request_id", "left")
        .join(removed_counts, "request_id", "left")
        .selectExpr(
            *_REQUEST_COLUMNS,
            outcome,
            "enrollment_id",
            *zero_if_missing("removed_enrollments"),
        )
    )
