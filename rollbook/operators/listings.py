"""Pick lists, rosters and transcripts.

A student may be enrolled in a course more than once, and every such row is listed. Sorted listings
use an id as the tiebreaker.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.functions.sql import exprs
from rollbook.functions.text import FULL_NAME, contains_term, fold_case
from rollbook.model import Database
from rollbook.plans.joins import prefilter_for_join
from rollbook.plans.ordering import SkewAwareWindow
from rollbook.plans.skew import find_hot_keys

COURSE_SUMMARY_COLUMNS = ("id", "title", "level", "start_date", "end_date")
HISTORY_COLUMNS = ("course_title", "level", "enrollment_date", "status", "final_grade")
NEWEST_FIRST = ("-unix_date(enrollment_date)", "enrollment_id")

# Display labels for courses, students and enrollments in forms.
COURSE_LABEL = "concat(title, ' (#', id, ')')"
STUDENT_LABEL = "concat_ws(' ', first_name, last_name, email)"
ENROLLMENT_LABEL = "concat_ws(' | ', course_title, status, coalesce(final_grade, '—'))"


def with_teacher_name(courses: DataFrame, db: Database) -> DataFrame:
    """Add `teacher_name`, dropping the rows whose `teacher_id` is unknown."""
    return courses.join(
        db.keyed("teacher", f"{FULL_NAME} AS teacher_name"), "teacher_id"
    )


def with_course_details(enrollments: DataFrame, db: Database) -> DataFrame:
    """Add `course_title`, `level` and `credits` to enrollments and rename `id` to `enrollment_id`."""
    courses = db.keyed("course", "title AS course_title", "level", "credits")
    return enrollments.withColumnRenamed("id", "enrollment_id").join(
        courses, "course_id"
    )


def _with_student_details(enrollments: DataFrame, db: Database) -> DataFrame:
    students = db.keyed("student", "first_name", "last_name", "email")
    return enrollments.withColumnRenamed("id", "enrollment_id").join(
        students, "student_id"
    )


def teacher_directory(db: Database) -> DataFrame:
    """Return every teacher's id and full name, sorted by name."""
    return db.teacher.selectExpr("id", f"{FULL_NAME} AS name").orderBy("name", "id")


def resolve_teacher(db: Database, name: str | None = None) -> DataFrame:
    """Return the lowest id and the teacher count for each full name, optionally filtered to `name`."""
    teachers = db.teacher.selectExpr("id", f"{FULL_NAME} AS name")
    if name is not None:
        teachers = teachers.where(col("name") == name)
    return teachers.groupBy("name").agg(
        *exprs("min(id) AS id", "count(*) AS namesakes")
    )


def course_catalog(db: Database) -> DataFrame:
    """Return every course with its display label for the enrollment form."""
    return db.course.selectExpr(
        *COURSE_SUMMARY_COLUMNS, "teacher_id", f"{COURSE_LABEL} AS label"
    )


def upcoming_courses(db: Database, today: date) -> DataFrame:
    """Return the courses that start after `today` with their teachers, sorted by start date."""
    upcoming = with_teacher_name(db.course.where(col("start_date") > today), db)
    return upcoming.select(*COURSE_SUMMARY_COLUMNS, "teacher_name").orderBy(
        "start_date", "id"
    )


def sample_students(db: Database, limit: int = 10) -> DataFrame:
    """Return the students with the lowest ids, for use as search examples."""
    return db.student.orderBy("id").limit(limit)


def student_enrollments(db: Database, student_id: int) -> DataFrame:
    """Return one student's enrollments, newest first."""
    return _get_enrollment_history(db, student_id).select(*HISTORY_COLUMNS)


def enrollments_for_grading(db: Database, student_id: int) -> DataFrame:
    """Return one student's enrollments, newest first, with the id and label for the grading form."""
    columns = ("enrollment_id AS id", *HISTORY_COLUMNS, f"{ENROLLMENT_LABEL} AS label")
    return _get_enrollment_history(db, student_id).selectExpr(*columns)


def _get_enrollment_history(db: Database, student_id: int) -> DataFrame:
    enrollments = db.enrollment.where(col("student_id") == student_id)
    return with_course_details(enrollments, db).orderBy(*exprs(*NEWEST_FIRST))


def transcript_by_email(db: Database, email: str) -> DataFrame:
    """Return the enrollments of the student with this exact email, newest first."""
    student = db.keyed("student", "first_name", "last_name", "email").where(
        col("email") == email
    )
    enrollments = prefilter_for_join(db.enrollment, student, "student_id").join(
        student, "student_id"
    )
    history = with_course_details(enrollments, db).orderBy(*exprs(*NEWEST_FIRST))
    return history.select("first_name", "last_name", "email", *HISTORY_COLUMNS)


def all_transcripts(db: Database) -> DataFrame:
    """Return every student's enrollments, numbered newest first in `line_no`."""
    enrollments = with_course_details(db.enrollment, db).join(
        db.keyed("student", "email"), "student_id"
    )
    window = SkewAwareWindow.of(
        enrollments,
        "student_id",
        NEWEST_FIRST,
        find_hot_keys(db.enrollment, "student_id"),
    )
    numbered = window.with_position("line_no").rows()
    return numbered.selectExpr(
        "student_id",
        "CAST(line_no AS int) AS line_no",
        "email",
        "enrollment_id",
        "course_title",
        "level",
        "credits",
        "enrollment_date",
        "status",
        "final_grade",
    )


def course_roster(db: Database, course_id: int) -> DataFrame:
    """Return one course's students regardless of status, sorted by last and first name."""
    roster = _with_student_details(
        db.enrollment.where(col("course_id") == course_id), db
    )
    sorted_roster = roster.orderBy(
        "last_name", "first_name", "student_id", "enrollment_id"
    )
    return sorted_roster.selectExpr(
        "student_id AS id", "first_name", "last_name", "email", "status", "final_grade"
    )


def roster_by_title(db: Database, term: str) -> DataFrame:
    """Return the students of all courses whose title contains `term`, sorted by title and last name."""
    courses = db.keyed("course", "title").where(contains_term(fold_case("title"), term))
    roster = _with_student_details(
        prefilter_for_join(db.enrollment, courses, "course_id").join(
            courses, "course_id"
        ),
        db,
    )
    sorted_roster = roster.orderBy("title", "last_name", "enrollment_id")
    return sorted_roster.select(
        "title", "first_name", "last_name", "status", "final_grade"
    )


def all_rosters(db: Database) -> DataFrame:
    """Return every course's roster, numbered alphabetically in `line_no`, with its `roster_size`."""
    sort_columns = ("last_name", "first_name", "student_id", "enrollment_id")
    enrollments = db.enrollment.join(db.keyed("course"), "course_id", "left_semi")
    rosters = _with_student_details(enrollments, db).select(
        "course_id", *sort_columns, "status", "final_grade"
    )
    window = SkewAwareWindow.of(
        rosters, "course_id", sort_columns, find_hot_keys(db.enrollment, "course_id")
    )
    numbered = window.with_position("line_no").with_size("roster_size").rows()
    return numbered.select(
        "course_id",
        "line_no",
        "roster_size",
        "enrollment_id",
        "student_id",
        "first_name",
        "last_name",
        "status",
        "final_grade",
    )
