"""School-wide aggregate reports.

Enrollment counts are row counts, so duplicate and dropped enrollments are included. Enrollments
are aggregated per course before being joined to other tables, which avoids join skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_first, expr

from rollbook.functions.measures import grade_points, rounded_average, zero_if_missing
from rollbook.functions.text import FULL_NAME
from rollbook.model import Database
from rollbook.operators.listings import COURSE_SUMMARY_COLUMNS, with_teacher_name
from rollbook.plans.frames import map_concurrently, count_rows, union_with_label
from rollbook.plans.joins import prefilter_for_join
from rollbook.plans.lineage import checkpoint
from rollbook.plans.ordering import top_n_rows


def preaggregate_enrollments(
    db: Database, group_columns: Sequence[str] = ("status", "final_grade")
) -> Database:
    """Return a database on which this module's reports give the same results without rescanning enrollments.

    Its enrollment table is grouped by `course_id` and `group_columns`, with each group's row count in `tally`.
    """
    counts = db.enrollment.groupBy("course_id", *group_columns).agg(
        expr("count(*) AS tally")
    )
    return db.replace(enrollment=checkpoint(counts))


def _rows(enrollment: DataFrame) -> str:
    """Return the SQL aggregate that counts enrollments, whether raw or pre-aggregated."""
    return "sum(tally)" if "tally" in enrollment.columns else "count(*)"


def count_per_course(enrollment: DataFrame, count_column: str) -> DataFrame:
    """Count enrollment rows per `course_id`, returning the result in `count_column`."""
    return enrollment.groupBy("course_id").agg(
        expr(f"{_rows(enrollment)} AS {count_column}")
    )


def table_counts(db: Database) -> DataFrame:
    """Return the number of rows in each of the four tables."""
    return count_rows(db.tables())


def students_per_course(db: Database) -> DataFrame:
    """Return the enrollment count for every course, highest first."""
    counts = count_per_course(db.enrollment, "student_count")
    courses = db.keyed("course", "id", "title").join(counts, "course_id", "left")
    report = courses.selectExpr("id", "title", *zero_if_missing("student_count"))
    return report.orderBy(desc("student_count"), "title", "id")


def status_by_course(db: Database) -> DataFrame:
    """Return enrollment counts grouped by course and status, ordered by title and status."""
    counts = db.enrollment.groupBy("course_id", "status").agg(
        expr(f"{_rows(db.enrollment)} AS count_status")
    )
    report = db.keyed("course", "id", "title").join(counts, "course_id")
    return report.select("id", "title", "status", "count_status").orderBy(
        "title", "status", "id"
    )


def status_by_teacher(db: Database, teacher_id: int) -> DataFrame:
    """Return enrollment counts grouped by status for one teacher's courses."""
    courses = db.keyed("course", "teacher_id").where(col("teacher_id") == teacher_id)
    enrollment = prefilter_for_join(db.enrollment, courses, "course_id")
    counts = enrollment.groupBy("course_id", "status").agg(
        expr(f"{_rows(enrollment)} AS count")
    )
    return (
        with_teacher_name(courses, db)
        .join(counts, "course_id")
        .groupBy("teacher_id", "teacher_name", "status")
        .agg(expr("sum(count) AS count_status"))
        .orderBy("status")
    )


def status_distribution(db: Database) -> DataFrame:
    """Return the number of enrollments in each status, highest first."""
    counts = db.enrollment.groupBy("status").agg(
        expr(f"{_rows(db.enrollment)} AS enrollment_count")
    )
    return counts.orderBy(desc("enrollment_count"), "status")


def active_by_level(db: Database) -> DataFrame:
    """Return the number of active enrollments per course level, highest first. Levels with none are omitted."""
    return (
        count_per_course(db.enrollment.where("status = 'active'"), "active")
        .join(db.keyed("course", "level"), "course_id")
        .groupBy("level")
        .agg(expr("sum(active) AS active_enrollments"))
        .orderBy(desc("active_enrollments"), "level")
    )


def courses_per_teacher(db: Database) -> DataFrame:
    """Return the course count for every teacher, highest first."""
    counts = db.course.groupBy("teacher_id").agg(expr("count(*) AS course_count"))
    teachers = db.keyed("teacher", "id", f"{FULL_NAME} AS teacher_name").join(
        counts, "teacher_id", "left"
    )
    report = teachers.selectExpr("id", "teacher_name", *zero_if_missing("course_count"))
    return report.orderBy(desc("course_count"), "teacher_name", "id")


def ongoing_courses(db: Database, today: date) -> DataFrame:
    """Return the courses running on `today` (start and end dates inclusive) with their enrollment counts."""
    is_ongoing = (col("start_date") <= today) & (col("end_date") >= today)
    courses = db.keyed("course", *COURSE_SUMMARY_COLUMNS).where(is_ongoing)
    counts = count_per_course(
        prefilter_for_join(db.enrollment, courses, "course_id"), "enrolled_students"
    )
    with_counts = courses.join(counts, "course_id", "left")
    return with_counts.selectExpr(
        *COURSE_SUMMARY_COLUMNS, *zero_if_missing("enrolled_students")
    ).orderBy("start_date", "id")


def top_courses_by_completion(db: Database, limit: int = 10) -> DataFrame:
    """Return the courses with the most completed enrollments. Courses with none are omitted."""
    counts = count_per_course(
        db.enrollment.where("status = 'completed'"), "completed_count"
    )
    report = (
        db.keyed("course", "id", "title").join(counts, "course_id").drop("course_id")
    )
    return report.orderBy(desc("completed_count"), "id").limit(limit)


def average_grade_by_course(db: Database) -> DataFrame:
    """Return the mean grade points per course over graded enrollments of any status, highest first."""
    graded = db.enrollment.where("final_grade IS NOT NULL").selectExpr(
        "*", f"{grade_points()} AS points"
    )
    total_expr = "sum(points * tally)" if "tally" in graded.columns else "sum(points)"
    average_expr = f"{rounded_average(total_expr, f'{_rows(graded)} FILTER (WHERE points IS NOT NULL)')} AS avg_grade_points"
    averages = graded.groupBy("course_id").agg(expr(average_expr))
    report = (
        db.keyed("course", "id", "title").join(averages, "course_id").drop("course_id")
    )
    return report.orderBy(desc_nulls_first("avg_grade_points"), "id")


class _Insight(NamedTuple):
    """A report function and the SQL expressions for the id, label and amount of each bar in its chart."""

    report: Callable[[Database], DataFrame]
    id: str
    label: str
    amount: str


_NULL_ID = "CAST(NULL AS bigint)"

INSIGHTS = {
    "students_per_course": _Insight(
        students_per_course, "id", "title", "student_count"
    ),
    "status_distribution": _Insight(
        status_distribution, _NULL_ID, "status", "enrollment_count"
    ),
    "active_by_level": _Insight(
        active_by_level, _NULL_ID, "level", "active_enrollments"
    ),
    "courses_per_teacher": _Insight(
        courses_per_teacher, "id", "teacher_name", "course_count"
    ),
}


def insight_preview(db: Database, name: str, limit: int = 10) -> DataFrame:
    """Return the top rows of the report `name` in `INSIGHTS`, along with its total row count."""
    if name not in INSIGHTS:
        raise ValueError(
            f"Unknown report {name!r}; expected one of {', '.join(INSIGHTS)}"
        )
    insight = INSIGHTS[name]
    chart_data = insight.report(db).selectExpr(
        f"{insight.id} AS id",
        f"{insight.label} AS label",
        f"{insight.amount} AS amount",
    )
    # The predicate is always true. Referencing `amount` lets the count reuse the report's shuffle instead of rescanning.
    total_rows = (
        chart_data.selectExpr("count_if(amount >= 0)").scalar().alias("total_rows")
    )
    preview = top_n_rows(chart_data, ("-amount", "label", "id"), limit)
    return preview.select("position", "id", "label", "amount", total_rows)


def insight_previews(db: Database, names: Sequence[str], limit: int = 10) -> DataFrame:
    """Union several previews, with each one's name in the `report` column, scanning enrollments only once."""
    report_db = preaggregate_enrollments(db, ["status"]) if len(names) > 1 else db
    previews = map_concurrently(
        db.course.sparkSession,
        lambda name: checkpoint(insight_preview(report_db, name, limit)),
        names,
    )
    return union_with_label(dict(zip(names, previews)), "report")
