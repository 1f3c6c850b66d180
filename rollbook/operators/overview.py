"""The course overview: enrollment totals and status breakdown for each course."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col

from rollbook.functions.measures import (
    STATUS_COUNT_NAMES,
    STATUS_COUNTS,
    zero_if_missing,
)
from rollbook.functions.sql import exprs
from rollbook.model import Database
from rollbook.operators.listings import (
    COURSE_SUMMARY_COLUMNS,
    resolve_teacher,
    with_teacher_name,
)
from rollbook.plans.joins import MAX_PUSHDOWN_IDS, prefilter_for_join
from rollbook.plans.lineage import checkpoint
from rollbook.plans.ordering import top_n_rows

_LARGEST_FIRST = ("-total_enrollments", "id")


@dataclass(frozen=True)
class CourseFilter:
    """Filter criteria for courses, combined with AND. Empty `levels` matches every level.

    Both date bounds are inclusive and apply to the start date, so either excludes null start dates.
    `dated_only` excludes them without a bound, like a range from the earliest start to the latest.
    """

    teacher_id: int | None = None
    levels: Sequence[str] = ()
    start_from: date | None = None
    start_to: date | None = None
    dated_only: bool = False

    def apply(self, courses: DataFrame) -> DataFrame:
        if self.teacher_id is not None:
            courses = courses.where(col("teacher_id") == self.teacher_id)
        if self.levels:
            courses = courses.where(col("level").isin(*self.levels))
        if self.start_from is not None:
            courses = courses.where(col("start_date") >= self.start_from)
        if self.start_to is not None:
            courses = courses.where(col("start_date") <= self.start_to)
        if self.dated_only:
            courses = courses.where("start_date IS NOT NULL")
        return courses


ALL_COURSES = CourseFilter()


def status_counts_per_course(enrollment: DataFrame) -> DataFrame:
    """Count enrollment rows per `course_id`, in total and by status.

    Aggregating before any join reduces a hot key to one row per task before the shuffle.
    """
    return enrollment.groupBy("course_id").agg(*exprs(*STATUS_COUNTS))


def course_overview(
    db: Database, course_filter: CourseFilter = ALL_COURSES
) -> DataFrame:
    """Return each course with its teacher and enrollment counts (0 if none), ordered by start date."""
    return _sort_by_start_date(_compute_course_statistics(db, course_filter))


def top_courses_by_enrollment(
    db: Database, course_filter: CourseFilter = ALL_COURSES, limit: int = 10
) -> DataFrame:
    """Return the matching courses with the most enrollments, breaking ties by lowest id."""
    return (
        _compute_course_statistics(db, course_filter)
        .orderBy(*exprs(*_LARGEST_FIRST))
        .limit(limit)
    )


def course_overview_for_teacher(
    db: Database,
    teacher_name: str,
    course_filter: CourseFilter = ALL_COURSES,
    chart_size: int = 10,
) -> DataFrame:
    """Return the overview for the teacher matching `teacher_name`, or no rows if there is no match.

    `chart_rank` ranks the top `chart_size` courses by enrollment and is null for the others.
    """
    teacher = resolve_teacher(db, teacher_name).first()
    if teacher is None:
        statistics = _compute_course_statistics(db, course_filter).limit(0)
    else:
        statistics = checkpoint(
            _compute_course_statistics(
                db, replace(course_filter, teacher_id=teacher["id"])
            )
        )
    chart_ranks = top_n_rows(
        statistics, _LARGEST_FIRST, chart_size, "chart_rank"
    ).select("id", "chart_rank")
    return _sort_by_start_date(
        statistics.join(
            broadcast(chart_ranks) if chart_size <= MAX_PUSHDOWN_IDS else chart_ranks,
            "id",
            "left",
        )
    )


def course_start_bounds(db: Database) -> DataFrame:
    """Return the earliest and latest start dates, which bound the overview's date filter."""
    return db.course.selectExpr(
        "min(start_date) AS min_start_date", "max(start_date) AS max_start_date"
    )


def _compute_course_statistics(db: Database, course_filter: CourseFilter) -> DataFrame:
    courses = course_filter.apply(
        db.keyed("course", *COURSE_SUMMARY_COLUMNS, "teacher_id")
    )
    enrollment = (
        db.enrollment
        if course_filter.teacher_id is None
        else prefilter_for_join(db.enrollment, courses, "course_id")
    )
    with_counts = with_teacher_name(courses, db).join(
        status_counts_per_course(enrollment), "course_id", "left"
    )
    return with_counts.selectExpr(
        *COURSE_SUMMARY_COLUMNS, "teacher_name", *zero_if_missing(*STATUS_COUNT_NAMES)
    )


def _sort_by_start_date(courses: DataFrame) -> DataFrame:
    return courses.orderBy(asc_nulls_last("start_date"), "id")
