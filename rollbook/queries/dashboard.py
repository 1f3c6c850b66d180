"""Queries for the teacher dashboard pages: overview, search, grading and insights."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.model import LEVELS
from rollbook.operators import listings, overview, reports, search
from rollbook.operators.overview import CourseFilter
from rollbook.queries import presets
from rollbook.sources.store import open_database


def course_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    teacher_id: int | None = None,
    levels: Sequence[str] = LEVELS,
    start_from: date | None = None,
    start_to: date | None = None,
) -> DataFrame:
    """Return enrollment totals and status counts for each course that has a start date."""
    course_filter = CourseFilter(
        teacher_id, levels, start_from, start_to, dated_only=True
    )
    return overview.course_overview(open_database(spark, data_dir), course_filter)


def course_overview_for_teacher(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = presets.TEACHER_NAME,
    levels: Sequence[str] = ("Beginner", "Advanced"),
    start_from: date | None = date(2024, 1, 1),
    start_to: date | None = date(2024, 12, 31),
) -> DataFrame:
    """Return a teacher's courses with the ten largest ranked. Defaults to beginner and advanced courses in 2024."""
    course_filter = CourseFilter(None, levels, start_from, start_to)
    return overview.course_overview_for_teacher(
        open_database(spark, data_dir), name, course_filter
    )


def top_courses_by_enrollment(
    spark: SparkSession,
    data_dir: str,
    *,
    teacher_id: int | None = None,
    levels: Sequence[str] = (),
    start_from: date | None = date(2023, 1, 1),
    start_to: date | None = date(2024, 12, 31),
    limit: int = 10,
) -> DataFrame:
    """Return the top courses by enrollment count. Defaults to the top ten that started in 2023 or 2024."""
    course_filter = CourseFilter(teacher_id, levels, start_from, start_to)
    return overview.top_courses_by_enrollment(
        open_database(spark, data_dir), course_filter, limit
    )


def course_start_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest course start dates."""
    return overview.course_start_bounds(open_database(spark, data_dir))


def teacher_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teacher's full name for the teacher picker."""
    return listings.teacher_directory(open_database(spark, data_dir))


def resolve_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name in the teacher picker to a teacher id."""
    return listings.resolve_teacher(open_database(spark, data_dir))


def course_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all courses with their enrollment form labels."""
    return listings.course_catalog(open_database(spark, data_dir))


def sample_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten students to use as search examples."""
    return listings.sample_students(open_database(spark, data_dir))


def search_students(
    spark: SparkSession, data_dir: str, *, terms: Sequence[str] = presets.SEARCH_TERMS
) -> DataFrame:
    """Return the first page of matching students for each search term."""
    return search.search_students_by_terms(open_database(spark, data_dir), terms)


def student_search_with_history(
    spark: SparkSession, data_dir: str, *, term: str = presets.HISTORY_TERM
) -> DataFrame:
    """Return the students matching a search term, joined to their enrollment history."""
    return search.student_search_with_history(open_database(spark, data_dir), term)


def student_enrollments(
    spark: SparkSession, data_dir: str, *, student_id: int = presets.STUDENT_ID
) -> DataFrame:
    """Return a student's enrollments, newest first."""
    return listings.student_enrollments(open_database(spark, data_dir), student_id)


def students_for_grading(
    spark: SparkSession, data_dir: str, *, term: str = presets.GRADING_TERM
) -> DataFrame:
    """Return the matching students for the grading form."""
    return search.students_for_grading(open_database(spark, data_dir), term)


def enrollments_for_grading(
    spark: SparkSession, data_dir: str, *, student_id: int = presets.STUDENT_ID
) -> DataFrame:
    """Return a student's enrollments for the grading form."""
    return listings.enrollments_for_grading(open_database(spark, data_dir), student_id)


def grading_worksheet(
    spark: SparkSession, data_dir: str, *, term: str = presets.GRADING_TERM
) -> DataFrame:
    """Return the matching students joined to all their enrollments for the grading form."""
    return search.grading_worksheet(open_database(spark, data_dir), term)


def insight_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    insights: Sequence[str] = tuple(reports.INSIGHTS),
    limit: int = 10,
) -> DataFrame:
    """Return the first `limit` rows and total row count of each selected insight report (all four by default)."""
    return reports.insight_previews(open_database(spark, data_dir), insights, limit)
