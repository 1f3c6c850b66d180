"""Queries for running individual reports and publishing the standard report set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import reporting
from rollbook.operators import listings, reports
from rollbook.queries import presets
from rollbook.sources import catalog
from rollbook.sources.store import open_database

_ENROLLMENTS_OF_A_FAMILY = """
    SELECT course.level, enrollment.status, count(*) AS enrollments, count(DISTINCT teacher.id) AS teachers
    FROM student
    JOIN enrollment ON enrollment.student_id = student.id
    JOIN course ON course.id = enrollment.course_id
    JOIN teacher ON teacher.id = course.teacher_id
    WHERE student.last_name = :last_name
      AND array_contains(:levels, course.level)
      AND enrollment.enrollment_date >= :since
    GROUP BY course.level, enrollment.status
"""


def students_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments per course, ordered by count descending."""
    return reports.students_per_course(open_database(spark, data_dir))


def course_roster(
    spark: SparkSession, data_dir: str, *, course_id: int = presets.COURSE_ID
) -> DataFrame:
    """Return the students enrolled in a course, with status and grade."""
    return listings.course_roster(open_database(spark, data_dir), course_id)


def roster_by_title(
    spark: SparkSession, data_dir: str, *, term: str = presets.TITLE_TERM
) -> DataFrame:
    """Return the students enrolled in courses whose title contains `term`."""
    return listings.roster_by_title(open_database(spark, data_dir), term)


def transcript_by_email(
    spark: SparkSession, data_dir: str, *, email: str = presets.STUDENT_EMAIL
) -> DataFrame:
    """Return the courses, statuses and grades of the student with the given email."""
    return listings.transcript_by_email(open_database(spark, data_dir), email)


def status_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrollments by course and status."""
    return reports.status_by_course(open_database(spark, data_dir))


def status_by_teacher(
    spark: SparkSession, data_dir: str, *, teacher_id: int = presets.TEACHER_ID
) -> DataFrame:
    """Count enrollments by status across a teacher's courses."""
    return reports.status_by_teacher(open_database(spark, data_dir), teacher_id)


def upcoming_courses(
    spark: SparkSession, data_dir: str, *, today: date = presets.TODAY
) -> DataFrame:
    """Return the courses that start after `today`, with their teachers."""
    return listings.upcoming_courses(open_database(spark, data_dir), today)


def ongoing_courses(
    spark: SparkSession, data_dir: str, *, today: date = presets.TODAY
) -> DataFrame:
    """Return the courses in progress, with their enrollment counts."""
    return reports.ongoing_courses(open_database(spark, data_dir), today)


def top_courses_by_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten courses with the most completed enrollments."""
    return reports.top_courses_by_completion(open_database(spark, data_dir))


def average_grade_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average grade points for each course."""
    return reports.average_grade_by_course(open_database(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all enrollments by status."""
    return reports.status_distribution(open_database(spark, data_dir))


def active_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active enrollments by course level."""
    return reports.active_by_level(open_database(spark, data_dir))


def courses_per_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses per teacher."""
    return reports.courses_per_teacher(open_database(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each table."""
    return reports.table_counts(open_database(spark, data_dir))


def all_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all student transcripts as a single table."""
    transcripts = listings.all_transcripts(open_database(spark, data_dir))
    return reporting.publish_table(
        presets.create_empty_store(spark), "transcripts", transcripts
    )


def all_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all course rosters as a single table, with rows numbered per course."""
    rosters = listings.all_rosters(open_database(spark, data_dir))
    return reporting.publish_table(
        presets.create_empty_store(spark), "rosters", rosters
    )


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten standard reports and return the row count of each."""
    report_params = reporting.ReportParameters(
        presets.COURSE_ID,
        presets.TITLE_TERM,
        presets.STUDENT_EMAIL,
        presets.TEACHER_ID,
        presets.TODAY,
    )
    return reporting.publish_reports(
        open_database(spark, data_dir), presets.create_empty_store(spark), report_params
    )


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query that counts recent enrollments by level and status for one last name."""
    parameters = {
        "last_name": "O'Quarn",
        "levels": ["Beginner", "Advanced"],
        "since": date(2023, 6, 1),
    }
    return catalog.run_sql(
        open_database(spark, data_dir), _ENROLLMENTS_OF_A_FAMILY, parameters
    )
