"""Queries that apply the registration, grade and admin request queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.analytics.summaries import course_totals
from rollbook.jobs import maintenance, queues, reporting
from rollbook.operators import admin, grading
from rollbook.queries import presets
from rollbook.sources.parquet import read_database, read_table


def add_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create students from the registration queue and return the outcome of each request."""
    requests = read_table(spark, data_dir, "registration_request")
    snapshot = queues.add_students(
        presets.create_seeded_store(spark, data_dir), requests, presets.TODAY
    )
    return snapshot.table("add_students_outcomes")


def register_and_enroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and enroll students from the registration queue and return an outcome per request and course."""
    requests = read_table(spark, data_dir, "registration_request")
    snapshot = queues.register_and_enroll(
        presets.create_seeded_store(spark, data_dir), requests, presets.TODAY
    )
    return snapshot.table("register_and_enroll_outcomes")


def update_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the grade queue and return every enrollment with its applied and rejected request counts."""
    snapshot = queues.update_grades(
        presets.create_seeded_store(spark, data_dir),
        read_table(spark, data_dir, "grade_request"),
    )
    return grading.with_request_counts(
        snapshot.table("enrollment"), snapshot.table("update_grades_outcomes")
    )


def grade_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each enrollment's status and grade version history, derived from the grade queue."""
    history = grading.grade_change_history(
        read_database(spark, data_dir), read_table(spark, data_dir, "grade_request")
    )
    return reporting.publish_table(
        presets.create_empty_store(spark), "grade_history", history
    )


def refresh_course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status and grade totals for the affected courses after each daily batch of grade requests."""
    requests = read_table(spark, data_dir, "grade_request")
    return reporting.refresh_course_counts(
        presets.create_seeded_store(spark, data_dir), requests
    )


def enroll_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the admin enroll requests and return the outcome of each."""
    requests = read_table(spark, data_dir, "admin_request")
    snapshot = queues.enroll_students(
        presets.create_seeded_store(spark, data_dir), requests, presets.TODAY
    )
    return snapshot.table("enroll_students_outcomes")


def delete_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested students, cascading to their enrollments, and return an outcome per row."""
    return _apply_delete_requests(spark, data_dir, "student")


def delete_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested courses, cascading to their enrollments, and return an outcome per row."""
    return _apply_delete_requests(spark, data_dir, "course")


def delete_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested teachers who have no courses and return an outcome per teacher."""
    return _apply_delete_requests(spark, data_dir, "teacher")


def merge_duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate student accounts, deduplicate enrollments and return an outcome per row."""
    return maintenance.merge_duplicate_students(
        presets.create_seeded_store(spark, data_dir)
    )


def replay_admin_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply admin requests of all types in order and return the outcome of each."""
    requests = read_table(spark, data_dir, "admin_request")
    snapshot = queues.replay_admin_requests(
        presets.create_seeded_store(spark, data_dir), requests, presets.TODAY
    )
    return snapshot.table("replay_admin_requests_outcomes")


def apply_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly batch over all three queues and return per-course totals from the published tables."""
    snapshot = queues.apply_request_batch(
        presets.create_seeded_store(spark, data_dir),
        grades=read_table(spark, data_dir, "grade_request"),
        registrations=read_table(spark, data_dir, "registration_request"),
        administration=read_table(spark, data_dir, "admin_request"),
        today=presets.TODAY,
    )
    return course_totals(snapshot.database())


def _apply_delete_requests(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    targets = admin.get_delete_targets(
        read_table(spark, data_dir, "admin_request"), table
    )
    return maintenance.delete_rows(
        presets.create_seeded_store(spark, data_dir), table, targets
    )
