"""Queries that validate a staged extract, reconcile it with the database and upsert its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import maintenance
from rollbook.model import TABLES
from rollbook.operators import changes, integrity, merge
from rollbook.plans.frames import union_with_label
from rollbook.queries import presets
from rollbook.sources.parquet import read_database, read_extract


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null values in the extract's required columns."""
    return integrity.check_not_null(read_extract(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a null or duplicate primary key."""
    return integrity.check_primary_keys(read_extract(spark, data_dir))


def check_unique_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged teachers and students whose email is duplicated within their table."""
    return integrity.check_unique_emails(read_extract(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged courses and enrollments that reference a parent row missing from the extract."""
    return integrity.check_foreign_keys(read_extract(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid dates, levels, credits, statuses and grades in the extract."""
    return integrity.check_domains(read_extract(spark, data_dir))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings in the extract that exceed their column's maximum length."""
    return integrity.check_lengths(read_extract(spark, data_dir))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all of the extract's constraint violations to a store and return a summary per rule."""
    return maintenance.audit_extract(
        read_extract(spark, data_dir), presets.create_empty_store(spark)
    ).summary


def reconcile_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the extract with the database, reporting new rows and the changed columns of existing rows."""
    db = read_database(spark, data_dir)
    extract = read_extract(spark, data_dir)
    return union_with_label(
        {table: merge.reconcile(db, extract[table], table) for table in TABLES}
    )


def merge_staged_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid staged teachers, enforcing email uniqueness."""
    return _merge_staged_table(spark, data_dir, "teacher")


def merge_staged_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid staged students, enforcing email uniqueness."""
    return _merge_staged_table(spark, data_dir, "student")


def merge_staged_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid staged courses whose teacher exists in the database."""
    return _merge_staged_table(spark, data_dir, "course")


def merge_staged_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid staged enrollments whose student and course exist in the database."""
    return _merge_staged_table(spark, data_dir, "enrollment")


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new ids to all staged enrollments, ordered by enrollment date with nulls last."""
    staged = read_extract(spark, data_dir).enrollment
    existing = read_database(spark, data_dir).enrollment
    order_by = ("enrollment_date IS NULL", "enrollment_date", "row_no")
    numbered = changes.assign_ids(
        staged.select("row_no", "enrollment_date"), existing, order_by, name="new_id"
    )
    return numbered.select("row_no", "new_id")


def _merge_staged_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return maintenance.merge_staged(
        presets.create_seeded_store(spark, data_dir),
        table,
        read_extract(spark, data_dir)[table],
    )
