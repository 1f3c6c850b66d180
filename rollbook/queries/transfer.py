"""Queries for loading, exporting, sampling and generating data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.jobs import exports, loading
from rollbook.operators import generate, reports
from rollbook.plans.frames import union_with_label
from rollbook.queries import presets
from rollbook.sources.csv_blocks import split_blocks_into_records
from rollbook.sources.parquet import read_database, read_table


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the catalog database `rollbook_copy` from the four tables and return their row counts."""
    catalog_db = loading.create_tables(
        presets.create_empty_store(spark),
        "rollbook_copy",
        read_database(spark, data_dir),
    )
    return reports.table_counts(catalog_db)


def load_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows from the CSV files that contain no malformed records."""
    df = union_with_label(
        loading.load_csv(
            read_table(spark, data_dir, "csv_record"), presets.create_empty_store(spark)
        ).tables()
    )
    return df.select(
        "record_id", *(column for column in df.columns if column != "record_id")
    )


def split_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploaded CSV files into records, preserving line breaks inside quoted fields."""
    return split_blocks_into_records(read_table(spark, data_dir, "csv_block"))


def conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform records from course files with varying headers to the declared schema."""
    return loading.conform(
        read_table(spark, data_dir, "csv_record"),
        "course",
        presets.create_empty_store(spark),
    )


def bulk_load_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load whole CSV files into the catalog database `rollbook_load` and return an outcome per file."""
    records = read_table(spark, data_dir, "csv_record")
    report = loading.bulk_load_database(
        records, presets.create_empty_store(spark), "rollbook_load"
    )
    return report.select(
        "table_name", "file_name", "records", "loaded", "table_rows", "next_id"
    )


def bulk_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a database from the valid CSV records and return an outcome per record."""
    outcomes = loading.bulk_load_with_quarantine(
        read_table(spark, data_dir, "csv_record"), presets.create_empty_store(spark)
    )
    return outcomes.select("record_id", "table_name", "outcome", "row_id")


def import_campuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid CSV records under new ids and return the source-to-target id mapping."""
    return loading.import_campuses(
        read_table(spark, data_dir, "csv_record"),
        presets.create_seeded_store(spark, data_dir),
    )


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four tables as CSV and read the files back."""
    return union_with_label(
        exports.export_csv(
            read_database(spark, data_dir), presets.create_empty_store(spark)
        )
        .database()
        .tables()
    )


def sample_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a referentially consistent sample with 10% of the students and return the ids in each table."""
    db = read_database(spark, data_dir)
    sample = exports.export_sample(
        db, presets.create_empty_store(spark), presets.SAMPLE_FRACTION, presets.SEED
    )
    return union_with_label(
        {table: df.select("id") for table, df in sample.database().tables().items()}
    )


def generate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic teachers and students, matching the source row counts."""
    db = read_database(spark, data_dir)
    teachers = generate.generate_teachers(spark, db.teacher.count(), presets.SEED)
    return union_with_label(
        {
            "teacher": teachers,
            "student": generate.generate_students(
                spark, db.student.count(), presets.SEED
            ),
        }
    )


def generate_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic courses, matching the source row count."""
    db = read_database(spark, data_dir)
    return generate.generate_courses(
        spark, db.course.count(), db.teacher.count(), presets.SEED
    )


def generate_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic enrollments for the existing students and courses."""
    db = read_database(spark, data_dir)
    return generate.generate_enrollments(
        db.student, db.course, presets.SEED, presets.TODAY
    )


def generate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic database the size of the source database as CSV and validate the files."""
    db = read_database(spark, data_dir)
    sizes = generate.Sizes(db.teacher.count(), db.student.count(), db.course.count())
    return exports.generate_dataset(
        presets.create_empty_store(spark), sizes, presets.SEED, presets.TODAY
    )
