"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries import presets
from rollbook.sources.parquet import read_database, read_stream, table_path
from rollbook.streaming import counts, grades, ingest, registrations


def stream_course_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the enrollment stream into status counts per course."""
    enrollments = _read_table_stream(spark, data_dir, "enrollment")
    store = presets.create_empty_store(spark)
    counts.stream_course_overview(
        enrollments, read_database(spark, data_dir), store
    ).awaitTermination()
    return counts.LIVE_OVERVIEW.read(store.latest())


def stream_enroll_requests_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed enroll requests by course and hour."""
    requests = _read_table_stream(spark, data_dir, "admin_request")
    store = presets.create_empty_store(spark)
    counts.stream_enroll_requests_hourly(
        requests, read_database(spark, data_dir), store
    ).awaitTermination()
    return counts.HOURLY_REQUESTS.read(store.latest())


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of raw CSV records into an enrollment table."""
    store = presets.create_empty_store(spark)
    ingest.stream_csv_ingest(
        _read_table_stream(spark, data_dir, "csv_record"), store
    ).awaitTermination()
    return ingest.INGESTED.read(store.latest())


def stream_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid registrations from the request stream, deduplicated by email."""
    requests = _read_table_stream(spark, data_dir, "registration_request")
    store = presets.create_empty_store(spark)
    registrations.stream_registrations(
        requests, read_database(spark, data_dir), store, presets.TODAY
    ).awaitTermination()
    return registrations.SIGN_UPS.read(store.latest())


def stream_update_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of grade changes into the enrollment table and return the affected rows."""
    store = presets.create_seeded_store(spark, data_dir)
    grades.stream_update_grades(
        _read_table_stream(spark, data_dir, "grade_request"), store
    ).awaitTermination()
    return grades.REGRADED.read(grades.write_through(store)).drop("status_request_id")


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, name, table_path(data_dir, name))
