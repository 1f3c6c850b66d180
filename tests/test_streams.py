"""Test that streaming results match batch results across multiple micro-batches, a failure and a restart."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from rollbook.queries import streams_sql
from rollbook.sources.parquet import read_stream
from rollbook.sources.store import Snapshot
from rollbook.streaming import counts, grades, ingest, live, registrations
from tests.helpers import (
    TODAY,
    make_arrow_table,
    index_by_key,
    database,
    connect_duckdb,
    sort_for_comparison,
    collect_tuples,
    values,
)
from tests.one_by_one import ReferenceSchool

FILE_COUNT = 5


@pytest.fixture
def feed(spark, awkward, tmp_path, monkeypatch):
    """Return a function that streams one file per micro-batch, fails after the second batch and restarts.

    That batch is committed to the store but not to Spark's checkpoint, so the restart replays it.
    """
    monkeypatch.setattr(live, "FOLDERS_PER_FOLD", 2)
    original_commit = Snapshot.commit

    def commit_then_fail(snapshot, properties):
        committed = original_commit(snapshot, properties)
        if 2 in properties.values():
            raise InterruptedError
        return committed

    def run_with_restart(name, start_stream):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def write_and_process(parts):
            for part in parts:
                pq.write_table(
                    make_arrow_table(name, awkward[name][part::FILE_COUNT]),
                    input_dir / f"{part}.parquet",
                )
            start_stream(
                read_stream(spark, name, str(input_dir), files_per_batch=1)
            ).awaitTermination()

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Snapshot, "commit", commit_then_fail)
            write_and_process(range(3))
        write_and_process(range(3, FILE_COUNT))

    return run_with_restart


@pytest.fixture
def assert_equals_sql(awkward_dir, store):
    def check(table, statement):
        actual_df = table.read(store.latest())
        reference = connect_duckdb(awkward_dir).sql(statement)
        assert actual_df.dtypes == table.read(store.at(0)).dtypes
        assert sort_for_comparison(
            collect_tuples(actual_df, *reference.columns)
        ) == sort_for_comparison(reference.fetchall())

    return check


def test_course_overview(feed, assert_equals_sql, awkward_db, store):
    feed("enrollment", lambda df: counts.stream_course_overview(df, awkward_db, store))
    assert_equals_sql(counts.LIVE_OVERVIEW, streams_sql.STREAM_COURSE_OVERVIEW)
    assert store.latest().version == FILE_COUNT
    assert len(store.latest().tables[counts.LIVE_OVERVIEW.name].folders) == 2


def test_hourly_requests(feed, assert_equals_sql, awkward_db, store):
    feed(
        "admin_request",
        lambda df: counts.stream_enroll_requests_hourly(df, awkward_db, store),
    )
    assert_equals_sql(counts.HOURLY_REQUESTS, streams_sql.STREAM_ENROLL_REQUESTS_HOURLY)


def test_csv_ingest(feed, assert_equals_sql, store):
    feed("csv_record", lambda df: ingest.stream_csv_ingest(df, store))
    assert_equals_sql(ingest.INGESTED, streams_sql.STREAM_CSV_INGEST)
    quarantine_sql = f"SELECT record_id, record_text FROM {streams_sql.validated_records_sql('enrollment')} WHERE NOT valid"
    assert_equals_sql(ingest.QUARANTINE, quarantine_sql)


def test_registrations(feed, assert_equals_sql, awkward, awkward_db, store):
    feed(
        "registration_request",
        lambda df: registrations.stream_registrations(df, awkward_db, store, TODAY),
    )
    sign_ups_df = registrations.SIGN_UPS.read(store.latest())
    rejected_df = registrations.REFUSED_SIGN_UPS.read(store.latest())
    assert_equals_sql(registrations.SIGN_UPS, streams_sql.STREAM_REGISTRATIONS)
    assert set(values(rejected_df, "reason")) == {
        "missing_field",
        "invalid",
        "email_taken",
    }
    request_ids = {request["request_id"] for request in awkward["registration_request"]}
    assert sum(values(sign_ups_df, "attempts")) + rejected_df.count() == len(
        request_ids
    )


def test_grade_changes(feed, assert_equals_sql, awkward, awkward_store):
    feed("grade_request", lambda df: grades.stream_update_grades(df, awkward_store))
    reference = ReferenceSchool(awkward)
    rejected_ids = reference.grade(awkward["grade_request"])
    snapshot = awkward_store.latest()

    assert_equals_sql(grades.REGRADED, streams_sql.STREAM_UPDATE_GRADES)
    assert (
        set(index_by_key(grades.REFUSED_GRADES.read(snapshot), "request_id"))
        == rejected_ids
    )
    assert (
        index_by_key(grades.get_current_enrollments(snapshot))
        == reference.tables["enrollment"]
    )
    assert (
        index_by_key(grades.write_through(awkward_store).table("enrollment"))
        == reference.tables["enrollment"]
    )


def test_micro_batch_writes_do_not_rescan_stored_tables(
    spark, awkward_dir, awkward_store, monkeypatch
):
    original_write, input_files = Snapshot.write, []

    def record_input_files(snapshot, *, append):
        input_files.extend(df.inputFiles() for df in append.values())
        return original_write(snapshot, append=append)

    monkeypatch.setattr(Snapshot, "write", record_input_files)
    grade_stream, registration_stream = (
        read_stream(spark, name, f"{awkward_dir}/{name}.parquet")
        for name in ("grade_request", "registration_request")
    )
    grades.stream_update_grades(grade_stream, awkward_store).awaitTermination()
    registrations.stream_registrations(
        registration_stream, awkward_store.latest().database(), awkward_store
    ).awaitTermination()
    assert input_files == [[]] * 4


def test_stream_without_input_reads_as_empty(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    ingest.stream_csv_ingest(
        read_stream(spark, "csv_record", str(tmp_path / "inbox")), store
    ).awaitTermination()
    assert ingest.INGESTED.read(store.latest()).select("id", "record_id").isEmpty()


def test_stream_restart_fails_when_store_is_missing_earlier_batches(
    spark, store, tmp_path
):
    def write_and_process(file_name):
        pq.write_table(
            make_arrow_table("csv_record", []), tmp_path / "inbox" / file_name
        )
        ingest.stream_csv_ingest(
            read_stream(spark, "csv_record", str(tmp_path / "inbox")), store
        ).awaitTermination()

    (tmp_path / "inbox").mkdir()
    write_and_process("first.parquet")
    store.latest().emptied().commit()
    with pytest.raises(StreamingQueryException, match="is at batch 1"):
        write_and_process("second.parquet")
