"""Tests for the state of the store after deletes, merges, audits and report publishing."""

from __future__ import annotations

import pytest

from rollbook import read_database
from rollbook.jobs import exports, maintenance, reporting
from rollbook.model import TABLES, Database
from rollbook.operators.admin import get_delete_targets
from rollbook.sources.parquet import read_extract, read_table
from tests.helpers import (
    TODAY,
    index_by_key,
    database,
    make_dataframe,
    collect_tuples,
    values,
)
from tests.one_by_one import ReferenceSchool


@pytest.mark.parametrize("table", ["student", "course", "teacher"])
def test_batch_delete_matches_sequential_deletes(
    spark, awkward, awkward_dir, awkward_store, table
):
    reference = ReferenceSchool(awkward)
    reference.administer(
        [
            request
            for request in awkward["admin_request"]
            if request["kind"] == f"delete_{table}"
        ]
    )
    assert len(reference.tables[table]) < len(awkward[table])

    maintenance.delete_rows(
        awkward_store,
        table,
        get_delete_targets(read_table(spark, awkward_dir, "admin_request"), table),
    )
    assert {
        name: index_by_key(awkward_store.latest().table(name)) for name in TABLES
    } == reference.tables


def test_student_merge_quarantines_invalid_rows_and_email_conflicts(spark, store):
    existing_rows = [
        {"id": 1, "email": "one@example.org"},
        {"id": 2, "email": "two@example.org"},
    ]
    store.latest().write(database(spark, student=existing_rows).tables()).commit()
    staged_rows = [
        {"id": 3, "email": "one@example.org"},
        {"id": 1, "email": "one@example.org", "first_name": "B" * 50 + "  "},
        {"id": 1, "first_name": None},
        {"id": 4, "email": "new@example.org"},
        {"id": 2, "email": "new@example.org"},
    ]
    merged_df = maintenance.merge_staged(
        store, "student", make_dataframe(spark, "staged_student", staged_rows)
    )

    expected = [
        (1, "B" * 50, "updated"),
        (2, "Ada", "unchanged"),
        (4, "Ada", "inserted"),
    ]
    assert sorted(collect_tuples(merged_df, "id", "first_name", "outcome")) == expected
    quarantined_rows = collect_tuples(
        store.latest().table("merge_student_quarantine"), "row_no", "reason"
    )
    assert sorted(quarantined_rows) == [
        (1, "email_taken"),
        (3, "not_null:first_name"),
        (5, "email_repeated"),
    ]


def test_merging_dirty_extract_enforces_constraints_and_is_idempotent(
    spark, store, small_dir
):
    store.adopt(small_dir)
    extract = read_extract(spark, small_dir)
    for table in TABLES:
        assert "inserted" in values(
            maintenance.merge_staged(store, table, extract[table]), "outcome"
        )
    assert (
        values(exports.inspect_dataset(store.latest().database()), "bad_rows")
        == [0] * 4
    )
    assert set(
        values(
            maintenance.merge_staged(store, "enrollment", extract.enrollment), "outcome"
        )
    ) == {"unchanged"}


def test_deduplication_keeps_lowest_ids_and_rerun_does_not_rewrite_tables(spark, store):
    students = [
        {"email": "a"},
        {"email": " A ", "first_name": "Bo"},
        {"email": "c", "last_name": "Other"},
    ]
    enrollments = [
        {"student_id": 2},
        {},
        {"student_id": 2, "final_grade": "A"},
        {"student_id": 3},
        {"student_id": 99},
    ]
    store.latest().write(
        database(spark, student=students, enrollment=enrollments).tables()
    ).commit()

    assert sorted(
        collect_tuples(
            maintenance.merge_duplicate_students(store).where("outcome <> 'kept'")
        )
    ) == [
        ("enrollment", 1, 1, 1, "moved"),
        ("enrollment", 2, 1, 1, "removed"),
        ("enrollment", 3, 3, 1, "moved"),
        ("student", 2, 1, None, "removed"),
    ]
    first_snapshot = store.latest()
    assert sorted(
        collect_tuples(first_snapshot.table("enrollment"), "id", "student_id")
    ) == [(1, 1), (3, 1), (4, 3), (5, 99)]
    assert sorted(values(first_snapshot.table("student"), "id")) == [1, 3]
    assert set(values(maintenance.merge_duplicate_students(store), "outcome")) == {
        "kept"
    }
    assert all(
        store.latest().tables[table] == first_snapshot.tables[table] for table in TABLES
    )
    removed_rows = collect_tuples(
        store.latest().table("merged_rows"), "table_name", "id", "kept_id"
    )
    assert sorted(removed_rows) == [("enrollment", 2, 1), ("student", 2, 1)]


def test_noop_delete_and_insert_only_merge_do_not_rewrite_tables(spark, store):
    tables_before = (
        store.latest().write(database(spark, enrollment=[{}]).tables()).commit().tables
    )
    maintenance.delete_rows(store, "student", spark.range(7, 8))
    maintenance.merge_staged(
        store, "enrollment", make_dataframe(spark, "staged_enrollment", [{}, {}])
    )
    assert all(
        store.latest().tables[table].folders[0] == tables_before[table].folders[0]
        for table in TABLES
    )
    assert sorted(values(store.latest().table("enrollment"), "id")) == [1, 2]


def test_audit_stores_all_violations_and_reports_overall_status(
    spark, store, awkward_dir
):
    dirty_audit = maintenance.audit_extract(read_extract(spark, awkward_dir), store)
    assert not dirty_audit.clean
    assert store.latest().table("violations").count() == sum(
        values(dirty_audit.summary, "violations")
    )

    clean_audit = maintenance.audit_extract(
        Database(lambda table: make_dataframe(spark, f"staged_{table}", [{}])), store
    )
    assert clean_audit.clean and store.latest().properties["clean"]
    assert values(clean_audit.summary, "violations") == [0] * 40


def test_republishing_overwrites_reports_and_keeps_empty_ones(spark, store, small_dir):
    db = read_database(spark, small_dir)
    first_counts = dict(
        collect_tuples(
            reporting.publish_reports(
                db, store, reporting.ReportParameters(42, "a", "", 5, TODAY)
            )
        )
    )
    second_counts = dict(
        collect_tuples(
            reporting.publish_reports(
                db, store, reporting.ReportParameters(-1, "a", "", 5, TODAY, 3)
            )
        )
    )

    assert first_counts["course_roster"] > 0
    assert second_counts == {
        **first_counts,
        "course_roster": 0,
        "top_courses_by_completion": 3,
    }
    assert store.latest().table("course_roster").columns[:2] == ["id", "first_name"]
