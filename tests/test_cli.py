from __future__ import annotations

from datetime import date

import pytest

from rollbook import Store
from rollbook.cli import main
from rollbook.model import TABLES
from tests.helpers import index_by_key, collect_tuples, values


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_generated_database_can_be_loaded_and_queried(spark, tmp_path, capsys):
    export_dir = tmp_path / "files"
    store_dir = tmp_path / "school"
    assert (
        run("generate", "--output", export_dir, "--students", 200, "--courses", 12) == 0
    )
    assert run("load", "--export", export_dir, "--store", store_dir) == 0
    generated_db, loaded_db = (
        Store(spark, root).latest().database() for root in (export_dir, store_dir)
    )
    assert all(
        index_by_key(loaded_db[table]) == index_by_key(generated_db[table])
        for table in TABLES
    )

    statement = "SELECT concat(:text, count(*)) FROM course WHERE array_contains(:ids, id) AND start_date > :day"
    run(
        "sql",
        "--store",
        store_dir,
        statement,
        "--param=text=found ",
        "--param=ids=[1, 2]",
        "--param=day=2020-01-01",
    )
    assert "found 2" in capsys.readouterr().out


def test_daily_jobs_publish_one_version_each(spark, small_dir, tmp_path, capsys):
    store_args = ("--store", tmp_path / "school")
    run("adopt", "--data", small_dir, *store_args)
    run(
        "register",
        *store_args,
        "--queue",
        f"{small_dir}/registration_request.parquet",
        "--today",
        "2025-02-03",
    )
    run("merge", "teacher", *store_args, "--extract", small_dir)
    run(
        "stream", "grades", *store_args, "--input", f"{small_dir}/grade_request.parquet"
    )
    run("write-through", *store_args)
    capsys.readouterr()

    run("inspect", *store_args)
    assert "Version 5" in capsys.readouterr().out
    outcomes_df = (
        Store(spark, store_args[1]).latest().table("register_and_enroll_outcomes")
    )
    assert not outcomes_df.where(
        "outcome = 'enrolled' AND stored_date = '2025-02-03'"
    ).isEmpty()


def test_samples_exports_reports_and_models_are_written_to_output_stores(
    spark, small_dir, tmp_path
):
    store_dir, sample_dir, export_dir, copy_dir, output_dir = (
        tmp_path / name for name in ("school", "sample", "files", "copy", "out")
    )
    run("adopt", "--data", small_dir, "--store", store_dir)
    run("grade", "--store", store_dir, "--queue", f"{small_dir}/grade_request.parquet")
    run("sample", "--store", store_dir, "--output", sample_dir, "--fraction", 0.5)
    run("export", "--store", sample_dir, "--output", export_dir)
    teachers_dir = Store(spark, export_dir).latest().tables["teacher"].folders[0]
    run("load-records", "--csv", f"teacher={teachers_dir}", "--store", copy_dir)
    run("import", "--csv", f"teacher={teachers_dir}", "--store", copy_dir)
    run("merge-duplicates", "--store", copy_dir)
    run("refresh-catalog", "--store", copy_dir, "--catalog", "copied")
    run(
        "reports",
        "--store",
        sample_dir,
        "--output",
        output_dir,
        "--course-id=42",
        "--teacher-id=5",
        "--title=a",
        "--email=x",
    )
    run(
        "learn",
        "course-size",
        "--store",
        sample_dir,
        "--output",
        output_dir,
        "--cutoff",
        "2024-07-01",
    )

    sampled, copied, results = (
        Store(spark, root).latest() for root in (sample_dir, copy_dir, output_dir)
    )
    assert (
        index_by_key(spark.table("copied.teacher"))
        == index_by_key(copied.table("teacher"))
        == index_by_key(sampled.table("teacher"))
    )
    assert {"course_roster", "course_size_predictions"} <= set(results.tables)
    assert results.properties["course_size_quality"]["rows"] > 0


def test_saved_query_reads_store_with_typed_parameters_and_publishes_result(
    spark, awkward_store, tmp_path
):
    def run_query(name, *parameters):
        run(
            "query",
            name,
            "--data",
            awkward_store.root,
            "--output",
            tmp_path,
            *(f"--param={p}" for p in parameters),
        )
        return Store(spark, tmp_path).latest().table(name)

    courses_df = run_query(
        "course_overview",
        "teacher_id=5",
        "levels=Advanced",
        "levels=beginner",
        "start_from=2024-02-01",
    )
    assert set(collect_tuples(courses_df, "teacher_name", "level")) == {
        ("Tavik Orlund", "Advanced"),
        ("Tavik Orlund", "beginner"),
    }
    assert min(values(courses_df, "start_date")) >= date(2024, 2, 1)
    assert 23 in values(run_query("students_for_grading", "term=23"), "id")
    assert set(
        values(run_query("course_overview_for_teacher", "levels=Intermediate"), "level")
    ) == {"Intermediate"}
    assert (
        values(
            run_query("top_courses_by_enrollment", "levels=Advanced", "limit=2"),
            "level",
        )
        == ["Advanced"] * 2
    )
    assert set(
        values(run_query("insight_preview", "insights=active_by_level"), "report")
    ) == {"active_by_level"}
    assert (
        run_query("upcoming_courses").isEmpty()
        and not run_query("upcoming_courses", "today=2025-01-15").isEmpty()
    )
    with pytest.raises(SystemExit):
        run_query("course_roster", "course=1")


def test_audit_exit_code_indicates_violations(spark, small_dir, empty_dir, tmp_path):
    assert run("audit", "--extract", small_dir, "--output", tmp_path) == 1
    assert run("audit", "--extract", empty_dir, "--output", tmp_path) == 0


def test_malformed_argument_error_shows_expected_format(capsys):
    with pytest.raises(SystemExit):
        run("load", "--store", "unused", "--csv", "teachers.csv")
    assert "NAME=VALUE" in capsys.readouterr().err
