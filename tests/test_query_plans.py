"""Test that dashboard and report queries produce physical plans that scale."""

from __future__ import annotations

import re

import pytest

from rollbook.operators.deletes import delete_students
from rollbook.queries import (
    analysis,
    dashboard,
    extracts,
    reporting,
    requests,
    transfer,
)
from rollbook.sources.parquet import read_table
from tests.helpers import get_final_plan


@pytest.fixture(scope="module")
def plan_of(spark, small_dir):
    """Return a function that gets a query's final plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda query: get_final_plan(query(session, small_dir))


@pytest.fixture
def steps_of(spark, small_dir, monkeypatch):
    """Return a function that captures a query's checkpoint, write and result plans, using only explicit broadcasts."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    df_class = type(session.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    plans = []

    def record_plan(df):
        plans.append(
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_plan(df)))
    )

    def capture_plans(query):
        record_plan(query(session, small_dir))
        return "\n".join(plans)

    return capture_plans


def find_table_scans(plans: str, table: str) -> list[str]:
    return [line for line in plans.splitlines() if f"/{table}.parquet" in line]


def get_enrollment_scan(plan: str) -> str:
    (scan,) = find_table_scans(plan, "enrollment")
    return scan


def test_course_overview_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of(dashboard.course_overview)
    assert "ReadSchema: struct<course_id:bigint,status:string>" in get_enrollment_scan(
        plan
    )
    assert (
        "partial_count"
        in plan[: plan.index("enrollment.parquet")].rpartition("Exchange")[2]
    )
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (reporting.course_roster, "EqualTo(course_id,42)"),
        (reporting.transcript_by_email, "EqualTo(student_id,23)"),
        (reporting.status_by_teacher, "In(course_id,"),
        (reporting.roster_by_title, "In(course_id,"),
        (reporting.ongoing_courses, "In(course_id,"),
        (dashboard.student_search_with_history, "In(student_id,"),
        (dashboard.grading_worksheet, "In(student_id,"),
        (reporting.top_courses_by_completion, "EqualTo(status,completed)"),
    ],
)
def test_selective_report_pushes_filter_down_to_enrollment_scan(plan_of, query, pushed):
    assert pushed in get_enrollment_scan(plan_of(query))


def test_search_applies_page_limit_before_shuffle(plan_of):
    assert re.search(
        r"Exchange hashpartitioning\(term.*\n.*WindowGroupLimit",
        plan_of(dashboard.search_students),
    )
    assert "TakeOrderedAndProject" in plan_of(dashboard.students_for_grading)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (requests.register_and_enroll, "student"),
        (requests.update_grades, "enrollment"),
        (extracts.merge_staged_students, "student"),
        (extracts.merge_staged_enrollments, "enrollment"),
    ],
)
def test_small_batch_filters_stored_table_with_pushdown_or_broadcast_join(
    steps_of, query, table
):
    plans = steps_of(query)
    assert find_table_scans(plans, table)
    for scan in find_table_scans(plans, table):
        nearest_operator = re.findall(
            r"Exchange|BroadcastHashJoin", plans[: plans.index(scan)]
        )[-1]
        assert "In(" in scan or nearest_operator == "BroadcastHashJoin"


@pytest.mark.parametrize(
    ("query", "table", "most"),
    [
        (extracts.integrity_audit, "staged_enrollment", 3),
        (extracts.integrity_audit, "staged_student", 3),
        (transfer.load_csv, "csv_record", 4),
        (reporting.publish_reports, "enrollment", 4),
        (dashboard.insight_preview, "enrollment", 1),
    ],
)
def test_job_input_scan_count_is_bounded(steps_of, query, table, most):
    assert 0 < len(find_table_scans(steps_of(query), table)) <= most


def test_recommendations_do_not_shuffle_students_by_popularity_rank(steps_of):
    assert "hashpartitioning(popularity_rank" not in steps_of(
        analysis.recommend_courses
    )


def test_overview_cube_shuffles_by_student_id_once(plan_of):
    assert (
        len(
            re.findall(
                r"- Exchange hashpartitioning\([^)]*student_id",
                plan_of(analysis.overview_cube),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [analysis.search_registrants, analysis.ongoing_by_day, analysis.student_peak_load],
)
def test_text_and_range_joins_avoid_nested_loops_and_python_udfs(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan_of(query))
