"""Tests for analytics, listings and integrity checks using small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from rollbook.analytics import (
    course_graph,
    cube,
    duplicates,
    grades,
    summaries,
    timelines,
)
from rollbook.model import COLUMNS, Database
from rollbook.operators import integrity, listings, merge
from tests.helpers import database, make_dataframe, sort_for_comparison, collect_tuples


def march_date(day):
    return date(2024, 3, day)


def rows(table, *records):
    return [dict(zip(COLUMNS[table], values, strict=True)) for values in records]


def assert_rows(result_df, schema, expected):
    assert ", ".join(f"{name} {dtype}" for name, dtype in result_df.dtypes) == " ".join(
        schema.split()
    )
    approx_rows = [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in sort_for_comparison(expected)
    ]
    assert sort_for_comparison(collect_tuples(result_df)) == approx_rows


@pytest.fixture(scope="module")
def db(spark):
    return database(
        spark,
        teacher=rows(
            "teacher", (1, "Tea", "Cher", "t1", None), (2, "No", "Course", "t2", None)
        ),
        student=rows(
            "student",
            (1, "Zoe", "Abel", "z", date(2024, 1, 31)),
            (2, "Ann", "abel", "a", date(2024, 1, 1)),
            (3, "Bo", "Cruz", "b", date(2024, 1, 9)),
        ),
        course=rows(
            "course",
            (1, "Knots", None, "Beginner", 2, march_date(1), march_date(2), 1),
            (2, "Sails", None, "Advanced", 4, march_date(2), march_date(3), 1),
            (3, "Tides", None, "Beginner", 3, None, None, 1),
        ),
        enrollment=rows(
            "enrollment",
            (1, 1, 1, date(2023, 12, 5), "dropped", "F"),
            (2, 1, 1, date(2024, 2, 1), "completed", "A"),
            (3, 1, 1, date(2024, 2, 1), "active", None),
            (4, 1, 2, date(2024, 2, 9), "completed", "B"),
            (5, 2, 1, date(2024, 2, 3), "dropped", "C"),
            (6, 2, 3, date(2024, 2, 4), "active", None),
        ),
    )


def test_teacher_scorecard(db):
    schema = """id bigint, teacher_name string, course_count bigint, total_enrollments bigint, active_count bigint,
        completed_count bigint, dropped_count bigint, distinct_students bigint, avg_grade_points decimal(3,2)"""
    expected = [
        (1, "Tea Cher", 3, 6, 2, 2, 2, 2, Decimal("3.00")),
        (2, "No Course", 0, 0, 0, 0, 0, 0, None),
    ]
    assert_rows(summaries.teacher_scorecard(db), schema, expected)


def test_overview_cube(db):
    schema = """teacher_id bigint, level string, start_month date, course_count bigint, total_enrollments bigint,
        active_count bigint, completed_count bigint, dropped_count bigint, distinct_students bigint"""
    totals = {
        "Beginner": (1, 4, 1, 1, 2, 2),
        "Advanced": (1, 1, 0, 1, 0, 1),
        None: (2, 5, 1, 2, 2, 2),
    }
    expected = [
        (*group, *totals[group[1]])
        for group in product((1, None), totals, (march_date(1), None))
    ]
    assert_rows(cube.overview_cube(db), schema, expected)


def test_student_standing(db):
    schema = "student_id bigint, cohort_year int, graded_credits bigint, grade_average decimal(3,2), cohort_rank bigint"
    assert_rows(
        summaries.student_standing(db),
        schema,
        [(1, 2024, 8, Decimal("3.25"), 1), (2, 2024, 2, Decimal(3), 2)],
    )


def test_student_peak_load(db):
    schema = (
        "student_id bigint, peak_courses bigint, peak_date date, peak_credits bigint"
    )
    assert_rows(timelines.student_peak_load(db), schema, [(1, 2, march_date(2), 6)])


def test_ongoing_by_day(db):
    schema = "calendar_date date, level string, ongoing_courses bigint, enrolled_students bigint"
    expected = [(march_date(day), "Beginner", 1, 4) for day in (1, 2)] + [
        (march_date(day), "Advanced", 1, 1) for day in (2, 3)
    ]
    assert_rows(timelines.ongoing_by_day(db), schema, expected)


def test_cohort_retention(db):
    schema = "cohort_month date, month_offset int, enrolling_students bigint, cohort_size bigint, share double"
    expected = [(date(2024, 1, 1), -1, 1, 3, 1 / 3), (date(2024, 1, 1), 1, 2, 3, 2 / 3)]
    assert_rows(timelines.cohort_retention(db), schema, expected)


def test_repeat_enrollments(db):
    schema = """student_id bigint, course_id bigint, attempts bigint, same_day_repeats bigint, first_date date,
        last_date date, latest_status string, latest_grade string"""
    expected = [(1, 1, 3, 1, date(2023, 12, 5), date(2024, 2, 1), "active", None)]
    assert_rows(duplicates.repeat_enrollments(db), schema, expected)


def test_all_rosters(db):
    schema = """course_id bigint, line_no bigint, roster_size bigint, enrollment_id bigint, student_id bigint,
        first_name string, last_name string, status string, final_grade string"""
    expected = [
        (1, 1, 4, 1, 1, "Zoe", "Abel", "dropped", "F"),
        (1, 2, 4, 2, 1, "Zoe", "Abel", "completed", "A"),
        (1, 3, 4, 3, 1, "Zoe", "Abel", "active", None),
        (1, 4, 4, 5, 2, "Ann", "abel", "dropped", "C"),
        (2, 1, 1, 4, 1, "Zoe", "Abel", "completed", "B"),
        (3, 1, 1, 6, 2, "Ann", "abel", "active", None),
    ]
    assert_rows(listings.all_rosters(db), schema, expected)


def test_all_transcripts(db):
    schema = """student_id bigint, line_no int, email string, enrollment_id bigint, course_title string, level string,
        credits int, enrollment_date date, status string, final_grade string"""
    expected = [
        (1, 1, "z", 4, "Sails", "Advanced", 4, date(2024, 2, 9), "completed", "B"),
        (1, 2, "z", 2, "Knots", "Beginner", 2, date(2024, 2, 1), "completed", "A"),
        (1, 3, "z", 3, "Knots", "Beginner", 2, date(2024, 2, 1), "active", None),
        (1, 4, "z", 1, "Knots", "Beginner", 2, date(2023, 12, 5), "dropped", "F"),
        (2, 1, "a", 6, "Tides", "Beginner", 3, date(2024, 2, 4), "active", None),
        (2, 2, "a", 5, "Knots", "Beginner", 2, date(2024, 2, 3), "dropped", "C"),
    ]
    assert_rows(listings.all_transcripts(db), schema, expected)


def test_course_path_rank(db):
    transition_matrix = np.array([[0, 1 / 2, 1 / 2], [1 / 3] * 3, [1 / 3] * 3])
    scores = np.full(3, 1 / 3)
    for _ in range(20):
        scores = 0.15 / 3 + 0.85 * scores @ transition_matrix
    assert_rows(
        course_graph.course_path_rank(db),
        "id bigint, score double",
        list(enumerate(scores, 1)),
    )


def test_adjusted_course_grades(db):
    student1_bias = student2_bias = 0
    for _ in range(10):
        course1_bias = (
            (0 - 3 - student1_bias) + (5 - 3 - student1_bias) + (3 - 3 - student2_bias)
        ) / (3 + 2)
        course2_bias = (4 - 3 - student1_bias) / (1 + 2)
        student1_bias = (
            (0 - 3 - course1_bias) + (5 - 3 - course1_bias) + (4 - 3 - course2_bias)
        ) / (3 + 2)
        student2_bias = (3 - 3 - course1_bias) / (1 + 2)
    schema = "course_id bigint, graded_count bigint, raw_points double, adjusted_points double"
    assert_rows(
        grades.adjusted_course_grades(db),
        schema,
        [(1, 3, 8 / 3, 3 + course1_bias), (2, 1, 4.0, 3 + course2_bias)],
    )


def test_duplicate_student_groups(spark):
    students = [("A@x", "Ann"), (" a@X ", "Bo"), ("other", " BO"), ("a@x\t", "Änn")]
    db = database(
        spark,
        student=[{"email": email, "first_name": name} for email, name in students],
    )
    schema = "id bigint, group_id bigint, group_size bigint"
    assert_rows(
        duplicates.duplicate_student_groups(db),
        schema,
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    )


def test_reconcile_classifies_staged_rows(spark):
    db = database(spark, teacher=[{"email": "x"}] * 3)
    staged = [
        {"id": 1, "email": "old"},
        {"id": 1, "email": "x"},
        {"id": 2, "bio": ""},
        {"id": 9},
        {"id": None},
    ]
    expected = [
        (1, 2, "same", None),
        (2, 3, "changed", "email,bio"),
        (9, 4, "new", None),
    ]
    schema = "id bigint, row_no bigint, state string, changed_columns string"
    assert_rows(
        merge.reconcile(db, make_dataframe(spark, "staged_teacher", staged), "teacher"),
        schema,
        expected,
    )


@pytest.mark.parametrize(
    ("check", "expected"),
    [
        (
            integrity.check_not_null,
            [
                ("student", "not_null:email", 3, None),
                ("course", "not_null:teacher_id", 2, 1),
            ],
        ),
        (
            integrity.check_primary_keys,
            [
                ("student", "primary_key", 3, None),
                ("course", "primary_key", 1, 1),
                ("course", "primary_key", 2, 1),
            ],
        ),
        (
            integrity.check_unique_emails,
            [("teacher", "unique:email", 1, 1), ("teacher", "unique:email", 2, 2)],
        ),
        (integrity.check_foreign_keys, [("enrollment", "fk_enrollment_course", 2, 2)]),
        (
            integrity.check_domains,
            [
                ("course", "chk_course_credits", 1, 1),
                ("enrollment", "chk_enrollment_grade", 1, 1),
            ],
        ),
        (
            integrity.check_lengths,
            [
                ("teacher", "length:last_name", 2, 2),
                ("enrollment", "length:final_grade", 1, 1),
            ],
        ),
    ],
)
def test_integrity_check_reports_violations_without_false_positives(
    spark, check, expected
):
    staged = {
        "teacher": [
            {"email": "same", "first_name": "x" * 50 + "  "},
            {"email": "same", "last_name": "x" * 51},
        ],
        "student": [
            {"email": "same", "first_name": ""},
            {"email": "Same"},
            {"id": None, "email": None},
        ],
        "course": [
            {"credits": 0},
            {
                "id": 1,
                "teacher_id": None,
                "start_date": march_date(1),
                "end_date": march_date(1),
            },
        ],
        "enrollment": [{"final_grade": "Passed"}, {"student_id": 2, "course_id": 2}],
    }
    staged_db = Database(
        lambda table: make_dataframe(spark, f"staged_{table}", staged[table])
    )
    assert_rows(
        check(staged_db),
        "table_name string, rule string, row_no bigint, row_id bigint",
        expected,
    )
