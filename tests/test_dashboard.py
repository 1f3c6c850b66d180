"""Tests for filters, searches and reports with parameters that the saved queries do not cover."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from rollbook.functions.measures import rounded_average
from rollbook.operators import listings, overview, reports, search
from rollbook.operators.overview import CourseFilter
from tests.helpers import TODAY, database, collect_tuples, values


@pytest.fixture(scope="module")
def four_courses(spark):
    return database(
        spark,
        teacher=[{"id": 1}, {"id": 2}],
        course=[
            {"start_date": None},
            {"start_date": date(2024, 3, 1), "level": "Advanced"},
            {
                "start_date": date(2024, 1, 1),
                "end_date": date(2030, 1, 1),
                "teacher_id": 2,
            },
            {"start_date": date(2024, 2, 1), "teacher_id": 99},
        ],
        enrollment=[
            {"course_id": 2, "status": status}
            for status in ("active", "dropped", "dropped", "paused")
        ],
    )


@pytest.mark.parametrize(
    ("show", "expected"),
    [
        (CourseFilter(), [3, 2, 1]),
        (CourseFilter(levels=[]), [3, 2, 1]),
        (CourseFilter(levels=["Advanced"]), [2]),
        (CourseFilter(teacher_id=1), [2, 1]),
        (CourseFilter(teacher_id=0), []),
        (CourseFilter(dated_only=True), [3, 2]),
        (CourseFilter(start_from=date(2024, 3, 1)), [2]),
        (CourseFilter(start_to=date(2024, 1, 1)), [3]),
        (
            CourseFilter(teacher_id=1, levels=["Beginner"], start_to=date(2025, 1, 1)),
            [],
        ),
    ],
)
def test_overview_combines_filters_and_sorts_null_start_dates_last(
    four_courses, show, expected
):
    assert values(overview.course_overview(four_courses, show), "id") == expected


def test_overview_counts_unknown_statuses_only_in_total_and_defaults_counts_to_zero(
    four_courses,
):
    columns = (
        "id",
        "total_enrollments",
        "active_count",
        "completed_count",
        "dropped_count",
    )
    top_courses_df = overview.top_courses_by_enrollment(four_courses, limit=2)
    assert collect_tuples(top_courses_df, *columns) == [
        (2, 4, 1, 0, 2),
        (1, 0, 0, 0, 0),
    ]


def test_duplicate_teacher_name_resolves_to_lowest_id(four_courses):
    overview_df = overview.course_overview_for_teacher(
        four_courses, "Ada Park", chart_size=1
    )
    assert collect_tuples(overview_df, "id", "chart_rank") == [(2, 1), (1, None)]
    assert overview.course_overview_for_teacher(four_courses, "ada park").isEmpty()


def test_course_is_ongoing_on_start_and_end_dates_and_upcoming_only_before_start(spark):
    day = timedelta(1)
    periods = [
        (TODAY, TODAY + day),
        (TODAY - day, TODAY),
        (TODAY + day, None),
        (TODAY - day, None),
        (None, TODAY),
    ]
    db = database(
        spark, course=[{"start_date": start, "end_date": end} for start, end in periods]
    )
    assert values(reports.ongoing_courses(db, TODAY), "id") == [2, 1]
    assert values(listings.upcoming_courses(db, TODAY), "id") == [3]


def test_grade_averages_round_half_up_without_double_rounding(spark):
    grades_by_course = {1: "E" * 39 + "D", 2: "C" * 200 + "B", 3: "F", 4: "?"}
    enrollments = [
        {"course_id": course, "final_grade": grade}
        for course, course_grades in grades_by_course.items()
        for grade in course_grades
    ]
    report_df = reports.average_grade_by_course(
        database(spark, course=[{}] * 5, enrollment=enrollments)
    )
    expected = [
        (4, None),
        (2, Decimal("3.00")),
        (1, Decimal("1.03")),
        (3, Decimal("0.00")),
    ]
    assert collect_tuples(report_df, "id", "avg_grade_points") == expected


def test_rounded_average_is_nearest_hundredth_for_all_small_totals_and_counts(spark):
    totals_df = spark.range(1, 401).selectExpr(
        "id AS n", "explode(sequence(0, 5 * id)) AS total"
    )
    errors_df = totals_df.selectExpr(
        "n", f"200 * ({rounded_average('total', 'n')} * n - total) AS error"
    )
    assert errors_df.where("error > n OR error <= -n").isEmpty()


@pytest.mark.parametrize(
    ("term", "expected"),
    [
        ("a_b", {"a_b", "axb", "a\\b", "a\nb", "a𠮷b", "aİb"}),
        (r"a\_b", {"a_b"}),
        (r"a\b", {"ab"}),
        (r"a\\b", {"a\\b"}),
        ("a\\", {"a\\b"}),
        (r"0\%", {"100%"}),
        ("x%park", {"axb"}),
        ("AB PA", {"ab"}),
        ("ΟΔΥΣ", {"Οδυσσέας"}),
        ("οδυσσεας", set()),
        ("' OR 1=1 --", set()),
        ("", set()),
    ],
)
def test_search_terms_are_case_insensitive_accent_sensitive_like_patterns(
    spark, term, expected
):
    names = ["a_b", "axb", "ab", "a\\b", "a\nb", "a𠮷b", "aİb", "100%", "Οδυσσέας"]
    db = database(spark, student=[{"first_name": name} for name in names])
    assert set(values(search.search_students(db, term), "first_name")) == expected


def test_search_deduplicates_terms_and_returns_no_rows_without_terms(spark):
    db = database(spark, student=[{}, {}, {}])
    assert collect_tuples(
        search.search_students_by_terms(db, ["ada", "ada"], limit=2), "position", "id"
    ) == [(1, 1), (2, 2)]
    assert search.search_students_by_terms(db, []).isEmpty()


def test_insight_preview_selects_report_by_name(four_courses):
    assert collect_tuples(
        reports.insight_preview(four_courses, "status_distribution", limit=1)
    ) == [(1, None, "dropped", 2, 3)]
    with pytest.raises(ValueError, match="students_per_course"):
        reports.insight_preview(four_courses, "gossip")
