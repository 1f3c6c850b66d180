"""Test that each saved query matches the schema and rows of its reference SQL, where one exists."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.queries import saved_queries
from tests.helpers import connect_duckdb, sort_for_comparison, collect_tuples

QUERIES = saved_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
SORTED = {
    "active_by_level",
    "average_grade_by_course",
    "course_overview",
    "course_overview_for_teacher",
    "course_roster",
    "courses_per_teacher",
    "enrollments_for_grading",
    "grading_worksheet",
    "ongoing_courses",
    "roster_by_title",
    "sample_students",
    "status_by_course",
    "status_by_teacher",
    "status_distribution",
    "student_enrollments",
    "student_search_with_history",
    "students_for_grading",
    "students_per_course",
    "teacher_directory",
    "top_courses_by_completion",
    "top_courses_by_enrollment",
    "transcript_by_email",
    "upcoming_courses",
}
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@pytest.fixture(
    scope="module",
    params=[
        ("spark", "small_dir"),
        ("strained_spark", "awkward_dir"),
        ("spark", "empty_dir"),
    ],
    ids=["usual", "awkward", "empty"],
)
def run(request):
    """Run the selected queries concurrently and yield their futures with a DuckDB connection to the same data."""
    session, data_dir = map(request.getfixturevalue, request.param)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def execute_query(name):
        df = QUERIES[name](session, data_dir)
        return df.dtypes, collect_tuples(df)

    with ThreadPoolExecutor(6) as pool, connect_duckdb(data_dir) as connection:
        yield {
            name: pool.submit(execute_query, name)
            for name in dict.fromkeys(query_names)
        }, connection
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(run, name):
    futures, connection = run
    actual_dtypes, actual = futures[name].result()
    reference = connection.sql(STATEMENTS[name])
    expected = reference.fetchall()
    if name not in SORTED:
        actual, expected = sort_for_comparison(actual), sort_for_comparison(expected)

    expected_types = [
        SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
        for duckdb_type in map(str, reference.types)
    ]
    assert actual_dtypes == list(zip(reference.columns, expected_types))
    assert actual == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_returns_distinct_rows(run, name):
    futures, _ = run
    _, rows = futures[name].result()
    assert len(set(rows)) == len(rows)
