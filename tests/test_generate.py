"""Check that generated and sampled data is valid, deterministic and follows the documented distributions."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from math import sqrt

import pytest

from rollbook import read_database
from rollbook.jobs import exports
from rollbook.model import TABLES, Database
from rollbook.operators import generate, sampling
from tests.helpers import (
    TODAY,
    index_by_key,
    collect_dicts,
    make_dataframe,
    collect_tuples,
    values,
)


def assert_matches_distribution(observed, probabilities):
    """Assert that only the given values occur, each within five standard errors of its expected frequency."""
    counts = Counter(observed)
    total = counts.total()
    assert set(counts) <= set(probabilities)
    for value, probability in probabilities.items():
        assert abs(counts[value] - total * probability) <= 5 * sqrt(
            total * probability * (1 - probability)
        ), value


def uniform_distribution(options):
    options = list(options)
    return dict.fromkeys(options, 1 / len(options))


def test_people_have_varied_names_unique_emails_and_uniform_dates(spark):
    students = collect_dicts(generate.generate_students(spark, 20_000))
    assert [student["id"] for student in students] == list(range(1, 20_001))
    assert all(
        s["email"]
        == f"{s['first_name']}.{s['last_name']}{s['id']}@student.example.com".lower()
        for s in students
    )
    assert (
        len({(student["first_name"], student["last_name"]) for student in students})
        > 3900
    )
    registration_dates = [student["registration_date"] for student in students]
    assert (min(registration_dates), max(registration_dates)) == (
        date(2021, 1, 1),
        date(2025, 1, 1),
    )
    assert_matches_distribution(
        [day.year for day in registration_dates if day.year < 2025],
        uniform_distribution(range(2021, 2025)),
    )

    teachers = collect_dicts(generate.generate_teachers(spark, 2000))
    assert_matches_distribution(
        [len(teacher["bio"].split(" ")) for teacher in teachers],
        uniform_distribution(range(7, 18)),
    )
    assert all(
        teacher["email"].endswith("@example.edu") and teacher["bio"].count(".") == 1
        for teacher in teachers
    )


def test_course_attributes_are_uniform_and_independent(spark):
    courses = collect_dicts(generate.generate_courses(spark, 15_000, teachers=7))
    assert_matches_distribution(
        [(c["level"], c["credits"]) for c in courses],
        uniform_distribution({(c["level"], n) for c in courses for n in (3, 4, 5)}),
    )
    assert_matches_distribution(
        [course["teacher_id"] for course in courses], uniform_distribution(range(1, 8))
    )
    assert_matches_distribution(
        [(course["end_date"] - course["start_date"]).days for course in courses],
        uniform_distribution(range(30, 91)),
    )
    assert_matches_distribution(
        [course["start_date"].year for course in courses],
        uniform_distribution([2023, 2024, 2025]),
    )
    assert_matches_distribution(
        [course["description"].count(".") for course in courses],
        uniform_distribution(range(1, 6)),
    )
    topics = [course["title"].removesuffix(f" #{course['id']}") for course in courses]
    assert_matches_distribution(topics, dict.fromkeys(topics, 0.1))


def test_enrollments_sample_distinct_courses_uniformly_and_statuses_by_course_phase(
    spark,
):
    day = timedelta(1)
    course_specs = {
        10: (
            TODAY - 60 * day,
            TODAY - day,
            {"active": 0.05, "completed": 0.75, "dropped": 0.2},
        ),
        20: (TODAY + day, TODAY + 60 * day, {"active": 0.7, "dropped": 0.3}),
        30: (TODAY, TODAY, {"active": 0.6, "completed": 0.2, "dropped": 0.2}),
        40: (TODAY - 5 * day, TODAY, {"active": 0.6, "completed": 0.2, "dropped": 0.2}),
        2
        ** 40: (
            TODAY,
            TODAY + 90 * day,
            {"active": 0.6, "completed": 0.2, "dropped": 0.2},
        ),
    }
    courses = [
        {"id": key, "start_date": start, "end_date": end}
        for key, (start, end, _) in course_specs.items()
    ]
    ineligible_courses = [
        {"id": 1, "start_date": TODAY},
        {"id": 2, "start_date": TODAY, "end_date": TODAY - day},
    ]
    enrollments_df = generate.generate_enrollments(
        spark.range(8000),
        make_dataframe(spark, "course", courses + ineligible_courses),
        today=TODAY,
    )
    rows = collect_dicts(enrollments_df.orderBy("id"))

    assert [row["id"] for row in rows] == list(range(1, len(rows) + 1))
    assert [row["student_id"] for row in rows] == sorted(
        row["student_id"] for row in rows
    )
    courses_by_student = {student_id: [] for student_id in range(8000)}
    for row in rows:
        courses_by_student[row["student_id"]].append(row["course_id"])
    subset_probabilities = {
        subset: probability / 4
        for size in range(1, 5)
        for subset, probability in uniform_distribution(
            combinations(course_specs, size)
        ).items()
    }
    assert_matches_distribution(
        [tuple(sorted(course_ids)) for course_ids in courses_by_student.values()],
        subset_probabilities,
    )

    for course_id, (start, end, status_probabilities) in course_specs.items():
        course_rows = [row for row in rows if row["course_id"] == course_id]
        assert_matches_distribution(
            [row["status"] for row in course_rows], status_probabilities
        )
        day_offsets = range(-30, min(20, (end - start).days) + 1)
        assert_matches_distribution(
            [(row["enrollment_date"] - start).days for row in course_rows],
            uniform_distribution(day_offsets),
        )
    assert all(
        (row["status"] == "completed") == (row["final_grade"] is not None)
        for row in rows
    )
    grades = [row["final_grade"] for row in rows if row["final_grade"]]
    assert_matches_distribution(
        grades, dict(zip("ABCDEF", [0.25, 0.3, 0.25, 0.1, 0.05, 0.05]))
    )


def test_single_course_produces_one_enrollment_per_student(spark):
    db = generate.generate_database(
        spark, generate.Sizes(teachers=1, students=30, courses=1)
    )
    assert sorted(collect_tuples(db.enrollment, "id", "student_id", "course_id")) == [
        (n, n, 1) for n in range(1, 31)
    ]


def test_generation_is_deterministic_for_given_seed(spark, strained_spark, store):
    sizes = generate.Sizes()
    table_stats_df = exports.generate_dataset(store, sizes, seed=5)
    assert set(collect_tuples(table_stats_df, "ids_consecutive", "bad_rows")) == {
        (True, 0)
    }

    stored_db = store.latest().database()
    regenerated_db = generate.generate_database(strained_spark, sizes, seed=5)
    assert all(
        index_by_key(stored_db[table]) == index_by_key(regenerated_db[table])
        for table in TABLES
    )
    assert index_by_key(
        generate.generate_students(spark, sizes.students, seed=6)
    ) != index_by_key(stored_db.student)


def test_invalid_dataset_fails_validation_and_is_not_published(store, monkeypatch):
    monkeypatch.setattr(generate, "CREDITS", (0, 0))
    with pytest.raises(RuntimeError, match="bad_rows=4"):
        exports.generate_dataset(
            store, generate.Sizes(teachers=2, students=3, courses=4)
        )
    assert store.latest().version == 0


def test_sample_contains_exactly_the_rows_related_to_sampled_students(
    store, awkward, awkward_db
):
    sample_db = exports.export_sample(
        awkward_db, store, fraction=0.3, seed=1
    ).database()
    student_ids = set(values(sample_db.student, "id"))
    enrollments = [
        row for row in awkward["enrollment"] if row["student_id"] in student_ids
    ]
    courses = [
        row
        for row in awkward["course"]
        if row["id"] in {enrollment["course_id"] for enrollment in enrollments}
    ]
    teachers = [
        row
        for row in awkward["teacher"]
        if row["id"] in {course["teacher_id"] for course in courses}
    ]
    assert teachers
    assert index_by_key(sample_db.enrollment) == index_by_key(enrollments)
    assert index_by_key(sample_db.course) == index_by_key(courses)
    assert index_by_key(sample_db.teacher) == index_by_key(teachers)


def test_sample_matches_fraction_regardless_of_input_order(spark, medium_dir):
    db = read_database(spark, medium_dir)
    sampled_ids = set(values(sampling.sample_database(db, 0.1, seed=42).student, "id"))
    assert_matches_distribution(
        [student_id in sampled_ids for student_id in values(db.student, "id")],
        {True: 0.1, False: 0.9},
    )
    repartitioned_db = Database(lambda table: db[table].repartition(5))
    assert (
        set(
            values(
                sampling.sample_database(repartitioned_db, 0.1, seed=42).student, "id"
            )
        )
        == sampled_ids
    )
