"""Check approximate aggregates against exact results, and graph results against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from rollbook import read_database
from rollbook.analytics import communities, duplicates, overlap, summaries
from tests.helpers import database, connect_duckdb, make_dataframe, collect_tuples


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_students_is_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT scope, member, count(*), count(DISTINCT student_id) FROM (
            SELECT student_id, unnest(['teacher', 'level', 'month', 'all']) AS scope,
                unnest([teacher_id::VARCHAR, level, strftime(enrollment_date, '%Y-%m'), 'all']) AS member
            FROM enrollment JOIN course ON course.id = course_id)
        GROUP BY ALL""")
    estimates = sorted(
        collect_tuples(
            summaries.approx_distinct_students(read_database(spark, data_dir))
        )
    )
    assert estimates == [
        (*group, pytest.approx(student_count, rel=0.05, abs=2))
        for *group, student_count in sorted(exact.fetchall())
    ]


def test_lead_time_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """
        SELECT level, status, list(start_date - enrollment_date)
        FROM enrollment JOIN course ON course.id = course_id WHERE start_date IS NOT NULL GROUP BY ALL"""
    )
    estimates = sorted(
        collect_tuples(
            summaries.approx_lead_time_quantiles(read_database(spark, data_dir))
        )
    )
    for (*group, lead_times), (level, status, count, *quantiles) in zip(
        sorted(exact.fetchall()), estimates, strict=True
    ):
        assert ([level, status], count) == (group, len(lead_times))
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            assert quantile in lead_times
            assert (
                sum(lead_time < quantile for lead_time in lead_times) / count
                <= probability + 0.01
            )
            assert (
                sum(lead_time <= quantile for lead_time in lead_times) / count
                >= probability - 0.01
            )


@pytest.mark.parametrize("most_listed", [0, 8, 1000])
def test_top_overlaps_are_exact_regardless_of_skew_threshold(
    spark, most_listed, monkeypatch
):
    monkeypatch.setattr(overlap, "_TILE_ENTRIES", 200)
    monkeypatch.setattr(overlap, "_BATCH_ENTRIES", 1500)
    rng = Random(4)
    rosters = defaultdict(set)
    for student_id, course_count in enumerate(
        [600, *[300] * 9, 40, 12, *rng.choices(range(1, 7), k=250)]
    ):
        for course_id in rng.sample(range(620), course_count):
            rosters[course_id].add(student_id)
    expected = []
    for course_id, roster in sorted(rosters.items()):
        ranked = sorted(
            (-len(roster & other_roster), other_id)
            for other_id, other_roster in rosters.items()
            if other_id != course_id
        )
        expected += [
            (course_id, position, other_id, -neg_overlap)
            for position, (neg_overlap, other_id) in enumerate(ranked[:5], 1)
            if neg_overlap
        ]

    rows = [
        {"course_id": course, "student_id": student}
        for course, roster in rosters.items()
        for student in roster
    ]
    overlaps_df = overlap.top_overlaps(
        make_dataframe(spark, "enrollment", rows).select("student_id", "course_id"),
        5,
        most_listed,
    )
    assert (
        sorted(
            collect_tuples(
                overlaps_df,
                "course_id",
                "position",
                "other_course_id",
                "shared_students",
            )
        )
        == expected
    )


def test_registrant_search_matches_substrings_of_names_with_spaces(spark):
    rng = Random(5)

    def generate_name(max_length):
        return "".join(
            rng.choices("aAb 𠮷%", [4, 1, 3, 3, 1, 1], k=rng.randint(1, max_length))
        )

    def generate_people(count, max_length):
        return [
            {
                "first_name": generate_name(max_length),
                "last_name": generate_name(max_length),
            }
            for _ in range(count)
        ]

    students = generate_people(400, 7)
    registrants = generate_people(200, 3)
    full_names = [
        "{first_name} {last_name}".format(**student).lower() for student in students
    ]
    expected = []
    for request_id, registrant in enumerate(registrants, 1):
        matched_ids = [
            n
            for n, full_name in enumerate(full_names, 1)
            if "{first_name} {last_name}".format(**registrant).lower() in full_name
        ]
        expected.append((request_id, len(matched_ids), min(matched_ids, default=None)))
    matches_df = duplicates.search_registrants(
        database(spark, student=students),
        make_dataframe(spark, "registration_request", registrants),
    )
    assert sorted(collect_tuples(matches_df)) == expected


def test_registrant_search_ignores_case_for_terms_ending_in_sigma(spark):
    db = database(spark, student=[{"first_name": "ΑΝΝΑ", "last_name": "ΚΩΣΤΑ"}])
    registrants = [
        {"first_name": "ΑΝΝΑ", "last_name": "ΚΩΣ"},
        {"first_name": "αννα", "last_name": "κωσ"},
    ]
    matches_df = duplicates.search_registrants(
        db, make_dataframe(spark, "registration_request", registrants)
    )
    assert sorted(collect_tuples(matches_df)) == [(1, 1, 1), (2, 1, 1)]


def test_label_propagation_converges_on_long_chain(spark, caplog):
    # Every course has 30 students and shares more of them with the previous course than with the next.
    schedules = [
        (course_id, course_id + 1)
        for course_id in range(1, 14)
        for _ in range(15 - course_id)
    ]
    schedules += [
        (course_id,)
        for course_id in range(1, 15)
        for _ in range(30 - sum(course_id in schedule for schedule in schedules))
    ]
    enrollments = [
        {"student_id": n, "course_id": course_id}
        for n, schedule in enumerate(schedules)
        for course_id in schedule
    ]
    with caplog.at_level("INFO", "rollbook"):
        communities_df = communities.course_communities(
            database(spark, course=[{}] * 14, enrollment=enrollments)
        )
    assert set(collect_tuples(communities_df, "community_id", "community_size")) == {
        (1, 14)
    }
    assert caplog.records[-1].args[0] > 8


def test_communities_recover_programmes_despite_hub_course(spark):
    rng = Random(6)
    programmes = [range(start, start + 8) for start in (1, 9, 17, 25)]
    hub_course_id, isolated_course_id = 33, 34
    enrollments = [
        {"student_id": student_id, "course_id": course_id}
        for student_id in range(600)
        for course_id in [
            *rng.sample(programmes[student_id % 4], 3),
            hub_course_id,
            rng.randint(1, 150),
        ]
        if course_id != isolated_course_id
    ]
    rows = collect_tuples(
        communities.course_communities(
            database(spark, course=[{}] * 34, enrollment=enrollments)
        )
    )

    community_by_course = {
        course_id: community_id for course_id, community_id, _ in rows
    }
    assert sorted(community_by_course) == list(range(1, 35))
    assert [
        {community_by_course[course_id] for course_id in programme}
        for programme in programmes
    ] == [{1}, {9}, {17}, {25}]
    assert community_by_course[isolated_course_id] == isolated_course_id
    assert {community_id: size for _, community_id, size in rows} == Counter(
        community_by_course.values()
    )
