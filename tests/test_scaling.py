"""Test that shuffle volume and per-task sort size stay bounded for expensive jobs as their inputs grow."""

from __future__ import annotations

import re
from datetime import date
from random import Random

import pytest

from rollbook import Database
from rollbook.analytics import communities, cube, overlap, summaries, timelines
from rollbook.models import recommendations
from rollbook.operators import merge
from tests.helpers import database, make_dataframe, collect_tuples

TASK_ROWS = 500


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast disabled and a low target row count per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.rollbook.taskRows", str(TASK_ROWS))
    return session


def walk_plan_nodes(node, within_stage=False):
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from walk_plan_nodes(node.executedPlan(), within_stage)
    elif node.nodeName().endswith("QueryStage"):
        yield from walk_plan_nodes(node.plan(), within_stage)
    elif not (within_stage and node.nodeName() == "Exchange"):
        for index in range(node.children().size()):
            yield from walk_plan_nodes(node.children().apply(index), within_stage)


def get_executed_plan_nodes(df):
    df.collect()
    return walk_plan_nodes(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(nodes) -> int:
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in nodes
        if node.nodeName() == "Exchange"
    )


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Record the shuffled row count of each DataFrame that is checkpointed or written."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    counts = []

    def record_shuffle_count(df):
        counts.append(count_shuffled_rows(get_executed_plan_nodes(df)))
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_shuffle_count(df))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_shuffle_count(df)))
    )
    return counts


def school(spark, students=3000, courses=20, each_takes=4):
    rng = Random(7)
    enrollment = [
        {"student_id": student_id, "course_id": course_id}
        for student_id in range(1, students + 1)
        for course_id in rng.sample(range(1, courses + 1), each_takes)
    ]
    course = {"start_date": date(2024, 3, 1), "end_date": date(2024, 3, 9)}
    return database(
        spark, student=[{}] * students, course=[course] * courses, enrollment=enrollment
    )


def test_converged_communities_are_not_reshuffled_in_later_iterations(spark, shuffled):
    chain = [
        (course_id, course_id + 1)
        for course_id in range(1, 6)
        for _ in range(7 - course_id)
    ]
    chain += [
        (course_id,)
        for course_id in range(1, 7)
        for _ in range(12 - sum(course_id in ids for ids in chain))
    ]
    histories = [*chain, *[(7, 8)] * 2000]
    enrollment = [
        {"student_id": n, "course_id": course_id}
        for n, ids in enumerate(histories)
        for course_id in ids
    ]
    communities_df = communities.course_communities(
        database(spark, course=[{}] * 8, enrollment=enrollment)
    )
    assert set(collect_tuples(communities_df, "community_id", "community_size")) == {
        (1, 6),
        (7, 2),
    }
    assert sum(shuffled) < 2 * len(enrollment)


def test_communities_with_incremental_counts_and_hot_keys_match_full_recount(
    spark, strained_spark, monkeypatch
):
    def detect_communities(session, recount_threshold):
        monkeypatch.setattr(communities, "_RECOUNT_SHARE", recount_threshold)
        db = school(session, students=40, courses=30, each_takes=2)
        hot_key_df = make_dataframe(
            session,
            "enrollment",
            [{"student_id": 99, "course_id": course_id} for course_id in range(1, 28)],
        )
        db = Database.of(course=db.course, enrollment=db.enrollment.union(hot_key_df))
        return sorted(collect_tuples(communities.course_communities(db)))

    assert detect_communities(
        strained_spark, recount_threshold=0.99
    ) == detect_communities(spark, recount_threshold=0)


def max_rows_per_sort_task(df) -> float:
    """Return the highest average number of shuffled rows per task across Sort and collect_list operators."""
    sort_nodes = (
        node
        for node in get_executed_plan_nodes(df)
        if re.search("^Sort |collect_list", node.simpleString(99))
    )
    rows_per_task = (
        count_shuffled_rows(walk_plan_nodes(node, True))
        / max(node.execute().getNumPartitions(), 1)
        for node in sort_nodes
    )
    return max(rows_per_task, default=0)


def test_student_peak_load_has_bounded_task_size(session):
    peaks_df = timelines.student_peak_load(school(session))
    assert sorted(collect_tuples(peaks_df)) == [
        (student_id, 4, date(2024, 3, 1), 12) for student_id in range(1, 3001)
    ]
    assert 0 < max_rows_per_sort_task(peaks_df) <= TASK_ROWS


def test_overview_cube_has_bounded_task_size(session):
    totals_df = cube.overview_cube(school(session))
    assert (
        collect_tuples(totals_df, "total_enrollments", "distinct_students")
        == [(12_000, 3000)] * 8
    )
    assert 0 < max_rows_per_sort_task(totals_df) <= TASK_ROWS


def test_recommendations_do_not_shuffle_one_row_per_candidate(session, store, shuffled):
    db = school(session)
    assert (
        recommendations.recommend_courses(db, store).count() == 5 * db.student.count()
    )
    assert sum(shuffled) < 12 * db.enrollment.count()


def test_recommendations_are_independent_of_history_and_candidate_chunking(
    spark, store, monkeypatch
):
    db = school(spark, students=60, courses=40, each_takes=12)
    expected = sorted(collect_tuples(recommendations.recommend_courses(db, store)))
    for setting, value in {
        "_STRETCH": 2,
        "_LISTED_OFFERS": 3,
        "_CARRIED_RANKS": 4,
    }.items():
        monkeypatch.setattr(recommendations, setting, value)
    assert (
        sorted(collect_tuples(recommendations.recommend_courses(db, store))) == expected
    )


def test_course_pairing_and_ranking_have_bounded_task_size(session):
    pairs_df = overlap.courses_taken_together(school(session))
    assert len(collect_tuples(pairs_df)) == 20 * 5
    assert 0 < max_rows_per_sort_task(pairs_df) <= TASK_ROWS


def test_approx_lead_time_quantiles_avoid_sorting_hot_course(session):
    quantiles_df = summaries.approx_lead_time_quantiles(
        school(session, courses=1, each_takes=1)
    )
    assert collect_tuples(quantiles_df) == [("Beginner", "active", 3000, 29, 29, 29)]
    assert max_rows_per_sort_task(quantiles_df) == 0


def test_non_broadcast_merge_rewrites_table_with_bounded_task_size(session):
    staged_df = make_dataframe(
        session, "staged_enrollment", [{"status": "dropped"}] * 200
    )
    merged_df = merge.merge_staged(school(session), staged_df, "enrollment").rewritten[
        "enrollment"
    ]
    assert sorted(collect_tuples(merged_df, "id", "status")) == [
        (n, "active" if n > 200 else "dropped") for n in range(1, 12_001)
    ]
    assert 0 < max_rows_per_sort_task(merged_df) <= TASK_ROWS
